from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def small_dir(sample_dir):
    """Return the path of the smallest sample dataset, for comparisons with brute-force implementations."""
    return str(Path(sample_dir).with_name("sf0.001"))
