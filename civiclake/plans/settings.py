"""Reporting dates, filters and helpers shared by the plans."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from civiclake.loads.lake import Lake
from civiclake.loads.options import LoadOptions
from civiclake.reports.filters import RequestFilter
from civiclake.sources import tables
from civiclake.storage.paths import generate_unique_name
from civiclake.storage.scratch import allocate_scratch_path

NOW = datetime(2026, 1, 1, 2)
FIRST_YEAR = 2023
REPORT_YEAR = 2025
YEAR_START = date(REPORT_YEAR, 1, 1)
YEAR_END = date(REPORT_YEAR, 12, 31)
MIDYEAR = datetime(REPORT_YEAR, 7, 1)

DASHBOARD_FILTER = RequestFilter(start=YEAR_START, end=YEAR_END)
DRILLDOWN_ZIP = "10001"
UNCAPPED_LOAD_OPTIONS = LoadOptions(max_records=None)


def read_filtered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the requests that match the dashboard filter."""
    return DASHBOARD_FILTER.apply(tables.read_requests(spark, data_dir))


def generate_scratch_database_name() -> str:
    """Generate a database name that is unique across runs."""
    return f"civic_{generate_unique_name()}"


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake with its own scratch database."""
    return Lake(
        spark, allocate_scratch_path(spark, "lake"), generate_scratch_database_name()
    )
