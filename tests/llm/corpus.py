"""Synthetic test documents and reference implementations of word splitting and lowercasing."""

import random
import re
import string

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from civiclake.session import create_local_df

SYLLABLES = "an ber co dé el fa gi ho in ju ka lü mo ne or pi qu ra st tho ul ve wa xi yo zu".split()

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "key row node component start end length words lines ids score held_out kept n_words clean_text leaks "
    "repeated_spans position count label band template _key _finding _fields _salt _matched__key a.b"
).split()


def generate_prose(seed, num_words):
    """Generate synthetic sentences. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    suffixes = [""] * 8 + [",", "."]
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) + rng.choice(suffixes)
        for _ in range(num_words)
    )
    return " ".join(words).rstrip(",.") + "."


def make_edge_case_rows():
    """Return rows with null, blank, very long and unusual texts, and null, duplicate and boundary-value IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "ONE two ÉCOLE école 😀\x00   İ é"),
        (6, "\n".join(generate_prose(f"long {line}", 100) for line in range(300))),
        (7, generate_prose("twice", 90)),
        (7, generate_prose("twice", 90)),
        (8, generate_prose("first of eight", 70)),
        (8, generate_prose("second of eight", 70)),
        (None, generate_prose("no id", 80)),
        (None, None),
        (-(2**63), "ha " * 700),
        (2**63 - 1, generate_prose("last", 60)),
    ]


def create_documents_df(spark, rows, partitions=3):
    return create_local_df(spark, list(rows), "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def read_sample_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_workers(df):
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
