"""Normalization and tokenization of free text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"


def normalize_upper(text: Column) -> Column:
    """Uppercase ASCII letters, collapse whitespace to single spaces and trim."""
    trimmed = F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))
    # `upper` is much faster than `translate`, but would also change non-ASCII letters.
    translated = F.translate(trimmed, string.ascii_lowercase, string.ascii_uppercase)
    return F.when(F.length(text) == F.octet_length(text), F.upper(trimmed)).otherwise(
        translated
    )


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters. Return an empty array for null."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{M}]+"), 0
    )


def is_non_empty(column: str) -> Column:
    """Return true for strings that are neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")
