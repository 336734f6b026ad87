"""Parsers that convert feed strings to typed values. Invalid input yields null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Validate the format first, because Spark's casts also accept bare dates, zone offsets, "1f" and hexadecimal.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a valid yyyy-MM-ddTHH:mm:ss timestamp with optional fractional seconds."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
