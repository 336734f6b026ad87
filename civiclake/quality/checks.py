"""Four data quality checks on raw records. Failures log a warning; no records are rejected."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal
from civiclake.functions.geo import CITY_BOUNDS
from civiclake.sources.records import with_parsed_fields
from civiclake.storage.scratch import materialize

log = logging.getLogger(__name__)

CHECKED_FIELDS = ("unique_key", "created_date", "latitude")


def build_defect_flags(now: Column) -> dict[str, Column]:
    """Build a boolean failure flag per check for parsed records, null only for unparseable payloads.

    Despite its name, invalid_lat_lng checks only the latitude, and a null latitude passes.
    """
    conditions = {
        "null_unique_key": F.isnull("unique_key"),
        "null_created_date": F.isnull("created_date"),
        "invalid_lat_lng": ~F.col("latitude").between(
            CITY_BOUNDS.south, CITY_BOUNDS.north
        ),
        "future_dates": F.col("created_date") > now,
    }
    return {
        name: F.when(F.col("readable"), condition.eqNullSafe(True))
        for name, condition in conditions.items()
    }


def count_defects(now: Column) -> list[Column]:
    """Return aggregate expressions that count the records failing each check."""
    return [
        F.count_if(flag).alias(name) for name, flag in build_defect_flags(now).items()
    ]


def log_defect_counts(counts: Row) -> None:
    """Log the defect counts at WARNING level if any is nonzero, otherwise at INFO."""
    log.log(
        logging.WARNING if any(counts) else logging.INFO,
        "Records failing quality checks: %s",
        counts.asDict(),
    )


def check_records(records: DataFrame, now: datetime) -> DataFrame:
    """Return one row with the four defect counts, logging a warning if any is nonzero.

    All parseable records are checked, including those with a null created_date.
    """
    counts = materialize(
        with_parsed_fields(records, CHECKED_FIELDS).agg(
            *count_defects(timestamp_ntz_literal(now))
        ),
        "defects",
    )
    log_defect_counts(counts.first())
    return counts
