"""Validated load that checks every record before writing it."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal
from civiclake.loads.lake import Lake
from civiclake.quality.checks import (
    count_defects,
    build_defect_flags,
    log_defect_counts,
)
from civiclake.sources.records import with_parsed_fields, with_partition_columns
from civiclake.storage.scratch import materialize


def load_with_validation(records: DataFrame, lake: Lake, now: datetime) -> DataFrame:
    """Append records that have a created_date, including duplicates, and quarantine the rest.

    Returns each record_id with its outcome (stored, undated or unreadable) and four quality flags.
    The flags are warnings only and never cause a record to be rejected.
    """
    outcome = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.isnull("created_date"), "undated")
        .otherwise("stored")
    )
    is_rejected = F.col("outcome") != "stored"
    validated_df = materialize(
        with_partition_columns(with_parsed_fields(records))
        .withColumn("outcome", outcome)
        .withColumn("payload", F.when(is_rejected, F.col("payload"))),
        "judged-records",
    )
    log_defect_counts(
        validated_df.agg(*count_defects(timestamp_ntz_literal(now))).first()
    )

    with lake.archived_run("checked", records, now):
        lake.table.append(validated_df.where(~is_rejected))
    lake.quarantine(
        validated_df.where(is_rejected).select(
            "record_id", "payload", F.col("outcome").alias("reason")
        ),
        "records",
    )

    flags = (
        flag.alias(name)
        for name, flag in build_defect_flags(timestamp_ntz_literal(now)).items()
    )
    return validated_df.select("record_id", "outcome", *flags).withColumnRenamed(
        "future_dates", "future_date"
    )
