"""Audits of the stored request table."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal, format_month, format_year
from civiclake.schema import (
    COLUMNS,
    COORDINATE_FIELDS,
    FIELDS,
    PARTITION_COLUMNS,
    TEXT_FIELDS,
    TIME_FIELDS,
)
from civiclake.sources.window import is_active
from civiclake.storage.request_table import Month, RequestTable, in_months


def partition_counts(requests: DataFrame) -> DataFrame:
    """Count rows per year/month partition, in chronological order."""
    return requests.groupBy(*PARTITION_COLUMNS).count().orderBy(*PARTITION_COLUMNS)


def verify_partitions(table: RequestTable) -> DataFrame:
    """Return each catalog partition with its row count and the table's total row count."""
    counts = partition_counts(table.read())
    catalog_counts = table.partitions().join(counts, list(PARTITION_COLUMNS), "left")
    with_total = catalog_counts.withColumn(
        "total_records", counts.agg(F.sum("count")).scalar()
    )
    return with_total.fillna(0, ["count", "total_records"]).orderBy(*PARTITION_COLUMNS)


def verify_month(table: RequestTable, month: Month) -> DataFrame:
    """Return one row with the month, the catalog's partition count and the month's row count.

    Only that month's partition is scanned.
    """
    return (
        table.read()
        .where(in_months([month]))
        .agg(
            F.lit(month.year).alias("year"),
            F.lit(month.month).alias("month"),
            F.lit(len(table.months())).cast("long").alias("partition_count"),
            F.count("*").alias("count"),
        )
    )


def find_duplicate_keys(requests: DataFrame) -> DataFrame:
    """Return duplicate keys with their row counts, treating null as a key."""
    return requests.groupBy("unique_key").count().where(F.col("count") > 1)


def get_latest_rows(requests: DataFrame) -> DataFrame:
    """Return the timestamps and status of each key's last updated row, with total and distinct row counts."""
    variants = requests.where(F.col("unique_key").isNotNull()).groupBy(*COLUMNS).count()
    recency = F.struct(
        "resolution_action_updated_date", "closed_date", "created_date"
    ).alias("times")
    # Timestamps rank descending but status ranks ascending, so break ties on equal timestamps first.
    by_timestamp = variants.groupBy("unique_key", recency).agg(
        F.min("status").alias("status"),
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
    )
    latest = by_timestamp.groupBy("unique_key").agg(
        F.max("times").alias("times"),
        F.max_by("status", "times").alias("status"),
        F.sum("copies").alias("copies"),
        F.sum("variants").alias("variants"),
    )
    return latest.select(
        "unique_key",
        *(f"times.{name}" for name in TIME_FIELDS),
        "status",
        "copies",
        "variants",
    )


def compute_column_completeness(requests: DataFrame) -> DataFrame:
    """Compute row, null, blank string and exact distinct counts per month and column."""
    # Unpivot into one value column per data type to avoid casting values to strings.
    type_groups = (TEXT_FIELDS, TIME_FIELDS, COORDINATE_FIELDS)
    stack_args = [
        arg
        for name in FIELDS
        for arg in (
            F.lit(name),
            *(name if name in group else F.lit(None) for group in type_groups),
        )
    ]
    stacked = F.stack(F.lit(len(FIELDS)), *stack_args).alias(
        "column_name", "text", "time", "number"
    )
    values = requests.select(*PARTITION_COLUMNS, stacked)
    values = values.groupBy(*values.columns).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_null = F.isnull("text") & F.isnull("time") & F.isnull("number")
    return values.groupBy(*PARTITION_COLUMNS, "column_name").agg(
        F.sum("count").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_rows_where(F.trim("text") == "").alias("blank_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )


def count_date_anomalies(requests: DataFrame, now: datetime) -> DataFrame:
    """Count rows per month whose dates are inconsistent with `now`, each other, their status or their partition.

    Such rows are excluded from time-to-close metrics, stay in the backlog indefinitely, or are
    missed by partition pruning.
    """
    created = F.col("created_date")
    closed = F.col("closed_date")
    anomalies = {
        "created_in_future": created > timestamp_ntz_literal(now),
        "closed_before_created": closed < created,
        "closed_without_date": (F.col("status") == "Closed") & closed.isNull(),
        "active_with_closed_date": is_active() & closed.isNotNull(),
        "in_wrong_folder": F.array("year", "month")
        != F.array(format_year("created_date"), format_month("created_date")),
    }
    counts = (
        F.count_if(condition).alias(name) for name, condition in anomalies.items()
    )
    return requests.groupBy(*PARTITION_COLUMNS).agg(
        F.count("*").alias("row_count"), *counts
    )
