"""Audits of the source feed and its ingestion."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.clock import (
    MICROS_PER_HOUR,
    micros_between,
    month_of,
    next_run_date,
    run_time_on,
)
from civiclake.functions.parsing import parse_timestamp
from civiclake.functions.strict_json import array_objects, parse_object
from civiclake.operators.joins import salted_join
from civiclake.operators.percentiles import compute_exact_stats
from civiclake.operators.ranking import get_first_per_key
from civiclake.schema import COORDINATE_FIELDS, FIELDS, TIME_FIELDS
from civiclake.sources.published_feed import PUBLICATION_ORDER, get_latest_versions
from civiclake.sources.records import parse_readable_records, cast_field
from civiclake.sources.window import is_active
from civiclake.storage.scratch import materialize


def detect_field_drift(records: DataFrame) -> DataFrame:
    """Count parseable records by publication month and top-level field, flagging fields declared in the schema."""
    # Append a null sentinel to each record's field names to get the monthly total in the same pass.
    field_names = F.array_append(
        F.array_distinct(F.json_object_keys("payload")), F.lit(None).cast("string")
    )
    field_counts = (
        parse_readable_records(records, ["unique_key"])
        .select(
            month_of("published_at").alias("month_start"),
            F.explode(field_names).alias("field_name"),
        )
        .groupBy("month_start", "field_name")
        .agg(F.count("*").alias("records"))
    )
    return (
        field_counts.withColumn(
            "share",
            F.col("records") / F.max("records").over(Window.partitionBy("month_start")),
        )
        .where(F.col("field_name").isNotNull())
        .withColumn("declared", F.col("field_name").isin(*FIELDS))
    )


def compute_high_water_marks(files: DataFrame) -> DataFrame:
    """Return the record count, undated count, maximum created_date and next cursor for each archived file.

    A file with no dated records advances the cursor to its run time. An unparseable file does not advance it.
    """
    payloads = F.array_compact(array_objects(F.col("body")))
    raw_timestamps = F.transform(
        payloads,
        lambda payload: parse_object(payload, ["created_date"])["created_date"],
    )
    timestamps = F.col("times")
    max_created_date = F.array_max(timestamps)
    return files.withColumn(
        "times", F.explode(F.array(F.transform(raw_timestamps, parse_timestamp)))
    ).select(
        "file_id",
        timestamps.isNotNull().alias("readable"),
        F.array_size(timestamps).cast("long").alias("records"),
        F.array_size(F.filter(timestamps, F.isnull)).cast("long").alias("undated"),
        max_created_date.alias("max_created_date"),
        F.when(
            timestamps.isNotNull(),
            F.coalesce(max_created_date, run_time_on("run_date")),
        ).alias("next_cursor"),
    )


def find_cursor_misses(records: DataFrame) -> DataFrame:
    """Find late-arriving active requests, first published after the daily load's cursor passed their created_date."""
    first_versions = _get_first_versions(records, "status")
    eligible = first_versions.where(
        is_active() & (F.col("created_date") <= F.col("published_at"))
    ).select(
        "unique_key",
        "created_date",
        "published_at",
        next_run_date("published_at").alias("run_date"),
    )
    eligible = materialize(eligible, "first-versions")

    # An unpartitioned window is safe here because there is only one row per day.
    prior_runs_window = Window.orderBy("run_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = eligible.groupBy("run_date").agg(F.max("created_date").alias("latest"))
    cursors = runs.select(
        "run_date", F.max("latest").over(prior_runs_window).alias("cursor_before")
    )
    is_missed = F.col("created_date") <= F.col("cursor_before") + F.lit(
        timedelta(seconds=1)
    )
    return salted_join(eligible, cursors, ["run_date"], spread="unique_key").where(
        is_missed
    )


def reconcile(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Classify each feed key as missing from the table, current (a stored row has its latest status) or stale."""
    versions = parse_readable_records(records, ["unique_key", "status"]).drop("payload")
    latest_statuses = get_latest_versions(versions).select(
        "unique_key", F.col("status").alias("feed_status")
    )
    stored_counts = (
        requests.where(F.col("unique_key").isNotNull())
        .groupBy("unique_key", "status")
        .count()
    )
    finding = (
        F.when(F.sum("count").isNull(), "missing")
        .when(F.bool_or(F.col("status").eqNullSafe(F.col("feed_status"))), "current")
        .otherwise("stale")
    )
    return (
        latest_statuses.join(stored_counts, "unique_key", "left")
        .groupBy("unique_key", "feed_status")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("stored_rows"),
            finding.alias("finding"),
        )
    )


def count_cast_failures(records: DataFrame) -> DataFrame:
    """Count non-null timestamp and coordinate values that fail to cast, by field and format pattern.

    Ingestion silently converts these values to null. The pattern (`shape`) masks each digit as 9,
    so a format change in the feed appears as a single row with a high count.
    """
    fields = TIME_FIELDS + COORDINATE_FIELDS
    parsed = records.select(
        "published_at",
        F.explode(F.array(parse_object(F.col("payload"), fields))).alias("sent"),
    )
    raw_values = {name: F.col(f"sent.{name}") for name in fields}
    failed_values = [
        F.when(cast_field(name, raw).isNull(), raw).alias(name)
        for name, raw in raw_values.items()
    ]
    return (
        parsed.unpivot("published_at", failed_values, "field_name", "text")
        .where(F.col("text").isNotNull())
        .groupBy("field_name", F.translate("text", "012345678", "9" * 9).alias("shape"))
        .agg(
            F.count("*").alias("lost_values"),
            F.min("text").alias("example"),
            F.min("published_at").alias("first_seen"),
            F.max("published_at").alias("last_seen"),
        )
    )


def compute_publication_lag(records: DataFrame) -> DataFrame:
    """Summarize the hours from creation to first publication per agency, for sizing the backfill window."""
    first_versions = _get_first_versions(records, "agency_name").where(
        F.col("created_date") <= F.col("published_at")
    )
    lags = first_versions.withColumn(
        "lag", micros_between(F.col("created_date"), F.col("published_at"))
    )
    lags = materialize(lags.select("agency_name", "lag"), "lags")
    lag_stats = compute_exact_stats(lags, ["agency_name"], "lag", percents=(50, 99))
    hour_columns = (
        (F.col(stat) / MICROS_PER_HOUR).alias(f"{stat}_hours")
        for stat in ("p50", "p99", "max")
    )
    return lag_stats.select(
        "agency_name", F.col("count").alias("requests"), *hour_columns
    )


def _get_first_versions(records: DataFrame, *fields: str) -> DataFrame:
    versions = parse_readable_records(
        records, ["unique_key", "created_date", *fields]
    ).drop("payload")
    return get_first_per_key(
        versions.where(F.col("unique_key").isNotNull()),
        ["unique_key"],
        PUBLICATION_ORDER,
    )
