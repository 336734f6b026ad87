"""Streaming jobs that process incoming feed records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import day_of
from civiclake.loads.lake import Lake
from civiclake.loads.merge import append_missing, deduplicate_requests
from civiclake.quality.checks import CHECKED_FIELDS, count_defects
from civiclake.schema import RECORD_SCHEMA
from civiclake.sources.published_feed import get_latest_versions
from civiclake.sources.records import (
    drop_undated,
    parse_readable_records,
    with_parsed_fields,
    with_partition_columns,
)
from civiclake.sources.window import is_active
from civiclake.storage.scratch import cached
from civiclake.streaming.job import StreamJob, TableStreamJob


class Ingest(StreamJob):
    """Archives active, dated requests and appends the new ones to the request table.

    Requests are deduplicated against the target table, so replaying a batch appends no rows.
    """

    schema = RECORD_SCHEMA

    def __init__(self, lake: Lake):
        super().__init__(lake.spark)
        self._lake = lake
        self.table = lake.table.open()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return with_partition_columns(
            drop_undated(parse_readable_records(stream_df))
        ).where(is_active())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            deduplicate_requests(batch_df, ["record_id"])
        ) as requests_df, self._lake.archived_run("stream", requests_df):
            append_missing(self.table, requests_df)


class CurrentStatus(TableStreamJob):
    """Upserts the latest published version for each key, even if versions arrive out of order."""

    schema = RECORD_SCHEMA
    keys = ("unique_key",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        fields = ["status", "agency_name", "created_date", "closed_date"]
        versions_df = parse_readable_records(stream_df, ["unique_key", *fields])
        return get_latest_versions(
            versions_df.select("unique_key", "record_id", "published_at", *fields)
        )


class DailyStatusCounts(TableStreamJob):
    """Counts distinct requests by creation date and status. A request counts once for each observed status."""

    schema = RECORD_SCHEMA
    keys = ("date", "status")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        versions_df = drop_undated(
            parse_readable_records(stream_df, ["unique_key", "created_date", "status"])
        )
        status_events_df = versions_df.where(F.col("unique_key").isNotNull()).select(
            "unique_key",
            day_of("created_date").alias("date"),
            "status",
            F.current_timestamp().alias("batch_time"),
        )
        # Unlike dropDuplicates, an aggregation combines duplicates before the shuffle. A
        # (unique_key, date, status) group is new if it has appeared only in the current batch.
        is_new = F.min("batch_time") == F.max("batch_time")
        return status_events_df.groupBy("unique_key", *self.keys).agg(
            is_new.alias("is_new")
        )

    def write(self, updates_df: DataFrame, batch_id: int) -> None:
        self.table.add_counts(
            updates_df.where("is_new").groupBy(*self.keys).count(), batch_id
        )


class QualityMonitor(TableStreamJob):
    """Counts malformed records and failed data quality checks by publication date."""

    schema = RECORD_SCHEMA
    keys = ("date",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        grouped_by_date = with_parsed_fields(stream_df, CHECKED_FIELDS).groupBy(
            day_of("published_at").alias("date")
        )
        counts_df = grouped_by_date.agg(
            F.count("*").alias("records"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            *count_defects(now=F.col("published_at")),
        )
        return counts_df.withColumn(
            "warning", F.greatest(*counts_df.drop("date", "records").columns) > 0
        )
