"""Streaming plans, each replaying a stored table as a series of micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans import sql_parts as sql
from civiclake.plans.settings import create_scratch_lake
from civiclake.sources import tables
from civiclake.storage.scratch import allocate_scratch_path
from civiclake.streaming.feed_jobs import (
    CurrentStatus,
    DailyStatusCounts,
    Ingest,
    QualityMonitor,
)
from civiclake.streaming.replay import replay
from civiclake.streaming.request_jobs import RepeatAddressAlerts, ZipWeeklyWindows


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the incremental load, appending active requests as files arrive, and return the table."""
    job = Ingest(create_scratch_lake(spark))
    replay(
        tables.feed_records(spark, data_dir).orderBy("record_id"),
        job,
        allocate_scratch_path(spark, "stream"),
    )
    return job.table.read()


STREAM_INGEST_SQL = f"""
SELECT {sql.ALL_COLUMNS} FROM {sql.PARSED_FEED} WHERE {sql.IS_ACTIVE} AND created_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {sql.DEDUP_KEY} ORDER BY record_id) = 1
"""


def stream_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming versions into a table of each request's current state."""
    job = CurrentStatus(spark, allocate_scratch_path(spark, "current-status"))
    replay(
        tables.feed_records(spark, data_dir),
        job,
        allocate_scratch_path(spark, "stream"),
    )
    return job.table.read()


STREAM_STATUS_UPSERT_SQL = f"""
SELECT unique_key, record_id, published_at, status, agency_name, created_date, closed_date
FROM {sql.PARSED_FEED} WHERE unique_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY published_at DESC, record_id DESC) = 1
"""


def stream_daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily counts, counting each request once per status it reaches."""
    job = DailyStatusCounts(spark, allocate_scratch_path(spark, "daily-status"))
    replay(
        tables.feed_records(spark, data_dir),
        job,
        allocate_scratch_path(spark, "stream"),
    )
    return job.table.read()


STREAM_DAILY_STATUS_COUNTS_SQL = f"""
SELECT created_date::DATE AS date, status, count(DISTINCT unique_key) AS count
FROM {sql.PARSED_FEED} WHERE unique_key IS NOT NULL AND created_date IS NOT NULL GROUP BY 1, 2
"""


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks on the stream, aggregated by publication date."""
    job = QualityMonitor(spark, allocate_scratch_path(spark, "quality"))
    replay(
        tables.feed_records(spark, data_dir),
        job,
        allocate_scratch_path(spark, "stream"),
    )
    return job.table.read()


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT sent.published_at::DATE AS date, count(*) AS records, count(*) - count(parsed.payload) AS unreadable,
       count(parsed.payload) - count(unique_key) AS null_unique_key,
       count(parsed.payload) - count(created_date) AS null_created_date,
       count(*) FILTER (latitude < 40 OR latitude > 41) AS invalid_lat_lng,
       count(*) FILTER (created_date > sent.published_at) AS future_dates,
       unreadable + null_unique_key + null_created_date + invalid_lat_lng + future_dates > 0 AS warning
FROM feed_records AS sent LEFT JOIN {sql.PARSED_FEED} AS parsed USING (record_id) GROUP BY 1
"""


def stream_repeat_address_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise and update an alert for each address with more than three complaints of one type."""
    job = RepeatAddressAlerts(spark, allocate_scratch_path(spark, "address-alerts"))
    replay(
        tables.read_requests(spark, data_dir),
        job,
        allocate_scratch_path(spark, "stream"),
    )
    return job.alerts().drop("raised_in_batch", "updated_in_batch")


STREAM_REPEAT_ADDRESS_ALERTS_SQL = """
SELECT incident_address, complaint_type, count(*) AS complaint_count,
       list(created_date ORDER BY created_date)[4] AS reached_at, max(created_date) AS last_created
FROM requests WHERE incident_address IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 3
"""


def stream_zip_weekly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active requests per ZIP code in seven-day windows that slide by one day."""
    job = ZipWeeklyWindows(spark, allocate_scratch_path(spark, "zip-weeks"))
    replay(
        tables.read_requests(spark, data_dir),
        job,
        allocate_scratch_path(spark, "stream"),
    )
    return job.table.read()


STREAM_ZIP_WEEKLY_WINDOWS_SQL = f"""
SELECT incident_zip, window_start, window_start + 7 AS window_end, count(*) AS count
FROM (SELECT incident_zip, created_date::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM requests WHERE incident_zip IS NOT NULL AND {sql.IS_ACTIVE})
GROUP BY 1, 2
"""
