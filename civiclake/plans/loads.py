"""Plans that load feed and archive data into a scratch lake."""

import math
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.loads.columns import backfill_columns
from civiclake.loads.history import write_status_history
from civiclake.loads.loader import Loader
from civiclake.loads.merge import upsert_latest
from civiclake.loads.options import LoadOptions
from civiclake.loads.rebuild import rebuild_from_array_files, read_committed_records
from civiclake.loads.retention import expire_array_files
from civiclake.loads.summary import DIMENSIONS, DailySummary
from civiclake.loads.validated import load_with_validation
from civiclake.plans import sql_parts as sql
from civiclake.plans.settings import (
    DASHBOARD_FILTER,
    MIDYEAR,
    NOW,
    UNCAPPED_LOAD_OPTIONS,
    create_scratch_lake,
)
from civiclake.reports.dashboard import build_overview_panels
from civiclake.schema import FIELDS
from civiclake.sources import tables
from civiclake.sources.published_feed import PublishedFeed
from civiclake.sources.records import explode_array_payloads, parse_readable_records
from civiclake.sources.window import LoadWindow
from civiclake.storage.scratch import allocate_scratch_path

EARLIER_RUN = datetime(2025, 7, 1, 2)
NEW_COLUMNS = ("intake_channel", "cross_street")

PAST_YEAR_RECORDS = sql.load_batch_sql(sql.NOW, ">= TIMESTAMP '2025-01-01'")


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial load of the past year's active requests and return the table."""
    lake = create_scratch_lake(spark)
    Loader(PublishedFeed(tables.feed_records(spark, data_dir)), lake).run(
        NOW, UNCAPPED_LOAD_OPTIONS
    )
    return lake.table.read()


INITIAL_LOAD_SQL = sql.deduplicate_sql(PAST_YEAR_RECORDS)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load in July, incrementally load new requests six months later, and return the table."""
    lake = create_scratch_lake(spark)
    loader = Loader(
        PublishedFeed(tables.feed_records(spark, data_dir)),
        lake,
        LoadWindow.from_next_second,
    )
    loader.run(EARLIER_RUN, UNCAPPED_LOAD_OPTIONS)
    loader.run(NOW, UNCAPPED_LOAD_OPTIONS)
    return lake.table.read()


_EARLIER_RUN = "TIMESTAMP '2025-07-01 02:00:00'"
_AFTER_CURSOR = f"> (SELECT coalesce(max(created_date), {_EARLIER_RUN}) + INTERVAL 1 SECOND FROM earlier)"
INCREMENTAL_LOAD_SQL = f"""
WITH earlier AS {sql.load_batch_sql(_EARLIER_RUN, ">= TIMESTAMP '2024-07-01'")},
later AS {sql.load_batch_sql(sql.NOW, _AFTER_CURSOR)}
{sql.deduplicate_sql("(FROM earlier UNION ALL FROM later ANTI JOIN earlier USING (unique_key))")}
"""


def backfill_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Force a two-year backfill into the existing table and return the added rows."""
    lake = create_scratch_lake(spark)
    lake.table.append(tables.read_requests(spark, data_dir))
    existing_files = lake.table.file_names()
    Loader(PublishedFeed(tables.feed_records(spark, data_dir)), lake).backfill(
        NOW, lookback_days=730
    )
    return lake.table.read_added_since(existing_files)


BACKFILL_LOAD_SQL = f"""
SELECT * FROM ({sql.deduplicate_sql(sql.load_batch_sql(sql.NOW, ">= TIMESTAMP '2024-01-02'"))}) AS taken
WHERE NOT EXISTS (FROM requests WHERE requests.unique_key = taken.unique_key)
  AND json_array({sql.CONTENT_COLUMNS}) NOT IN (SELECT json_array({sql.CONTENT_COLUMNS}) FROM requests)
"""


def scheduled_load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each scheduler event with its own load options and return the result of each run."""
    feed = PublishedFeed(tables.feed_records(spark, data_dir))
    loader = Loader(feed, create_scratch_lake(spark), LoadWindow.from_next_second)
    return loader.run_events(tables.load_events(spark, data_dir))


def capped_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the past year's backlog in runs capped at a third of its size and return each record's run number."""
    lake = create_scratch_lake(spark)
    feed = PublishedFeed(tables.feed_records(spark, data_dir))
    backlog_count = feed.take(
        LoadWindow.lookback(UNCAPPED_LOAD_OPTIONS.initial_lookback_days, NOW), NOW
    ).count()
    Loader(feed, lake).catch_up(
        NOW, LoadOptions(max_records=math.ceil(backlog_count / 3))
    )
    loaded_records = parse_readable_records(
        read_committed_records(lake), ["unique_key", "created_date"]
    )
    return loaded_records.select("record_id", "unique_key", "created_date", "run_no")


CAPPED_LOAD_RESUME_SQL = f"""
SELECT record_id, unique_key, created_date,
       CAST(ceil(row_number() OVER (ORDER BY created_date, unique_key NULLS LAST, record_id)
                 / ceil(count(*) OVER () / 3)) AS INT) AS run_no
FROM {PAST_YEAR_RECORDS}
"""


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end (feed, archive, table, catalog) and return the dashboard's overview panels."""
    lake = create_scratch_lake(spark)
    Loader(PublishedFeed(tables.feed_records(spark, data_dir)), lake).run(
        NOW, UNCAPPED_LOAD_OPTIONS
    )
    return build_overview_panels(DASHBOARD_FILTER.read(lake.table)).select(
        "panel", "label", "count"
    )


FEED_TO_DASHBOARD_SQL = f"""
WITH shown AS (SELECT * FROM ({INITIAL_LOAD_SQL}) WHERE {sql.IN_FILTER})
SELECT 'total' AS panel, NULL::VARCHAR AS label, count(*) AS count FROM shown
UNION ALL (SELECT 'boroughs', borough, count(*) FROM shown GROUP BY 2)
UNION ALL (SELECT 'types', complaint_type, count(*) FROM shown GROUP BY 2 ORDER BY 3 DESC, 2 NULLS LAST LIMIT 15)
UNION ALL (SELECT 'agencies', agency_name, count(*) FROM shown WHERE agency_name IS NOT NULL
           GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
"""


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load usable records, quarantine the rest, and return each record's outcome and data quality flags."""
    return load_with_validation(
        tables.feed_records(spark, data_dir), create_scratch_lake(spark), NOW
    )


VALIDATED_LOAD_SQL = f"""
SELECT record_id, coalesce(outcome, 'unreadable') AS outcome,
       null_unique_key, null_created_date, invalid_lat_lng, future_date
FROM feed_records LEFT JOIN (
    SELECT record_id, CASE WHEN created_date IS NULL THEN 'undated' ELSE 'stored' END AS outcome,
           unique_key IS NULL AS null_unique_key, created_date IS NULL AS null_created_date,
           coalesce(latitude < 40 OR latitude > 41, false) AS invalid_lat_lng,
           coalesce(created_date > {sql.NOW}, false) AS future_date
    FROM {sql.PARSED_FEED}) USING (record_id)
"""


def status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each key's latest version to keep statuses current, and return the updated table."""
    table = create_scratch_lake(spark).table
    table.append(tables.read_requests(spark, data_dir))
    upsert_latest(table, tables.feed_records(spark, data_dir))
    return table.read()


STATUS_UPSERT_SQL = f"""
WITH latest AS (
    SELECT {sql.ALL_COLUMNS} FROM {sql.PARSED_FEED} WHERE unique_key IS NOT NULL AND created_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY published_at DESC, record_id DESC) = 1)
SELECT * FROM latest UNION ALL SELECT {sql.ALL_COLUMNS} FROM requests ANTI JOIN latest USING (unique_key)
"""


def table_column_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two undeclared feed fields to the table schema, backfill them, and return the table."""
    table = create_scratch_lake(spark).table
    table.append(tables.read_requests(spark, data_dir))
    backfill_columns(table, tables.feed_records(spark, data_dir), NEW_COLUMNS)
    return table.read()


_LATEST_TEXTS = ", ".join(
    f"arg_max(fields ->> '{name}', (published_at, record_id)) "
    f"FILTER (json_type(fields, '{name}') = 'VARCHAR') AS {name}"
    for name in NEW_COLUMNS
)
TABLE_COLUMN_BACKFILL_SQL = f"""
SELECT {", ".join(FIELDS + NEW_COLUMNS)}, year, month FROM requests LEFT JOIN (
    SELECT unique_key, {_LATEST_TEXTS} FROM (SELECT *, try_cast(payload AS JSON) AS fields FROM {sql.PARSED_FEED}) GROUP BY 1
) USING (unique_key)
"""


def raw_archive_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the full feed partitioned by run date and return per-partition statistics read back from the archive."""
    archive = create_scratch_lake(spark).archive
    archive.write_history(tables.feed_records(spark, data_dir))
    return archive.inventory()


RAW_ARCHIVE_WRITE_SQL = f"""
SELECT {sql.next_run_date("published_at")} AS run_date, strftime(run_date, 'raw/%Y/%m/%d') AS folder,
       count(*) AS records, count(DISTINCT payload) AS distinct_payloads, sum(strlen(payload))::BIGINT AS payload_bytes
FROM feed_records WHERE payload <> '' GROUP BY 1
"""


def raw_archive_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the saved files, apply seven-day retention, and report the bytes freed and requests lost."""
    lake = create_scratch_lake(spark)
    lake.archive.write_array_files(tables.archive_files(spark, data_dir))
    return expire_array_files(lake, tables.read_requests(spark, data_dir))


RAW_ARCHIVE_EXPIRY_SQL = f"""
WITH days AS (
    SELECT run_date, run_date < max(run_date) OVER () - 7 AS expired, count(*) AS files, sum(strlen(body)) AS bytes
    FROM archive_files GROUP BY 1),
held AS (SELECT run_date, expired, unique_key FROM {sql.PARSED_ARCHIVE} JOIN days USING (run_date)),
lost AS (
    FROM held ANTI JOIN requests USING (unique_key) ANTI JOIN (FROM held WHERE NOT expired) USING (unique_key))
SELECT run_date, expired, files, if(expired, 0, files) AS files_left, if(expired, bytes, 0)::BIGINT AS bytes_freed,
       (SELECT count(*) FROM held WHERE held.run_date = days.run_date) AS records,
       (SELECT count(DISTINCT unique_key) FROM lost WHERE lost.run_date = days.run_date) AS lost_keys
FROM days
"""


def archive_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the table from archived JSON arrays and return it."""
    lake = create_scratch_lake(spark)
    rebuild_from_array_files(tables.archive_files(spark, data_dir), lake)
    return lake.table.read()


ARCHIVE_REBUILD_SQL = f"""
SELECT {sql.ALL_COLUMNS} FROM {sql.PARSED_ARCHIVE} WHERE created_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {sql.DEDUP_KEY} ORDER BY run_date, file_id, item_no) = 1
"""


def daily_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the table by day, then merge in two archived batches, replaying the second to exercise idempotency."""
    files = tables.archive_files(spark, data_dir)
    is_before_midyear = F.col("run_date") < MIDYEAR.date()
    first_batch, second_batch = (
        parse_readable_records(
            explode_array_payloads(files.where(condition)),
            ["created_date", *DIMENSIONS],
        )
        for condition in (is_before_midyear, ~is_before_midyear)
    )
    summary = DailySummary(spark, allocate_scratch_path(spark, "daily-summary"))
    summary.add_batch("stored requests", tables.read_requests(spark, data_dir))
    summary.add_batch("archive to June", first_batch)
    summary.add_batch("archive from July", second_batch)
    summary.add_batch("archive from July", second_batch)
    return summary.read()


DAILY_SUMMARY_MERGE_SQL = f"""
SELECT CAST(created_date AS DATE) AS date, borough, status, complaint_type, count(*) AS count
FROM (FROM requests UNION ALL BY NAME FROM {sql.PARSED_ARCHIVE}) WHERE created_date IS NOT NULL GROUP BY ALL
"""


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 table of each request's statuses and their validity periods."""
    return write_status_history(
        tables.feed_records(spark, data_dir),
        allocate_scratch_path(spark, "status-history"),
    )


STATUS_HISTORY_SQL = f"""
WITH changes AS (
    SELECT unique_key, status, published_at, record_id FROM {sql.PARSED_FEED} WHERE unique_key IS NOT NULL
    WINDOW versions AS (PARTITION BY unique_key ORDER BY published_at, record_id)
    QUALIFY row_number() OVER versions = 1 OR lag(status) OVER versions IS DISTINCT FROM status)
SELECT unique_key, CAST(row_number() OVER periods AS INT) AS version_no, status, published_at AS valid_from,
       lead(published_at) OVER periods AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW periods AS (PARTITION BY unique_key ORDER BY published_at, record_id)
"""
