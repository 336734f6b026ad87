"""Plans for reading and auditing the raw feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.plans import sql_parts as sql
from civiclake.plans.settings import NOW
from civiclake.quality import feed as audits
from civiclake.quality.checks import check_records
from civiclake.schema import COORDINATE_FIELDS, FIELDS, TIME_FIELDS
from civiclake.sources import paged_feed, records, tables

PAGE_FIELDS = ("unique_key", "created_date", "status", "complaint_type")


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every parseable feed record to the declared schema."""
    return records.normalize(tables.feed_records(spark, data_dir)).drop("published_at")


NORMALIZE_RECORDS_SQL = f"SELECT record_id, {sql.ALL_COLUMNS} FROM {sql.PARSED_FEED}"


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union table rows, archived batches and fetched pages, aligning their columns and types to the declared schema."""

    def add_batch_metadata(
        batch: DataFrame, source: str, batch_id_column: str | None
    ) -> DataFrame:
        batch_id = (
            F.col(batch_id_column) if batch_id_column else F.lit(None).cast("long")
        )
        return batch.withColumns({"source": F.lit(source), "batch_id": batch_id})

    successful_pages = tables.feed_pages(spark, data_dir).where(
        F.col("http_status") == 200
    )
    return records.union_batches(
        add_batch_metadata(tables.read_requests(spark, data_dir), "table", None),
        add_batch_metadata(
            records.explode_array_fields(tables.archive_files(spark, data_dir)),
            "archive",
            "file_id",
        ),
        add_batch_metadata(
            records.explode_array_fields(successful_pages), "page", "response_id"
        ),
        carried=["source", "batch_id"],
    )


UNION_BATCHES_SQL = f"""
SELECT 'table' AS source, NULL::BIGINT AS batch_id, {sql.ALL_COLUMNS} FROM requests
UNION ALL SELECT 'archive', file_id, {sql.ALL_COLUMNS} FROM {sql.PARSED_ARCHIVE}
UNION ALL SELECT 'page', response_id, {sql.ALL_COLUMNS} FROM {sql.parse_payload_sql(sql.explode_json_array_sql("feed_pages"))}
          WHERE http_status = 200
"""

_JUDGED_PAGES = f"""
answers AS (
    SELECT *, CASE WHEN http_status = 200 AND {sql.is_json_type("body", "ARRAY")}
                   THEN json_array_length(try_cast(body AS JSON)) END AS elements
    FROM feed_pages WHERE attempt <= 3 AND http_status IS DISTINCT FROM 503
    QUALIFY row_number() OVER (PARTITION BY fetch_id, page_offset ORDER BY requested_at, response_id) = 1),
reached AS (
    SELECT *, coalesce(elements >= page_limit, false) AS is_full
    FROM (SELECT DISTINCT fetch_id, page_offset FROM feed_pages) LEFT JOIN answers USING (fetch_id, page_offset)
    QUALIFY coalesce(bool_and(is_full) OVER (PARTITION BY fetch_id ORDER BY page_offset
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
fetches AS (
    SELECT fetch_id, count(elements) AS pages, coalesce(sum(elements), 0)::BIGINT AS records,
           CASE WHEN count(elements) < count(*) THEN 'failed' WHEN bool_and(is_full) THEN 'unfinished'
                ELSE 'complete' END AS outcome
    FROM reached GROUP BY 1)
"""


def paged_feed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record in the recorded fetches, deduplicating pages and warning on failed fetches."""
    return paged_feed.read_fetches(tables.feed_pages(spark, data_dir), PAGE_FIELDS)


PAGED_FEED_READ_SQL = f"""
WITH {_JUDGED_PAGES}, used AS (FROM reached JOIN fetches USING (fetch_id) WHERE outcome <> 'failed')
SELECT fetch_id, page_offset, item_no::INT AS item_no,
       {", ".join(f"payload ->> '{name}' AS {name}" for name in PAGE_FIELDS)}
FROM {sql.explode_json_array_sql("used")} WHERE {sql.is_json_type("payload", "OBJECT")}
"""


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each recorded fetch as complete, failed or unfinished, with its page, record and call counts."""
    return paged_feed.summarize_fetches(
        paged_feed.classify_pages(tables.feed_pages(spark, data_dir))
    )


FETCH_OUTCOMES_SQL = f"""
WITH {_JUDGED_PAGES}
SELECT fetch_id, outcome, pages, records, count(*) AS calls, count(*) FILTER (http_status = 503) AS busy_calls
FROM fetches JOIN feed_pages USING (fetch_id) GROUP BY ALL
"""


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records with a null key, a null or future creation date, or a latitude outside the city."""
    return check_records(tables.feed_records(spark, data_dir), NOW)


QUALITY_REPORT_SQL = f"""
SELECT count(*) - count(unique_key) AS null_unique_key, count(*) - count(created_date) AS null_created_date,
       count(*) FILTER (latitude < 40 OR latitude > 41) AS invalid_lat_lng,
       count(*) FILTER (created_date > {sql.NOW}) AS future_dates
FROM {sql.PARSED_FEED}
"""


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by listing the feed's fields per month and flagging those not in the table schema."""
    return audits.detect_field_drift(tables.feed_records(spark, data_dir))


FEED_FIELD_DRIFT_SQL = f"""
SELECT month_start, field_name, count(*) AS records, count(*) / any_value(month_records) AS share,
       field_name IN {FIELDS} AS declared
FROM (SELECT month_start, month_records, unnest(list_distinct(json_keys(payload))) AS field_name
      FROM (SELECT payload, date_trunc('month', published_at)::DATE AS month_start,
                   count(*) OVER (PARTITION BY month_start) AS month_records
            FROM feed_records WHERE {sql.is_json_type("payload", "OBJECT")}))
GROUP BY 1, 2
"""


def batch_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each archived batch's record count, latest creation time and next cursor."""
    return audits.compute_high_water_marks(tables.archive_files(spark, data_dir))


BATCH_HIGH_WATER_MARKS_SQL = f"""
SELECT file_id, {sql.is_json_type("body", "ARRAY")} AS readable,
       CASE WHEN readable THEN coalesce(objects, 0) END AS records,
       CASE WHEN readable THEN coalesce(objects - dated, 0) END AS undated, latest AS max_created_date,
       CASE WHEN readable THEN coalesce(latest, run_date + INTERVAL 2 HOUR) END AS next_cursor
FROM archive_files LEFT JOIN (
    SELECT file_id, count(*) AS objects, count(created_date) AS dated, max(created_date) AS latest
    FROM {sql.PARSED_ARCHIVE} GROUP BY 1) USING (file_id)
"""


def cursor_miss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving requests that daily loads skip and a backfill would recover."""
    return audits.find_cursor_misses(tables.feed_records(spark, data_dir))


_FIRST_VERSIONS = f"""(
    FROM {sql.PARSED_FEED} WHERE unique_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY published_at, record_id) = 1)"""
CURSOR_MISS_AUDIT_SQL = f"""
SELECT unique_key, created_date, published_at, {sql.next_run_date("published_at")} AS run_date,
       max(created_date) OVER (ORDER BY run_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
           AS cursor_before
FROM {_FIRST_VERSIONS} WHERE {sql.IS_ACTIVE} AND created_date <= published_at
QUALIFY created_date <= cursor_before + INTERVAL 1 SECOND
"""


def feed_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the table against the feed, marking each feed key as missing, stale or current."""
    return audits.reconcile(
        tables.feed_records(spark, data_dir), tables.read_requests(spark, data_dir)
    )


FEED_TABLE_RECONCILIATION_SQL = f"""
SELECT unique_key, feed_status, count(requests.unique_key) AS stored_rows,
       CASE WHEN stored_rows = 0 THEN 'missing' WHEN bool_or(status IS NOT DISTINCT FROM feed_status) THEN 'current'
            ELSE 'stale' END AS finding
FROM (SELECT unique_key, status AS feed_status FROM {sql.PARSED_FEED} WHERE unique_key IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY published_at DESC, record_id DESC) = 1)
LEFT JOIN requests USING (unique_key) GROUP BY 1, 2
"""


def feed_cast_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the timestamps and coordinates that loads silently cast to null, grouped by raw value pattern."""
    return audits.count_cast_failures(tables.feed_records(spark, data_dir))


FEED_CAST_LOSSES_SQL = f"WITH feed AS {sql.PARSED_FEED}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS field_name, regexp_replace(text, '[0-9]', '9', 'g') AS shape, count(*) AS lost_values,
           min(text) AS example, min(published_at) AS first_seen, max(published_at) AS last_seen
    FROM (SELECT published_at, try_cast(payload AS JSON) ->> '{name}' AS text FROM feed WHERE {name} IS NULL)
    WHERE text IS NOT NULL GROUP BY 2""" for name in TIME_FIELDS + COORDINATE_FIELDS)


def feed_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the creation-to-publication lag per agency, for sizing the backfill lookback window."""
    return audits.compute_publication_lag(tables.feed_records(spark, data_dir))


FEED_PUBLICATION_LAG_SQL = f"""
SELECT agency_name, count(*) AS requests, list(hours ORDER BY hours)[(50 * count(*) + 99) // 100] AS p50_hours,
       list(hours ORDER BY hours)[(99 * count(*) + 99) // 100] AS p99_hours, max(hours) AS max_hours
FROM (SELECT *, (epoch_us(published_at) - epoch_us(created_date)) / 3600000000 AS hours FROM {_FIRST_VERSIONS})
WHERE hours >= 0 GROUP BY 1
"""
