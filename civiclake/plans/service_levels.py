"""Service-level plans for resolution times, backlog and recurrence after closure."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.loads.history import status_periods
from civiclake.plans import sql_parts as sql
from civiclake.plans.settings import NOW, YEAR_END, YEAR_START
from civiclake.reports import service_levels
from civiclake.sources import tables


def resolution_time_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact resolution time statistics by agency and complaint type."""
    return service_levels.compute_resolution_times(
        tables.read_requests(spark, data_dir)
    )


RESOLUTION_TIME_BY_AGENCY_SQL = """
SELECT agency_name, complaint_type, count(*) AS closed_count, avg(hours) AS mean_hours,
       list(hours ORDER BY hours)[(50 * count(*) + 99) // 100] AS median_hours,
       list(hours ORDER BY hours)[(90 * count(*) + 99) // 100] AS p90_hours, max(hours) AS max_hours
FROM (SELECT *, (epoch_us(closed_date) - epoch_us(created_date)) / 3600000000 AS hours FROM requests)
WHERE closed_date >= created_date GROUP BY 1, 2
"""


def status_transition_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time requests spend in each status before transitioning to the next, by agency."""
    return service_levels.compute_transition_times(
        status_periods(tables.feed_records(spark, data_dir), ["agency_name"])
    )


STATUS_TRANSITION_TIMES_SQL = f"""
WITH changes AS (
    SELECT unique_key, status, agency_name, published_at, record_id FROM {sql.PARSED_FEED} WHERE unique_key IS NOT NULL
    WINDOW versions AS (PARTITION BY unique_key ORDER BY published_at, record_id)
    QUALIFY row_number() OVER versions = 1 OR lag(status) OVER versions IS DISTINCT FROM status),
steps AS (
    SELECT agency_name, status AS from_status, lead(status) OVER periods AS to_status,
           (epoch_us(lead(published_at) OVER periods) - epoch_us(published_at)) / 3600000000 AS hours
    FROM changes WINDOW periods AS (PARTITION BY unique_key ORDER BY published_at, record_id))
SELECT agency_name, from_status, to_status, count(*) AS transitions, avg(hours) AS mean_hours,
       list(hours ORDER BY hours)[(50 * count(*) + 99) // 100] AS median_hours,
       list(hours ORDER BY hours)[(90 * count(*) + 99) // 100] AS p90_hours, max(hours) AS max_hours
FROM steps WHERE hours IS NOT NULL GROUP BY 1, 2, 3
"""


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate resolution time percentiles by complaint type."""
    return service_levels.estimate_resolution_times(
        tables.read_requests(spark, data_dir)
    )


def open_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's opened, closed and backlog counts for every day of the year."""
    return service_levels.compute_daily_backlog(
        tables.read_requests(spark, data_dir), YEAR_START, YEAR_END
    )


OPEN_BACKLOG_BY_DAY_SQL = """
SELECT agency_name, date, count(*) FILTER (opened_on = date) AS opened, count(*) FILTER (closed_on = date) AS closed,
       count(*) FILTER (opened_on <= date AND coalesce(closed_on > date, true)) AS backlog
FROM (SELECT agency_name, created_date::DATE AS opened_on, closed_date::DATE AS closed_on,
             unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS date
      FROM requests
      WHERE agency_name IS NOT NULL AND created_date < TIMESTAMP '2026-01-01'
        AND coalesce(closed_date >= created_date, true))
GROUP BY 1, 2
"""


def open_request_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active requests in each age bucket, by agency and borough."""
    return service_levels.compute_request_aging(
        tables.read_requests(spark, data_dir), NOW
    )


OPEN_REQUEST_AGING_SQL = f"""
SELECT agency_name, borough, count(*) AS active_count, count(*) FILTER (waited <= 6) AS days_0_6,
       count(*) FILTER (waited BETWEEN 7 AND 29) AS days_7_29,
       count(*) FILTER (waited BETWEEN 30 AND 364) AS days_30_364,
       count(*) FILTER (waited >= 365) AS days_365_up, min(created_date) AS oldest_created
FROM (SELECT *, (epoch_us({sql.NOW}) - epoch_us(created_date)) // 86400000000 AS waited FROM requests)
WHERE {sql.IS_ACTIVE} AND created_date <= {sql.NOW} GROUP BY 1, 2
"""


def recurrence_after_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which closed complaints recur at the same address within 30 days, by agency."""
    return service_levels.compute_recurrence_after_closure(
        tables.read_requests(spark, data_dir)
    )


RECURRENCE_AFTER_CLOSURE_SQL = """
SELECT agency_name, count(*) AS closures, count(*) FILTER (gap <= 720) AS recurred,
       recurred / closures AS recurrence_rate, avg(gap) FILTER (gap <= 720) AS mean_gap_hours
FROM (SELECT agency_name,
             (SELECT (epoch_us(min(later.created_date)) - epoch_us(closure.closed_date)) / 3600000000
              FROM requests AS later
              WHERE later.incident_address = closure.incident_address AND later.complaint_type = closure.complaint_type
                AND later.created_date > closure.closed_date) AS gap
      FROM requests AS closure
      WHERE incident_address IS NOT NULL AND complaint_type IS NOT NULL AND closed_date >= created_date)
GROUP BY 1
"""
