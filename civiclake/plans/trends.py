"""Request volume by category, season, month, day and hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans import sql_parts as sql
from civiclake.plans.settings import FIRST_YEAR, REPORT_YEAR, YEAR_END
from civiclake.reports import categories, trends
from civiclake.sources import tables

# The first day with a full four-week baseline.
FIRST_SPIKE_DAY = date(FIRST_YEAR, 1, 29)


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by agency, complaint type and descriptor, with subtotals."""
    return categories.compute_category_rollup(tables.read_requests(spark, data_dir))


CATEGORY_ROLLUP_SQL = f"""
SELECT *, CASE WHEN depth > 0 THEN count / sum(count) OVER (
              PARTITION BY depth, CASE WHEN depth > 1 THEN agency_name END, CASE WHEN depth > 2 THEN complaint_type END)
          END AS parent_share
FROM (SELECT (3 - bit_count(grouping(agency_name, complaint_type, descriptor)))::INT AS depth,
             agency_name, complaint_type, descriptor, count(*) AS count, count(*) FILTER ({sql.IS_ACTIVE}) AS active_count,
             count(DISTINCT incident_address) AS addresses
      FROM requests GROUP BY ROLLUP (agency_name, complaint_type, descriptor))
"""


def seasonal_type_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each complaint type's daily rate per calendar month relative to its overall daily rate."""
    return trends.compute_seasonal_index(
        tables.read_requests(spark, data_dir), FIRST_YEAR, REPORT_YEAR
    )


SEASONAL_TYPE_INDEX_SQL = """
WITH counts AS (
    SELECT complaint_type, month(created_date) AS month_no, count(*) AS n FROM requests
    WHERE complaint_type IS NOT NULL AND year(created_date) BETWEEN 2023 AND 2025 GROUP BY ALL),
lengths AS (
    SELECT month(day) AS month_no, count(*) AS days
    FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS calendar(day) GROUP BY 1)
SELECT complaint_type, month_no::INT AS month_no, coalesce(n, 0) AS count,
       count / days / (total / 1096) AS seasonal_index,
       row_number() OVER (PARTITION BY complaint_type ORDER BY seasonal_index DESC, month_no) = 1 AS is_peak
FROM (SELECT complaint_type, sum(n) AS total, unnest(range(1, 13)) AS month_no FROM counts GROUP BY 1)
JOIN lengths USING (month_no) LEFT JOIN counts USING (complaint_type, month_no)
"""


def monthly_borough_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly volume per borough with month-over-month and year-over-year growth."""
    return trends.compute_monthly_growth(
        tables.read_requests(spark, data_dir), FIRST_YEAR, REPORT_YEAR
    )


MONTHLY_BOROUGH_GROWTH_SQL = f"""
WITH months AS (
    SELECT borough, unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH))::DATE AS month_start
    FROM (SELECT unnest(list_value{sql.VALID_BOROUGHS}) AS borough)),
counts AS (
    SELECT months.*, count(created_date) AS count FROM months LEFT JOIN requests
    ON requests.borough = months.borough AND date_trunc('month', created_date) = month_start GROUP BY ALL)
SELECT *, count / nullif(lag(count) OVER series, 0) - 1 AS month_growth,
       count / nullif(lag(count, 12) OVER series, 0) - 1 AS year_growth,
       sum(count) OVER (PARTITION BY borough, year(month_start) ORDER BY month_start)::BIGINT AS year_to_date
FROM counts WINDOW series AS (PARTITION BY borough ORDER BY month_start)
"""


def daily_type_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily volume spikes per complaint type against a trailing four-week baseline."""
    return trends.detect_daily_spikes(
        tables.read_requests(spark, data_dir), FIRST_SPIKE_DAY, YEAR_END
    )


DAILY_TYPE_SPIKES_SQL = """
WITH days AS (
    SELECT complaint_type, created_date::DATE AS date, count(*) AS count FROM requests
    WHERE complaint_type IS NOT NULL GROUP BY ALL),
compared AS (
    SELECT today.*, coalesce(sum(past.count), 0) AS total, coalesce(sum(past.count * past.count), 0) AS squares
    FROM days AS today LEFT JOIN days AS past
    ON past.complaint_type = today.complaint_type AND today.date - past.date BETWEEN 1 AND 28
    WHERE today.count >= 5 AND today.date BETWEEN DATE '2023-01-29' AND DATE '2025-12-31' GROUP BY ALL)
SELECT complaint_type, date, count, total / 28 AS baseline_mean, sqrt(spread) / 28 AS baseline_stddev
FROM (SELECT *, 28 * count - total AS excess, 28 * squares - total * total AS spread FROM compared)
WHERE excess > 0 AND excess * excess > 9 * spread
"""


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's request distribution by weekday and hour."""
    return trends.compute_weekday_hour_profile(tables.read_requests(spark, data_dir))


WEEKDAY_HOUR_PROFILE_SQL = """
WITH counts AS (
    SELECT agency_name, (isodow(created_date) - 1) * 24 + hour(created_date) AS slot, count(*) AS n
    FROM requests WHERE agency_name IS NOT NULL GROUP BY ALL)
SELECT agency_name, (slot // 24 + 1)::INT AS weekday, mod(slot, 24)::INT AS hour_of_day,
       coalesce(n, 0) AS count, count / total AS share
FROM (SELECT agency_name, sum(n) AS total, unnest(range(168)) AS slot FROM counts GROUP BY 1)
LEFT JOIN counts USING (agency_name, slot)
"""
