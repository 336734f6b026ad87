"""Plans for the individual dashboard panels, the full dashboard refresh and saved-filter metrics."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans.settings import DRILLDOWN_ZIP, read_filtered_requests
from civiclake.plans.sql_parts import FILTERED_REQUESTS
from civiclake.reports import addresses, saved_filters, volumes
from civiclake.reports.dashboard import PublishedDashboard
from civiclake.sources import tables
from civiclake.storage.scratch import allocate_scratch_path


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total complaint count and the most common complaint type."""
    return volumes.compute_key_metrics(read_filtered_requests(spark, data_dir))


KEY_METRICS_SQL = f"""
SELECT total, CASE WHEN n IS NULL THEN 'N/A' ELSE complaint_type END AS top_complaint_type, coalesce(n, 0) AS top_count
FROM (SELECT count(*) AS total FROM {FILTERED_REQUESTS})
LEFT JOIN (SELECT complaint_type, count(*) AS n FROM {FILTERED_REQUESTS}
           GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1) ON total > 0
"""


def top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most common complaint types."""
    return volumes.top_complaint_types(read_filtered_requests(spark, data_dir))


TOP_COMPLAINT_TYPES_SQL = f"""
SELECT complaint_type, count(*) AS count FROM {FILTERED_REQUESTS} GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 15
"""


def top_agencies_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 agencies by complaint count, with each agency's share of the top-10 total."""
    return volumes.get_top_agencies(read_filtered_requests(spark, data_dir))


TOP_AGENCIES_SHARE_SQL = f"""
SELECT *, count / sum(count) OVER () AS share
FROM (SELECT agency_name, count(*) AS count FROM {FILTERED_REQUESTS} WHERE agency_name IS NOT NULL
      GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)
"""


def borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints per borough."""
    return volumes.borough_counts(read_filtered_requests(spark, data_dir))


BOROUGH_COUNTS_SQL = f"SELECT borough, count(*) AS count FROM {FILTERED_REQUESTS} GROUP BY 1 ORDER BY 2 DESC, 1"


def zip_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by ZIP code and borough, with each ZIP's total and primary borough."""
    return volumes.compute_zip_borough_breakdown(
        read_filtered_requests(spark, data_dir)
    )


ZIP_BOROUGH_COUNTS_SQL = f"""
SELECT *, CAST(sum(count) OVER (PARTITION BY incident_zip) AS BIGINT) AS zip_total,
       first(borough) OVER (PARTITION BY incident_zip ORDER BY count DESC, borough) AS primary_borough
FROM (SELECT incident_zip, borough, count(*) AS count FROM {FILTERED_REQUESTS} WHERE incident_zip IS NOT NULL GROUP BY 1, 2)
"""


def top_zips_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 ZIP codes by complaint count, labeled with their primary borough."""
    return volumes.top_zips_labeled(read_filtered_requests(spark, data_dir))


TOP_ZIPS_LABELED_SQL = f"""
SELECT DISTINCT incident_zip, zip_total AS count, primary_borough,
       incident_zip || ' (' || primary_borough || ')' AS zip_borough
FROM ({ZIP_BOROUGH_COUNTS_SQL}) ORDER BY 2 DESC, 1 LIMIT 15
"""


def zip_top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most common complaint types for the drill-down ZIP code."""
    return volumes.zip_top_complaints(
        read_filtered_requests(spark, data_dir), DRILLDOWN_ZIP
    )


ZIP_TOP_COMPLAINTS_SQL = f"""
SELECT complaint_type, count(*) AS count FROM {FILTERED_REQUESTS} WHERE incident_zip = '10001'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""


def all_zip_top_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most common complaint types for each ZIP code."""
    return volumes.rank_complaints_per_zip(read_filtered_requests(spark, data_dir))


ALL_ZIP_TOP_COMPLAINTS_SQL = f"""
SELECT incident_zip,
       row_number() OVER (PARTITION BY incident_zip ORDER BY count DESC, complaint_type NULLS LAST)::INT AS rank,
       complaint_type, count, count / sum(count) OVER (PARTITION BY incident_zip) AS share
FROM (SELECT incident_zip, complaint_type, count(*) AS count FROM {FILTERED_REQUESTS}
      WHERE incident_zip IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10
"""


def repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 (address, complaint type) pairs with the most repeat complaints."""
    return addresses.repeat_addresses(read_filtered_requests(spark, data_dir))


REPEAT_ADDRESSES_SQL = f"""
SELECT incident_address, complaint_type, count(*) AS complaint_count,
       count(DISTINCT CAST(created_date AS DATE)) AS days_with_complaints
FROM {FILTERED_REQUESTS} WHERE incident_address IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 3 ORDER BY 3 DESC, 1, 2 NULLS LAST LIMIT 20
"""


def daily_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints by date and status."""
    return volumes.daily_status_counts(read_filtered_requests(spark, data_dir))


DAILY_STATUS_COUNTS_SQL = f"""
SELECT CAST(created_date AS DATE) AS date, status, count(*) AS count FROM {FILTERED_REQUESTS} GROUP BY 1, 2 ORDER BY 1, 2
"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all panels and heatmap points from a single table snapshot and return the panels."""
    dashboard = PublishedDashboard(spark, allocate_scratch_path(spark, "dashboard"))
    dashboard.refresh(read_filtered_requests(spark, data_dir), DRILLDOWN_ZIP)
    return dashboard.panels()


DASHBOARD_REFRESH_SQL = f"""
SELECT 'total' AS panel, NULL::VARCHAR AS label, NULL::VARCHAR AS detail, count(*) AS count, NULL::BIGINT AS days
FROM {FILTERED_REQUESTS}
UNION ALL SELECT 'types', complaint_type, NULL, count, NULL FROM ({TOP_COMPLAINT_TYPES_SQL})
UNION ALL SELECT 'top_type', top_complaint_type, NULL, top_count, NULL FROM ({KEY_METRICS_SQL}) WHERE total > 0
UNION ALL SELECT 'agencies', agency_name, NULL, count, NULL FROM ({TOP_AGENCIES_SHARE_SQL})
UNION ALL SELECT 'boroughs', borough, NULL, count, NULL FROM ({BOROUGH_COUNTS_SQL})
UNION ALL SELECT 'zips', incident_zip, primary_borough, count, NULL FROM ({TOP_ZIPS_LABELED_SQL})
UNION ALL SELECT 'zip_detail', complaint_type, NULL, count, NULL FROM ({ZIP_TOP_COMPLAINTS_SQL})
UNION ALL SELECT 'repeats', * FROM ({REPEAT_ADDRESSES_SQL})
UNION ALL SELECT 'heatmap', NULL, NULL, least(count(latitude + longitude), 10000), NULL FROM {FILTERED_REQUESTS}
UNION ALL SELECT 'daily', CAST(date AS VARCHAR), status, count, NULL FROM ({DAILY_STATUS_COUNTS_SQL})
"""

_MATCHES_SAVED_FILTER = """
(coalesce(len(boroughs), 0) = 0 OR list_contains(boroughs, borough))
AND (coalesce(len(statuses), 0) = 0 OR list_contains(statuses, status))
AND (start_date IS NULL OR end_date IS NULL OR created_date BETWEEN start_date::TIMESTAMP AND end_date::TIMESTAMP)
"""
_RANK_IN_FILTER = "row_number() OVER (PARTITION BY filter_id ORDER BY count(*) DESC, complaint_type NULLS LAST)"


def saved_filter_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the key metrics for each saved filter."""
    filters = tables.dashboard_filters(spark, data_dir)
    return saved_filters.compute_key_metrics_per_filter(
        tables.read_requests(spark, data_dir), filters
    )


SAVED_FILTER_METRICS_SQL = f"""
SELECT filter_id, coalesce(total, 0)::BIGINT AS total,
       CASE WHEN total IS NULL THEN 'N/A' ELSE complaint_type END AS top_complaint_type, coalesce(n, 0) AS top_count
FROM dashboard_filters LEFT JOIN (
    SELECT filter_id, complaint_type, count(*) AS n, sum(count(*)) OVER (PARTITION BY filter_id) AS total
    FROM dashboard_filters JOIN requests ON {_MATCHES_SAVED_FILTER}
    GROUP BY 1, 2 QUALIFY {_RANK_IN_FILTER} = 1) USING (filter_id)
"""


def saved_filter_zip_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ZIP drill-down for each saved filter. The ZIP code may be arbitrary user input."""
    filters = tables.dashboard_filters(spark, data_dir)
    return saved_filters.compute_zip_drilldown_per_filter(
        tables.read_requests(spark, data_dir), filters
    )


SAVED_FILTER_ZIP_DRILLDOWN_SQL = f"""
SELECT filter_id, CAST({_RANK_IN_FILTER} AS INT) AS rank, complaint_type, count(*) AS count
FROM dashboard_filters JOIN requests ON incident_zip = zip_code AND zip_code <> '' AND {_MATCHES_SAVED_FILTER}
GROUP BY filter_id, complaint_type QUALIFY rank <= 10
"""
