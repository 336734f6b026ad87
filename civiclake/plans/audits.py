"""Data quality audits and repairs for the requests table."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans import sql_parts as sql
from civiclake.plans.settings import NOW
from civiclake.quality import repairs, table
from civiclake.schema import FIELDS, TEXT_FIELDS
from civiclake.sources import tables


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per year and month partition to detect missing or duplicate loads."""
    return table.partition_counts(tables.read_requests(spark, data_dir))


PARTITION_COUNTS_SQL = (
    "SELECT year, month, count(*) AS count FROM requests GROUP BY 1, 2 ORDER BY 1, 2"
)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that appear more than once."""
    return table.find_duplicate_keys(tables.read_requests(spark, data_dir))


DUPLICATE_KEYS_SQL = (
    "SELECT unique_key, count(*) AS count FROM requests GROUP BY 1 HAVING count(*) > 1"
)


def latest_request_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per key, with the key's total and distinct row counts."""
    return table.get_latest_rows(tables.read_requests(spark, data_dir))


LATEST_REQUEST_PER_KEY_SQL = """
SELECT unique_key, created_date, closed_date, resolution_action_updated_date, status,
       sum(n) OVER same_key::BIGINT AS copies, count(*) OVER same_key AS variants
FROM (SELECT *, count(*) AS n FROM requests WHERE unique_key IS NOT NULL GROUP BY ALL)
WINDOW same_key AS (PARTITION BY unique_key)
QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY resolution_action_updated_date DESC NULLS LAST,
                           closed_date DESC NULLS LAST, created_date DESC NULLS LAST, status NULLS LAST) = 1
"""


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly null, blank and distinct counts for each column."""
    return table.compute_column_completeness(
        tables.repartition_if_small(tables.read_requests(spark, data_dir))
    )


COLUMN_COMPLETENESS_SQL = " UNION ALL ".join(f"""
    SELECT year, month, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER ({name in TEXT_FIELDS} AND regexp_full_match({name}::VARCHAR, ' *')) AS blank_count,
           count(DISTINCT {name}) AS distinct_count
    FROM requests GROUP BY 1, 2""" for name in FIELDS)


def date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with invalid or inconsistent dates per month."""
    return table.count_date_anomalies(tables.read_requests(spark, data_dir), NOW)


DATE_ANOMALIES_SQL = f"""
SELECT year, month, count(*) AS row_count, count(*) FILTER (created_date > {sql.NOW}) AS created_in_future,
       count(*) FILTER (closed_date < created_date) AS closed_before_created,
       count(*) FILTER (status = 'Closed' AND closed_date IS NULL) AS closed_without_date,
       count(closed_date) FILTER ({sql.IS_ACTIVE}) AS active_with_closed_date,
       count(*) FILTER (year || '/' || month <> strftime(created_date, '%Y/%m')) AS in_wrong_folder
FROM requests GROUP BY 1, 2
"""


def borough_fill_from_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a missing or invalid borough, along with the borough imputed from their ZIP code."""
    return repairs.impute_boroughs_from_zip(tables.read_requests(spark, data_dir))


BOROUGH_FILL_FROM_ZIP_SQL = f"""
SELECT unique_key, incident_zip, borough, filled_borough
FROM requests LEFT JOIN (
    SELECT incident_zip, borough AS filled_borough FROM requests WHERE borough IN {sql.VALID_BOROUGHS} GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY incident_zip ORDER BY count(*) DESC, borough) = 1) USING (incident_zip)
WHERE borough IS NULL OR borough NOT IN {sql.VALID_BOROUGHS}
"""


def coordinates_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with a missing coordinate, filling both coordinates from `location` where possible."""
    return repairs.fill_coordinates_from_location(tables.read_requests(spark, data_dir))


def _point_sql(latitude_path: str, longitude_path: str, fits: str = "true") -> str:
    latitude, longitude = (
        sql.as_number(f"(place ->> '{path}')")
        for path in (latitude_path, longitude_path)
    )
    return f"CASE WHEN {fits} AND {latitude} IS NOT NULL AND {longitude} IS NOT NULL THEN [{latitude}, {longitude}] END"


def _pair_sql(path: str) -> str:
    return _point_sql(
        f"{path}[1]", f"{path}[0]", fits=f"json_array_length(place, '{path}') = 2"
    )


COORDINATES_FROM_LOCATION_SQL = f"""
SELECT unique_key, created_date, coalesce(point[1], latitude) AS latitude, coalesce(point[2], longitude) AS longitude,
       point IS NOT NULL AS recovered
FROM (SELECT *, try_cast(location AS JSON) AS place,
             coalesce({_pair_sql("$.coordinates")}, {_point_sql("$.latitude", "$.longitude")}, {_pair_sql("$")})
                 AS point
      FROM requests WHERE latitude IS NULL OR longitude IS NULL)
"""
