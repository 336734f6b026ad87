"""Geospatial plans for heatmaps, hotspots and proximity matching of requests."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans import sql_parts as sql
from civiclake.plans.settings import read_filtered_requests
from civiclake.reports import incidents, maps
from civiclake.sources import tables


def heatmap_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to 10,000 geocoded requests for the dashboard heatmap."""
    return maps.get_heatmap_points(read_filtered_requests(spark, data_dir))


def heatmap_fair_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of about 10,000 geocoded requests, stratified proportionally by borough and year."""
    return maps.sample_by_borough_and_year(tables.read_requests(spark, data_dir))


def geo_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dashboard's requests per cell of a 0.01-degree grid."""
    return maps.compute_density_grid(read_filtered_requests(spark, data_dir))


GEO_DENSITY_SQL = f"""
SELECT floor(latitude / 0.01::DOUBLE)::BIGINT AS lat_cell, floor(longitude / 0.01::DOUBLE)::BIGINT AS lon_cell,
       count(*) AS count
FROM {sql.FILTERED_REQUESTS} WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1, 2
"""


def heatmap_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a smoothed heatmap of all the dashboard's requests at three zoom levels."""
    return maps.compute_heatmap_by_zoom(read_filtered_requests(spark, data_dir))


HEATMAP_ZOOM_LEVELS_SQL = f"""
WITH placed AS (
    SELECT zoom, floor((longitude + 180) / 360 * 32 * 2 ** zoom)::BIGINT AS x,
           floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * 32 * 2 ** zoom)::BIGINT AS y, unnest([-1, 0, 1]) AS dx
    FROM (SELECT *, unnest([11, 12, 13]) AS zoom FROM {sql.FILTERED_REQUESTS} WHERE {sql.IN_CITY}))
SELECT zoom, x + dx AS bin_x, y + dy AS bin_y, count(*) FILTER (dx = 0 AND dy = 0) AS count,
       sum((2 - abs(dx)) * (2 - abs(dy))) / 16 AS heat
FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM placed) GROUP BY 1, 2, 3
"""

_REPORTS = f"""
reports AS (
    SELECT DISTINCT unique_key, created_date, complaint_type, latitude, longitude FROM requests
    WHERE unique_key IS NOT NULL AND created_date IS NOT NULL AND complaint_type IS NOT NULL AND {sql.IN_CITY})
"""
_SAME_TYPE_NEARBY = """
here.complaint_type = there.complaint_type AND here.unique_key <> there.unique_key
AND 2 * 6371000 * asin(sqrt(sin(radians(there.latitude - here.latitude) / 2) ** 2
    + cos(radians(here.latitude)) * cos(radians(there.latitude))
      * sin(radians(there.longitude - here.longitude) / 2) ** 2)) <= 100
"""


def nearby_earlier_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each likely duplicate to the latest prior request of the same type within 100 meters and 24 hours."""
    return incidents.find_likely_duplicates(tables.read_requests(spark, data_dir))


NEARBY_EARLIER_REQUEST_SQL = f"""
WITH {_REPORTS}
SELECT here.unique_key, here.created_date, here.complaint_type,
       there.unique_key AS earlier_key, there.created_date AS earlier_created
FROM (SELECT *, unnest([created_date::DATE - 1, created_date::DATE]) AS day FROM reports) AS here
JOIN reports AS there ON there.created_date::DATE = day AND {_SAME_TYPE_NEARBY}
WHERE epoch_us(here.created_date) - epoch_us(there.created_date) BETWEEN 1 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY here.unique_key, here.created_date, here.complaint_type, here.latitude,
                           here.longitude ORDER BY there.created_date DESC, there.unique_key) = 1
"""


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests into incidents by transitively linking those of the same type within 100 meters and one hour."""
    return incidents.cluster_incidents(tables.read_requests(spark, data_dir))


INCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {_REPORTS},
nodes AS (
    SELECT unique_key AS node, min(created_date) AS earliest, max(created_date) AS latest FROM reports GROUP BY 1),
links AS (
    SELECT DISTINCT here.unique_key AS a, there.unique_key AS b
    FROM (SELECT *, created_date::DATE + unnest([-1, 0, 1]) AS day FROM reports) AS here
    JOIN reports AS there ON there.created_date::DATE = day AND {_SAME_TYPE_NEARBY}
    WHERE abs(epoch_us(here.created_date) - epoch_us(there.created_date)) <= 3600000000),
{sql.CONNECTED_COMPONENTS_CTE}
SELECT node AS unique_key, root AS incident_key, count(*) OVER whole AS incident_size,
       min(earliest) OVER whole AS first_created, max(latest) OVER whole AS last_created
FROM nodes JOIN components USING (node) WINDOW whole AS (PARTITION BY root)
"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-density grid cells into hotspot regions."""
    return maps.find_hotspot_regions(tables.read_requests(spark, data_dir))


HOTSPOT_REGIONS_SQL = f"""
WITH RECURSIVE nodes AS (
    SELECT [floor(latitude / 0.002::DOUBLE), floor(longitude / 0.002::DOUBLE)]::BIGINT[] AS node, count(*) AS count
    FROM requests WHERE {sql.IN_CITY} GROUP BY 1 QUALIFY count >= avg(count) OVER ()),
links AS (
    SELECT here.node AS a, there.node AS b
    FROM (SELECT node, node[1] + unnest([-1, 0, 1]) AS next_row FROM nodes) AS here
    JOIN nodes AS there ON there.node[1] = next_row AND abs(there.node[2] - here.node[2]) <= 1),
{sql.CONNECTED_COMPONENTS_CTE}
SELECT node[1] AS lat_cell, node[2] AS lon_cell, count, root[1] AS region_lat_cell, root[2] AS region_lon_cell,
       count(*) OVER whole AS region_cells, sum(count) OVER whole::BIGINT AS region_count
FROM nodes JOIN components USING (node) WINDOW whole AS (PARTITION BY root)
"""
