"""Address- and building-level reports over the full request history."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans import sql_parts as sql
from civiclake.reports import addresses, estimates
from civiclake.sources import tables
from civiclake.storage.scratch import allocate_scratch_path


def repeat_addresses_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all addresses with repeat complaints, after normalizing case and whitespace."""
    return addresses.find_normalized_repeat_addresses(
        tables.read_requests(spark, data_dir)
    )


REPEAT_ADDRESSES_NORMALIZED_SQL = r"""
SELECT translate(trim(regexp_replace(incident_address, '[ \t\r\n]+', ' ', 'g'), ' '),
                 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS address,
       complaint_type, count(*) AS complaint_count, count(DISTINCT created_date::DATE) AS days_with_complaints,
       count(DISTINCT incident_address) AS spellings
FROM requests WHERE address <> '' GROUP BY 1, 2 HAVING count(*) > 3
"""


def repeat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeat complaints at each address into episodes, using a one-week inactivity gap."""
    return addresses.find_repeat_episodes(tables.read_requests(spark, data_dir))


REPEAT_EPISODES_SQL = """
WITH marked AS (
    SELECT *, created_date > lag(created_date) OVER problem + INTERVAL 168 HOUR AS starts
    FROM requests WHERE incident_address IS NOT NULL
    WINDOW problem AS (PARTITION BY incident_address, complaint_type ORDER BY created_date))
SELECT incident_address, complaint_type, min(created_date) AS first_created, max(created_date) AS last_created,
       count(*) AS complaint_count, count(DISTINCT created_date::DATE) AS days_with_complaints
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY incident_address, complaint_type ORDER BY created_date)
             AS episode FROM marked)
GROUP BY incident_address, complaint_type, episode HAVING count(*) > 3
"""


def cooccurring_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of complaint types that co-occur at the same address in the same month."""
    return addresses.find_cooccurring_types(tables.read_requests(spark, data_dir))


COOCCURRING_COMPLAINT_TYPES_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY complaint_type) AS baskets
    FROM (SELECT DISTINCT incident_address, date_trunc('month', created_date) AS period, complaint_type FROM requests
          WHERE incident_address IS NOT NULL AND complaint_type IS NOT NULL))
SELECT *, together * (SELECT count(DISTINCT (incident_address, period)) FROM items) / (baskets_a * baskets_b) AS lift
FROM (SELECT a.complaint_type AS type_a, b.complaint_type AS type_b, count(*) AS together,
             a.baskets AS baskets_a, b.baskets AS baskets_b
      FROM items AS a JOIN items AS b USING (incident_address, period)
      WHERE a.complaint_type < b.complaint_type GROUP BY ALL HAVING count(*) >= 3)
"""


def building_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complaints per address and building, where a building is a set of addresses linked by shared tax lots."""
    return addresses.group_addresses_by_building(tables.read_requests(spark, data_dir))


BUILDING_GROUPS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT incident_address AS node, count(*) AS n FROM requests WHERE node <> '' GROUP BY 1),
lots AS (SELECT DISTINCT incident_address AS node, bbl FROM requests WHERE node <> '' AND bbl <> ''),
links AS (SELECT here.node AS a, there.node AS b FROM lots AS here JOIN lots AS there USING (bbl)),
{sql.CONNECTED_COMPONENTS_CTE}
SELECT node AS incident_address, n AS complaint_count, root AS building, count(*) OVER whole AS building_addresses,
       sum(n) OVER whole::BIGINT AS building_complaints
FROM nodes JOIN components USING (node) WINDOW whole AS (PARTITION BY root)
"""


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses per borough by month, by year and overall, from stored monthly sketches."""
    sketches = estimates.AddressSketches(
        spark, allocate_scratch_path(spark, "address-sketches")
    )
    sketches.update(tables.read_requests(spark, data_dir))
    return sketches.estimates()


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter addresses that each account for at least 0.2% of all requests."""
    return estimates.find_heavy_hitter_addresses(tables.read_requests(spark, data_dir))


APPROX_HEAVY_ADDRESSES_SQL = """
SELECT incident_address, count(*) AS estimated_count, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM requests WHERE incident_address IS NOT NULL GROUP BY 1 QUALIFY 500 * estimated_count >= total_rows
"""
