"""Plans that register the table in the catalog, validate it and query it through views and SQL."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiclake.functions.clock import timestamp_ntz_literal
from civiclake.plans.settings import (
    NOW,
    REPORT_YEAR,
    generate_scratch_database_name,
    create_scratch_lake,
)
from civiclake.quality import table as table_checks
from civiclake.reports.filters import filter_by_partition
from civiclake.schema import REQUEST_SCHEMA
from civiclake.sources import tables
from civiclake.storage import views
from civiclake.storage.catalog import create_database, create_external_table
from civiclake.storage.request_table import Month, write_partitioned
from civiclake.storage.scratch import allocate_scratch_path
from civiclake.storage.sql_cache import SqlCache

CHECKED_MONTH = 2
PREVIEW_ROWS = 10
LAST_LOAD = datetime(2025, 7, 15)


def table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the requests, register a table over the files, discover its partitions and return their row counts."""
    table = create_scratch_lake(spark).table
    write_partitioned(tables.read_requests(spark, data_dir), table.folder)
    table.declare()
    table.discover_partitions()
    return table_checks.verify_partitions(table)


TABLE_SETUP_SQL = """
SELECT year, month, 'year=' || year || '/month=' || month AS partition_name, count(*) AS count,
       (SELECT count(*) FROM requests) AS total_records
FROM requests GROUP BY year, month ORDER BY year, month
"""


def add_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manually register one monthly partition twice to check idempotency, then count its rows."""
    table = create_scratch_lake(spark).table
    write_partitioned(tables.read_requests(spark, data_dir), table.folder)
    table.declare()
    table.add_partition(REPORT_YEAR, CHECKED_MONTH)
    table.add_partition(REPORT_YEAR, CHECKED_MONTH)
    return table_checks.verify_month(table, Month.of(REPORT_YEAR, CHECKED_MONTH))


ADD_PARTITION_SQL = """
SELECT '2025' AS year, '02' AS month, 1::BIGINT AS partition_count, count(*) AS count
FROM requests WHERE requests.year = '2025' AND requests.month = '02'
"""


def partition_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten arbitrary rows from one monthly partition to preview the loaded data."""
    return filter_by_partition(
        tables.read_requests(spark, data_dir), REPORT_YEAR, CHECKED_MONTH
    ).limit(PREVIEW_ROWS)


def _create_requests_database(spark: SparkSession, data_dir: str) -> str:
    """Create a database with an external `requests` table over the input files and return the database name."""
    database = generate_scratch_database_name()
    create_database(spark, database, allocate_scratch_path(spark, "database"))
    create_external_table(
        spark,
        f"{database}.requests",
        REQUEST_SCHEMA,
        tables.get_table_path(spark, data_dir, "requests"),
    )
    return database


def recent_requests_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests from the current and previous calendar years, newest first, via the `recent_requests` view."""
    database = _create_requests_database(spark, data_dir)
    return views.create_recent_view(
        spark, f"{database}.recent_requests", f"{database}.requests", NOW.date()
    )


RECENT_REQUESTS_VIEW_SQL = f"""
SELECT {", ".join(views.RECENT_COLUMNS)} FROM requests WHERE try_cast(year AS INT) >= 2025 ORDER BY created_date DESC
"""


def deduplicated_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with exact duplicates removed, via the `distinct_requests` view."""
    database = _create_requests_database(spark, data_dir)
    return views.create_deduplicated_view(
        spark, f"{database}.distinct_requests", f"{database}.requests"
    )


DEDUPLICATED_VIEW_SQL = "SELECT DISTINCT * FROM requests"


def sql_refresh_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a query before a load, again from the cache, and once more after the load invalidates the cache."""
    requests = tables.read_requests(spark, data_dir)
    in_initial_load = F.col("created_date") < timestamp_ntz_literal(LAST_LOAD)
    table = create_scratch_lake(spark).table
    cache = SqlCache(table)
    statement = "SELECT borough, count(*) AS count FROM IDENTIFIER(:table) WHERE status = :status GROUP BY borough"

    def run_query(phase: str) -> DataFrame:
        return cache.run(statement, {"table": table.name, "status": "Open"}).select(
            F.lit(phase).alias("phase"), "*"
        )

    table.append(requests.where(in_initial_load))
    results = [run_query("first"), run_query("repeat")]
    table.append(requests.where(~in_initial_load))
    return reduce(DataFrame.union, [*results, run_query("after_load")])


SQL_REFRESH_AFTER_LOAD_SQL = """
SELECT phase, borough, count(*) AS count
FROM (SELECT *, unnest(['first', 'repeat', 'after_load']) AS phase FROM requests WHERE status = 'Open')
WHERE phase = 'after_load' OR created_date < TIMESTAMP '2025-07-15' GROUP BY ALL
"""
