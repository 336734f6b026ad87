"""Yearly reports over one year's partitions, covering all statuses."""

from pyspark.sql import DataFrame, SparkSession

from civiclake.plans.settings import REPORT_YEAR
from civiclake.reports import addresses, volumes
from civiclake.reports.filters import filter_by_partition
from civiclake.sources import tables


def _read_report_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_by_partition(tables.read_requests(spark, data_dir), REPORT_YEAR)


def yearly_top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's 10 most frequent complaint types."""
    return volumes.top_complaint_types(
        _read_report_year(spark, data_dir), k=10
    ).withColumnRenamed("count", "total_complaints")


YEARLY_TOP_COMPLAINT_TYPES_SQL = """
SELECT complaint_type, count(*) AS total_complaints FROM requests WHERE year = '2025'
GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10
"""


def yearly_borough_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The year's complaints per borough."""
    return volumes.borough_counts(_read_report_year(spark, data_dir)).withColumnRenamed(
        "count", "total_complaints"
    )


YEARLY_BOROUGH_COUNTS_SQL = """
SELECT borough, count(*) AS total_complaints FROM requests WHERE year = '2025' AND borough IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1
"""


def yearly_top_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's top 15 ZIP codes by complaint count."""
    return volumes.get_top_zips(_read_report_year(spark, data_dir)).withColumnRenamed(
        "count", "total_complaints"
    )


YEARLY_TOP_ZIPS_SQL = """
SELECT incident_zip, count(*) AS total_complaints FROM requests WHERE year = '2025' AND incident_zip IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15
"""


def yearly_status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the year's requests by status."""
    return volumes.count_by_status(_read_report_year(spark, data_dir))


YEARLY_STATUS_BREAKDOWN_SQL = """
SELECT status, count(*) AS count FROM requests WHERE year = '2025' GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST
"""


def yearly_repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year's top 20 repeat (address, complaint type) pairs.

    In this report, days_with_complaints counts distinct creation timestamps rather than dates.
    """
    return addresses.repeat_addresses(
        _read_report_year(spark, data_dir), more_than=5, count_instants=True
    )


YEARLY_REPEAT_ADDRESSES_SQL = """
SELECT incident_address, complaint_type, count(*) AS complaint_count,
       count(DISTINCT created_date) AS days_with_complaints
FROM requests WHERE year = '2025' AND incident_address IS NOT NULL
GROUP BY 1, 2 HAVING count(*) > 5 ORDER BY 3 DESC, 1, 2 NULLS LAST LIMIT 20
"""
