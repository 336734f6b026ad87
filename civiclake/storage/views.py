"""Named views over the request table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from civiclake.storage.catalog import quote_name

# Columns exposed by the recent requests view.
RECENT_COLUMNS = (
    "unique_key",
    "created_date",
    "agency_name",
    "complaint_type",
    "descriptor",
    "incident_zip",
    "incident_address",
    "borough",
    "status",
    "resolution_description",
    "latitude",
    "longitude",
)


def _create_view(spark: SparkSession, view_name: str, query: str) -> DataFrame:
    spark.sql(f"CREATE OR REPLACE VIEW {quote_name(view_name)} AS {query}")
    return spark.table(quote_name(view_name))


def create_recent_view(
    spark: SparkSession, view_name: str, table_name: str, today: date | None = None
) -> DataFrame:
    """Create a view of requests since the start of the previous calendar year, newest first.

    If `today` is omitted, the cutoff is derived from the current date at query time.
    """
    current_year = today.year if today else "year(current_date())"
    # The secondary sort key avoids partition skew when many rows have the same created_date.
    return _create_view(
        spark,
        view_name,
        f"SELECT {', '.join(RECENT_COLUMNS)} FROM {quote_name(table_name)} "
        f"WHERE try_cast(year AS INT) >= {current_year} - 1 ORDER BY created_date DESC, _metadata.row_index",
    )


def create_deduplicated_view(
    spark: SparkSession, view_name: str, table_name: str
) -> DataFrame:
    """Create a view without exact duplicates. Rows that share a key but differ in any column are retained."""
    return _create_view(
        spark, view_name, f"SELECT DISTINCT * FROM {quote_name(table_name)}"
    )
