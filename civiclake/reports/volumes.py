"""Request counts by complaint type, agency, location and date, for any subset of requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.clock import day_of
from civiclake.operators.ranking import (
    most_frequent,
    order_by_count_desc,
    rank_by_count,
    get_top_k_per_group,
)
from civiclake.reports.filters import filter_not_null

MISSING_TYPE_LABEL = "N/A"

# Number of entries shown in each dashboard list.
TOP_TYPES = 15
TOP_AGENCIES = 10
TOP_ZIPS = 15
TOP_TYPES_OF_ZIP = 10


def build_key_metric_aggregates() -> list[Column]:
    """Build the total, top_complaint_type and top_count aggregates over counts per complaint type."""
    return [
        F.coalesce(F.sum("count"), F.lit(0)).alias("total"),
        F.when(F.count("count") > 0, most_frequent("complaint_type"))
        .otherwise(MISSING_TYPE_LABEL)
        .alias("top_complaint_type"),
        F.coalesce(F.max("count"), F.lit(0)).alias("top_count"),
    ]


def compute_key_metrics(requests: DataFrame) -> DataFrame:
    """Return one row with the request total, the most frequent complaint type and its count."""
    return (
        requests.groupBy("complaint_type").count().agg(*build_key_metric_aggregates())
    )


def top_complaint_types(requests: DataFrame, k: int = TOP_TYPES) -> DataFrame:
    """Return the `k` most frequent complaint types, treating null as its own type."""
    return rank_by_count(requests, "complaint_type").limit(k)


def get_top_agencies(requests: DataFrame, k: int = TOP_AGENCIES) -> DataFrame:
    """Return the top `k` agencies by request count. Shares are relative to the top `k` total, as in a pie chart."""
    top_agencies = rank_by_count(
        filter_not_null(requests, "agency_name"), "agency_name"
    ).limit(k)
    return top_agencies.withColumn(
        "share", F.col("count") / top_agencies.agg(F.sum("count")).scalar()
    )


def borough_counts(requests: DataFrame) -> DataFrame:
    """Count requests per borough, in descending order. Borough spellings are not normalized."""
    return rank_by_count(filter_not_null(requests, "borough"), "borough")


def count_by_status(requests: DataFrame) -> DataFrame:
    """Count requests per status, in descending order, treating null as its own status."""
    return rank_by_count(requests, "status")


def get_top_zips(requests: DataFrame, k: int = TOP_ZIPS) -> DataFrame:
    """Return the top `k` ZIP codes by request count, including requests with a null borough."""
    return rank_by_count(
        filter_not_null(requests, "incident_zip"), "incident_zip"
    ).limit(k)


def top_zips_labeled(requests: DataFrame, k: int = TOP_ZIPS) -> DataFrame:
    """Return the top `k` ZIP codes among requests with a non-null borough, labeled like "10001 (MANHATTAN)"."""
    return label_top_zips(_count_by_zip_and_borough(requests), k)


def label_top_zips(zip_borough_counts: DataFrame, k: int = TOP_ZIPS) -> DataFrame:
    """Compute the result of `top_zips_labeled` from a pre-aggregated `count` per ZIP code and borough."""
    by_zip = zip_borough_counts.groupBy("incident_zip")
    totals = by_zip.agg(
        F.sum("count").alias("count"), most_frequent("borough").alias("primary_borough")
    )
    label = F.format_string("%s (%s)", "incident_zip", "primary_borough")
    return (
        totals.withColumn("zip_borough", label)
        .orderBy(*order_by_count_desc("count", "incident_zip"))
        .limit(k)
    )


def compute_zip_borough_breakdown(requests: DataFrame) -> DataFrame:
    """Count requests per ZIP code and borough, adding each ZIP code's total and primary borough."""
    zip_window = Window.partitionBy("incident_zip")
    return _count_by_zip_and_borough(requests).withColumns(
        {
            "zip_total": F.sum("count").over(zip_window),
            "primary_borough": most_frequent("borough").over(zip_window),
        }
    )


def zip_top_complaints(
    requests: DataFrame, zip_code: str | None, k: int = TOP_TYPES_OF_ZIP
) -> DataFrame:
    """Return the top `k` complaint types for one ZIP code (exact match). A blank ZIP code yields no rows."""
    return top_complaint_types(
        requests.where(F.col("incident_zip") == (zip_code or None)), k
    )


def rank_complaints_per_zip(
    requests: DataFrame, k: int = TOP_TYPES_OF_ZIP
) -> DataFrame:
    """Return the top `k` complaint types per ZIP code, with their rank and share of that ZIP code's requests."""
    counts = (
        filter_not_null(requests, "incident_zip")
        .groupBy("incident_zip", "complaint_type")
        .count()
    )
    totals = counts.groupBy("incident_zip").agg(F.sum("count").alias("total"))
    top_types = get_top_k_per_group(counts, "incident_zip", "complaint_type", k).join(
        totals, "incident_zip"
    )
    return top_types.select(
        "incident_zip",
        "rank",
        "complaint_type",
        "count",
        (top_types["count"] / top_types["total"]).alias("share"),
    )


def daily_status_counts(requests: DataFrame) -> DataFrame:
    """Count requests per date and status, ordered by date. Days without requests are omitted."""
    return (
        requests.groupBy(day_of("created_date").alias("date"), "status")
        .count()
        .orderBy("date", "status")
    )


def _count_by_zip_and_borough(requests: DataFrame) -> DataFrame:
    return (
        filter_not_null(requests, "incident_zip", "borough")
        .groupBy("incident_zip", "borough")
        .count()
    )
