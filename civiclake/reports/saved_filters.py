"""Reports for all saved filters, computed in a single scan of the requests.

A saved filter has filter_id, boroughs, statuses, start_date, end_date and zip_code, with the same
semantics as `RequestFilter`. Requests are pre-aggregated to the finest grain any filter needs, then
matched to the filters with an equi-join. Borough and status join keys are arrays: a single-element
array matches that value, and the empty array is a wildcard.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import day_of
from civiclake.functions.text import is_non_empty
from civiclake.operators.ranking import get_top_k_per_group
from civiclake.reports.volumes import build_key_metric_aggregates

_LIST_FILTER_COLUMNS = {"borough": "boroughs", "status": "statuses"}
# Maximum number of ZIP codes to push down to the scan. Above this, the join does the filtering.
_MAX_PUSHDOWN_ZIPS = 1_000


def compute_key_metrics_per_filter(
    requests: DataFrame, filters: DataFrame
) -> DataFrame:
    """Compute each filter's request total and its most frequent complaint type with that type's count."""
    counts = filters.select("filter_id").join(
        _count_types_per_filter(requests, filters), "filter_id", "left"
    )
    return counts.groupBy("filter_id").agg(*build_key_metric_aggregates())


def compute_zip_drilldown_per_filter(
    requests: DataFrame, filters: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` complaint types for each filter's ZIP code (exact match). Blank ZIP codes yield no rows."""
    zip_filters = filters.where(is_non_empty("zip_code")).withColumnRenamed(
        "zip_code", "incident_zip"
    )
    zip_codes = [
        row.incident_zip
        for row in zip_filters.select("incident_zip")
        .distinct()
        .take(_MAX_PUSHDOWN_ZIPS + 1)
    ]
    if len(zip_codes) <= _MAX_PUSHDOWN_ZIPS:
        requests = requests.where(F.col("incident_zip").isin(zip_codes))
    counts = _count_types_per_filter(requests, zip_filters, "incident_zip")
    top_types = get_top_k_per_group(counts, "filter_id", "complaint_type", k)
    return top_types.select("filter_id", "rank", "complaint_type", "count")


def _count_types_per_filter(
    requests: DataFrame, filters: DataFrame, *extra_join_keys: str
) -> DataFrame:
    """Count matching requests per filter_id and complaint type."""
    day = day_of("created_date")
    # Date ranges end at midnight, so a request created after midnight needs an end_date of at least the next day.
    min_end_date = F.date_add(
        day, (F.col("created_date") > day.cast("timestamp_ntz")).cast("int")
    )
    counts = requests.groupBy(
        *_LIST_FILTER_COLUMNS,
        *extra_join_keys,
        "complaint_type",
        day.alias("day"),
        min_end_date.alias("needed_end"),
    ).count()

    for column, list_column in _LIST_FILTER_COLUMNS.items():
        counts = counts.withColumn(
            column, F.explode(F.array(F.array(column), _wildcard_key()))
        )
        filters = filters.withColumn(column, F.explode(_build_join_keys(list_column)))

    no_date_range = F.isnull("start_date") | F.isnull("end_date")
    in_range = (F.col("start_date") <= F.col("day")) & (
        F.col("needed_end") <= F.col("end_date")
    )
    matches = counts.join(filters, [*_LIST_FILTER_COLUMNS, *extra_join_keys]).where(
        no_date_range | in_range
    )
    return matches.groupBy("filter_id", "complaint_type").agg(
        F.sum("count").alias("count")
    )


def _wildcard_key() -> Column:
    return F.array().cast("array<string>")


def _build_join_keys(list_column: str) -> Column:
    join_keys = F.transform(
        F.array_distinct(F.array_compact(list_column)), lambda value: F.array(value)
    )
    return F.when(F.array_size(list_column) > 0, join_keys).otherwise(
        F.array(_wildcard_key())
    )
