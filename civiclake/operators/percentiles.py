"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.numbers import ceil_div, floor_div
from civiclake.operators.joins import HotKeys, null_safe_join
from civiclake.storage.scratch import materialize


def compute_exact_stats(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Sequence[int],
    sort_limit: int = 100_000,
    slices: int = 4096,
) -> DataFrame:
    """Compute count, mean, max and one p<percent> column per percentile of a non-null integer `value`, by group.

    Uses the nearest-rank method: the p-th percentile of n values has rank ceil(p * n / 100). It is found
    by selection instead of sorting. While its candidate range has more than `sort_limit` rows, another
    scan builds an equal-width histogram of the range and keeps the bucket containing the target rank.
    """
    values = df.select(*keys, F.col(value).alias("_value"))
    summary = materialize(
        values.groupBy(*keys).agg(
            F.count("*").alias("count"),
            F.avg("_value").alias("mean"),
            F.min("_value").alias("min"),
            F.max("_value").alias("max"),
        ),
        "group-summary",
    )
    ranges = summary.select(
        *keys, "count", "min", "max", F.explode(F.lit(list(percents))).alias("percent")
    )
    ranges = ranges.withColumn(
        "place", F.greatest(F.lit(1), ceil_div(F.col("percent") * F.col("count"), 100))
    )

    hot_keys = HotKeys.counted(summary, keys, "count")
    bucket_width = ceil_div(F.col("max") - F.col("min") + 1, slices)
    while not ranges.where(
        (F.col("count") > sort_limit) & (F.col("min") < F.col("max"))
    ).isEmpty():
        ranges = materialize(
            _narrow_ranges(
                values, ranges.withColumn("width", bucket_width), keys, hot_keys
            ),
            "percentile-ranges",
        )

    final_ranges = _narrow_ranges(
        values, ranges.withColumn("width", F.lit(1)), keys, hot_keys
    )
    percentile_aggs = [
        F.max(F.when(F.col("percent") == percent, F.col("min"))).alias(f"p{percent}")
        for percent in percents
    ]
    return null_safe_join(
        summary.drop("min"), final_ranges.groupBy(*keys).agg(*percentile_aggs), keys
    )


def _narrow_ranges(
    values: DataFrame, ranges: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Narrow each range to the bucket of size `width` containing rank `place`, making the rank relative to it."""
    histogram = (
        hot_keys.join(values, ranges, keys, spread=F.spark_partition_id())
        .where(F.col("_value").between(F.col("min"), F.col("max")))
        .groupBy(
            *keys,
            "percent",
            "place",
            floor_div(F.col("_value") - F.col("min"), F.col("width")).alias("slice"),
        )
        .agg(
            F.count("*").alias("count"),
            F.min("_value").alias("min"),
            F.max("_value").alias("max"),
        )
    )
    rows_before = F.sum("count").over(
        Window.partitionBy(*keys, "percent").orderBy("slice")
    ) - F.col("count")
    return (
        histogram.withColumn("place", F.col("place") - rows_before)
        .where(F.col("place").between(1, F.col("count")))
        .drop("slice")
    )
