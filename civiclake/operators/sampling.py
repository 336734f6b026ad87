"""Deterministic stratified sampling with exact sample sizes, independent of partitioning and row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.functions.numbers import ceil_div, floor_div
from civiclake.operators.joins import null_safe_join
from civiclake.storage.scratch import materialize


def stratified_sample(
    df: DataFrame,
    stratum: str,
    balance: Column,
    size: int,
    seed: int = 0,
    slots: int = 16_384,
) -> DataFrame:
    """Sample ceil(size * n / N) of each stratum's n rows, capped at n, and add a sampling `weight` column.

    Uses systematic sampling: each stratum is ordered by `balance` and then by row hash, and sampled at
    a fixed interval from a random start. Every row in it has the same selection probability, each
    `balance` value gets its proportional share to within one row, and duplicate rows count individually.

    The full sort is never performed. Counts per hash bucket identify the buckets that contain a sampled
    position, and only their rows are shuffled.
    """
    bucket_keys = [stratum, "_balance", "_slot"]
    hashed = df.withColumns(
        {"_balance": balance, "_hash": F.xxhash64(F.lit(seed), *df.columns)}
    )
    hashed = hashed.withColumn("_slot", F.pmod("_hash", F.lit(slots)))

    counts = hashed.groupBy(*bucket_keys).count()
    stratum_window = Window.partitionBy(stratum)
    target_size = ceil_div(F.col("_rows") * size, counts.agg(F.sum("count")).scalar())
    sampled_buckets = (
        counts.withColumn("_rows", F.sum("count").over(stratum_window))
        .withColumns(
            {
                "_before": F.sum("count").over(
                    stratum_window.orderBy("_balance", "_slot")
                )
                - F.col("count"),
                "_draws": F.least("_rows", target_size),
                "_start": F.pmod(F.xxhash64(F.lit(seed), stratum), "_rows"),
            }
        )
        .where(_count_sampled_positions() > 0)
        .drop("count")
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy("_hash", *df.columns)
    candidates = null_safe_join(
        hashed, materialize(sampled_buckets, "sample-slots"), bucket_keys
    )
    return (
        candidates.groupBy(*candidates.columns)
        .count()
        .withColumn(
            "_before",
            F.col("_before") + F.sum("count").over(bucket_window) - F.col("count"),
        )
        .select(
            *df.columns,
            F.explode(
                F.array_repeat(
                    F.col("_rows") / F.col("_draws"),
                    _count_sampled_positions().cast("int"),
                )
            ).alias("weight"),
        )
    )


def _count_sampled_positions() -> Column:
    """Count the sampled positions among the `count` rows starting at offset `_before`."""

    def count_sampled_before(offset: Column) -> Column:
        return floor_div(offset * F.col("_draws") + F.col("_start"), F.col("_rows"))

    return count_sampled_before(
        F.col("_before") + F.col("count")
    ) - count_sampled_before(F.col("_before"))
