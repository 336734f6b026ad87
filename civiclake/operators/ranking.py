"""Count rankings, top-k and per-key deduplication with deterministic tie-breaking.

Ties are broken by label in ascending code point order, nulls last. Every operator reduces its input
map-side, so a hot key contributes only a few rows per task to the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_by_count_desc(count_column: str, *labels: str) -> list[Column]:
    """Return sort expressions for count descending, then labels ascending with nulls last."""
    return [F.desc(count_column), *map(F.asc_nulls_last, labels)]


def rank_by_count(df: DataFrame, *labels: str, name: str = "count") -> DataFrame:
    """Count rows per label, highest first. When followed by `limit`, this runs as a top-k without a full sort."""
    return (
        df.groupBy(*labels)
        .agg(F.count("*").alias(name))
        .orderBy(*order_by_count_desc(name, *labels))
    )


def get_top_k_per_group(counts: DataFrame, group: str, label: str, k: int) -> DataFrame:
    """Return the `k` rows with the highest `count` in each group, with a 1-based `rank` column."""
    rank_window = Window.partitionBy(group).orderBy(
        *order_by_count_desc("count", label)
    )
    return counts.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def most_frequent(label: str) -> Column:
    """Return an aggregate expression that selects the label with the highest `count` from pre-aggregated rows."""
    return F.min_by(label, F.struct(-F.col("count"), F.col(label).isNull(), label))


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, sorted by `order` ascending with nulls first."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the last row per key, sorted by `order` ascending with nulls first."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_columns = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*non_key_columns), F.struct(*order)).alias("chosen")
    )
    return deduplicated.select(
        *(name if name in keys else f"chosen.{name}" for name in df.columns)
    )
