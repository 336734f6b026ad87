"""Order-dependent operators that avoid shuffling a whole key or table into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.session import create_local_df
from civiclake.storage.scratch import materialize

# Spark's top-k sends up to k rows from every partition to a single task. This caps that task's input.
TOP_K_ROWS = 200_000


def sort_into_blocks(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Sort by `order` into similarly sized partitions, adding the partition ID `block` and the row ID `place`.

    Both follow the sort order, and `place` is consecutive within a block. The result is materialized
    because range partition boundaries are sampled, and every downstream step must see the same ones.
    """
    id_columns = {
        "block": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(id_columns), "sorted")


def with_running_total(
    df: DataFrame, order: Sequence[str | Column], weight: Column, name: str
) -> DataFrame:
    """Add column `name` with the sum of the integer `weight` over preceding rows by `order`, using per-block offsets."""
    blocks = sort_into_blocks(df, order)
    block_totals = dict(sorted(blocks.groupBy("block").agg(F.sum(weight)).collect()))
    block_offsets = list(
        zip(block_totals, accumulate(block_totals.values(), initial=0))
    )
    block_prefix_sum = (
        F.sum(weight).over(Window.partitionBy("block").orderBy("place")) - weight
    )
    with_offsets = blocks.join(
        create_local_df(df.sparkSession, block_offsets, "block int, block_start long"),
        "block",
    )
    return with_offsets.select(
        *df.columns, (F.col("block_start") + block_prefix_sum).alias(name)
    )


def top_n_rows(
    df: DataFrame, order: Sequence[str | Column], n: int, top_k_rows: int = TOP_K_ROWS
) -> DataFrame:
    """Return the first `n` rows by `order`, falling back to a distributed sort for large `n`."""
    if n * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) <= top_k_rows:
        return df.orderBy(*order).limit(n)
    blocks = sort_into_blocks(df, order)
    for start, size in sorted(
        blocks.groupBy("block")
        .agg(F.min("place"), F.count("*"))
        .drop("block")
        .collect()
    ):
        if n < size:
            return blocks.where(F.col("place") < start + n).select(*df.columns)
        n -= size
    return blocks.select(*df.columns)


def build_validity_periods(
    df: DataFrame,
    key: str,
    value: str,
    time: str,
    tie_break: str,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Collapse each key's consecutive rows with the same `value` into versioned periods (SCD Type 2).

    Returns `key`, version_no, `value`, valid_from, valid_to (null for a key's last period) and the
    `carried` columns from the period's first row. A key may span many sorted blocks. Periods are
    computed within each block, then one summary row per key and block propagates the version number
    and the open period across block boundaries.
    """
    blocks = sort_into_blocks(
        df.select(key, value, time, tie_break, *carried), [key, time, tie_break]
    )

    block_window = Window.partitionBy(key, "block").orderBy("place")
    changed = (F.row_number().over(block_window) == 1) | ~F.lag(value).over(
        block_window
    ).eqNullSafe(F.col(value))
    runs = (
        blocks.withColumn("changed", changed)
        .where("changed")
        .withColumns(
            {
                "run_no": F.row_number().over(block_window),
                "next_start": F.lead(time).over(block_window),
            }
        )
    )

    key_window = Window.partitionBy(key).orderBy("block")
    later_blocks_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = (F.row_number().over(key_window) > 1) & F.lag("last").over(
        key_window
    ).eqNullSafe(F.col("first"))
    first_change = F.when(F.col("continues"), F.col("second_start")).otherwise(
        F.col("first_start")
    )
    boundaries = (
        runs.groupBy(key, "block")
        .agg(
            F.count("*").alias("runs"),
            F.min_by(value, "run_no").alias("first"),
            F.max_by(value, "run_no").alias("last"),
            F.min(time).alias("first_start"),
            F.min("next_start").alias("second_start"),
        )
        .withColumn("continues", continues_run)
        .select(
            key,
            "block",
            "continues",
            (
                F.sum(F.col("runs") - F.col("continues").cast("long")).over(key_window)
                - F.col("runs")
            ).alias("offset"),
            F.min(first_change).over(later_blocks_window).alias("later_start"),
        )
    )

    return (
        runs.join(boundaries, [key, "block"])
        .where(~F.col("continues") | (F.col("run_no") > 1))
        .select(
            key,
            (F.col("offset") + F.col("run_no")).cast("int").alias("version_no"),
            value,
            F.col(time).alias("valid_from"),
            F.coalesce("next_start", "later_start").alias("valid_to"),
            *carried,
        )
    )
