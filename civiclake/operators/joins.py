"""Many-to-one joins with skew handling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are considered hot and are salted into buckets of about this size.
HOT_KEY_ROWS = 20_000

_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 4_096


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality, matching how `groupBy` compares them.

    This also lets adaptive query execution (AQE) split a skewed partition, which it does only if each
    side comes directly from a shuffle. With plain equality, a lookup that was just aggregated by the
    join keys would reuse its partitioning; null-safe equality hashes differently.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, used to salt joins to a lookup that may be too large to broadcast.

    AQE detects skew by compressed size, and the rows of a hot key compress so well that it can miss
    them. The choice of hot keys affects only how work is distributed, never the join result.
    """

    hashes: list[int]
    salts: int

    @classmethod
    def among(cls, rows: DataFrame, keys: Sequence[str]) -> HotKeys:
        return cls._hottest(rows.groupBy(F.xxhash64(*keys)).count())

    @classmethod
    def counted(cls, key_counts: DataFrame, keys: Sequence[str], count: str) -> HotKeys:
        """Find hot keys in a pre-aggregated table with one row per key and its row count."""
        return cls._hottest(
            key_counts.select(F.xxhash64(*keys), F.col(count).alias("count"))
        )

    @classmethod
    def _hottest(cls, hash_counts: DataFrame) -> HotKeys:
        hot_counts = dict(
            hash_counts.where(F.col("count") > HOT_KEY_ROWS)
            .orderBy(F.desc("count"))
            .take(_MAX_HOT_KEYS)
        )
        return cls(
            list(hot_counts),
            min(
                _MAX_SALTS,
                math.ceil(max(hot_counts.values(), default=1) / HOT_KEY_ROWS),
            ),
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        spread: str | Column,
        how: str = "inner",
    ) -> DataFrame:
        """Like `null_safe_join`, but salt hot keys by `spread` and replicate only their lookup rows per salt."""
        if not self.hashes:
            return null_safe_join(rows, lookup, keys, how)
        num_salts = F.when(F.xxhash64(*keys).isin(self.hashes), self.salts).otherwise(1)
        salted_rows = rows.withColumn("_salt", F.pmod(F.hash(spread), num_salts))
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return null_safe_join(
            salted_rows, replicated_lookup, [*keys, "_salt"], how
        ).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread: str | Column,
    how: str = "inner",
) -> DataFrame:
    """Join with hot keys salted. Detecting them costs one extra pass over `rows`."""
    return HotKeys.among(rows, keys).join(rows, lookup, keys, spread, how)
