"""Filters rows against a key set that is too large to broadcast, without shuffling the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import salted_join
from civiclake.storage.scratch import materialize

# Caps the broadcast size at about 32 MB. Keys beyond this capacity raise the false positive rate.
MAX_CELLS = 400_000

_KEYS_PER_CELL = 12
_WORDS = tuple(f"_word_{i}" for i in range(6))


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter stored as a bounded-size table. Each key sets one bit in each 64-bit word of one cell."""

    key: str
    keys: DataFrame
    cells: DataFrame
    size: int

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeyBloomFilter:
        """Build a filter on the `key` column. `rows` is read more than once, so it should be materialized."""
        num_cells = min(rows.count() // _KEYS_PER_CELL + 1, MAX_CELLS)
        key_hash = F.col("_hash")
        # Repartition first: hashes are cheaper to shuffle than each task's partially aggregated cells.
        partitioned_hashes = rows.select(F.xxhash64(key).alias("_hash")).repartition(
            _cell(key_hash, num_cells)
        )
        words = (
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
            for bit in _bit_positions(key_hash)
        )
        cells = (
            partitioned_hashes.groupBy(_cell(key_hash, num_cells))
            .agg(*words)
            .toDF("_cell", *_WORDS)
        )
        return cls(key, rows.select(key), materialize(cells, "key-filter"), num_cells)

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set, plus some false positives. Null keys never pass."""
        return self._probe(rows, "left_semi")

    def rejected(self, rows: DataFrame) -> DataFrame:
        """Return rows that fail the filter. These plus `strangers` are exactly the rows whose key is not in the set."""
        return self._probe(rows, "left_anti")

    def strangers(self, rows: DataFrame, spread: str | Column) -> DataFrame:
        """Return the false positives: rows that pass the filter although their key is not in the set.

        False positive keys are identified first, so that few other rows are shuffled in full. Hot keys
        are salted by `spread`.
        """
        candidates = self.passed(rows)
        # Without the hint, Spark would estimate the key table by its compressed size and broadcast it.
        false_positive_keys = (
            candidates.select(self.key)
            .distinct()
            .join(self.keys.hint("merge"), self.key, "left_anti")
        )
        false_positive_filter = KeyBloomFilter.of(
            materialize(false_positive_keys, "mistaken-keys"), self.key
        )
        return salted_join(
            false_positive_filter.passed(candidates),
            false_positive_filter.keys,
            [self.key],
            spread,
            "left_semi",
        )

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        key_hash = F.xxhash64(self.key)
        conditions = [
            F.col(self.key).isNotNull(),
            F.col("_cell") == _cell(key_hash, self.size),
        ]
        conditions += [
            F.bit_get(word, bit) == 1
            for word, bit in zip(_WORDS, _bit_positions(key_hash))
        ]
        return rows.join(F.broadcast(self.cells), conditions, how)


def _cell(key_hash: Column, num_cells: int) -> Column:
    return F.shiftrightunsigned(key_hash, 6 * len(_WORDS)) % num_cells


def _bit_positions(key_hash: Column) -> list[Column]:
    """Return the key's bit position within each word."""
    return [
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(len(_WORDS))
    ]
