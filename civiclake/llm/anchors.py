"""Minimizer-based suffix sampling that covers every sliding window of a text.

Each window of `length` bytes is assigned one anchor: the start of its seed (a short substring) with
the lowest priority value. The choice depends only on the window's bytes, so identical windows have
their anchors at the same offset, and comparing anchored suffixes finds every duplicate window.

Suffixes with the same seed are shuffled to the same task. To avoid skew, a frequent seed, such as a
boilerplate fragment, is never used as an anchor. Windows with only frequent seeds fall back to long seeds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.words import flatten_bytes

_LONGEST_SEED = 32
# Frequent seeds are flagged in a bitmap of 128 kB to 32 MB. Seeds that hash to the same slots are also avoided.
_LEAST_SLOTS, _MOST_SLOTS = 1 << 20, 1 << 28
_FREQUENT_FROM = 6
# At this sampling stride (in bytes), a seed that occurs 100,000 times has a 1 in 400,000 chance of being missed.
_PROBE_STRIDE = 4_096
_WINDOWS_AT_ONCE = 1 << 16


class AnchorStrategy(NamedTuple):
    """A strategy for selecting each window's anchor. All strategies find the same duplicates."""

    length: int
    seed_length: int
    frequent: np.ndarray

    @classmethod
    def avoiding_frequent_seeds(
        cls, length: int, sample: np.ndarray, corpus_bytes: int = 0
    ) -> AnchorStrategy:
        """Build a strategy that flags the frequent seeds in `sample`, using a bitmap sized for `corpus_bytes`."""
        seed_length = min(_LONGEST_SEED, _floor_power_of_two(length // 8))
        slots = min(
            max(_floor_power_of_two(2 * corpus_bytes // _PROBE_STRIDE), _LEAST_SLOTS),
            _MOST_SLOTS,
        )
        hashes, counts = np.unique(
            _seed_hashes(sample, seed_length), return_counts=True
        )
        frequent_slots = hashes[counts >= _FREQUENT_FROM] & (slots - 1)
        bitmap = np.zeros(slots // 8, np.uint8)
        np.bitwise_or.at(
            bitmap, frequent_slots >> 3, (1 << (frequent_slots & 7)).astype(np.uint8)
        )
        return cls(length, seed_length, bitmap)

    def avoiding_crowded_seeds(self, texts_df: DataFrame) -> AnchorStrategy:
        """Return a copy that also flags hot seeds in the binary `text` column, based on absolute count.

        Every text is sampled at a fixed stride, so the bound on suffixes per seed is independent
        of corpus size. Only the non-zero 64-bit words of the bitmap are collected to the driver.
        """
        max_start = F.length("text") - self.seed_length
        probe_df = texts_df.select(
            "text", (F.rand(1) * _PROBE_STRIDE).cast("int").alias("first")
        )
        position = F.explode(
            F.when(
                F.col("first") <= max_start,
                F.sequence("first", max_start, F.lit(_PROBE_STRIDE)),
            )
        )
        seed = F.substring("text", F.col("place") + 1, self.seed_length).alias("seed")
        hot_df = (
            probe_df.withColumn("place", position)
            .groupBy(seed)
            .count()
            .where(F.col("count") >= _FREQUENT_FROM)
        )
        slots_df = hot_df.mapInArrow(
            partial(_slots, self.seed_length, 8 * len(self.frequent)), "slot long"
        )
        bit = F.expr("shiftleft(1L, int(slot % 64))")
        bitmasks = (
            slots_df.groupBy(F.shiftright("slot", 6).alias("cell"))
            .agg(F.bit_or(bit).alias("bits"))
            .toArrow()
        )
        bitmap = self.frequent.view("<i8").copy()
        bitmap[bitmasks["cell"].to_numpy()] |= bitmasks["bits"].to_numpy()
        return self._replace(frequent=bitmap.view(np.uint8))

    @property
    def long_seed_length(self) -> int:
        return _floor_power_of_two(2 * self.length // 3)

    def anchored(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, bytes, bytes]]:
        """Yield (text index, position, seed length, prefix, suffix) per anchor, splitting its windows' bytes there."""
        for base in range(0, len(data) - self.length + 1, _WINDOWS_AT_ONCE):
            chunk = data[base : base + _WINDOWS_AT_ONCE + self.length - 1]
            minimizers, uses_long_seed = self._owners(chunk)

            run_starts = np.concatenate(
                [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1]
            )
            anchors = minimizers[run_starts]
            text_ids = np.searchsorted(offsets, base + anchors, "right") - 1
            starts = np.maximum(run_starts, offsets[text_ids] - base)
            ends = np.minimum(
                np.append(run_starts[1:], len(minimizers)) + self.length - 1,
                offsets[text_ids + 1] - base,
            )
            seed_lens = np.where(
                uses_long_seed[run_starts], self.long_seed_length, self.seed_length
            )
            table = np.stack(
                [
                    text_ids,
                    base + anchors - offsets[text_ids],
                    seed_lens,
                    starts,
                    anchors,
                    ends,
                ]
            )
            chunk_bytes = chunk.tobytes()
            for text_id, pos, seed_len, start, anchor, end in zip(
                *table[:, ends - starts >= self.length].tolist()
            ):
                yield text_id, pos, seed_len, chunk_bytes[start:anchor], chunk_bytes[
                    anchor:end
                ]

    def _owners(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's anchor position and whether it uses a long seed."""
        hashes = _seed_hashes(chunk, self.seed_length)
        slots = hashes & (8 * len(self.frequent) - 1)
        is_frequent = (self.frequent.take(slots >> 3) >> (slots & 7)) & 1
        anchors = _sliding_argmin(
            (hashes >> 1) | (is_frequent << 31), self.length - self.seed_length + 1
        )
        all_frequent = is_frequent.take(anchors).astype(bool)
        if all_frequent.any():
            long_hashes = _seed_hashes(chunk, self.long_seed_length)
            np.copyto(
                anchors,
                _sliding_argmin(long_hashes, self.length - self.long_seed_length + 1),
                where=all_frequent,
            )
        return anchors, all_frequent


def _slots(
    seed_length: int, slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = _seed_hashes(flatten_bytes(batch["seed"])[0], seed_length)[
            ::seed_length
        ]
        yield pa.record_batch({"slot": (hashes & (slots - 1)).astype(np.int64)})


def _floor_power_of_two(limit: int) -> int:
    return 1 << max(limit, 1).bit_length() - 1


def _seed_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of the `length` bytes at each position. `length` must be a power of two."""
    hashes = data.astype(np.uint32) * np.uint32(0x9E3779B1)
    width = 1
    while width < length:
        hashes = hashes[:-width] * np.uint32(0x85EBCA6B) + hashes[width:]
        hashes ^= hashes >> 15
        width *= 2
    return hashes


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of `width` values, taking the leftmost on ties."""
    packed_mins = (values.astype(np.int64) << 30) | np.arange(len(values))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_mins = np.minimum(packed_mins[:-step], packed_mins[step:])
        current_width += step
    return packed_mins & ((1 << 30) - 1)
