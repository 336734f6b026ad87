"""Exact corpus word counts, with a bounded table of frequent words that tasks can look up without a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.llm.words import Words, slice_batches
from civiclake.storage.scratch import materialize

# The empty string marks the end of a text because it can never collide with a real word.
END_TOKEN = ""
HEAD_WORDS = 400_000

_MAX_HEAD_WORD_LENGTH = 64
_SLICES_PER_AGGREGATION = 16


class WordCounts(NamedTuple):
    """Word counts split into frequent words (`head`) and the rest (`tail`). Each word appears exactly once."""

    tokens: int
    distinct: int
    head: pa.Table
    tail: DataFrame

    @classmethod
    def of(cls, texts: DataFrame, head_words: int = HEAD_WORDS) -> WordCounts:
        """Count ASCII-lowercased words and end tokens in `text`. The head holds at most `head_words` short words."""
        partial_counts = texts.select("text").mapInArrow(
            _count_partition_words, "word string, count long"
        )
        counts = materialize(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )

        frequency_bucket = F.floor(4 * F.log2("count"))
        histogram = sorted(
            counts.groupBy(frequency_bucket)
            .agg(F.count("*"), F.sum("count"))
            .collect(),
            reverse=True,
        )
        n_tokens, n_distinct, in_head = 0, 0, F.lit(False)
        for bucket, n_words, occurrences in histogram:
            n_tokens = n_tokens + occurrences
            n_distinct = n_distinct + n_words
            if n_distinct <= head_words:
                in_head = (frequency_bucket >= bucket) & (
                    F.octet_length("word") <= _MAX_HEAD_WORD_LENGTH
                )
        return cls(
            n_tokens,
            n_distinct,
            counts.where(in_head).toArrow(),
            counts.where(~in_head),
        )


def append_end_tokens(words: Words) -> Words:
    """Append `END_TOKEN` to each text."""
    distinct = pa.concat_arrays(
        [words.distinct, pa.array([END_TOKEN], words.distinct.type)]
    )
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Words(distinct, codes, words.offsets + np.arange(len(words.offsets)))


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_words(batch: pa.RecordBatch) -> pa.Table:
        words = append_end_tokens(Words.lower_cased(batch["text"]))
        return pa.table({"word": words.distinct, "count": np.bincount(words.codes)})

    for partial_counts in batched(
        map(count_words, slice_batches(batches)), _SLICES_PER_AGGREGATION
    ):
        totals = (
            pa.concat_tables(partial_counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).select(
            ["word", "count"]
        ).to_batches(100_000)
