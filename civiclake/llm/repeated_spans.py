"""Exact substring deduplication using a sparse suffix array built by distributed merge sort.

1. Map tasks sort their anchored suffixes (`anchors`), range-partition them by shared splitters and front-code each run.
2. A single shuffle co-locates the runs of each range.
3. A loser tree merges the runs (`suffix_runs`) and yields the longest common prefix (LCP) of adjacent suffixes.
   A window is repeated if two suffixes match over its full length, including the bytes before their anchors.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.anchors import AnchorStrategy
from civiclake.llm.rows import join_by_row_key, let, row_key, text_or_empty, split_words
from civiclake.llm.suffix_runs import (
    Entry,
    common_prefix,
    front_encode,
    merge_runs,
    read_run,
)
from civiclake.llm.words import flatten_bytes
from civiclake.operators.key_filter import KeyBloomFilter
from civiclake.session import temporary_settings
from civiclake.storage.scratch import materialize

# Approximate memory usage at which a map task flushes its sort buffer.
SORT_BUFFER_BYTES = 64 << 20

_TEXT_BYTES_PER_RANGE = 24 << 20
_SAMPLE_TEXTS = 2_000
_SAMPLE_TEXT_BYTES = 3_000
_MAX_SPLITTERS = 255
_CONTAINERS_TRIED = 16

# When two searches run back to back, delete the first one's shuffle files before the second starts.
_FREE_SHUFFLE_FILES = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_EXCHANGED = pa.schema(
    {
        "range": pa.int32(),
        "run": pa.binary(),
        "key": pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_SPANS = "array<struct<start:int,end:int>>"

# A suffix's origin packs its row key, its position, and one byte holding log2 of its seed length.
_KEY_BYTES, _POSITION_BYTES = 16, 4
_ORIGIN_BYTES = _KEY_BYTES + _POSITION_BYTES + 1
# (suffix, preceding bytes, origin)
AnchoredSuffix = tuple[bytes, bytes, bytes]
# (row key, start, end) of a repeated byte range.
Span = tuple[bytes, int, int]


class PassageConfig(NamedTuple):
    """Thresholds for a repeated passage: at least `min_words` words covered by repeated substrings of `length` bytes."""

    length: int
    min_words: int


def mark_repeats(
    documents: DataFrame,
    length: int = 400,
    sort_buffer_bytes: int = SORT_BUFFER_BYTES,
    passages: PassageConfig | None = None,
) -> DataFrame:
    """Mark every UTF-8 byte covered by a substring of `length` bytes that also occurs at another position.

    Adds `repeated_spans`, the maximal ranges of such bytes as end-exclusive (start, end) pairs, and
    `kept_bytes`, the remaining bytes in order. Existing columns with those names are overwritten. Matches may
    overlap or occur within one text but never cross text boundaries, and every occurrence is marked.

    A repeated passage of many short words can still be under `length` bytes. If `passages` is set (its length must
    not exceed `length`), also adds `repeated_passages`: the spans `remove_repeats` would remove with those settings.

    Returns one row per input row. Null and short texts have no spans, and long texts are not truncated.
    Duplicate rows count as repeats. IDs may be null or non-unique.
    """

    def build_columns(match: Column) -> dict[str, Column]:
        spans = F.coalesce(match["spans"], F.array().cast(_SPANS))
        kept_bytes = let(
            text_or_empty().cast("binary"), lambda data: _remove_spans(data, spans)
        )
        columns = {"repeated_spans": spans, "kept_bytes": kept_bytes.cast("binary")}
        if passages:
            short_spans = F.coalesce(match["shorter"], F.array().cast(_SPANS))
            passage_spans = let(
                text_or_empty().cast("binary"),
                lambda data: _filter_spans_by_word_count(
                    data, short_spans, passages.min_words
                ),
            )
            columns["repeated_passages"] = passage_spans
        return columns

    if passages:
        return join_by_row_key(
            documents,
            _spans_at_two_lengths(
                documents, length, passages.length, sort_buffer_bytes
            ),
            build_columns,
        )
    return join_by_row_key(
        documents, _spans_by_row(documents, length, sort_buffer_bytes), build_columns
    )


def remove_repeats(
    documents: DataFrame, length: int = 400, min_words: int = 0
) -> DataFrame:
    """Remove from `text` the spans found by `mark_repeats` that have at least `min_words` words.

    Characters only partially covered by a span are kept, so texts remain valid UTF-8. No rows are
    dropped, and other columns and null texts are unchanged.
    """

    def remove_passages(data: Column, spans: Column) -> Column:
        return let(
            _filter_spans_by_word_count(data, spans, min_words),
            lambda passage_spans: _remove_spans(data, passage_spans),
        )

    def build_columns(match: Column) -> dict[str, Column]:
        deduplicated_text = let(
            F.col("text").cast("binary"),
            lambda data: remove_passages(data, match["spans"]),
        )
        return {
            "text": F.when(match.isNull(), F.col("text")).otherwise(deduplicated_text)
        }

    return join_by_row_key(
        documents, _spans_by_row(documents, length, SORT_BUFFER_BYTES), build_columns
    )


def _spans_at_two_lengths(
    documents: DataFrame, length: int, passage_length: int, sort_buffer_bytes: int
) -> DataFrame:
    """For each row key with repeats of `passage_length`, return those as `shorter` and its `spans` at `length`, or null.

    Every long repeat contains a short one, so the second search only needs the texts matched by the first.
    """
    if passage_length > length:
        raise ValueError("the length of passages must not be greater than length")
    with temporary_settings(documents.sparkSession, _FREE_SHUFFLE_FILES):
        short_repeats = materialize(
            _spans_by_row(documents, passage_length, sort_buffer_bytes), "short-repeats"
        )
    # Wrap the key in a generator so it is computed once rather than for every Bloom filter probe.
    keyed_documents = documents.select(
        "doc_id", "text", F.explode_outer(F.array(row_key())).alias("key")
    )
    long_repeats = _spans_by_row(
        KeyBloomFilter.of(short_repeats, "key").passed(keyed_documents),
        length,
        sort_buffer_bytes,
    )
    return short_repeats.withColumnRenamed("spans", "shorter").join(
        long_repeats, "key", "left"
    )


def _spans_by_row(
    documents: DataFrame, length: int, sort_buffer_bytes: int
) -> DataFrame:
    """Return the sorted, maximal `spans` for each row key that has repeats."""
    if length < 1:
        raise ValueError("length must be positive")
    texts = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    layout = _SuffixPartitioning.of(texts, length)
    map_output = texts.mapInArrow(
        partial(_build_sorted_runs, layout, sort_buffer_bytes),
        "range int, run binary, key binary, start int, end int",
    )
    raw_spans = map_output.repartitionById(layout.ranges, "range").mapInArrow(
        partial(_merge_range, length), "key binary, start int, end int"
    )

    key_window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        raw_spans.distinct()
        .withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("span", F.count_if("after_gap").over(key_window))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


class _SuffixPartitioning(NamedTuple):
    """How suffixes are selected and partitioned. Affects load balancing across tasks, never the results."""

    anchoring: AnchorStrategy
    splitters: list[bytes]
    # Ranges are sub-partitioned by seed hash when more are needed than the sample can distinguish.
    hashed_parts: int

    @classmethod
    def of(cls, texts: DataFrame, length: int) -> _SuffixPartitioning:
        row_count, size = texts.count(), F.length("text")
        start = F.pmod(
            F.xxhash64("text"), F.greatest(size - _SAMPLE_TEXT_BYTES + 1, F.lit(1))
        ).cast("int")
        sampled_texts = texts.select("text").sample(
            min(1.0, _SAMPLE_TEXTS / max(row_count, 1)), seed=1
        )
        sample = sampled_texts.select(
            F.substring("text", start + 1, _SAMPLE_TEXT_BYTES), size
        ).collect()
        data, offsets = flatten_bytes(
            pa.array([excerpt for excerpt, _ in sample], pa.binary())
        )
        estimated_bytes = (
            row_count * sum(size for _, size in sample) // max(len(sample), 1)
        )
        anchoring = AnchorStrategy.avoiding_frequent_seeds(
            length, data, estimated_bytes
        ).avoiding_crowded_seeds(texts)

        shuffle_partitions = int(
            texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_partitions = max(
            shuffle_partitions, math.ceil(estimated_bytes / _TEXT_BYTES_PER_RANGE)
        )
        seeds = sorted(
            {
                suffix[:seed_length]
                for *_, seed_length, _, suffix in anchoring.anchored(data, offsets)
            }
        )
        num_ranges = min(target_partitions, _MAX_SPLITTERS + 1, max(len(seeds), 1))
        return cls(
            anchoring,
            [seeds[len(seeds) * i // num_ranges] for i in range(1, num_ranges)],
            math.ceil(target_partitions / num_ranges),
        )

    @property
    def ranges(self) -> int:
        return (len(self.splitters) + 1) * self.hashed_parts

    def range_of(self, seed: bytes) -> int:
        return (
            bisect_right(self.splitters, seed) * self.hashed_parts
            + zlib.crc32(seed) % self.hashed_parts
        )


def _build_sorted_runs(
    layout: _SuffixPartitioning, buffer_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build sorted suffix runs. Duplicates within a buffer are emitted as spans, and only the first suffix is shuffled."""
    capacity = max(buffer_bytes // (3 * layout.anchoring.length // 2 + 300), 1)
    origins: dict[tuple[bytes, bytes], bytes] = {}
    known_spans: set[Span] = set()
    for batch in batches:
        keys = batch["key"].to_pylist()
        for (
            text_index,
            position,
            seed_length,
            before,
            suffix,
        ) in layout.anchoring.anchored(*flatten_bytes(batch["text"])):
            origin = (
                keys[text_index]
                + position.to_bytes(_POSITION_BYTES)
                + (seed_length.bit_length() - 1).to_bytes()
            )
            first_origin = origins.setdefault((suffix, before), origin)
            if first_origin is not origin:
                known_spans.update(
                    _span_around_anchor(occurrence, len(before), len(suffix))
                    for occurrence in (first_origin, origin)
                )
            if len(origins) + len(known_spans) // 4 >= capacity:
                yield _build_shuffle_batch(layout, origins, known_spans)
                origins, known_spans = {}, set()
    yield _build_shuffle_batch(layout, origins, known_spans)


def _build_shuffle_batch(
    layout: _SuffixPartitioning,
    origins: dict[tuple[bytes, bytes], bytes],
    known_spans: set[Span],
) -> pa.RecordBatch:
    """Build a record batch with one row per sorted run and one per known span."""
    entries_by_range = defaultdict(list)
    sorted_entries = sorted(
        ((*context, origin) for context, origin in origins.items()), key=itemgetter(0)
    )
    for seed, seed_group in groupby(
        sorted_entries, lambda entry: entry[0][: _seed_length(entry[2])]
    ):
        entries = list(seed_group)
        entries_by_range[layout.range_of(seed)] += (
            _drop_contained_entries(entries, known_spans)
            if len(entries) > 1
            else entries
        )
    runs = [
        {
            "range": range_id,
            "run": front_encode(
                (suffix, origin + before) for suffix, before, origin in entries
            ),
        }
        for range_id, entries in entries_by_range.items()
    ]
    spans = [
        {
            "range": zlib.crc32(key, start) % layout.ranges,
            "key": key,
            "start": start,
            "end": end,
        }
        for key, start, end in sorted(known_spans)
    ]
    return pa.RecordBatch.from_pylist(runs + spans, _EXCHANGED)


def _drop_contained_entries(
    entries: list[AnchoredSuffix], known_spans: set[Span]
) -> list[AnchoredSuffix]:
    """Drop entries fully contained in a longer entry with the same seed, and add those repeats to `known_spans`.

    This reduces a large cluster of near-duplicates, whose shared passages end at different edits, to a few entries.
    """
    retained: list[AnchoredSuffix] = []
    for suffix, before, origin in sorted(
        entries, key=lambda entry: -len(entry[0]) - len(entry[1])
    ):
        for outer_suffix, outer_before, outer_origin in retained[:_CONTAINERS_TRIED]:
            if outer_suffix.startswith(suffix) and outer_before.endswith(before):
                known_spans.update(
                    _span_around_anchor(occurrence, len(before), len(suffix))
                    for occurrence in (outer_origin, origin)
                )
                break
        else:
            retained.append((suffix, before, origin))
    return sorted(retained)


def _merge_range(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass through the known spans, then yield the spans found by merging the sorted runs."""
    runs = []
    for batch in batches:
        runs += [read_run(run) for run in batch["run"].drop_null().to_pylist()]
        yield batch.select(["key", "start", "end"]).drop_null()
    for spans in batched(_find_repeated_spans(merge_runs(runs), length), 50_000):
        keys, starts, ends = zip(*spans)
        yield pa.record_batch(
            {
                "key": keys,
                "start": pa.array(starts, pa.int32()),
                "end": pa.array(ends, pa.int32()),
            }
        )


def _find_repeated_spans(entries: Iterable[Entry], length: int) -> Iterator[Span]:
    """Yield the repeated spans around sorted suffixes, buffering only one seed's distinct suffixes at a time."""
    origins: dict[tuple[bytes, bytes], bytes] = {}
    lcps: list[int] = []
    for lcp, suffix, payload in chain(entries, [(0, b"", bytes(_ORIGIN_BYTES))]):
        origin, before = payload[:_ORIGIN_BYTES], payload[_ORIGIN_BYTES:]
        if lcp < _seed_length(origin):
            if len(origins) > 1:
                extents = _match_extents(
                    lcps[1:], [prefix[::-1] for _, prefix in origins], length
                )
                yield from (
                    _span_around_anchor(origin, *extent)
                    for origin, extent in zip(origins.values(), extents)
                    if extent
                )
            origins, lcps = {}, []
        first_origin = origins.setdefault((suffix, before), origin)
        if first_origin is origin:
            lcps.append(lcp)
        else:
            yield from (
                _span_around_anchor(occurrence, len(before), len(suffix))
                for occurrence in (first_origin, origin)
            )


def _match_extents(
    lcps: list[int], reversed_prefixes: list[bytes], length: int
) -> list[tuple[int, int] | None]:
    """Return how far matches of at least `length` bytes extend backward and forward from each anchor.

    `lcps[i]` is the LCP length of suffixes i and i + 1, and `reversed_prefixes[i]` is the text before
    suffix i, reversed. LCP intervals (suffixes that share `depth` bytes) are traversed bottom-up.
    Within an interval, a suffix's best match is its neighbor when sorted by reversed prefix.
    """
    extents: list[tuple[int, int] | None] = [None] * len(reversed_prefixes)
    open_intervals: list[tuple[int, int]] = []
    for last, lcp in enumerate([*lcps, 0]):
        first = last
        while open_intervals and open_intervals[-1][0] > lcp:
            depth, first = open_intervals.pop()
            min_backward = length - depth
            candidates = [
                i
                for i in range(first, last + 1)
                if len(reversed_prefixes[i]) >= min_backward
            ]
            for a, b in pairwise(sorted(candidates, key=reversed_prefixes.__getitem__)):
                if (
                    reversed_prefixes[a][:min_backward]
                    == reversed_prefixes[b][:min_backward]
                ):
                    backward = common_prefix(
                        reversed_prefixes[a], reversed_prefixes[b], min_backward
                    )
                    for i in (a, b):
                        extents[i] = (
                            (max(backward, extents[i][0]), extents[i][1])
                            if extents[i]
                            else (backward, depth)
                        )
        if not open_intervals or open_intervals[-1][0] < lcp:
            open_intervals.append((lcp, first))
    return extents


def _seed_length(origin: bytes) -> int:
    return 1 << origin[-1]


def _span_around_anchor(origin: bytes, before: int, after: int) -> Span:
    position = int.from_bytes(origin[_KEY_BYTES:-1])
    return origin[:_KEY_BYTES], position - before, position + after


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    """Return bytes [start, end) as a string. The cast does not validate or modify them."""
    return F.substring(data, start + 1, end - start).cast("string")


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(data))
    return F.array_join(
        F.zip_with(starts, ends, lambda start, end: _slice_bytes(data, start, end)), ""
    )


def _filter_spans_by_word_count(data: Column, spans: Column, min_words: int) -> Column:
    """Trim spans to character boundaries and keep the non-empty ones with at least `min_words` words."""
    trimmed = F.transform(spans, lambda span: _trim_to_char_boundaries(data, span))
    non_empty = F.filter(trimmed, lambda span: span["start"] < span["end"])
    return F.filter(
        non_empty,
        lambda span: F.size(split_words(_slice_bytes(data, span["start"], span["end"])))
        >= min_words,
    )


def _trim_to_char_boundaries(data: Column, span: Column) -> Column:
    """Shrink the span so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(position: Column, step: int) -> Column:
        candidates = [position + step * distance for distance in range(4)]
        return F.coalesce(
            *(
                F.when(
                    ~F.substring(data, offset + 1, 1).between(b"\x80", b"\xbf"), offset
                )
                for offset in candidates
            )
        )

    return F.struct(
        find_boundary(span["start"], 1).alias("start"),
        find_boundary(span["end"], -1).alias("end"),
    )
