"""Finding benchmark items in documents by greedy string tiling, even with their parts reordered.

A seed is `min_match` consecutive words, and every tile consists of seeds. One scan keeps of each
document only the stretches whose seeds pass a Bloom filter of the benchmark's. Those seeds are joined
with the items', and the pairs that share enough of them are tiled. Only the filter, whose size is
bounded, is broadcast, so the benchmark may be of any size.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.rows import join_by_row_key, row_key, text_or_empty
from civiclake.llm.tiling import greedy_tiles
from civiclake.llm.words import Words, slice_batches, list_array, mix64, ranges
from civiclake.operators.joins import null_safe_join, salted_join
from civiclake.storage.scratch import materialize, materialize_result

_FILTER_PROBES = 3
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
# A seed that more items than this have, such as the stem of a question, is a stock phrase.
_STOCK_PHRASE_ITEMS = 8

_LEAKS = "array<struct<coverage:double,item_id:bigint,tiles:int>>"


def mark_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Add `contaminated` and `leaks`, in place of any columns of those names.

    An item of `benchmark` (item_id, text) has leaked into a document if tiles of at least `min_match`
    words cover `min_coverage` of the item's words. `leaks` lists every such item as (coverage, item_id,
    tiles), the best covered first and then by falling id. Words are compared by 64-bit hashes, without
    case and punctuation, over whole texts.

    Each input row gives one row; ids may be null or repeated. Texts and items that are null or shorter
    than `min_match` words match nothing, and an empty benchmark leaves every document clean.
    """

    def columns(finding: Column) -> dict[str, Column]:
        return {
            "contaminated": finding.isNotNull(),
            "leaks": F.coalesce(finding["leaks"], F.array().cast(_LEAKS)),
        }

    return join_by_row_key(
        documents, _leaks_by_row(documents, benchmark, min_match, min_coverage), columns
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """The rows that `mark_contamination` finds clean, unchanged."""
    leaks = _leaks_by_row(documents, benchmark, min_match, min_coverage)
    rows = documents.select(row_key().alias("key"), F.struct("*").alias("row"))
    return null_safe_join(rows, leaks, ["key"], "left_anti").select("row.*")


def _leaks_by_row(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_match must be positive, and min_coverage above 0 and at most 1"
        )
    # Written down, the leaks have a known size, and the documents are not shuffled if that is small.
    return materialize_result(
        lambda: _compute_leaks(documents, benchmark, min_match, min_coverage), "leaks"
    )


def _compute_leaks(
    documents: DataFrame, benchmark: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_encode_items, min_match),
        "item_id long, pattern array<long>, seeds array<long>",
    )
    items = materialize(
        items.distinct().withColumn("item", F.monotonically_increasing_id()),
        "benchmark",
    )

    seed_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items)
    )
    suspects = documents.select(
        row_key().alias("key"), text_or_empty().alias("text")
    ).mapInArrow(
        partial(_extract_candidate_spans, min_match, seed_filter),
        "key binary, stretches array<long>, seeds array<long>",
    )
    suspects = materialize(suspects.distinct(), "suspects")
    seed_filter.destroy()

    pairs = materialize(
        _candidate_pairs(suspects, items, min_match, min_coverage), "pairs"
    )
    sides = salted_join(pairs, items.drop("seeds"), ["item"], spread="key").join(
        suspects.drop("seeds"), "key"
    )
    tiled = sides.mapInArrow(
        partial(_compute_tile_coverage, min_match),
        "key binary, item_id long, coverage double, tiles int",
    )
    leaks = F.sort_array(
        F.collect_list(F.struct("coverage", "item_id", "tiles")), asc=False
    )
    return (
        tiled.where(F.col("coverage") >= min_coverage)
        .groupBy("key")
        .agg(leaks.alias("leaks"))
    )


def _candidate_pairs(
    suspects: DataFrame, items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """The (key, item) whose shared seeds could cover enough of the item, each covering at most `min_match` words.

    Stock phrases would pair every document that has one with many items. So they stay out of the join
    and count as shared, but only so many per item that they cannot reach the coverage on their own.
    """

    def could_cover(seeds: Column) -> Column:
        return seeds * min_match / F.col("words") >= min_coverage

    places = items.select(
        "item", F.size("pattern").alias("words"), F.explode("seeds").alias("seed")
    )
    spread = places.groupBy("seed").agg(F.count_distinct("item").alias("items"))
    commonest_first = Window.partitionBy("item").orderBy(F.desc("items"), "seed")
    assumed = (F.col("items") > _STOCK_PHRASE_ITEMS) & ~could_cover(
        F.row_number().over(commonest_first)
    )
    item_seeds = (
        null_safe_join(places, spread, ["seed"])
        .withColumn("is_assumed", assumed)
        .withColumn(
            "assumed", F.count_if("is_assumed").over(Window.partitionBy("item"))
        )
        .where(~F.col("is_assumed"))
        .groupBy("item", "words", "assumed", "seed")
        .count()
    )
    document_seeds = suspects.select(
        "key", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    return (
        salted_join(
            document_seeds, materialize(item_seeds, "seeds"), ["seed"], spread="key"
        )
        .groupBy("key", "item", "words", "assumed")
        .agg(F.sum("count").alias("shared"))
        .where(could_cover(F.col("shared") + F.col("assumed")))
        .select("key", "item")
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """A Bloom filter as 64-bit cells. A benchmark that fills it lets more seeds through to the join, and loses none."""
    seeds = items.select(F.explode("seeds").alias("seed"))
    bits = min(
        1 << (_FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length(),
        _MAX_FILTER_BITS,
    )
    low = F.col("seed").bitwiseAND(0xFFFFFFFF)
    high = F.shiftrightunsigned("seed", 32)
    slots = seeds.select(
        F.explode(
            F.array(*((low + n * high) % bits for n in range(_FILTER_PROBES)))
        ).alias("slot")
    )
    bit = F.expr("shiftleft(1L, int(slot % 64))")
    filled = (
        slots.groupBy(F.shiftright("slot", 6).alias("cell"))
        .agg(F.bit_or(bit).alias("bits"))
        .toArrow()
    )
    cells = np.zeros(bits // 64, np.int64)
    cells[filled["cell"].to_numpy()] = filled["bits"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The indexes of the seeds that the filter may hold."""
    passing = np.arange(len(seeds))
    for probe in range(_FILTER_PROBES):
        slots = ((seeds & 0xFFFFFFFF) + probe * (seeds >> 32)) & (64 * len(cells) - 1)
        found = np.flatnonzero((cells[slots >> 6] >> (slots & 63)) & 1)
        passing, seeds = passing[found], seeds[found]
    return passing


def _tokens_and_seeds(
    texts: pa.Array, min_match: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The hashed words with the texts' offsets among them, and the seeds with their starts."""
    words = Words.split(texts)
    plain = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct), r"[^\pL\pN\pM]+", ""
    )
    words = words._replace(distinct=plain).without_empty()
    tokens = words.hashes()
    seeds = tokens
    for shift in range(1, min_match):
        seeds = seeds[:-1] * np.uint64(0x9E3779B97F4A7C15) + tokens[shift:]
    starts = ranges(words.offsets[:-1], np.maximum(words.lengths() - min_match + 1, 0))
    return tokens.view(np.int64), words.offsets, mix64(seeds[starts]), starts


def _encode_items(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens, offsets, seeds, starts = _tokens_and_seeds(batch["text"], min_match)
        listed = list_array(seeds.view(np.int64), np.searchsorted(starts, offsets))
        yield pa.record_batch(
            {
                "item_id": batch["item_id"],
                "pattern": list_array(tokens, offsets),
                "seeds": listed,
            }
        )


def _extract_candidate_spans(
    min_match: int, seed_filter: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per document with a passing seed: those seeds, and the words they cover with a null wherever some are skipped."""
    for batch in slice_batches(batches):
        tokens, offsets, seeds, starts = _tokens_and_seeds(batch["text"], min_match)
        passing = _probe_bloom_filter(seeds, seed_filter.value)
        covered = np.unique(starts[passing, None] + np.arange(min_match))
        after_gap = (np.diff(covered) > 1) & (
            np.diff(np.searchsorted(offsets, covered, "right")) == 0
        )
        places = np.union1d(covered, covered[1:][after_gap] - 1)
        stretches = pa.array(tokens[places], mask=~np.isin(places, covered))
        seed_offsets = np.searchsorted(starts[passing], offsets)
        found = {
            "key": batch["key"],
            "stretches": list_array(stretches, np.searchsorted(places, offsets)),
            "seeds": list_array(seeds[passing].view(np.int64), seed_offsets),
        }
        yield pa.record_batch(found).filter(np.diff(seed_offsets) > 0)


def _compute_tile_coverage(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        coverages, counts = [], []
        for pattern, stretches in zip(batch["pattern"], batch["stretches"]):
            tiles = greedy_tiles(pattern.as_py(), stretches.as_py(), min_match)
            coverages.append(sum(tile.length for tile in tiles) / len(pattern))
            counts.append(len(tiles))
        measured = batch.select(["key", "item_id"]).append_column(
            "coverage", pa.array(coverages, pa.float64())
        )
        yield measured.append_column("tiles", pa.array(counts, pa.int32()))
