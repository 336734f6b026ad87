"""Near-duplicate detection using fast similarity sketches, LSH banding, exact verification and connected components.

Exact duplicates are first collapsed into one node. Nodes that share a band key form a bucket, and buckets
with the same pivot (their most central node) form a neighborhood. Tasks compare full shingle sets within a
neighborhood and emit a spanning forest rather than all pairs. A neighborhood too large for one task is split
into blocks; a second pass compares the nodes that remain disconnected across blocks.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiclake.llm.rows import row_key, text_or_empty
from civiclake.llm.shingles import (
    band_keys,
    fast_sketches,
    shingle_hashes,
    shingle_ids,
    spanning_edges,
)
from civiclake.llm.words import Words, slice_batches, list_array
from civiclake.operators.components import connected_components
from civiclake.operators.joins import HotKeys, salted_join
from civiclake.storage.scratch import materialize, materialize_result

# Approximate number of shingles per block. Each verification task processes one or two blocks.
BLOCK_SHINGLES = 500_000

_BAND_ROWS = 5
_MISS_PROBABILITY = 1e-6
# Minimum weight of a text in shingles, which also bounds the number of texts per block.
_LEAST_WEIGHT = 400


class SimilarityConfig(NamedTuple):
    """Texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def bands(self) -> int:
        """Number of LSH bands needed for a false negative rate of one in a million at the threshold."""
        collision_probability = min(self.threshold**_BAND_ROWS, 1 - _MISS_PROBABILITY)
        return math.ceil(
            math.log(_MISS_PROBABILITY) / math.log(1 - collision_probability)
        )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Assign each document to a near-duplicate group.

    Returns one row per input row: doc_id, n_shingles, component_id (the group's minimum doc_id) and
    kept (whether doc_id equals component_id).

    The full text is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle
    size has one shingle. A null or blank text has no shingles and matches nothing. Duplicate rows get
    identical results. A null id is kept only if its group has no non-null id. Other input columns are
    ignored.
    """
    grouped_df = materialize_result(
        lambda: _assign_duplicate_groups(documents, similarity, block_shingles),
        "near-duplicates",
    )
    return grouped_df.drop("key", "group")


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row with the minimum doc_id from each `near_duplicate_groups` group, preserving all columns."""
    grouped_df = materialize_result(
        lambda: _assign_duplicate_groups(documents, similarity, BLOCK_SHINGLES),
        "near-duplicates",
    )
    retained_keys_df = (
        grouped_df.where("kept")
        .groupBy("group")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    keyed_df = documents.select(row_key().alias("key"), F.struct("*").alias("row"))
    return (
        keyed_df.dropDuplicates(["key"]).join(retained_keys_df, "key").select("row.*")
    )


def _assign_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Return the public columns plus the row `key` and `group`, which distinguishes components that share ids."""
    if similarity.shingle_words < 1 or not 0.4 <= similarity.threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must lie between 0.4 and 1"
        )
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        row_key().alias("key"),
        text_or_empty().alias("text"),
    )
    sketches_df = texts_df.withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    ).mapInArrow(
        partial(_compute_sketches, similarity),
        "doc_id long, key binary, digest binary, n_shingles long, bands array<long>",
    )
    rows_df = materialize(
        sketches_df.withColumn("row", F.monotonically_increasing_id()), "sketches"
    )
    non_blank_df = rows_df.where(F.col("n_shingles") > 0)
    blank_df = rows_df.where(F.col("n_shingles") == 0)
    agg_exprs = (
        F.min("row").alias("node"),
        F.min("doc_id").alias("least_id"),
        F.count("*").alias("copies"),
    )
    distinct_df = materialize(non_blank_df.groupBy("digest").agg(*agg_exprs), "texts")

    nodes_df = non_blank_df.withColumnRenamed("row", "node").join(
        distinct_df, "node", "left_semi"
    )
    components_df = _find_duplicate_components(
        nodes_df, texts_df.drop("doc_id"), similarity, block_shingles
    )
    labeled_df = materialize(_with_component(distinct_df, components_df), "labels")
    component_ids_df = labeled_df.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    digest_lookup_df = salted_join(
        labeled_df, component_ids_df, ["component"], spread="node"
    ).select("digest", "component", "component_id")
    grouped_df = HotKeys.counted(distinct_df, ["digest"], "copies").join(
        non_blank_df, digest_lookup_df, ["digest"], spread="row"
    )

    singletons_df = blank_df.withColumns(
        {"component_id": F.col("doc_id"), "group": F.col("key")}
    )
    combined_df = (
        grouped_df.withColumn("group", F.unhex(F.hex("component")))
        .drop("component")
        .unionByName(singletons_df)
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return combined_df.select(
        "doc_id", "n_shingles", "component_id", is_kept, "key", "group"
    )


def _find_duplicate_components(
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return (node, component) for each node with a verified edge."""
    members_df = materialize(_candidate_neighborhoods(nodes), "neighborhoods")
    weight = F.greatest("n_shingles", F.lit(_LEAST_WEIGHT)).alias("weight")
    candidate_nodes_df = nodes.join(
        members_df.select("node").distinct(), "node"
    ).select("node", "key", "n_shingles", weight)
    candidates_df = materialize(
        texts.join(candidate_nodes_df, "key").drop("key").dropDuplicates(["node"]),
        "candidates",
    )

    by_pivot = members_df.join(candidates_df.select("node", "weight"), "node").groupBy(
        "pivot"
    )
    sizes_df = by_pivot.agg(
        F.count("*").alias("members"),
        F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
    )
    sizes_df = materialize(sizes_df, "sizes")
    hot_keys = HotKeys.counted(sizes_df, ["pivot"], "members")
    # Replicate the pivot to every block so that all of its near-duplicates are connected in one pass.
    block_ids = F.when(
        F.col("node") == F.col("pivot"), _index_range(F.col("blocks"))
    ).otherwise(F.array(_block_id("blocks")))
    joined_df = hot_keys.join(members_df, sizes_df, ["pivot"], spread="node").join(
        candidates_df, "node"
    )
    tiles_df = joined_df.select(
        "pivot",
        F.explode(block_ids).alias("tile"),
        F.col("node").alias("component"),
        "text",
    )
    components_df = connected_components(_find_verified_edges(tiles_df, similarity))

    multi_block_pivots_df = sizes_df.where(F.col("blocks") > 1).select("pivot")
    if multi_block_pivots_df.isEmpty():
        return components_df
    components_df = materialize(components_df, "labels")
    multi_block_members_df = _with_component(
        hot_keys.join(members_df, multi_block_pivots_df, ["pivot"], spread="node"),
        components_df,
    )
    tiles_df = _build_cross_block_tiles(
        multi_block_members_df, candidates_df, hot_keys, similarity, block_shingles
    )
    edges_df = materialize(_find_verified_edges(tiles_df, similarity), "links")
    return (
        components_df
        if edges_df.isEmpty()
        else connected_components(components_df.union(edges_df))
    )


def _candidate_neighborhoods(nodes: DataFrame) -> DataFrame:
    """Return distinct (pivot, node) pairs. Any two nodes that share a band key also share a pivot.

    A bucket's pivot is the member with the most collisions across all of its bands. Among edited
    copies this is the original, which connects them all even if no two copies meet the threshold.
    """
    bands_df = nodes.select("node", F.explode("bands").alias("bucket"))
    buckets_df = bands_df.groupBy("bucket").agg(F.count("*").alias("members"))
    shared_buckets_df = materialize(buckets_df.where(F.col("members") > 1), "buckets")
    hot_keys = HotKeys.counted(shared_buckets_df, ["bucket"], "members")
    collision_count = (
        F.sum(F.col("members") - 1).over(Window.partitionBy("node")).alias("agreements")
    )
    collisions_df = materialize(
        hot_keys.join(bands_df, shared_buckets_df, ["bucket"], spread="node").select(
            "bucket", "node", collision_count
        ),
        "bands",
    )
    pivots_df = collisions_df.groupBy("bucket").agg(
        F.max(F.struct("agreements", "node"))["node"].alias("pivot")
    )
    return (
        hot_keys.join(collisions_df, pivots_df, ["bucket"], spread="node")
        .select("pivot", "node")
        .distinct()
    )


def _build_cross_block_tiles(
    neighborhoods: DataFrame,
    candidates: DataFrame,
    hot_keys: HotKeys,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Build tiles that pair each outlier in a multi-block neighborhood with every other member.

    An outlier is a node outside the neighborhood's largest component. Texts that cannot reach the
    threshold, such as those that share only a passage with the others, are filtered out first.
    """
    multi_component_df = (
        neighborhoods.groupBy("pivot")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .where("mixed")
    )
    unresolved_df = materialize(
        hot_keys.join(
            neighborhoods, multi_component_df.select("pivot"), ["pivot"], spread="node"
        ),
        "crowds",
    )
    linkable_df = _linkable(
        candidates.join(unresolved_df, "node", "left_semi"), similarity
    )
    members_df = materialize(unresolved_df.join(linkable_df, "node"), "linkable")

    component_weights_df = members_df.groupBy("pivot", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_counts_df = component_weights_df.groupBy("pivot").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil(F.max("weight") / block_shingles).alias("main_blocks"),
        F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
            "stray_blocks"
        ),
    )
    # Tile [i, j] pairs outlier block i with block j >= i. Main blocks are numbered after the outlier blocks.
    n_outlier_blocks = F.col("stray_blocks")
    outlier_block_id = _block_id("stray_blocks")
    main_tiles = F.transform(
        _index_range(n_outlier_blocks),
        lambda i: F.array(i, n_outlier_blocks + _block_id("main_blocks")),
    )
    outlier_tiles = F.transform(
        _index_range(n_outlier_blocks + F.col("main_blocks")),
        lambda j: F.sort_array(F.array(outlier_block_id, j)),
    )
    tile = F.explode(
        F.when(F.col("component") == F.col("largest"), main_tiles).otherwise(
            outlier_tiles
        )
    )
    joined_df = hot_keys.join(
        members_df,
        block_counts_df.where(n_outlier_blocks > 0),
        ["pivot"],
        spread="node",
    )
    member_texts_df = joined_df.join(candidates.select("node", "text"), "node")
    return member_texts_df.select("pivot", tile.alias("tile"), "component", "text")


def _linkable(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (node, weight) for texts that share enough shingles with other texts to reach the threshold."""
    shingles_df = texts.select("node", "text").mapInArrow(
        partial(_shingles, similarity), "node long, shingle long"
    )
    doc_frequencies_df = shingles_df.groupBy("shingle").agg(
        F.min("node").alias("node"), F.count("*").alias("texts")
    )
    unique_counts_df = (
        doc_frequencies_df.where(F.col("texts") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    n_shared = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    threshold = similarity.exact_threshold
    can_reach_threshold = (
        n_shared * threshold.denominator >= F.col("n_shingles") * threshold.numerator
    )
    return (
        texts.join(unique_counts_df, "node", "left")
        .where(can_reach_threshold)
        .select("node", "weight")
    )


def _find_verified_edges(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def verify_tile(tile: pa.Table) -> pa.Table:
        shingle_sets = shingle_ids(
            Words.lower_cased(tile["text"].combine_chunks()), similarity.shingle_words
        )
        edges = spanning_edges(
            *shingle_sets, tile["component"].to_numpy(), similarity.exact_threshold
        )
        return pa.table(
            list(np.array(list(edges), np.int64).reshape(-1, 2).T), ["a", "b"]
        )

    return tiles.groupBy("pivot", "tile").applyInArrow(verify_tile, "a long, b long")


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    n_bands = similarity.bands
    for batch in slice_batches(batches):
        hashes, offsets = shingle_hashes(
            Words.lower_cased(batch["text"]), similarity.shingle_words
        )
        keys = band_keys(fast_sketches(hashes, offsets, n_bands * _BAND_ROWS), n_bands)
        batch_with_counts = batch.drop_columns("text").append_column(
            "n_shingles", pa.array(np.diff(offsets))
        )
        yield batch_with_counts.append_column(
            "bands", list_array(keys.reshape(-1), np.arange(len(offsets)) * n_bands)
        )


def _shingles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        hashes, offsets = shingle_hashes(
            Words.lower_cased(batch["text"]), similarity.shingle_words
        )
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
        yield pa.record_batch({"node": nodes, "shingle": hashes.view(np.int64)})


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)
