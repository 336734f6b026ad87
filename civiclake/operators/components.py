"""Connected components by repeated contraction.

Each pass merges every node into its lowest-ranked neighbor under a new random ordering, which shrinks
any graph, including long chains, by a constant factor (Boegeholz, Brand and Todor, "In-database
connected component analysis", ICDE 2020). Fully contracted components are excluded from later passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.operators.joins import HotKeys, salted_join
from civiclake.storage.scratch import materialize, materialize_result

# The contracted graph is labeled in a single task once its edge count is at or below this limit.
MAX_LOCAL_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Label each node with a representative of its component. `edges` must have two non-null columns.

    Returns node and component for every node that has an edge to another node.
    """
    edges = materialize(edges.toDF("a", "b").where(F.col("a") != F.col("b")), "edges")
    passes = []
    # Always run at least one pass, so the uncontracted graph is never processed in a single task.
    while not passes or edges.count() > max_local_edges:
        endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
        merge_targets = materialize(
            _choose_merge_targets(endpoints, seed=len(passes)), "merges"
        )
        hot_keys = HotKeys.among(endpoints, ["node"])
        edges = materialize(_contract_edges(edges, merge_targets, hot_keys), "edges")
        passes.append((merge_targets, hot_keys))

    labels = _label_components_locally(edges)
    for merge_targets, hot_keys in reversed(passes):
        joined_df = hot_keys.join(
            merge_targets,
            labels.withColumnRenamed("node", "into"),
            ["into"],
            spread="node",
            how="left",
        )
        labels = joined_df.select(
            "node", F.coalesce("component", "into").alias("component")
        )
    return labels


def with_component_totals(
    nodes: DataFrame, node_col: str, edges: DataFrame, **aggregates: Column
) -> DataFrame:
    """Add the named per-component aggregates to each row of `nodes`. An isolated node is its own component."""

    def label_nodes() -> DataFrame:
        labels = connected_components(edges).withColumnRenamed("node", node_col)
        return nodes.join(labels, node_col, "left").withColumn(
            "component", F.coalesce("component", node_col)
        )

    labeled_nodes = materialize_result(label_nodes, "components")
    component_totals = labeled_nodes.groupBy("component").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(
        labeled_nodes, component_totals, ["component"], spread=node_col
    ).drop("component")


def _choose_merge_targets(endpoints: DataFrame, seed: int) -> DataFrame:
    """Return each node's merge target, `into`: the lowest of itself and its neighbors in the ordering for `seed`."""

    def sort_key(node_col: str) -> Column:
        # Callers link groups as stars around their minimum node, which natural ordering contracts in one pass.
        return F.xxhash64(node_col, F.lit(seed)) if seed else F.col(node_col)

    candidates = endpoints.select(
        "node",
        F.when(sort_key("a") < sort_key("b"), F.col("a"))
        .otherwise(F.col("b"))
        .alias("first"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("first", sort_key("first")).alias("into")
    )


def _contract_edges(
    edges: DataFrame, merge_targets: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each endpoint with its merge target, then drop self-loops and duplicate edges."""
    edges = edges.withColumn("edge", F.hash("a", "b"))
    for endpoint in ("a", "b"):
        joined_df = hot_keys.join(
            edges,
            merge_targets.withColumnRenamed("node", endpoint),
            [endpoint],
            spread="edge",
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("into", endpoint)
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _label_components_locally(edges: DataFrame) -> DataFrame:
    """Label components in a single task by hooking and pointer jumping. The caller must check the graph's size."""

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        endpoints = pa.concat_arrays(
            [batch[endpoint] for endpoint in ("a", "b") for batch in batches]
        ).dictionary_encode()
        a, b = np.split(endpoints.indices.to_numpy(), 2)
        root = np.arange(len(endpoints.dictionary))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch(
            {"node": endpoints.dictionary, "component": endpoints.dictionary.take(root)}
        )

    return edges.coalesce(1).mapInArrow(
        label_partition, edges.toDF("node", "component").schema
    )
