"""Executor-side search for `neighbor_search`: a vectorized traversal of a k-d tree of candidates."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from civiclake.functions.geo import EARTH_RADIUS_METERS

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# On a sphere, clamping to a bounding box only approximates the nearest point. The error is well below this factor.
REACH_MARGIN = 1.000001


def search_partitions(rows: pa.Table, radius: float) -> pa.Table:
    """Return asker, found_key and found_tick for each query in `rows` that has a match in its `part`.

    At each node, a query checks only the best candidate. If it is within the radius, nothing else in
    the node can beat it. Otherwise the node is split, unless its bounding box is outside the radius or
    the query already has a better match. A dense cluster therefore takes only a few steps, whether it
    is near, far or made up entirely of self-matches.
    """
    rows = rows.append_column("root", pa.array(_dictionary_codes(rows["part"])))
    rows = rows.sort_by(
        [
            ("root", "ascending"),
            ("tick", "ascending"),
            ("offers", "ascending"),
            ("key", "descending"),
        ]
    )
    roots, ticks, is_candidate = (
        rows[name].to_numpy() for name in ("root", "tick", "offers")
    )
    keys = _dictionary_codes(rows["key"])
    since = pc.fill_null(rows["since"], 0).to_numpy()
    points = np.stack(
        [rows["latitude"].to_numpy(), rows["longitude"].to_numpy()], axis=1
    )

    # Rows are identified by their index in this sort order, so a higher index means a better candidate.
    best_match = np.full(len(rows), -1)
    candidates = np.flatnonzero(is_candidate)
    queries = np.flatnonzero(~is_candidate)
    nodes = roots[candidates]
    query_nodes = roots[queries]
    while len(queries) and len(candidates):
        positions = (
            np.searchsorted(
                nodes * len(rows) + candidates, query_nodes * len(rows) + queries
            )
            - 1
        )
        is_self_match = (positions >= 0) & (
            keys[candidates[positions]] == keys[queries]
        )
        positions[is_self_match] = (
            _run_starts(keys[candidates])[positions[is_self_match]] - 1
        )
        eligible = (
            (positions >= 0)
            & (nodes[positions] == query_nodes)
            & (ticks[candidates[positions]] >= since[queries])
        )
        queries = queries[eligible]
        positions = positions[eligible]

        in_radius = (
            meters_between(points[queries], points[candidates[positions]]) <= radius
        )
        np.maximum.at(best_match, queries[in_radius], candidates[positions[in_radius]])

        _, starts, nodes = np.unique(nodes, return_index=True, return_inverse=True)
        low = np.minimum.reduceat(points[candidates], starts)
        high = np.maximum.reduceat(points[candidates], starts)
        can_improve = (candidates[positions] > best_match[queries]) & (low < high).any(
            axis=1
        )[nodes[positions]]
        queries = queries[can_improve]
        query_nodes = nodes[positions[can_improve]]
        nearest = points[queries].clip(low[query_nodes], high[query_nodes])
        box_in_radius = (
            meters_between(points[queries], nearest) <= radius * REACH_MARGIN
        )

        in_active_node = np.isin(nodes, query_nodes[box_in_radius])
        candidates, nodes = _split_nodes(
            candidates[in_active_node], nodes[in_active_node], points, low, high
        )
        queries = np.repeat(queries[box_in_radius], 2)
        query_nodes = (2 * query_nodes[box_in_radius, None] + [0, 1]).reshape(-1)

    matched_queries = rows.filter(best_match >= 0)
    matches = rows.take(best_match[best_match >= 0])
    return pa.table(
        {
            "asker": matched_queries["asker"],
            "found_key": matches["key"],
            "found_tick": matches["tick"],
        }
    )


def meters_between(here: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Great-circle distances between rows of (latitude, longitude)."""
    sin_half_dlat, sin_half_dlon = np.sin(np.radians(there - here) / 2).T
    haversine = (
        sin_half_dlat * sin_half_dlat
        + np.cos(np.radians(here[:, 0]))
        * np.cos(np.radians(there[:, 0]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_METERS * np.arcsin(np.sqrt(haversine))


def _split_nodes(
    candidates: np.ndarray,
    nodes: np.ndarray,
    points: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Split each node n on its longer axis into children 2n and 2n + 1, preserving candidate order in each."""
    axes = (high - low).argmax(axis=1)[nodes]
    midpoints = np.minimum((low + high) / 2, np.nextafter(high, -np.inf))
    child_nodes = 2 * nodes + (points[candidates, axes] > midpoints[nodes, axes])
    order = np.argsort(child_nodes, kind="stable")
    return candidates[order], child_nodes[order]


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of consecutive equal values."""
    return np.maximum.accumulate(
        np.where(values != np.roll(values, 1), np.arange(len(values)), 0)
    )


def _dictionary_codes(column: pa.ChunkedArray) -> np.ndarray:
    return (
        column.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
