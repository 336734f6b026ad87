"""Skew-tolerant radius search that finds each query row's latest candidate in the same group.

Queries and candidates (`offers`) both have the columns group, tick, key, latitude and longitude.
Queries also have `since` and an identifier, `asker`. A candidate is eligible if it has a different key
and its tick is between the query's `since` (inclusive) and the query's tick (exclusive).
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.geo import distance_meters
from civiclake.functions.numbers import ceil_div, floor_div
from civiclake.operators.joins import HotKeys
from civiclake.operators.neighbor_tree import REACH_MARGIN, search_partitions
from civiclake.operators.ordering import with_running_total
from civiclake.operators.ranking import get_first_per_key
from civiclake.storage.scratch import materialize

# Groups above this row count are split into pages with at most this many candidates and about as many queries.
PART_ROWS = 50_000


def find_latest_within_radius(
    queries: DataFrame, offers: DataFrame, radius: float
) -> DataFrame:
    """Return asker, found_key and found_tick for each query's latest match, if any. The smallest key breaks ties."""
    return _search_neighbors(
        queries,
        offers,
        radius,
        ["tick", "offers", F.desc("key"), "latitude", "longitude"],
    )


def find_any_within_radius(
    queries: DataFrame, offers: DataFrame, radius: float
) -> DataFrame:
    """Return the IDs of queries with a match. Skewed groups are split spatially so distant pages can be pruned."""
    return _search_neighbors(
        queries, offers, radius, [F.desc("offers"), "latitude", "longitude"]
    ).select("asker")


def bounding_box_aggregates() -> list[Column]:
    """Return aggregate expressions for the south, north, west and east edges of a bounding box."""
    edges = F.min("latitude"), F.max("latitude"), F.min("longitude"), F.max("longitude")
    return [
        edge.alias(name)
        for edge, name in zip(edges, ("south", "north", "west", "east"))
    ]


def is_box_within_radius(bounds: Column, radius: float) -> Column:
    """Check whether a row's point is within `radius` meters of the bounding box in the `bounds` struct."""
    latitude = F.greatest(bounds["south"], F.least(bounds["north"], "latitude"))
    longitude = F.greatest(bounds["west"], F.least(bounds["east"], "longitude"))
    return (
        distance_meters(F.col("latitude"), F.col("longitude"), latitude, longitude)
        <= radius * REACH_MARGIN
    )


def _search_neighbors(
    queries: DataFrame, offers: DataFrame, radius: float, order: Sequence[str | Column]
) -> DataFrame:
    """Match queries to candidates. `order` must sort each query after its eligible candidates, best one last."""
    rows = queries.withColumn("offers", F.lit(False)).unionByName(
        offers.withColumn("offers", F.lit(True)), True
    )
    group_sizes = rows.groupBy("group").count()
    total_rows, max_group_size = group_sizes.agg(
        F.zeroifnull(F.sum("count")), F.zeroifnull(F.max("count"))
    ).first()
    if max_group_size <= PART_ROWS:
        return _search_in_batches(rows, F.col("group"), total_rows, radius)

    skewed_groups = materialize(
        group_sizes.where(F.col("count") > PART_ROWS), "crowded-groups"
    )
    hot_keys = HotKeys.counted(skewed_groups, ["group"], "count")
    regular, skewed = (
        hot_keys.join(rows, skewed_groups.drop("count"), ["group"], _salt_hash(), how)
        for how in ("left_anti", "inner")
    )
    ranked = with_running_total(
        skewed, ["group", *order], F.col("offers").cast("long"), "rank"
    )
    pages = materialize(
        ranked.withColumn("page", floor_div(F.col("rank"), PART_ROWS)).drop("rank"),
        "crowds",
    )
    return _search_in_batches(regular, F.col("group"), total_rows, radius).union(
        _search_pages(pages, hot_keys, radius)
    )


def _search_pages(pages: DataFrame, hot_keys: HotKeys, radius: float) -> DataFrame:
    """Search backward from each query's own page, doubling the lookback each round until it finds a match."""
    offers = pages.where("offers")
    page_keys = ["group", "page"]
    group_bounds, page_bounds = (
        materialize(_compute_bounds(offers, keys), "offer-bounds")
        for keys in (["group"], page_keys)
    )
    pending = hot_keys.join(
        pages.where(~F.col("offers")), group_bounds, ["group"], _salt_hash()
    ).where(_may_contain_match(radius))
    pending = materialize(
        pending.withColumn("first_page", F.col("bounds.first_page")).drop("bounds"),
        "askers",
    )

    matches, min_lookback, max_lookback = [], 0, 1
    while not matches or not pending.isEmpty():
        page_range = F.sequence(
            F.greatest(F.col("page") - max_lookback, "first_page"),
            F.col("page") - min_lookback,
        )
        exploded = pending.where(
            F.col("page") - min_lookback >= F.col("first_page")
        ).withColumn("page", F.explode(page_range))
        hot_pages = HotKeys.among(exploded, page_keys)
        probes = materialize(
            hot_pages.join(exploded, page_bounds, page_keys, _salt_hash()).where(
                _may_contain_match(radius)
            ),
            "visits",
        )
        matches.append(
            materialize(
                _probe_pages(probes.select(*offers.columns), offers, hot_pages, radius),
                "answers",
            )
        )
        unmatched = pending.join(matches[-1], "asker", "left_anti")
        pending = materialize(
            unmatched.where(F.col("page") - max_lookback > F.col("first_page")),
            "askers",
        )
        min_lookback = max_lookback + 1
        max_lookback = 2 * max_lookback + 3
    return get_first_per_key(
        reduce(DataFrame.union, matches), ["asker"], [-F.col("found_tick"), "found_key"]
    )


def _probe_pages(
    probes: DataFrame, offers: DataFrame, hot_pages: HotKeys, radius: float
) -> DataFrame:
    """Search the probed pages, replicating hot pages and salting their probes across the replicas."""
    page_keys = ["group", "page"]
    replica_counts = probes.groupBy(*page_keys).agg(
        ceil_div(F.count("*"), PART_ROWS).alias("copies")
    )
    replica_counts = materialize(replica_counts, "page-demand")
    salted_probes = hot_pages.join(
        probes, replica_counts, page_keys, _salt_hash()
    ).withColumn("copy", F.pmod(_salt_hash(), F.col("copies")))
    replicas = offers.join(replica_counts, page_keys).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    num_parts = replica_counts.agg(F.zeroifnull(F.sum("copies"))).first()[0]
    part = F.concat_ws(" ", "page", "copy", "group")
    return _search_in_batches(
        salted_probes.unionByName(replicas), part, 2 * num_parts * PART_ROWS, radius
    )


def _search_in_batches(
    rows: DataFrame, part: Column, total_rows: int, radius: float
) -> DataFrame:
    """Search small partitions in batches of about `PART_ROWS` rows to benefit from NumPy vectorization."""
    num_batches = max(
        math.ceil(total_rows / PART_ROWS),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    schema = rows.select(
        "asker", F.col("key").alias("found_key"), F.col("tick").alias("found_tick")
    ).schema
    batched = rows.withColumns(
        {"part": part, "lot": F.pmod(F.xxhash64(part), F.lit(num_batches))}
    ).drop("group")
    return batched.groupBy("lot").applyInArrow(
        lambda batch: search_partitions(batch, radius), schema
    )


def _compute_bounds(offers: DataFrame, keys: Sequence[str]) -> DataFrame:
    range_aggs = [
        agg_func(name).alias(f"{prefix}_{name}")
        for name in ("tick", "key", "page")
        for prefix, agg_func in (("first", F.min), ("last", F.max))
    ]
    return offers.groupBy(*keys).agg(
        F.struct(*bounding_box_aggregates(), *range_aggs).alias("bounds")
    )


def _may_contain_match(radius: float) -> Column:
    bounds, key = F.col("bounds"), F.col("key")
    only_self_matches = key.eqNullSafe(bounds["first_key"]) & key.eqNullSafe(
        bounds["last_key"]
    )
    overlaps_in_time = (bounds["first_tick"] < F.col("tick")) & (
        bounds["last_tick"] >= F.col("since")
    )
    return overlaps_in_time & ~only_self_matches & is_box_within_radius(bounds, radius)


def _salt_hash() -> Column:
    return F.xxhash64("tick", "key", "latitude", "longitude")
