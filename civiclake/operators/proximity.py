"""Spatiotemporal neighbor operators that avoid all-pairs comparisons in dense locations.

Both operators take reports within a known area, with the non-null columns key, kind, time, latitude
and longitude. A spatial grid groups candidate neighbors, and `neighbor_search` searches each group.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civiclake.functions.clock import epoch_micros, timestamp_ntz_literal, to_micros
from civiclake.functions.geo import METERS_PER_DEGREE, BoundingBox
from civiclake.functions.numbers import floor_div
from civiclake.operators.joins import HotKeys, salted_join
from civiclake.operators.neighbor_search import (
    find_any_within_radius,
    find_latest_within_radius,
    is_box_within_radius,
    bounding_box_aggregates,
)
from civiclake.storage.scratch import materialize

_CELL_SIDE_PER_RADIUS = 0.7
_CELLS_PER_TILE_SIDE = 8
_RADIUS_MARGIN = 1.001
_HORIZONS_PER_PERIOD = 8

_POINT_COLUMNS = ("latitude", "longitude")
_TILE_KEYS = ("kind", "slot", "tile_row", "tile_column")
_CELL_KEYS = ("kind", "slot", "cell_row", "cell_column")


@dataclass(frozen=True)
class _Grid:
    """Two-level spatial grid. Points in a cell are within `radius` of each other; larger tiles partition the work."""

    area: BoundingBox
    radius: float

    @property
    def _cell_degrees(self) -> tuple[float, float]:
        side = self.radius * _CELL_SIDE_PER_RADIUS
        return side / METERS_PER_DEGREE, side / max(self.area.longitude_scales())

    def cell(self) -> dict[str, Column]:
        height, width = self._cell_degrees
        return {
            "cell_row": F.floor(F.col("latitude") / height),
            "cell_column": F.floor(F.col("longitude") / width),
        }

    def tile(self, latitude: Column, longitude: Column) -> dict[str, Column]:
        height, width = (
            degrees * _CELLS_PER_TILE_SIDE for degrees in self._cell_degrees
        )
        return {
            "tile_row": F.floor(latitude / height),
            "tile_column": F.floor(longitude / width),
        }

    def copy_to_tiles_in_reach(
        self, df: DataFrame, south: str, north: str, west: str, east: str
    ) -> DataFrame:
        """Replicate each row to every tile within the radius of its bounding box."""
        lat_buffer = self.radius * _RADIUS_MARGIN / METERS_PER_DEGREE
        lon_buffer = self.radius * _RADIUS_MARGIN / min(self.area.longitude_scales())
        min_tile = self.tile(F.col(south) - lat_buffer, F.col(west) - lon_buffer)
        max_tile = self.tile(F.col(north) + lat_buffer, F.col(east) + lon_buffer)
        for axis in min_tile:
            df = df.withColumn(
                axis, F.explode(F.sequence(min_tile[axis], max_tile[axis]))
            )
        return df


def latest_earlier_neighbor(
    reports: DataFrame, area: BoundingBox, radius: float, horizon: timedelta
) -> DataFrame:
    """Match each distinct report to the latest earlier report with the same kind and a different key.

    The earlier report must be within `radius` meters and at most `horizon` older; the smallest key
    breaks ties. Adds earlier_key and earlier_time, and drops reports without a match.

    Each report queries its own tile and period, and is replicated as a candidate wherever it could match.
    """
    grid = _Grid(area, radius)
    tick = F.col("tick")
    period = to_micros(horizon) * _HORIZONS_PER_PERIOD
    deduplicated = reports.distinct().withColumn("tick", epoch_micros("time"))
    group_key = _build_group_key(
        "kind",
        floor_div(tick, period),
        *grid.tile(F.col("latitude"), F.col("longitude")).values(),
    )
    since = (tick - to_micros(horizon)).alias("since")
    query_id = F.struct(*reports.columns).alias("asker")
    slots = F.sequence(
        floor_div(tick, period), floor_div(tick + to_micros(horizon), period)
    )
    replicas = grid.copy_to_tiles_in_reach(
        deduplicated, "latitude", "latitude", "longitude", "longitude"
    )
    candidates = replicas.withColumn("slot", F.explode(slots)).select(
        _build_group_key(*_TILE_KEYS), tick, "key", *_POINT_COLUMNS
    )

    matches = find_latest_within_radius(
        deduplicated.select(group_key, tick, "key", *_POINT_COLUMNS, since, query_id),
        candidates,
        radius,
    )
    earlier_time = timestamp_ntz_literal(datetime(1970, 1, 1)) + F.col(
        "found_tick"
    ) * F.lit(timedelta(microseconds=1))
    return matches.select(
        "asker.*",
        F.col("found_key").alias("earlier_key"),
        earlier_time.alias("earlier_time"),
    )


def build_proximity_edges(
    reports: DataFrame, area: BoundingBox, radius: float, gap: timedelta
) -> DataFrame:
    """Build a sparse edge list with the same connected components as all pairs within `radius` meters and `gap`.

    Reports are bucketed by kind, cell and time slot of length `gap`. Each bucket is a clique, so it is
    reduced to a star around its smallest key, and one edge is enough to connect two buckets.
    """
    grid = _Grid(area, radius)
    bucketed = reports.withColumn("tick", epoch_micros("time"))
    bucketed = bucketed.withColumns(
        {"slot": floor_div(F.col("tick"), to_micros(gap)), **grid.cell()}
    )
    points = materialize(
        bucketed.groupBy(*_CELL_KEYS, *_POINT_COLUMNS).agg(
            F.min("key").alias("least_key"),
            F.max("key").alias("greatest_key"),
            F.min("tick").alias("first"),
            F.max("tick").alias("last"),
        ),
        "spots",
    )
    buckets = points.groupBy(*_CELL_KEYS).agg(
        F.min("least_key").alias("hub"),
        (F.min("least_key") != F.max("greatest_key")).alias("shared"),
        F.min("first").alias("first"),
        *bounding_box_aggregates(),
    )
    members = bucketed.select(*_CELL_KEYS, "key").distinct()
    hubs = buckets.where("shared").select(*_CELL_KEYS, "hub")
    star_edges = (
        HotKeys.among(bucketed, _CELL_KEYS)
        .join(members, hubs, _CELL_KEYS, spread="key")
        .select("key", "hub")
    )
    return star_edges.union(
        _build_cross_bucket_edges(points, buckets, grid, to_micros(gap))
    ).distinct()


def _build_cross_bucket_edges(
    points: DataFrame, buckets: DataFrame, grid: _Grid, gap_micros: int
) -> DataFrame:
    """Link each point to every later bucket that has a point within the radius and time gap.

    Each point is joined to the buckets around its tile, whose number is bounded by the grid. Bounding
    boxes prune most of them, and a radius search checks the rest.
    """
    nearby_buckets = grid.copy_to_tiles_in_reach(
        buckets, "south", "north", "west", "east"
    ).select(
        "kind",
        "tile_row",
        "tile_column",
        F.struct(*buckets.drop("kind", "shared").columns).alias("box"),
        F.explode(F.array("slot", F.col("slot") - 1)).alias("slot"),
    )
    target_keys = [F.col(f"box.{name}") for name in _CELL_KEYS[1:]]
    is_later_within_gap = (F.struct(*target_keys) > F.struct(*_CELL_KEYS[1:])) & (
        F.col("box.first") - F.col("last") <= gap_micros
    )
    tiled = points.withColumns(grid.tile(F.col("latitude"), F.col("longitude")))
    point_bucket_pairs = salted_join(
        tiled, nearby_buckets, _TILE_KEYS, spread=F.xxhash64(*_POINT_COLUMNS)
    )
    queries = point_bucket_pairs.where(
        is_later_within_gap & is_box_within_radius(F.col("box"), grid.radius)
    ).select(
        _build_group_key("kind", *target_keys),
        (F.col("last") + gap_micros + 1).alias("tick"),
        F.lit(None).cast(points.schema["least_key"].dataType).alias("key"),
        *_POINT_COLUMNS,
        F.col("box.first").alias("since"),
        F.struct(
            "least_key",
            "box.hub",
            "slot",
            *_POINT_COLUMNS,
            _build_group_key("kind", *target_keys),
        ).alias("asker"),
    )
    candidates = points.select(
        _build_group_key(*_CELL_KEYS),
        F.col("first").alias("tick"),
        F.col("least_key").alias("key"),
        *_POINT_COLUMNS,
    )
    return find_any_within_radius(
        materialize(queries, "prospects"), candidates, grid.radius
    ).select("asker.least_key", "asker.hub")


def _build_group_key(kind: str, *indices: str | Column) -> Column:
    return F.concat_ws(" ", *indices, kind).alias("group")
