"""Geospatial reports on request locations: point samples, density grids and hotspots."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclake.functions.geo import (
    CITY_BOUNDS,
    MAP_TILE_PIXELS,
    WORLD_BOUNDS,
    grid_cell,
    mercator_position,
)
from civiclake.functions.numbers import ceil_div
from civiclake.operators.components import with_component_totals
from civiclake.operators.sampling import stratified_sample
from civiclake.reports.filters import filter_not_null
from civiclake.storage.scratch import materialize

HEATMAP_POINTS = 10_000

# Cell IDs are in row-major order, with a row stride far larger than any grid's width.
_CELLS_PER_ROW = 2**32


def get_heatmap_points(requests: DataFrame, k: int = HEATMAP_POINTS) -> DataFrame:
    """Return up to `k` arbitrary geocoded requests. Use `sample_by_borough_and_year` for a representative sample."""
    return (
        filter_not_null(requests, "latitude", "longitude")
        .select("latitude", "longitude", "borough")
        .limit(k)
    )


def sample_by_borough_and_year(
    requests: DataFrame, sample_size: int = HEATMAP_POINTS, seed: int = 0
) -> DataFrame:
    """Sample about `sample_size` weighted points, stratified proportionally by borough and year."""
    geocoded = filter_not_null(requests, "latitude", "longitude")
    points = geocoded.select(
        "unique_key", "created_date", "borough", "latitude", "longitude"
    )
    return stratified_sample(
        points, "borough", F.year("created_date"), sample_size, seed
    )


def compute_density_grid(requests: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """Count requests with valid coordinates per grid cell."""
    return (
        requests.where(WORLD_BOUNDS.contains_point())
        .groupBy(*grid_cell(cell_degrees))
        .count()
    )


def compute_heatmap_by_zoom(
    requests: DataFrame, zooms: Sequence[int] = (11, 12, 13), bin_pixels: int = 8
) -> DataFrame:
    """Compute the request count and heat (a 3x3 binomial blur of the counts) per zoom level and square map bin."""
    max_zoom = max(zooms)
    bins_per_axis = MAP_TILE_PIXELS * 2**max_zoom / bin_pixels
    max_zoom_counts = (
        requests.where(CITY_BOUNDS.contains_point())
        .select(*mercator_position())
        .groupBy(*(F.floor(F.col(axis) * bins_per_axis).alias(axis) for axis in "xy"))
        .count()
    )

    # Zooming out one level halves the bins per axis, so requests only need to be counted at the maximum zoom.
    zoom_counts = max_zoom_counts.withColumn("zoom", F.explode(F.lit(list(zooms))))
    zoom_counts = zoom_counts.withColumns(
        {
            axis: F.call_function("shiftright", F.col(axis), max_zoom - F.col("zoom"))
            for axis in "xy"
        }
    )
    kernel = [
        F.struct(
            F.lit(dx).alias("dx"),
            F.lit(dy).alias("dy"),
            F.lit(0.25 / 2 ** (abs(dx) + abs(dy))).alias("weight"),
        )
        for dx, dy in product((-1, 0, 1), repeat=2)
    ]
    is_center = (F.col("dx") == 0) & (F.col("dy") == 0)
    return (
        zoom_counts.select("*", F.inline(F.array(*kernel)))
        .groupBy(
            "zoom",
            (F.col("x") + F.col("dx")).alias("bin_x"),
            (F.col("y") + F.col("dy")).alias("bin_y"),
        )
        .agg(
            F.sum(F.when(is_center, F.col("count")).otherwise(0)).alias("count"),
            F.sum(F.col("count") * F.col("weight")).alias("heat"),
        )
    )


def find_hotspot_regions(requests: DataFrame, cell_degrees: float = 0.002) -> DataFrame:
    """Return cells with at least the mean count, each with its region (connected component of adjacent dense cells)."""
    cells = materialize(
        requests.where(CITY_BOUNDS.contains_point())
        .groupBy(*grid_cell(cell_degrees))
        .count(),
        "cells",
    )
    threshold = cells.agg(
        ceil_div(F.sum("count"), F.greatest(F.count("*"), F.lit(1)))
    ).scalar()
    cell_id = F.col("lat_cell") * _CELLS_PER_ROW + F.col("lon_cell")
    dense_cells = cells.where(F.col("count") >= threshold).withColumn("cell", cell_id)

    # Checking only the east neighbor and the three in the next row finds each adjacent pair exactly once.
    neighbor_offsets = (1, _CELLS_PER_ROW - 1, _CELLS_PER_ROW, _CELLS_PER_ROW + 1)
    candidate_edges = dense_cells.select(
        "cell",
        F.explode(
            F.array(*(F.col("cell") + offset for offset in neighbor_offsets))
        ).alias("neighbor"),
    )
    edges = candidate_edges.join(
        dense_cells.select(F.col("cell").alias("neighbor")), "neighbor", "left_semi"
    )
    return with_component_totals(
        dense_cells,
        "cell",
        edges,
        region_lat_cell=F.min_by("lat_cell", "cell"),
        region_lon_cell=F.min_by("lon_cell", "cell"),
        region_cells=F.count("*"),
        region_count=F.sum("count"),
    ).drop("cell")
