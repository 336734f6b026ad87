"""Distances, grids and map projections over the `latitude` and `longitude` columns."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METERS = 6_371_000
METERS_PER_DEGREE = math.radians(EARTH_RADIUS_METERS)
MAP_TILE_PIXELS = 256


@dataclass(frozen=True)
class BoundingBox:
    """A latitude/longitude bounding box with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float

    def contains_point(self) -> Column:
        """Return a predicate matching rows inside the box. Null or NaN coordinates never match."""
        return F.col("latitude").between(self.south, self.north) & F.col(
            "longitude"
        ).between(self.west, self.east)

    def longitude_scales(self) -> tuple[float, float]:
        """Return the minimum and maximum meters per degree of longitude within the box."""
        farthest_from_equator = max(abs(self.south), abs(self.north))
        nearest_to_equator = min(max(self.south, 0), self.north)
        return (
            METERS_PER_DEGREE * math.cos(math.radians(farthest_from_equator)),
            METERS_PER_DEGREE * math.cos(math.radians(nearest_to_equator)),
        )


WORLD_BOUNDS = BoundingBox(south=-90, north=90, west=-180, east=180)
CITY_BOUNDS = BoundingBox(south=40, north=41, west=-75, east=-73)


def grid_cell(cell_size_degrees: float) -> list[Column]:
    """Return the `lat_cell` and `lon_cell` index columns for a square grid."""
    return [
        F.floor(F.col("latitude") / cell_size_degrees).alias("lat_cell"),
        F.floor(F.col("longitude") / cell_size_degrees).alias("lon_cell"),
    ]


def distance_meters(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance in meters using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    a = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat1))
        * F.cos(F.radians(lat2))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_METERS * F.asin(F.sqrt(a))


def mercator_position() -> list[Column]:
    """Return normalized Web Mercator `x` and `y` columns, with the origin at the top left."""
    mercator_y = F.log(F.tan(math.pi / 4 + F.radians("latitude") / 2))
    return [
        ((F.col("longitude") + 180) / 360).alias("x"),
        ((1 - mercator_y / math.pi) / 2).alias("y"),
    ]
