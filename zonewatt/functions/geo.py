"""Geospatial distance expressions.

Points are also converted to 3D Cartesian coordinates, where a cubic grid needs no special handling
at the poles or the antimeridian, and Euclidean distance increases with great-circle distance.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

from zonewatt.functions.numbers import sum_columns

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""

    def haversine(degrees: Column) -> Column:
        return sin(radians(degrees) / 2) ** 2

    cos_lat_product = cos(radians(lat1)) * cos(radians(lat2))
    hav_angle = haversine(lat2 - lat1) + cos_lat_product * haversine(lon2 - lon1)
    return 2 * EARTH_RADIUS_KM * asin(least(sqrt(hav_angle), lit(1.0)))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def position_km(lat: Column, lon: Column) -> dict[str, Column]:
    """Return the Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def grid_cell(cell_size_km: float) -> Column:
    """Return the grid cell containing a row's position. Halving the size yields nested cells."""
    return struct(*(floor(col(axis) / cell_size_km).alias(axis) for axis in AXES))


def _box(low: Callable[[str], Column], high: Callable[[str], Column]) -> Column:
    return struct(
        struct(*(low(axis).alias(axis) for axis in AXES)).alias("low"),
        struct(*(high(axis).alias(axis) for axis in AXES)).alias("high"),
    )


def point_box() -> Column:
    """Return a zero-size bounding box at a row's position."""
    return _box(col, col)


def bounding_box() -> Column:
    """Aggregate positions into their minimum axis-aligned bounding box."""
    return _box(F.min, F.max)


def min_box_distance(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance between points in two bounding boxes."""
    gaps = (
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0.0)
        )
        for axis in AXES
    )
    return sqrt(sum_columns(gap * gap for gap in gaps))


def max_box_distance(a: Column, b: Column) -> Column:
    """Return an upper bound on the distance between points in two bounding boxes."""
    spans = (
        greatest(a["high"][axis] - b["low"][axis], b["high"][axis] - a["low"][axis])
        for axis in AXES
    )
    return sqrt(sum_columns(span * span for span in spans))
