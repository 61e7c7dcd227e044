"""Geospatial helpers for a spherical Earth. Grids are 3D, so the poles and antimeridian need no special handling."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def spot() -> Column:
    """Convert `latitude` and `longitude` to Earth-centred Cartesian coordinates in kilometres."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return struct(
        *(
            (EARTH_RADIUS_KM * component).alias(axis)
            for axis, component in zip(AXES, unit_vector, strict=True)
        )
    )


def grid_cell(point: Column, cell_size_km: Column | float) -> Column:
    """Return the 3D grid cell containing a Cartesian point."""
    return struct(*(floor(point[axis] / cell_size_km).alias(axis) for axis in AXES))


def chord_km(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two Cartesian points."""
    offsets = [point_a[axis] - point_b[axis] for axis in AXES]
    return sqrt(sum(offset * offset for offset in offsets))


def arc_km(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance between two Cartesian points."""
    return (
        2
        * EARTH_RADIUS_KM
        * asin(least(chord_km(point_a, point_b) / (2 * EARTH_RADIUS_KM), lit(1.0)))
    )


def arc_to_chord_km(distance_km: float) -> float:
    return 2 * EARTH_RADIUS_KM * math.sin(distance_km / (2 * EARTH_RADIUS_KM))
