"""Geospatial expressions using 3D Cartesian coordinates, in kilometres.

A grid over x, y and z has no discontinuity at the antimeridian and no distortion at the poles, and
chord distance increases monotonically with great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, expr, least, lit

EARTH_RADIUS_KM = 6371
AXES = ("x", "y", "z")

_Z_ORDER_STEPS = 2**31 - 1


def to_cartesian(latitude: str, longitude: str) -> Column:
    """Convert coordinates to an ``(x, y, z)`` struct, normalising longitude at the poles and the antimeridian."""
    lat_rad = f"radians({latitude})"
    lon_rad = f"radians(CASE WHEN abs({latitude}) = 90 THEN 0 WHEN {longitude} = -180 THEN 180 ELSE {longitude} END)"
    unit_vector = (
        f"cos({lat_rad}) * cos({lon_rad})",
        f"cos({lat_rad}) * sin({lon_rad})",
        f"sin({lat_rad})",
    )
    return _build_xyz_struct(
        *(f"{EARTH_RADIUS_KM} * {component}" for component in unit_vector)
    )


def chord_distance(point_a: str, point_b: str) -> Column:
    """Return the Euclidean distance between two points."""
    dx, dy, dz = (f"{point_a}.{axis} - {point_b}.{axis}" for axis in AXES)
    return expr(f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}) + ({dz}) * ({dz}))")


def arc_to_chord(distance_km: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return (
        2 * EARTH_RADIUS_KM * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
    )


def great_circle_km(point_a: str, point_b: str) -> Column:
    """Return the great-circle distance between two points, in kilometres."""
    diameter = 2 * EARTH_RADIUS_KM
    return asin(least(chord_distance(point_a, point_b) / diameter, lit(1.0))) * diameter


def grid_cell(point: str, cell_size: str) -> Column:
    """Return the cubic grid cell containing a point. ``cell_size`` is a SQL expression for the edge length."""
    return _build_xyz_struct(
        *(f"floor({point}.{axis} / ({cell_size}))" for axis in AXES)
    )


def grid_cells_within(point: str, radius: str, cell_size: str) -> Column:
    """Return all grid cells that may contain points within ``radius`` of ``point``."""

    def build_axis_range(axis: str) -> str:
        start, end = (
            f"floor(({point}.{axis} {sign} ({radius})) / ({cell_size}))"
            for sign in "-+"
        )
        return f"sequence({start}, {end})"

    x, y, z = map(build_axis_range, AXES)
    return expr(
        f"flatten(flatten(transform({x}, x -> transform({y}, y -> transform({z}, z -> struct(x, y, z))))))"
    )


def z_order_index(latitude: str, longitude: str) -> Column:
    """Compute the Z-order (Morton) index. Points with close indices are usually close geographically."""

    def spread_bits(fraction: str) -> str:
        # Parsing binary digits as base 4 inserts a zero between the bits, ready for interleaving.
        return f"bigint(conv(bin(bigint(({fraction}) * {_Z_ORDER_STEPS})), 4, 10))"

    return expr(
        f"2 * {spread_bits(f'({latitude} + 90) / 360')} + {spread_bits(f'({longitude} + 180) / 360')}"
    )


def _build_xyz_struct(*expressions: str) -> Column:
    return expr(
        f"struct({', '.join(f'{expression} AS {axis}' for expression, axis in zip(expressions, AXES))})"
    )
