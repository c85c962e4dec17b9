"""Circular statistics for compass directions. Angles are in degrees and averaged as unit vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    cos,
    degrees,
    floor,
    hypot,
    pmod,
    radians,
    sin,
    try_divide,
    when,
)

DECIMALS = 6

# Below this mean resultant length, the mean direction is too unstable for comparisons.
MIN_RESULTANT_LENGTH = 1e-6
# Below this length a mean vector is floating-point noise.
_ZERO_VECTOR_TOLERANCE = 1e-9


def east_component(angle: Column | str) -> Column:
    return sin(radians(angle))


def north_component(angle: Column | str) -> Column:
    return cos(radians(angle))


def vector_angle(east: Column, north: Column) -> Column:
    """Return the unrounded angle of a vector in [-180, 180]."""
    return degrees(atan2(east, north))


def bearing(mean_east: Column, mean_north: Column) -> Column:
    """Return the angle of a mean unit vector in [0, 360).

    Returns 0 when the vectors cancel out, so the result does not depend on summation order.
    """
    angle = _normalize_bearing(vector_angle(mean_east, mean_north))
    return when(hypot(mean_east, mean_north) < _ZERO_VECTOR_TOLERANCE, 0.0).otherwise(
        angle
    )


def signed_angle(east: Column, north: Column) -> Column:
    """Return the angle of a vector in (-180, 180]."""
    angle = F.round(vector_angle(east, north), DECIMALS)
    return when(angle == -180.0, 180.0).otherwise(angle)


def angular_distance(angle_a: Column, angle_b: Column) -> Column:
    """Return the shortest distance between two angles, in [0, 180]."""
    return F.abs(_signed_angle_diff(angle_b, angle_a))


def interpolate_angle(start: Column, end: Column, fraction: Column) -> Column:
    """Interpolate from `start` to `end` along the shorter arc. The result is in [0, 360)."""
    return _normalize_bearing(start + fraction * _signed_angle_diff(start, end))


def compass_sector(angle: Column, num_sectors: int) -> Column:
    """Return an angle's sector index, counting clockwise from sector 0, centred on north."""
    sector_width = 360 / num_sectors
    return pmod(floor((angle + sector_width / 2) / sector_width), num_sectors).cast(
        "int"
    )


def leave_one_out_direction(
    angle: Column, east_sum: Column, north_sum: Column, count: Column
) -> Column:
    """Compute a group's circular mean excluding `angle`, given the full group's component sums.

    Returns null if the group has no other members or their vectors cancel out.
    """
    peer_east = east_sum - east_component(angle)
    peer_north = north_sum - north_component(angle)
    resultant_length = try_divide(hypot(peer_east, peer_north), count - 1)
    return when(
        resultant_length >= MIN_RESULTANT_LENGTH, vector_angle(peer_east, peer_north)
    )


def _signed_angle_diff(start: Column, end: Column) -> Column:
    return pmod(end - start + 180.0, 360.0) - 180.0


def _normalize_bearing(angle: Column) -> Column:
    return F.round(pmod(angle, 360.0), DECIMALS) % 360.0
