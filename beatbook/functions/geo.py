"""Coordinates and distances on a spherical earth. Coordinates are in degrees."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    atan2,
    coalesce,
    cos,
    floor,
    lit,
    nanvl,
    radians,
    sin,
    sqrt,
)

from beatbook.functions import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


def is_valid_point(lat: ColumnLike, lon: ColumnLike) -> Column:
    """Check that both coordinates are in range and non-zero (zero means unknown). Never null."""
    lat, lon = F.abs(lat), F.abs(lon)
    return coalesce((lat > 0) & (lat <= 90) & (lon > 0) & (lon <= 180), lit(False))


def haversine(
    lat1: ColumnLike,
    lon1: ColumnLike,
    lat2: ColumnLike,
    lon2: ColumnLike,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the great-circle distance between finite coordinates, in the unit of ``radius``."""

    def hav_delta(start: ColumnLike, end: ColumnLike) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) / 2), 2)

    lon_term = cos(radians(lat1)) * cos(radians(lat2)) * hav_delta(lon1, lon2)
    half_angle = asin(sqrt(F.abs(hav_delta(lat1, lat2) + lon_term)))
    # For antipodal points, floating-point error can push the sine above 1, making asin return NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * radius)


def bearing(
    lat1: ColumnLike, lon1: ColumnLike, lat2: ColumnLike, lon2: ColumnLike
) -> Column:
    """Return the initial bearing from point 1 to point 2, in radians clockwise from north."""
    lat1_rad = radians(lat1)
    lat2_rad = radians(lat2)
    delta_lon = radians(as_column(lon2) - as_column(lon1))
    north = cos(lat1_rad) * sin(lat2_rad) - sin(lat1_rad) * cos(lat2_rad) * cos(
        delta_lon
    )
    return atan2(sin(delta_lon) * cos(lat2_rad), north)


def unit_vector(lat: ColumnLike, lon: ColumnLike) -> dict[str, Column]:
    """Convert a point to Cartesian ``x``, ``y`` and ``z`` on the unit sphere."""
    lat, lon = radians(lat), radians(lon)
    return {"x": cos(lat) * cos(lon), "y": cos(lat) * sin(lon), "z": sin(lat)}


def unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Compute :func:`unit_vector` on NumPy arrays inside a task, returning one row per axis."""
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def snap_to_grid(degrees_text: ColumnLike, cells_per_degree: int = 200) -> Column:
    """Return the index of the grid line at or below a coordinate.

    The string is cast to decimal because, as a double, a point on a grid line can fall below it.
    """
    degrees = as_column(degrees_text).try_cast("decimal(33,30)")
    return floor(degrees * cells_per_degree).cast("int")
