"""Distances on the Dutch RD grid (EPSG:28992) and reprojection to WGS84 (EPSG:4326).

The conversion follows IOGP Guidance Note 7-2 and uses built-in arithmetic only.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asin,
    atan2,
    atanh,
    col,
    cos,
    degrees,
    hypot,
    sin,
    sqrt,
    tanh,
)


@dataclass(frozen=True)
class Ellipsoid:
    """A reference ellipsoid, defined by semi-major axis ``a`` in metres and inverse flattening."""

    a: float
    inverse_flattening: float

    @property
    def b(self) -> float:
        """The semi-minor axis."""
        return self.a * (1 - 1 / self.inverse_flattening)

    @property
    def e2(self) -> float:
        """The square of the eccentricity."""
        return 1 - (self.b / self.a) ** 2


# Published RD projection parameters and the Helmert (position vector) transformation to WGS84.
BESSEL_1841 = Ellipsoid(6377397.155, 299.1528128)
WGS84 = Ellipsoid(6378137.0, 298.257223563)
ORIGIN_LATITUDE = math.radians(52.15616055555555)
ORIGIN_LONGITUDE = math.radians(5.38763888888889)
SCALE = 0.9999079
FALSE_EASTING = 155000.0
FALSE_NORTHING = 463000.0
SHIFT_METRES = (565.417, 50.3319, 465.552)
ROTATION_ARC_SECONDS = (-0.398957, 0.343988, -1.8774)
SCALE_CHANGE_PPM = 4.0725

# Each iteration divides the error by about 400, so six are enough for double precision.
_LATITUDE_ITERATIONS = 6


def has_coordinates(x: Column, y: Column) -> Column:
    """Check whether both coordinates are set. Providers use both 0 and null for "unknown"."""
    return (x > 0) & (y > 0)


def grid_distance(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Return the Euclidean distance in grid metres; exact when it is a whole number."""
    dx = x1.cast("double") - x2
    dy = y1.cast("double") - y2
    return sqrt(dx * dx + dy * dy)


def reproject(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Add WGS84 ``lon`` and ``lat`` in degrees; both are null if either RD coordinate is null."""
    wgs84_df = _to_wgs84(_shift_datum(_to_geocentric(_unproject(df, x_col, y_col))))
    return wgs84_df.select(*df.columns, "lon", "lat")


def _unproject(df: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Invert the double stereographic projection: plane to conformal sphere to ellipsoid."""
    e2 = BESSEL_1841.e2
    e = math.sqrt(e2)
    sin_origin = math.sin(ORIGIN_LATITUDE)
    diameter = 2 * SCALE * BESSEL_1841.b / (1 - e2 * sin_origin**2)
    conformal_factor = math.sqrt(1 + e2 * math.cos(ORIGIN_LATITUDE) ** 4 / (1 - e2))
    sin_centre = sin_origin / conformal_factor
    cos_centre = math.sqrt(1 - sin_centre**2)
    origin_isometric = math.atanh(sin_origin) - e * math.atanh(e * sin_origin)

    east = (col(x_col) - FALSE_EASTING) / diameter
    north = (col(y_col) - FALSE_NORTHING) / diameter
    radius_sq = east * east + north * north
    sin_conformal_lat = ((1 - radius_sq) * sin_centre + 2 * cos_centre * north) / (
        1 + radius_sq
    )
    delta_longitude = atan2(
        2 * east, (1 - radius_sq) * cos_centre - 2 * sin_centre * north
    )
    delta_isometric = atanh(sin_conformal_lat) - math.atanh(sin_centre)
    df = df.withColumns(
        {
            "_longitude": ORIGIN_LONGITUDE + delta_longitude / conformal_factor,
            "_isometric": origin_isometric + delta_isometric / conformal_factor,
        }
    )

    sin_latitude = tanh("_isometric")
    for _ in range(_LATITUDE_ITERATIONS):
        sin_latitude = tanh(col("_isometric") + e * atanh(e * sin_latitude))
    return df.withColumn("_latitude", asin(sin_latitude))


def _to_geocentric(df: DataFrame) -> DataFrame:
    sin_latitude = sin("_latitude")
    normal_radius = BESSEL_1841.a / sqrt(
        1 - BESSEL_1841.e2 * sin_latitude * sin_latitude
    )
    axis_distance = normal_radius * cos("_latitude")
    return df.withColumns(
        {
            "_x": axis_distance * cos("_longitude"),
            "_y": axis_distance * sin("_longitude"),
            "_z": normal_radius * (1 - BESSEL_1841.e2) * sin_latitude,
        }
    )


def _shift_datum(df: DataFrame) -> DataFrame:
    x, y, z = col("_x"), col("_y"), col("_z")
    dx, dy, dz = SHIFT_METRES
    rx, ry, rz = (math.radians(angle / 3600) for angle in ROTATION_ARC_SECONDS)
    scale = 1 + SCALE_CHANGE_PPM / 1e6
    return df.withColumns(
        {
            "_x": dx + scale * (x - rz * y + ry * z),
            "_y": dy + scale * (y + rz * x - rx * z),
            "_z": dz + scale * (z - ry * x + rx * y),
        }
    )


def _to_wgs84(df: DataFrame) -> DataFrame:
    """Convert geocentric coordinates to degrees using Bowring's closed-form formula."""
    a, b, e2 = WGS84.a, WGS84.b, WGS84.e2
    z = col("_z")
    axis_distance = hypot("_x", "_y")
    parametric_latitude = atan2(z * a, axis_distance * b)
    latitude = atan2(
        z + e2 / (1 - e2) * b * sin(parametric_latitude) ** 3,
        axis_distance - e2 * a * cos(parametric_latitude) ** 3,
    )
    return df.withColumns({"lon": degrees(atan2("_y", "_x")), "lat": degrees(latitude)})
