"""Positions: multipoint centroids in UTM zone 32N and their latitude and longitude.

The inverse transverse Mercator projection is written as Spark column
arithmetic (Krüger's series as given by Karney, "Transverse Mercator with an
accuracy of a few nanometers", J. Geodesy 85, 2011), so it runs inside
whole-stage code generation with no Python per row.  ETRS89 is taken as WGS84.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# GRS80 ellipsoid and UTM zone 32N projection parameters.
SEMI_MAJOR_AXIS = 6378137.0
FLATTENING = 1 / 298.257222101
SCALE = 0.9996
FALSE_EASTING = 500000.0
FALSE_NORTHING = 0.0
CENTRAL_MERIDIAN_DEG = 9.0

_N = FLATTENING / (2 - FLATTENING)
_RECT_RADIUS = SEMI_MAJOR_AXIS / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
# Series coefficients of the inverse projection (third order in n).
_BETA = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96,
    _N**2 / 48 + _N**3 / 15,
    17 * _N**3 / 480,
)
_DELTA = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3,
    7 * _N**2 / 3 - 8 * _N**3 / 5,
    56 * _N**3 / 15,
)


def centroid_x(points: Column | str = "points") -> Column:
    """Mean x of a point array; NULL for a NULL or empty array."""
    return _mean(points, "x")


def centroid_y(points: Column | str = "points") -> Column:
    return _mean(points, "y")


def _mean(points: Column | str, field: str) -> Column:
    points = F.col(points) if isinstance(points, str) else points
    total = F.aggregate(points, F.lit(0.0), lambda acc, p: acc + p[field])
    return F.when(F.size(points) > 0, total / F.size(points)).cast("double")


def utm32_latitude(x: Column, y: Column) -> Column:
    """Latitude (degrees) of an ETRS89 / UTM 32N position."""
    return _inverse(x, y)[0]


def utm32_longitude(x: Column, y: Column) -> Column:
    return _inverse(x, y)[1]


def _inverse(x: Column, y: Column) -> tuple[Column, Column]:
    xi = (y - F.lit(FALSE_NORTHING)) / F.lit(SCALE * _RECT_RADIUS)
    eta = (x - F.lit(FALSE_EASTING)) / F.lit(SCALE * _RECT_RADIUS)
    xi_p = xi
    eta_p = eta
    for j, beta in enumerate(_BETA, start=1):
        k = 2.0 * j
        xi_p = xi_p - F.lit(beta) * F.sin(F.lit(k) * xi) * F.cosh(F.lit(k) * eta)
        eta_p = eta_p - F.lit(beta) * F.cos(F.lit(k) * xi) * F.sinh(F.lit(k) * eta)
    chi = F.asin(F.sin(xi_p) / F.cosh(eta_p))
    lat = chi
    for j, delta in enumerate(_DELTA, start=1):
        lat = lat + F.lit(delta) * F.sin(F.lit(2.0 * j) * chi)
    lon = F.lit(math.radians(CENTRAL_MERIDIAN_DEG)) + F.atan2(F.sinh(eta_p), F.cos(xi_p))
    return F.degrees(lat), F.degrees(lon)


def utm32_sql(x: str, y: str) -> tuple[str, str]:
    """The same inverse projection as SQL text over columns ``x`` and ``y`` (for reference queries)."""
    r = SCALE * _RECT_RADIUS
    xi = f"(({y}) - {FALSE_NORTHING!r}) / {r!r}"
    eta = f"(({x}) - {FALSE_EASTING!r}) / {r!r}"
    xi_p, eta_p = xi, eta
    for j, beta in enumerate(_BETA, start=1):
        k = 2.0 * j
        xi_p = f"({xi_p} - {beta!r} * sin({k!r} * {xi}) * cosh({k!r} * {eta}))"
        eta_p = f"({eta_p} - {beta!r} * cos({k!r} * {xi}) * sinh({k!r} * {eta}))"
    chi = f"asin(sin({xi_p}) / cosh({eta_p}))"
    lat = chi
    for j, delta in enumerate(_DELTA, start=1):
        lat = f"({lat} + {delta!r} * sin({2.0 * j!r} * {chi}))"
    lon = f"({math.radians(CENTRAL_MERIDIAN_DEG)!r} + atan2(sinh({eta_p}), cos({xi_p})))"
    return f"degrees({lat})", f"degrees({lon})"
