"""Grid coordinates in metres back to longitude and latitude, as Spark expressions.

EPSG:3577 is the Albers grid of ``projection``; EPSG:28355 and 28356 are transverse Mercator grids (GRS80, scale
0.9996, 500,000 m east and 10,000,000 m north of the true origin, central meridians 147 E and 153 E). The transverse
Mercator inverse is Krueger's series in the third flattening (Karney, Transverse Mercator with an accuracy of a few
nanometers, 2011), to the fourth order: exact to well below a millimetre inside a zone.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from geotrack.functions.projection import AUSTRALIAN_ALBERS, SAME_AS_4326

CENTRAL_MERIDIANS = {28355: 147.0, 28356: 153.0}
SCALE, EAST, NORTH = 0.9996, 500_000.0, 10_000_000.0
KNOWN_SRIDS = sorted({*SAME_AS_4326, 3577, *CENTRAL_MERIDIANS})


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body``, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _position(lon: Column, lat: Column) -> Column:
    return F.struct(F.degrees(lon).alias("x"), F.degrees(lat).alias("y"))


def from_albers(x: Column, y: Column) -> Column:
    """``struct<x, y>`` in degrees of a position on the Albers grid."""
    grid = AUSTRALIAN_ALBERS
    n, c, rho0 = grid.constants
    e2, e, side = grid.e2, math.sqrt(grid.e2), math.copysign(1.0, n)
    q_pole = 1 - (1 - e2) / (2 * e) * math.log((1 - e) / (1 + e))
    q = (c - (x * x + (rho0 - y) * (rho0 - y)) * (n / grid.a) ** 2) / n

    def newton(q: Column, phi: Column) -> Column:
        def step(s: Column) -> Column:
            rest = q / (1 - e2) - s / (1 - e2 * s * s) + F.log((1 - e * s) / (1 + e * s)) / (2 * e)
            return phi + (1 - e2 * s * s) * (1 - e2 * s * s) / (2 * F.cos(phi)) * rest
        return let(F.sin(phi), step)

    def latitude(q: Column) -> Column:
        return let(let(F.asin(q / q_pole), lambda b: b + (e2 / 3 + 31 * e2 ** 2 / 180) * F.sin(2 * b)),
                   lambda first: let(newton(q, first), lambda second: newton(q, second)))

    lon = math.radians(grid.lon0) + F.atan2(side * x, side * (rho0 - y)) / n
    return _position(lon, let(q, latitude))


def from_transverse_mercator(x: Column, y: Column, central_meridian: float) -> Column:
    """``struct<x, y>`` in degrees of a position on a transverse Mercator grid of the southern hemisphere."""
    n = 1 / (2 * AUSTRALIAN_ALBERS.inv_f - 1)
    radius = AUSTRALIAN_ALBERS.a / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    to_sphere = (n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360, n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
                 17 * n ** 3 / 480 - 37 * n ** 4 / 840, 4397 * n ** 4 / 161280)
    to_ellipsoid = (2 * n - 2 * n ** 2 / 3 - 2 * n ** 3 + 116 * n ** 4 / 45, 7 * n ** 2 / 3 - 8 * n ** 3 / 5 - 227 * n ** 4 / 45,
                    56 * n ** 3 / 15 - 136 * n ** 4 / 35, 4279 * n ** 4 / 630)

    def position(at: Column) -> Column:
        up, along = at["up"], at["along"]
        for j, k in enumerate(to_sphere, 1):
            up = up - k * F.sin(2 * j * at["up"]) * F.cosh(2 * j * at["along"])
            along = along - k * F.cos(2 * j * at["up"]) * F.sinh(2 * j * at["along"])
        return let(F.struct(up.alias("up"), along.alias("along")), on_sphere)

    def on_sphere(at: Column) -> Column:
        lon = math.radians(central_meridian) + F.atan2(F.sinh(at["along"]), F.cos(at["up"]))
        return let(F.asin(F.sin(at["up"]) / F.cosh(at["along"])), lambda chi: _position(
            lon, chi + sum(k * F.sin(2 * j * chi) for j, k in enumerate(to_ellipsoid, 1))))

    return let(F.struct(((y - NORTH) / (SCALE * radius)).alias("up"), ((x - EAST) / (SCALE * radius)).alias("along")), position)


def to_degrees(vertex: Column, srid: Column) -> Column:
    """A vertex ``struct<x, y>`` in one of ``KNOWN_SRIDS`` as longitude and latitude; null for other systems."""
    x, y = vertex["x"], vertex["y"]
    out = F.when(srid.isin(*SAME_AS_4326), vertex).when(srid == 3577, from_albers(x, y))
    for code, meridian in CENTRAL_MERIDIANS.items():
        out = out.when(srid == code, from_transverse_mercator(x, y, meridian))
    return out
