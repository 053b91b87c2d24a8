"""Albers equal-area projection (EPSG:3577) as Spark math expressions.

EPSG:3577, GDA94 / Australian Albers: GRS80 ellipsoid (a = 6378137 m,
1/f = 298.257222101), standard parallels 18 S and 36 S, latitude of origin 0,
central meridian 132 E, no false easting or northing. Formulas follow Snyder,
Map Projections: A Working Manual (1987), for the ellipsoidal Albers projection.
EPSG:4283 and EPSG:4326 are treated as the same datum.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Albers:
    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    def _q(self, phi: float) -> float:
        e = math.sqrt(self.e2)
        s = math.sin(phi)
        return (1 - self.e2) * (s / (1 - self.e2 * s * s)
                                - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    def _m(self, phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - self.e2 * s * s)

    @property
    def constants(self) -> tuple[float, float, float]:
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        m1, m2 = self._m(p1), self._m(p2)
        q1, q2, q0 = self._q(p1), self._q(p2), self._q(p0)
        n = (m1 * m1 - m2 * m2) / (q2 - q1)
        c = m1 * m1 + n * q1
        rho0 = self.a * math.sqrt(c - n * q0) / n
        return n, c, rho0

    def forward_py(self, lon: float, lat: float) -> tuple[float, float]:
        """Plain-Python forward projection, for checks."""
        n, c, rho0 = self.constants
        rho = self.a * math.sqrt(c - n * self._q(math.radians(lat))) / n
        theta = n * math.radians(lon - self.lon0)
        return rho * math.sin(theta), rho0 - rho * math.cos(theta)

    def forward(self, lon: Column, lat: Column) -> tuple[Column, Column]:
        """Projected (x, y) metres; NULL in gives NULL out."""
        n, c, rho0 = self.constants
        e = math.sqrt(self.e2)
        s = F.sin(F.radians(lat))
        q = (1 - self.e2) * (s / (1 - self.e2 * s * s)
                             - (1 / (2 * e)) * F.log((1 - e * s) / (1 + e * s)))
        rho = self.a * F.sqrt(c - n * q) / n
        theta = n * F.radians(lon - self.lon0)
        return rho * F.sin(theta), rho0 - rho * F.cos(theta)


# EPSG:3577 parameters
AUSTRALIAN_ALBERS = Albers(a=6378137.0, inv_f=298.257222101, lat1=-18.0, lat2=-36.0, lat0=0.0, lon0=132.0)

PROJECTIONS = {3577: AUSTRALIAN_ALBERS}
SAME_AS_4326 = {4326, 4283}


def project(lon: Column, lat: Column, target: int = 3577, source: int = 4326) -> tuple[Column, Column]:
    """Project degrees in ``source`` to ``target``; unknown systems are an error."""
    if source not in SAME_AS_4326:
        raise ValueError(f"unsupported source CRS EPSG:{source}")
    if target in SAME_AS_4326:
        return lon, lat
    if target not in PROJECTIONS:
        raise ValueError(f"unsupported target CRS EPSG:{target}")
    return PROJECTIONS[target].forward(lon, lat)
