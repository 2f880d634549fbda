"""Coordinate parsing and great-circle geometry as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import strip
from blotter.schema import EARTH_RADIUS_KM

# A plain decimal: optional sign, digits, optionally a point followed by digits.
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"


def plain_decimal(col: Column, stripped: bool = False) -> Column:
    """DOUBLE of a stripped text that is a plain decimal number, else null (no exponent, no suffix)."""
    s = col if stripped else strip(col)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("double"))


def valid_location(lat: Column, lon: Column) -> Column:
    """Both present, inside the globe's bounds (inclusive) and not the null island."""
    ok = (lat.isNotNull() & lon.isNotNull()
          & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
          & ~((lat == 0.0) & (lon == 0.0)))
    return F.coalesce(ok, F.lit(False))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on the mean-radius sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Cartesian (x, y, z) of a point on the unit sphere."""
    phi, lmb = F.radians(lat), F.radians(lon)
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)


def chord_for_km(eps_km: float) -> float:
    """Chord length on the unit sphere equal to a great-circle distance of ``eps_km``."""
    return 2.0 * math.sin(eps_km / (2.0 * EARTH_RADIUS_KM))
