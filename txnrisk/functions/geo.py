"""Grid cells and great-circle distance, as native expressions (no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def geo_grid(col: Column, digits: int = 2) -> Column:
    """Round a coordinate half-up to a grid of 10^-digits degrees."""
    return F.round(col, digits)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius: float = EARTH_RADIUS_KM, default: float | None = 0.0) -> Column:
    """Great-circle distance 2R asin(sqrt(a)).

    ``a`` is clamped to 1 so rounding near antipodes cannot produce NaN. When a
    coordinate is NULL the result is ``default`` (NULL if ``default`` is None).
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2) - F.radians(lat1)
    dlmb = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dphi / 2.0), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2.0), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    dist = F.lit(2.0 * radius) * F.asin(F.sqrt(a))
    return dist if default is None else F.coalesce(dist, F.lit(float(default)))
