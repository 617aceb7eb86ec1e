"""Great-circle distance as a native Column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in metres; the inner term is capped at 1 so ``asin`` stays real.

    NULL when any coordinate is NULL.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    capped = F.when(h > 1.0, F.lit(1.0)).otherwise(h)  # NULL stays NULL, unlike least()
    return F.lit(2 * radius_km * 1000.0) * F.asin(F.sqrt(capped))
