"""Great-circle geometry and web-map tiles as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres (IUGG), used for every haversine distance.
EARTH_RADIUS_M = 6371008.8
# Web Mercator latitude limit in degrees.
MERCATOR_MAX_LAT = 85.0511


def haversine_m(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def haversine_sql(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """The same distance as a SQL expression, for use inside higher-order lambdas."""
    return (
        f"{2 * EARTH_RADIUS_M!r} * asin(least(1.0, sqrt(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lng2}) - radians({lng1})) / 2), 2))))"
    )


def valid_point_sql(p: str) -> str:
    """SQL test that ``p`` is an array of exactly two non-null numbers."""
    return f"({p} IS NOT NULL AND size({p}) = 2 AND {p}[0] IS NOT NULL AND {p}[1] IS NOT NULL)"


def tile_xy(lat: Column, lng: Column, zoom: int = 12) -> tuple[Column, Column]:
    """Web-Mercator tile indices at ``zoom``, clamped to the valid range."""
    n = float(2 ** zoom)
    lat_r = F.radians(lat)
    x = F.floor((lng + 180.0) / 360.0 * n)
    y = F.floor((F.lit(1.0) - F.log(F.tan(lat_r) + F.lit(1.0) / F.cos(lat_r)) / math.pi) / 2.0 * n)
    top = int(n) - 1
    def clamp(c):
        return F.greatest(F.lit(0), F.least(F.lit(top), c.cast("int")))
    return clamp(x), clamp(y)
