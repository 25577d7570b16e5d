"""Geometry helpers: bounding-box midpoints and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from arealens.functions.text import col_of


def bbox_midpoint(lo: Column | str, hi: Column | str) -> Column:
    """Midpoint of one axis of a bounding box; not the polygon centroid."""
    return (col_of(lo) + col_of(hi)) / F.lit(2.0)


def haversine_km(
    lat: Column | str, lon: Column | str, anchor_lat: float | Column, anchor_lon: float | Column, radius_km: float
) -> Column:
    """Great-circle distance in km from (lat, lon) to an anchor, a fixed one or another column's.

    Differences are taken in degrees and then converted to radians. The asin argument
    is clamped to 1 so rounding just above 1 cannot produce NaN; NULL stays NULL.
    """
    lat, lon = col_of(lat), col_of(lon)
    phi1 = F.radians(lat)
    phi2 = F.radians(anchor_lat) if isinstance(anchor_lat, Column) else F.lit(math.radians(anchor_lat))
    dphi = F.radians(lat - F.lit(anchor_lat))
    dlam = F.radians(lon - F.lit(anchor_lon))
    a = F.pow(F.sin(dphi / 2.0), 2.0) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2.0), 2.0)
    root = F.sqrt(a)
    clamped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    return F.lit(radius_km) * F.lit(2.0) * F.asin(clamped)


def commute_minutes(km: Column | str, minutes_per_km: float) -> Column:
    """Commute proxy: distance times a constant number of minutes per km."""
    return col_of(km) * F.lit(minutes_per_km)
