"""Great-circle distance and commute proxy from each suburb to the city anchor."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.config import CommuteParams
from arealens.functions import commute_minutes, haversine_km, round_half_away


def stage_commute(dim: DataFrame, p: CommuteParams = CommuteParams()) -> DataFrame:
    """One row per dimension row with distance_km and commute_minutes_cbd. A projection."""
    km = haversine_km("centroid_lat", "centroid_lon", p.anchor_lat, p.anchor_lon, p.radius_km)
    return dim.select(
        "suburb_id",
        "suburb_name",
        "centroid_lat",
        "centroid_lon",
        km.alias("distance_km"),
    ).withColumn("commute_minutes_cbd", commute_minutes("distance_km", p.minutes_per_km))


def _display(df: DataFrame) -> DataFrame:
    return df.select(
        "suburb_id",
        "suburb_name",
        round_half_away("distance_km", 2).alias("distance_km"),
        round_half_away("commute_minutes_cbd", 1).alias("commute_minutes_cbd"),
    )


def nearest(commute: DataFrame, k: int = 5) -> DataFrame:
    """The k suburbs with the smallest unrounded distance, ties by id."""
    top = commute.orderBy(F.col("distance_km").asc_nulls_last(), F.col("suburb_id").asc()).limit(k)
    return _display(top)


def farthest(commute: DataFrame, k: int = 5) -> DataFrame:
    """The k suburbs with the largest unrounded distance, ties by id."""
    top = commute.orderBy(F.col("distance_km").desc_nulls_last(), F.col("suburb_id").asc()).limit(k)
    return _display(top)


def lookup(commute: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose display name equals one of `names` exactly, nearest first."""
    hits = commute.where(F.col("suburb_name").isin(list(names)))
    return _display(hits.orderBy(F.col("distance_km").asc_nulls_last(), "suburb_id"))


def spread(commute: DataFrame) -> DataFrame:
    """Minimum, median and maximum commute minutes, each to one decimal place."""
    m = F.col("commute_minutes_cbd")
    return commute.agg(
        round_half_away(F.min(m), 1).alias("min_minutes"),
        round_half_away(F.median(m), 1).alias("median_minutes"),
        round_half_away(F.max(m), 1).alias("max_minutes"),
    )
