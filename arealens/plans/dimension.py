"""The in-scope suburb dimension, built from boundary records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.config import RegionParams
from arealens.functions import bbox_midpoint, canonical_name

BOUNDS = ("lon_min", "lat_min", "lon_max", "lat_max")

DIMENSION_COLUMNS = (
    "suburb_id",
    "suburb_name",
    "suburb_name_norm",
    "centroid_lat",
    "centroid_lon",
    "area_sqkm",
)


def has_bounds() -> Column:
    """True for shapes with a whole bounding box (records without geometry have none)."""
    cond = F.lit(True)
    for b in BOUNDS:
        cond = cond & F.col(b).isNotNull()
    return cond


def in_state_condition(region: RegionParams = RegionParams()) -> Column:
    """True for shapes with a bounding box whose state code equals the configured one."""
    return has_bounds() & (F.col("ste_code21") == F.lit(region.state))


def with_bounds(shapes: DataFrame) -> DataFrame:
    """Shapes that have a bounding box."""
    return shapes.where(has_bounds())


def in_state(shapes: DataFrame, region: RegionParams = RegionParams()) -> DataFrame:
    """Shapes with a bounding box whose state code equals the configured one exactly."""
    return shapes.where(in_state_condition(region))


def build_dimension(shapes: DataFrame, region: RegionParams = RegionParams()) -> DataFrame:
    """One row per in-state shape whose bounding-box midpoint lies in the box, edges included.

    The name key strips white space, lower-cases, removes the state qualifier and folds
    double spaces, so that typed sale localities and offence names can join to it.
    Names that fold to the same key are all kept."""
    lat = bbox_midpoint("lat_min", "lat_max")
    lon = bbox_midpoint("lon_min", "lon_max")
    return in_state(shapes, region).select(
        F.col("sal_code21").cast("string").alias("suburb_id"),
        F.col("sal_name21").alias("suburb_name"),
        canonical_name("sal_name21", region.qualifier).alias("suburb_name_norm"),
        lat.alias("centroid_lat"),
        lon.alias("centroid_lon"),
        F.col("areasqkm21").cast("double").alias("area_sqkm"),
    ).where(
        F.col("centroid_lat").between(region.lat_min, region.lat_max)
        & F.col("centroid_lon").between(region.lon_min, region.lon_max)
    )


def dimension_keys(dim: DataFrame) -> DataFrame:
    """Distinct name keys of the dimension, for membership tests."""
    return dim.select("suburb_name_norm").distinct()
