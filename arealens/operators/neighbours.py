"""The nearest points to every point, from a grid that widens until they are certain."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.config import CommuteParams
from arealens.functions import haversine_km
from arealens.sources.store import ensure_checkpoint_dir

EVERYWHERE = 360.0


def _certain_km(lat: Column, lon: Column, size: float, radius_km: float) -> Column:
    """No point outside the cells around (lat, lon) is nearer than this."""
    below, left = F.floor(lat / size) * size, F.floor(lon / size) * size
    up_down = F.least(lat - below, below + size - lat) + size
    # Longitudes end at 180 degrees, where the grid doesn't go on at the other side.
    across = F.least(F.least(lon - left, left + size - lon) + size, 180 - F.abs(lon), F.lit(90.0))
    to_meridian = F.asin(F.cos(F.radians(lat)) * F.sin(F.radians(across)))
    return F.least(F.radians(up_down), to_meridian) * radius_km


def nearest_points(
    points: DataFrame, k: int = 5, ident: str = "suburb_id", lat: str = "centroid_lat", lon: str = "centroid_lon",
    radius_km: float = CommuteParams().radius_km, of: DataFrame | None = None,
) -> DataFrame:
    """`ident`, `position` from 1, `neighbour_id` and `distance_km` of each point's `k` nearest others.

    Points are compared with those of their grid cell and the eight around it. Those whose `k`
    nearest might lie further off are compared again with cells of twice the size. Ties go to the
    smaller id; ids are unique, and points without a place have no neighbours. With `of`, only the
    neighbours of those points are looked for, among `points`."""
    ensure_checkpoint_dir(points.sparkSession)

    def with_place(df: DataFrame) -> DataFrame:
        return df.select(F.col(ident).alias("id"), F.col(lat).alias("lat"), F.col(lon).alias("lon")).dropna().checkpoint()

    placed = with_place(points)
    n, *box = placed.agg(F.count("*"), F.min("lat"), F.max("lat"), F.min("lon"), F.max("lon")).first()
    area = max(box[1] - box[0], 1e-3) * max(box[3] - box[2], 1e-3) if n else 1.0
    # At first about k points to a cell.
    size = min(math.sqrt(area * k / n), EVERYWHERE) if n > k else EVERYWHERE
    left, settled = placed if of is None else with_place(of), None
    while True:
        last = size >= EVERYWHERE
        row, column = F.floor(F.col("lat") / size), F.floor(F.col("lon") / size)
        others = placed.select(F.col("id").alias("neighbour_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), row.alias("row"), column.alias("column"))
        around = left.withColumn("row", F.explode(F.sequence(row - 1, row + 1))).withColumn("column", F.explode(F.sequence(column - 1, column + 1)))
        km = haversine_km("lat", "lon", F.col("to_lat"), F.col("to_lon"), radius_km)
        nearest = Window.partitionBy("id").orderBy("distance_km", "neighbour_id")
        found = (
            around.join(others, ["row", "column"]).where("id != neighbour_id")
            .select("id", "lat", "lon", "neighbour_id", km.alias("distance_km"))
            .withColumn("position", F.row_number().over(nearest))
            .where(F.col("position") <= k)
        )
        # Strictly less, so that a tie from outside can't be missed.
        certain = F.col("distance_km") < _certain_km(F.col("lat"), F.col("lon"), size, radius_km)
        enough = F.lit(last) | (F.count_if(certain).over(Window.partitionBy("id")) >= k)
        found = found.withColumn("enough", enough).where("enough").select("id", "position", "neighbour_id", "distance_km").checkpoint()
        settled = found if settled is None else settled.union(found)
        left = left.join(found.select("id").distinct(), "id", "left_anti").checkpoint()
        if last or left.isEmpty():
            break
        size = min(size * 2, EVERYWHERE)
    return settled.select(F.col("id").alias(ident), F.col("position").cast("long"), "neighbour_id", "distance_km")


def filled_from_neighbours(points: DataFrame, columns: Sequence[str], k: int = 5, ident: str = "suburb_id") -> DataFrame:
    """`points` with each NULL of `columns` replaced by the mean over the `k` nearest points with a value.

    With fewer such points, all of them count; without any, the NULL stays. Filled values never fill
    others. `n_filled` counts the values filled in a row, and filled columns are doubles."""
    out = points.withColumn("n_filled", F.lit(0).cast("long"))
    for column in columns:
        known = points.where(F.col(column).isNotNull())
        near = nearest_points(known, k, ident, of=points.where(F.col(column).isNull()))
        values = known.select(F.col(ident).alias("neighbour_id"), F.col(column).cast("double").alias("_value"))
        means = near.join(values, "neighbour_id").groupBy(ident).agg(F.avg("_value").alias("_mean"))
        filled = {"n_filled": F.col("n_filled") + F.col("_mean").isNotNull().cast("long"), column: F.coalesce(F.col(column).cast("double"), "_mean")}
        out = out.join(means, ident, "left").withColumns(filled).drop("_mean")
    return out
