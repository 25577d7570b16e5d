"""Column statistics applied back to every row: z-scores and clipped 0-100 scales.

A statistic of all rows is a one-row aggregate used through a scalar subquery, which Spark
computes once and hands to every task; no row is joined to it and nothing is
collected to the driver. Statistics of groups are joined to their rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_statistics(df: DataFrame, statistics: Column, name: str, by: Sequence[str]) -> DataFrame:
    """Bind an aggregate, of all rows or of the row's group, to every row as column `name`."""
    if not by:
        return df.withColumn(name, df.select(statistics).scalar())
    return df.join(df.groupBy(*by).agg(statistics.alias(name)), list(by))


def with_zscores(df: DataFrame, columns: dict[str, Column], by: Sequence[str] = ()) -> DataFrame:
    """Add one z-score column per (name -> expression), over all rows or within the groups `by`.

    z = (x - mean) / population standard deviation over the non-NULL values. If that
    deviation is 0 or undefined, every row, NULL ones included, gets 0.0. A column of one
    value counts as such even where rounding leaves a tiny deviation."""
    moments = F.struct(
        *[
            F.struct(
                F.avg(e).alias("mean"), F.stddev_pop(e).alias("sd"), (F.min(e) == F.max(e)).alias("constant")
            ).alias(f"m{i}")
            for i, e in enumerate(columns.values())
        ]
    )
    # Bound once as a column so every reference reads the same computed statistic.
    out = _with_statistics(df, moments, "_moments", by)
    for i, (name, e) in enumerate(columns.items()):
        m = F.col(f"_moments.m{i}")
        sd = m["sd"]
        out = out.withColumn(
            name, F.when(sd.isNull() | (sd == 0.0) | m["constant"], F.lit(0.0)).otherwise((e - m["mean"]) / sd)
        )
    return out.drop("_moments")


def with_clipped_scores(
    df: DataFrame, columns: dict[str, str], low: float = 0.01, high: float = 0.99, by: Sequence[str] = ()
) -> DataFrame:
    """Add one 0-100 score per (output name -> input column), scaled over all rows or within the
    groups `by`.

    The input is clamped to its `low` and `high` linearly interpolated quantiles and
    scaled so the clamped extremes map to 0 and 100. An all-NULL column gives NULL;
    equal quantiles give 50.0 on every row; NULL inputs otherwise stay NULL."""
    quantiles = F.struct(
        *[F.percentile(F.col(src), [low, high]).alias(f"q{i}") for i, src in enumerate(columns.values())]
    )
    out = _with_statistics(df, quantiles, "_quantiles", by)
    for i, (name, src) in enumerate(columns.items()):
        qs = F.col(f"_quantiles.q{i}")
        lo, hi = qs[0], qs[1]
        x = F.col(src)
        clamped = F.least(F.greatest(x, lo), hi)
        out = out.withColumn(
            name,
            F.when(qs.isNull(), F.lit(None).cast("double"))
            .when(lo == hi, F.lit(50.0))
            .when(x.isNotNull(), F.lit(100.0) * (clamped - lo) / (hi - lo)),
        )
    return out.drop("_quantiles")


def rank_correlation(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Rows with both values (`n`) and the linear correlation of their ranks per group.

    Equal values share their mean rank. The correlation is NULL if either value is constant."""
    rows = F.count("*").over(Window.partitionBy(*keys))

    def from_middle(value: str) -> Column:
        # Twice the distance of the mean rank from the middle one, which is a whole number.
        below = F.rank().over(Window.partitionBy(*keys).orderBy(value))
        return (2 * below + F.count("*").over(Window.partitionBy(*keys, value)) - rows - 2).cast("double")

    ranked = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        *keys, from_middle(x).alias("_x"), from_middle(y).alias("_y")
    )
    spread = F.sqrt(F.sum(F.col("_x") * F.col("_x"))) * F.sqrt(F.sum(F.col("_y") * F.col("_y")))
    return ranked.groupBy(*keys).agg(
        F.count("*").alias("n"), F.try_divide(F.sum(F.col("_x") * F.col("_y")), spread).alias("rank_correlation")
    )


def column_coverage(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Non-NULL count of every column in one aggregate pass, as (column_name, non_null)."""
    cols = list(columns or df.columns)
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "non_null").orderBy(
        F.col("non_null").desc(), F.col("column_name").asc()
    )
