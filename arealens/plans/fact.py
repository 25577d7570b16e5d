"""The suburb fact: every metric joined per suburb, four raw pillars and their 0-100 scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.config import FactParams
from arealens.functions import row_mean
from arealens.operators.stats import with_clipped_scores, with_zscores

STAR_COLUMNS = (
    "suburb_id",
    "suburb_name",
    "centroid_lat",
    "centroid_lon",
    "area_sqkm",
    "total_pop",
    "median_hhd_inc_weekly",
    "median_rent_weekly",
    "median_age",
    "median_sale_price_12m",
    "n_sales_12m",
    "price_5yr_cagr",
    "offences_12mo",
    "crime_per_1000",
    "distance_km",
    "commute_minutes_cbd",
)
RAW_PILLARS = ("affordability_raw", "commute_raw", "growth_raw", "lifestyle_raw")
NORM_PILLARS = ("affordability_norm", "commute_norm", "lifestyle_norm", "growth_norm")
FACT_COLUMNS = STAR_COLUMNS + RAW_PILLARS + NORM_PILLARS

_LONGS = {"total_pop", "median_hhd_inc_weekly", "median_rent_weekly", "median_age", "n_sales_12m", "offences_12mo"}
_STRINGS = {"suburb_id", "suburb_name"}

FACT_SCHEMA = T.StructType(
    [
        T.StructField(
            c,
            T.StringType() if c in _STRINGS else T.LongType() if c in _LONGS else T.DoubleType(),
        )
        for c in FACT_COLUMNS
    ]
)


def join_star(
    dim: DataFrame,
    population: DataFrame,
    medians: DataFrame,
    growth: DataFrame,
    offences: DataFrame,
    commute: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Left-join the five suburb-grain stage tables to the dimension by suburb_id.

    With `by`, the dimension and the growth table have one row per group and suburb."""
    return (
        dim.select(*by, "suburb_id", "suburb_name", "centroid_lat", "centroid_lon", "area_sqkm")
        .join(population.select("suburb_id", "total_pop"), "suburb_id", "left")
        .join(
            medians.select("suburb_id", "median_hhd_inc_weekly", "median_rent_weekly", "median_age"),
            "suburb_id",
            "left",
        )
        .join(
            growth.select(*by, "suburb_id", "median_sale_price_12m", "n_sales_12m", "price_5yr_cagr"),
            [*by, "suburb_id"],
            "left",
        )
        .join(offences.select("suburb_id", "offences_12mo", "crime_per_1000"), "suburb_id", "left")
        .join(commute.select("suburb_id", "distance_km", "commute_minutes_cbd"), "suburb_id", "left")
        .select(*by, *STAR_COLUMNS)
    )


def with_lifestyle(star: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add z_low_crime, z_income and lifestyle_raw (mean of the non-NULL z-scores)."""
    z = with_zscores(
        star,
        {
            "z_low_crime": -F.col("crime_per_1000"),
            "z_income": F.col("median_hhd_inc_weekly").cast("double"),
        },
        by,
    )
    return z.withColumn("lifestyle_raw", row_mean(["z_low_crime", "z_income"]))


def score_pillars(star: DataFrame, p: FactParams = FactParams(), by: Sequence[str] = ()) -> DataFrame:
    """Raw and 0-100 pillars for every dimension row, priced or not; scaled within the groups `by`.

    Statistics use all suburbs, so unpriced ones still shape the commute and lifestyle
    scales; they are dropped only afterwards by `build_fact`."""
    price = F.col("median_sale_price_12m")
    raw = with_lifestyle(star, by).select(
        *by,
        *STAR_COLUMNS,
        F.try_divide(F.lit(p.budget) - price, price).alias("affordability_raw"),
        (-F.col("commute_minutes_cbd")).alias("commute_raw"),
        F.col("price_5yr_cagr").alias("growth_raw"),
        "lifestyle_raw",
    )
    scored = with_clipped_scores(
        raw,
        {
            "affordability_norm": "affordability_raw",
            "commute_norm": "commute_raw",
            "lifestyle_norm": "lifestyle_raw",
            "growth_norm": "growth_raw",
        },
        p.clip_low,
        p.clip_high,
        by,
    )
    return scored.select(*by, *FACT_COLUMNS)


def build_fact(scored: DataFrame) -> DataFrame:
    """Keep suburbs with a recent median price."""
    return scored.where(F.col("median_sale_price_12m").isNotNull())
