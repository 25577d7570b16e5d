"""Jobs that weight the pillar scores of the fact into composites, ranks and shortlists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.config import DEFAULT_AS_OF, PipelineParams, ShortlistParams, Weights
from arealens.jobs.common import stored_fact
from arealens.jobs.fact import FACT_SQL
from arealens.operators import scoring

_COMPOSITE_SQL = (
    "(0.35e0 * coalesce(affordability_norm, 0) + 0.2e0 * coalesce(commute_norm, 0)"
    " + 0.25e0 * coalesce(lifestyle_norm, 0) + 0.2e0 * coalesce(growth_norm, 0))"
)
RANKED_SQL = f"""
SELECT r.*, CAST(rank() OVER (ORDER BY composite DESC) AS BIGINT) AS rank
FROM (SELECT f.*, {_COMPOSITE_SQL} / greatest(0.35e0 + 0.2e0 + 0.25e0 + 0.2e0, 1e-6) AS composite
      FROM ({FACT_SQL}) f) r
"""
PASSING_SQL = f"""
SELECT * FROM ({RANKED_SQL}) x
WHERE coalesce(median_sale_price_12m <= 1200000e0, false) AND coalesce(total_pop >= 500, false)
"""

COMPOSITE_RANKING_SQL = f"SELECT suburb_id, suburb_name, composite, rank FROM ({RANKED_SQL}) x"

RESCORED_FACT_SQL = f"""
SELECT suburb_id, suburb_name, composite, CAST(rank() OVER (ORDER BY composite DESC) AS BIGINT) AS rank,
       coalesce(median_sale_price_12m <= 1200000e0, false) AND coalesce(total_pop >= 500, false) AS passes
FROM (SELECT *, (0.2e0 * coalesce(affordability_norm, 0) + 0.2e0 * coalesce(commute_norm, 0)
                 + 0.5e0 * coalesce(lifestyle_norm, 0) + 0.2e0 * coalesce(growth_norm, 0)) / 1.1e0 AS composite
      FROM ({FACT_SQL}) f) x
"""

SUBURB_SHORTLIST_SQL = f"""
SELECT suburb_id, rank, suburb_name, composite, affordability_norm, commute_norm, lifestyle_norm,
       growth_norm, median_sale_price_12m, commute_minutes_cbd, crime_per_1000, price_5yr_cagr
FROM ({PASSING_SQL}) p ORDER BY composite DESC, suburb_id LIMIT 20
"""

WEIGHTED_SUM_SQL = f"SELECT suburb_id, suburb_name, {_COMPOSITE_SQL} AS score FROM ({FACT_SQL}) f"

BUDGET_PREVIEW_SQL = f"""
SELECT suburb_id, suburb_name, median_sale_price_12m, commute_minutes_cbd, crime_per_1000,
       price_5yr_cagr, {_COMPOSITE_SQL} AS composite
FROM ({FACT_SQL}) f WHERE median_sale_price_12m <= 1200000e0
ORDER BY composite DESC, suburb_id LIMIT 10
"""

NAME_GROUPED_COMPOSITE_SQL = f"""
WITH g AS (
  SELECT suburb_name,
         (0.35e0 * avg(affordability_norm) + 0.2e0 * avg(commute_norm)
          + 0.25e0 * avg(lifestyle_norm) + 0.2e0 * avg(growth_norm)) / (0.35e0 + 0.2e0 + 0.25e0 + 0.2e0)
             AS composite,
         0.35e0 + 0.2e0 + 0.25e0 + 0.2e0 AS weight_sum
  FROM ({FACT_SQL}) f GROUP BY suburb_name
), r AS (
  SELECT *, CAST(rank() OVER (ORDER BY composite DESC) AS BIGINT) AS rank FROM g WHERE composite IS NOT NULL
)
SELECT * FROM r WHERE rank <= 20
"""

UNDER_BUDGET_FLAGS_SQL = f"""
SELECT suburb_id, suburb_name, median_sale_price_12m, median_sale_price_12m <= 1200000e0 AS under_budget
FROM ({FACT_SQL}) f
"""

SHORTLIST_KPIS_SQL = f"""
WITH p AS ({PASSING_SQL}),
t AS (SELECT * FROM p ORDER BY composite DESC, suburb_id LIMIT 5)
SELECT (SELECT count(*) FROM p) AS n_in_scope,
       (SELECT suburb_name FROM t ORDER BY composite DESC, suburb_id LIMIT 1) AS top_suburb,
       (SELECT max(composite) FROM t) AS top_score,
       (SELECT median(median_sale_price_12m) FROM t) AS median_price,
       (SELECT median(commute_minutes_cbd) FROM t) AS median_commute
"""

MAP_POINTS_SQL = f"""
SELECT suburb_id, suburb_name, centroid_lat, centroid_lon, composite, rank, median_sale_price_12m,
       commute_minutes_cbd, crime_per_1000, price_5yr_cagr
FROM ({PASSING_SQL}) p
WHERE centroid_lat IS NOT NULL AND centroid_lon IS NOT NULL AND composite IS NOT NULL
"""

_MEASURES = (
    "composite",
    "affordability_norm",
    "commute_norm",
    "lifestyle_norm",
    "growth_norm",
    "median_sale_price_12m",
    "commute_minutes_cbd",
)

MEASURE_PAIRS_SQL = f"""
SELECT suburb_id, rank, suburb_name, measure, value FROM (
  {" UNION ALL ".join(f"SELECT suburb_id, rank, suburb_name, '{m}' AS measure, CAST({m} AS DOUBLE) AS value FROM ({SUBURB_SHORTLIST_SQL}) s" for m in _MEASURES)}
) u
"""


def _fact(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return stored_fact(spark, tables_dir, PipelineParams(as_of=as_of))


def composite_ranking(
    spark: SparkSession,
    tables_dir: str,
    weights: Weights = Weights(),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Composite and competition rank of every fact suburb under one weight setting."""
    return scoring.ranked(_fact(spark, tables_dir, as_of), weights).select(
        "suburb_id", "suburb_name", "composite", "rank"
    )


def rescore_stored_fact(
    spark: SparkSession,
    tables_dir: str,
    weights: Weights = Weights(aff=0.2, com=0.2, lif=0.5, gro=0.2),
    filters: ShortlistParams = ShortlistParams(),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Every fact suburb under a caller's weights, and whether it passes the caller's filters.

    Reads the stored fact; raw sales are read only when there is none of the present tables."""
    passes = scoring.passes_filters(filters.under_budget, filters.budget, filters.min_pop)
    return scoring.ranked(_fact(spark, tables_dir, as_of), weights).select(
        "suburb_id", "suburb_name", "composite", "rank", passes.alias("passes")
    )


def suburb_shortlist(
    spark: SparkSession,
    tables_dir: str,
    weights: Weights = Weights(),
    params: ShortlistParams = ShortlistParams(),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The k best suburbs after ranking the whole fact and applying the filters."""
    return scoring.shortlist(_fact(spark, tables_dir, as_of), weights, params)


def weighted_sum_scores(
    spark: SparkSession,
    tables_dir: str,
    weights: Weights = Weights(),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Unnormalised weighted sum of the pillar scores for every fact suburb."""
    return _fact(spark, tables_dir, as_of).select(
        "suburb_id", "suburb_name", scoring.weighted_sum(weights).alias("score")
    )


def budget_preview_top10(
    spark: SparkSession,
    tables_dir: str,
    weights: Weights = Weights(),
    budget: float = 1_200_000.0,
    k: int = 10,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """The k best suburbs within budget by weighted sum, with no population floor."""
    fact = _fact(spark, tables_dir, as_of).where(F.col("median_sale_price_12m") <= F.lit(float(budget)))
    scored = fact.withColumn("composite", scoring.weighted_sum(weights))
    return scoring.top_by(scored, "composite", k).select(
        "suburb_id",
        "suburb_name",
        "median_sale_price_12m",
        "commute_minutes_cbd",
        "crime_per_1000",
        "price_5yr_cagr",
        "composite",
    )


def name_grouped_composite(
    spark: SparkSession,
    tables_dir: str,
    weights: Weights = Weights(),
    under_budget: bool = False,
    budget: float = 1_200_000.0,
    k: int = 20,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Composite of pillar averages per suburb name, ranked and cut at rank k."""
    return scoring.grouped_composite(_fact(spark, tables_dir, as_of), weights, under_budget, budget, k)


def under_budget_flags(
    spark: SparkSession, tables_dir: str, budget: float = 1_200_000.0, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Whether each fact suburb's recent median price is within budget (NULL if unknown)."""
    return _fact(spark, tables_dir, as_of).select(
        "suburb_id",
        "suburb_name",
        "median_sale_price_12m",
        (F.col("median_sale_price_12m") <= F.lit(float(budget))).alias("under_budget"),
    )


def kpis_of(passing: DataFrame, k: int = 5) -> DataFrame:
    """One row: passing rows, and the best suburb, best score and median price and commute
    of the k best. With no passing row the count is 0 and the rest NULL."""
    top = scoring.top_by(passing, "composite", k)
    n = passing.agg(F.count(F.lit(1))).scalar()
    return top.agg(
        F.min_by("suburb_name", F.struct(-F.col("composite"), F.col("suburb_id"))).alias("top_suburb"),
        F.max("composite").alias("top_score"),
        F.median("median_sale_price_12m").cast("double").alias("median_price"),
        F.median("commute_minutes_cbd").cast("double").alias("median_commute"),
    ).select(n.alias("n_in_scope"), "top_suburb", "top_score", "median_price", "median_commute")


def shortlist_kpis(
    spark: SparkSession,
    tables_dir: str,
    weights: Weights = Weights(),
    params: ShortlistParams = ShortlistParams(),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Summary of the filtered shortlist: size, best suburb, top-five medians."""
    passing = scoring.filtered(scoring.ranked(_fact(spark, tables_dir, as_of), weights), params)
    return kpis_of(passing)


def map_points(
    spark: SparkSession,
    tables_dir: str,
    weights: Weights = Weights(),
    params: ShortlistParams = ShortlistParams(),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Every filtered suburb with coordinates and a score, for the score map."""
    passing = scoring.filtered(scoring.ranked(_fact(spark, tables_dir, as_of), weights), params)
    return passing.where(
        F.col("centroid_lat").isNotNull() & F.col("centroid_lon").isNotNull() & F.col("composite").isNotNull()
    ).select(
        "suburb_id",
        "suburb_name",
        "centroid_lat",
        "centroid_lon",
        "composite",
        "rank",
        "median_sale_price_12m",
        "commute_minutes_cbd",
        "crime_per_1000",
        "price_5yr_cagr",
    )


def measure_pairs(
    spark: SparkSession,
    tables_dir: str,
    weights: Weights = Weights(),
    params: ShortlistParams = ShortlistParams(),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Seven shortlist measures per ranked suburb as (measure, value) rows."""
    short = suburb_shortlist(spark, tables_dir, weights, params, as_of)
    wide = short.select("suburb_id", "rank", "suburb_name", *[F.col(m).cast("double").alias(m) for m in _MEASURES])
    return wide.unpivot(["suburb_id", "rank", "suburb_name"], list(_MEASURES), "measure", "value")
