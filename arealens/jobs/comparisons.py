"""Jobs that compare suburbs, or names, with each other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.config import DEFAULT_AS_OF, PILLARS, PipelineParams, ShortlistParams, Weights
from arealens.functions import simple_name_key
from arealens.jobs.common import memory_pipeline, stored_fact
from arealens.jobs.fact import FACT_SQL, STAR_SQL
from arealens.jobs.reports import OFFENCE_NAME_GAPS_SQL, UNMATCHED_LOCALITIES_SQL, offence_name_gaps, unmatched_localities
from arealens.jobs.scoring import RANKED_SQL
from arealens.jobs.staging import DIMENSION_SQL, PRICE_GROWTH_SQL, WHITESPACE_SQL
from arealens.operators.level_shifts import steady_stretches
from arealens.operators.name_matching import comparable_name, similar_names
from arealens.operators.neighbours import filled_from_neighbours, nearest_points
from arealens.operators.scoring import filtered, ranked
from arealens.operators.skyline import undominated
from arealens.plans.fact import build_fact, score_pillars

# Kilometres between the places a and b.
DISTANCE_SQL = """
  6371.0088e0 * 2 * asin(least(sqrt(pow(sin(radians(a.centroid_lat - b.centroid_lat) / 2), 2)
    + cos(radians(a.centroid_lat)) * cos(radians(b.centroid_lat))
      * pow(sin(radians(a.centroid_lon - b.centroid_lon) / 2), 2)), 1e0))"""
SUBURB_NEIGHBOURS_SQL = f"""
WITH d AS ({DIMENSION_SQL}), g AS ({PRICE_GROWTH_SQL}),
pairs AS (
  SELECT a.suburb_id, b.suburb_id AS neighbour_id, b.suburb_name AS neighbour_name,
         {DISTANCE_SQL} AS distance_km
  FROM d a JOIN d b ON a.suburb_id <> b.suburb_id
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY suburb_id ORDER BY distance_km, neighbour_id) AS position FROM pairs
)
SELECT p.suburb_id, p.position, p.neighbour_id, p.neighbour_name, p.distance_km,
       n.median_sale_price_12m - o.median_sale_price_12m AS price_difference
FROM placed p LEFT JOIN g o ON o.suburb_id = p.suburb_id LEFT JOIN g n ON n.suburb_id = p.neighbour_id
WHERE p.position <= 5
"""

#: Figures that some suburbs lack: small ones, or those with few sales.
GAPPED = ("crime_per_1000", "median_hhd_inc_weekly", "price_5yr_cagr")


def _filled_sql(column: str) -> str:
    return f"""
    SELECT suburb_id, avg(value) AS value FROM (
      SELECT a.suburb_id, CAST(b.{column} AS DOUBLE) AS value,
             row_number() OVER (PARTITION BY a.suburb_id ORDER BY {DISTANCE_SQL}, b.suburb_id) AS position
      FROM star a JOIN star b ON a.{column} IS NULL AND b.{column} IS NOT NULL) n
    WHERE position <= 5 GROUP BY suburb_id"""


GAP_FILLED_RANKING_SQL = f"""
WITH star AS MATERIALIZED ({STAR_SQL}),
filled AS MATERIALIZED (
  SELECT s.* REPLACE ({", ".join(f"coalesce(CAST(s.{c} AS DOUBLE), f{i}.value) AS {c}" for i, c in enumerate(GAPPED))}),
         {" + ".join(f"CAST(f{i}.value IS NOT NULL AS BIGINT)" for i in range(len(GAPPED)))} AS n_filled
  FROM star s {" ".join(f"LEFT JOIN ({_filled_sql(c)}) f{i} ON f{i}.suburb_id = s.suburb_id" for i, c in enumerate(GAPPED))}
)
SELECT r.suburb_id, r.suburb_name, {", ".join(f"r.{c}" for c in GAPPED)}, CAST(f.n_filled AS BIGINT) AS n_filled,
       r.composite, r.rank, b.rank AS rank_before
FROM ({RANKED_SQL.replace(STAR_SQL, "SELECT * FROM filled")}) r
JOIN filled f ON f.suburb_id = r.suburb_id JOIN ({RANKED_SQL}) b ON b.suburb_id = r.suburb_id
"""

_SCORES_SQL = [f"coalesce({{0}}.{p}, 0)" for p in PILLARS]
UNDOMINATED_SUBURBS_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_SQL}) x WHERE median_sale_price_12m <= 1200000e0 AND total_pop >= 500)
SELECT suburb_id, suburb_name, {", ".join(PILLARS)} FROM f WHERE NOT EXISTS (
  SELECT 1 FROM f o WHERE {" AND ".join(s.format("o") + " >= " + s.format("f") for s in _SCORES_SQL)}
    AND ({" OR ".join(s.format("o") + " > " + s.format("f") for s in _SCORES_SQL)}))
"""

# White space of any kind as one space, up to the first bracket.
_COMPARABLE_SQL = f"trim(regexp_replace(split_part({{0}}, '(', 1), '[' || {WHITESPACE_SQL} || ']+', ' ', 'g'))"
LIKELY_SUBURB_MATCHES_SQL = f"""
WITH names AS (
  SELECT 'sales' AS source, locality_key AS unmatched_name, n_records FROM ({UNMATCHED_LOCALITIES_SQL}) u
  UNION ALL SELECT 'offences', suburb_key, n_rows FROM ({OFFENCE_NAME_GAPS_SQL}) o
), n AS (SELECT *, {_COMPARABLE_SQL.format("unmatched_name")} AS a FROM names),
d AS (SELECT suburb_id, suburb_name, {_COMPARABLE_SQL.format("suburb_name_norm")} AS b FROM ({DIMENSION_SQL}) x)
SELECT source, unmatched_name, n_records, suburb_id, suburb_name, levenshtein(a, b) AS edit_distance
FROM n JOIN d ON a <> '' AND b <> '' AND 5 * levenshtein(a, b) <= greatest(length(a), length(b))
"""


def suburb_neighbours(
    spark: SparkSession, tables_dir: str, k: int = 5, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The k nearest suburbs to each suburb, and how much dearer or cheaper homes are there."""
    pipe = memory_pipeline(spark, tables_dir, PipelineParams(as_of=as_of))
    near = nearest_points(pipe.dimension, k, radius_km=pipe.params.commute.radius_km)
    prices = pipe.growth.select("suburb_id", "median_sale_price_12m")
    theirs = prices.select(F.col("suburb_id").alias("neighbour_id"), F.col("median_sale_price_12m").alias("theirs"))
    names = pipe.dimension.select(F.col("suburb_id").alias("neighbour_id"), F.col("suburb_name").alias("neighbour_name"))
    difference = F.col("theirs") - F.col("median_sale_price_12m")
    return (
        near.join(names, "neighbour_id").join(prices, "suburb_id", "left").join(theirs, "neighbour_id", "left")
        .select("suburb_id", "position", "neighbour_id", "neighbour_name", "distance_km", difference.alias("price_difference"))
    )


def gap_filled_ranking(
    spark: SparkSession, tables_dir: str, k: int = 5, weights: Weights = Weights(), as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Suburbs ranked with missing offence, income and growth figures taken from their neighbours.

    A missing figure scores nothing, which sinks a good suburb. Here it is the mean over the k nearest
    suburbs that have one; `rank_before` is the rank without that."""
    pipe = memory_pipeline(spark, tables_dir, PipelineParams(as_of=as_of))
    filled = filled_from_neighbours(pipe.star, GAPPED, k).checkpoint()
    fact = build_fact(score_pillars(filled, pipe.params.fact))
    before = ranked(pipe.fact, weights).select("suburb_id", F.col("rank").alias("rank_before"))
    return (
        ranked(fact, weights).join(filled.select("suburb_id", "n_filled"), "suburb_id").join(before, "suburb_id")
        .select("suburb_id", "suburb_name", *GAPPED, "n_filled", "composite", "rank", "rank_before")
    )


def undominated_suburbs(
    spark: SparkSession, tables_dir: str, filters: ShortlistParams = ShortlistParams(), as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Suburbs passing the filters that no other such suburb beats on all four pillars together.

    Whatever the weights, the best suburb is among them."""
    fact = filtered(stored_fact(spark, tables_dir, PipelineParams(as_of=as_of)), filters)
    return undominated(fact.select("suburb_id", "suburb_name", *PILLARS), "suburb_id", PILLARS)


def likely_suburb_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope suburbs that unmatched sales localities and offence names probably mean.

    A suggestion differs by at most one letter in five, white space and bracketed qualifiers aside."""
    sales = unmatched_localities(spark, tables_dir).select(F.lit("sales").alias("source"), F.col("locality_key").alias("unmatched_name"), "n_records")
    offences = offence_name_gaps(spark, tables_dir).select(F.lit("offences"), "suburb_key", "n_rows")
    names = sales.union(offences).withColumn("left_name", comparable_name("unmatched_name"))
    dim = memory_pipeline(spark, tables_dir).dimension
    suburbs = dim.select("suburb_id", "suburb_name", comparable_name("suburb_name_norm").alias("right_name"))
    similar = similar_names(names.select(F.col("left_name").alias("name")), suburbs.select(F.col("right_name").alias("name")))
    return (
        names.join(similar, "left_name").join(suburbs, "right_name")
        .select("source", "unmatched_name", "n_records", "suburb_id", "suburb_name", "edit_distance")
    )


def offence_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of steady monthly offences per suburb, cut where the level shifted for good."""
    pipe = memory_pipeline(spark, tables_dir)
    wide, n_labels = pipe.raw.offence_months, pipe.params.offences.n_labels
    name, months = wide.columns[0], wide.columns[n_labels:]
    key = simple_name_key(name, null_as_empty=False).alias("suburb_name_norm")
    monthly = (
        wide.where(F.col(name).isNotNull()).groupBy(key)
        .agg(F.array(*[F.sum(F.greatest(F.coalesce(F.col(m), F.lit(0)), F.lit(0))) for m in months]).alias("counts"))
        .withColumn("stretch", steady_stretches("counts"))
    )
    month = F.array(*[F.lit(dt.datetime.strptime(m, "%b_%Y").date()) for m in months])
    n_months = (F.col("last") - F.col("first") + 1).cast("long")
    return (
        pipe.dimension.join(monthly, "suburb_name_norm")
        .select("suburb_id", "suburb_name", F.inline("stretch"))
        .select(
            "suburb_id",
            "suburb_name",
            F.get(month, F.col("first")).alias("first_month"),
            F.get(month, F.col("last")).alias("last_month"),
            n_months.alias("n_months"),
            (F.col("total") / n_months).alias("monthly_mean"),
        )
    )
