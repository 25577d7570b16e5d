"""Jobs that score the fact under stored weight settings and across the weight grid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.config import DEFAULT_AS_OF, PipelineParams, ShortlistParams
from arealens.jobs.common import stored_fact
from arealens.jobs.fact import FACT_SQL
from arealens.operators.scenarios import scenario_pairs, scenario_top, top_k_frequency, weight_grid
from arealens.sources.tables import RawTables

_SCENARIO_PAIRS_SQL = f"""
SELECT s.scenario_id, f.suburb_id, f.suburb_name,
       (s.w_aff * coalesce(f.affordability_norm, 0) + s.w_com * coalesce(f.commute_norm, 0)
        + s.w_lif * coalesce(f.lifestyle_norm, 0) + s.w_gro * coalesce(f.growth_norm, 0))
       / greatest(s.w_aff + s.w_com + s.w_lif + s.w_gro, 1e-6) AS composite,
       (NOT s.under_budget OR coalesce(f.median_sale_price_12m <= s.budget, false))
       AND coalesce(f.total_pop >= s.min_pop, false) AS passes
FROM weight_scenarios s, ({FACT_SQL}) f
"""

_RANKED_PAIRS_SQL = f"""
SELECT p.*, CAST(rank() OVER (PARTITION BY scenario_id ORDER BY composite DESC) AS BIGINT) AS rank
FROM ({_SCENARIO_PAIRS_SQL}) p
"""

SCENARIO_COMPOSITES_SQL = f"""
SELECT scenario_id, suburb_id, composite, rank, passes FROM ({_RANKED_PAIRS_SQL}) r
"""

SCENARIO_SHORTLISTS_SQL = f"""
SELECT scenario_id, position, suburb_id, suburb_name, composite, rank FROM (
  SELECT r.*, CAST(row_number() OVER (PARTITION BY scenario_id ORDER BY composite DESC, suburb_id)
                   AS BIGINT) AS position
  FROM ({_RANKED_PAIRS_SQL}) r WHERE passes
) t WHERE position <= 5
"""

# Compares the two settings with the smallest ids, the default choice of the job.
SCENARIO_COMPARISON_SQL = f"""
WITH pick AS (SELECT scenario_id, row_number() OVER (ORDER BY scenario_id) AS side
              FROM weight_scenarios ORDER BY scenario_id LIMIT 2),
r AS (SELECT r.*, pick.side FROM ({_RANKED_PAIRS_SQL}) r JOIN pick USING (scenario_id)),
pos AS (SELECT suburb_id, side,
               row_number() OVER (PARTITION BY side ORDER BY composite DESC, suburb_id) AS position
        FROM r WHERE passes QUALIFY position <= 5)
SELECT r.suburb_id, any_value(r.suburb_name) AS suburb_name,
       CAST(max(CASE WHEN pos.side = 1 AND r.side = 1 THEN pos.position END) AS BIGINT) AS position_a,
       CAST(max(CASE WHEN pos.side = 2 AND r.side = 2 THEN pos.position END) AS BIGINT) AS position_b,
       max(CASE WHEN r.side = 1 THEN r.rank END) AS rank_a,
       max(CASE WHEN r.side = 2 THEN r.rank END) AS rank_b
FROM r LEFT JOIN pos ON pos.suburb_id = r.suburb_id AND pos.side = r.side
GROUP BY r.suburb_id
HAVING count(pos.position) > 0
"""

WEIGHT_GRID_TOP20_FREQUENCY_SQL = f"""
WITH g AS (
  SELECT a.i / 20e0 AS w_aff, c.i / 20e0 AS w_com, l.i / 20e0 AS w_lif, r.i / 20e0 AS w_gro,
         ((a.i * 21 + c.i) * 21 + l.i) * 21 + r.i AS setting
  FROM range(21) a(i), range(21) c(i), range(21) l(i), range(21) r(i)
),
f AS (SELECT * FROM ({FACT_SQL}) x
      WHERE median_sale_price_12m <= 1200000e0 AND coalesce(total_pop >= 500, false)),
p AS (
  SELECT g.setting, f.suburb_id, f.suburb_name,
         row_number() OVER (PARTITION BY g.setting ORDER BY
           (g.w_aff * coalesce(f.affordability_norm, 0) + g.w_com * coalesce(f.commute_norm, 0)
            + g.w_lif * coalesce(f.lifestyle_norm, 0) + g.w_gro * coalesce(f.growth_norm, 0))
           / greatest(g.w_aff + g.w_com + g.w_lif + g.w_gro, 1e-6) DESC, f.suburb_id) AS position
  FROM g, f
)
SELECT suburb_id, any_value(suburb_name) AS suburb_name, count(*) AS n_settings,
       CAST(min(position) AS BIGINT) AS best_position
FROM p WHERE position <= 20 GROUP BY suburb_id
"""


def _fact(spark: SparkSession, tables_dir: str, as_of: dt.date) -> DataFrame:
    return stored_fact(spark, tables_dir, PipelineParams(as_of=as_of))


def scenario_composites(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Composite, whole-fact rank and filter outcome of every suburb under every stored
    weight setting."""
    return scenario_pairs(spark, _fact(spark, tables_dir, as_of), RawTables(spark, tables_dir).weight_scenarios)


def scenario_shortlists(
    spark: SparkSession, tables_dir: str, k: int = 5, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """The k best passing suburbs of every stored weight setting, with its own filters."""
    return scenario_top(spark, _fact(spark, tables_dir, as_of), RawTables(spark, tables_dir).weight_scenarios, k)


def scenario_comparison(
    spark: SparkSession,
    tables_dir: str,
    scenario_a: int | None = None,
    scenario_b: int | None = None,
    k: int = 5,
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Side-by-side top-k lists of two stored settings: every suburb in either list with
    its position in each (NULL when absent) and its whole-fact rank under each.

    Without ids, the two settings with the smallest ids are compared. One id alone or an
    unknown id is an error; a setting may be compared with itself."""
    scenarios = RawTables(spark, tables_dir).weight_scenarios
    if (scenario_a is None) != (scenario_b is None):
        raise ValueError("give both scenario ids or neither")
    if scenario_a is None:
        ids = [r["scenario_id"] for r in scenarios.select("scenario_id").orderBy("scenario_id").limit(2).collect()]
    else:
        ids = [scenario_a, scenario_b]
    picked = scenarios.where(F.col("scenario_id").isin(ids))
    unknown = set(ids) - {r["scenario_id"] for r in picked.select("scenario_id").collect()}
    if unknown:
        raise ValueError(f"no stored setting has the id {sorted(unknown)}")
    fact = _fact(spark, tables_dir, as_of)
    sides = spark.createDataFrame([(i, n) for n, i in enumerate(ids, 1)], "scenario_id long, side int")
    pairs = scenario_pairs(spark, fact, picked).join(sides, "scenario_id")
    tops = scenario_top(spark, fact, picked, k).join(sides, "scenario_id")
    in_lists = tops.select("suburb_id").distinct()
    ranks = pairs.join(in_lists, "suburb_id", "left_semi").groupBy("suburb_id").agg(
        F.max(F.when(F.col("side") == 1, F.col("rank"))).alias("rank_a"),
        F.max(F.when(F.col("side") == 2, F.col("rank"))).alias("rank_b"),
    )
    positions = tops.groupBy("suburb_id").agg(
        F.max(F.when(F.col("side") == 1, F.col("position"))).alias("position_a"),
        F.max(F.when(F.col("side") == 2, F.col("position"))).alias("position_b"),
    )
    names = fact.select("suburb_id", "suburb_name")
    return positions.join(ranks, "suburb_id").join(names, "suburb_id").select(
        "suburb_id", "suburb_name", "position_a", "position_b", "rank_a", "rank_b"
    )


def weight_grid_top20_frequency(
    spark: SparkSession,
    tables_dir: str,
    k: int = 20,
    steps: int = 20,
    filters: ShortlistParams = ShortlistParams(),
    as_of: dt.date = DEFAULT_AS_OF,
) -> DataFrame:
    """Over every setting of the 0.05 weight grid, how often each suburb makes the
    filtered top k, and its best position."""
    return top_k_frequency(spark, _fact(spark, tables_dir, as_of), weight_grid(spark, steps), k, filters)
