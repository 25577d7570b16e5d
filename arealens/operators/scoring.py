"""Weighted composites of the four pillar scores, ranks and top-k cuts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.config import PILLARS, ShortlistParams, Weights

MIN_WEIGHT_SUM = 1e-6


def _w(x: float | Column) -> Column:
    return x if isinstance(x, Column) else F.lit(float(x))


def weighted_sum(weights: Weights | tuple) -> Column:
    """Sum of weight times pillar, a NULL pillar counting 0, in pillar order."""
    ws = weights.as_tuple() if isinstance(weights, Weights) else weights
    total = None
    for w, p in zip(ws, PILLARS):
        term = _w(w) * F.coalesce(F.col(p), F.lit(0.0))
        total = term if total is None else total + term
    return total


def composite_score(weights: Weights | tuple) -> Column:
    """Weighted sum divided by max(weight sum, 1e-6): a missing pillar scores 0 and keeps
    its weight; all-zero weights give 0. Weights may be numbers or columns."""
    ws = weights.as_tuple() if isinstance(weights, Weights) else weights
    if all(not isinstance(w, Column) for w in ws):
        denom = F.lit(max(ws[0] + ws[1] + ws[2] + ws[3], MIN_WEIGHT_SUM))
    else:
        s = _w(ws[0]) + _w(ws[1]) + _w(ws[2]) + _w(ws[3])
        denom = F.greatest(s, F.lit(MIN_WEIGHT_SUM))
    return weighted_sum(ws) / denom


def competition_rank(score: str, *partition: str) -> Column:
    """1 + number of rows (in the partition) with a strictly greater score: 1, 1, 3.

    Without a partition the window runs in one task; that is meant for suburb-grain
    tables only (see `with_global_rank` for larger ones)."""
    w = Window.partitionBy(*partition).orderBy(F.col(score).desc_nulls_last())
    return F.rank().over(w).cast("long")


RANK_BUCKETS = 1_000


def with_global_rank(df: DataFrame, score: str, name: str = "rank", buckets: int = RANK_BUCKETS) -> DataFrame:
    """Add the whole-table competition rank of a non-NULL score, computed in parallel.

    Approximate quantiles of the score give `buckets - 1` cut points; equal scores
    always fall in the same bucket and buckets follow score order. Each bucket is
    ranked by its own window, and the rows of all higher buckets, one small table of
    at most `buckets` rows, are added as an offset. The result is exact."""
    cuts = df.select(
        F.percentile_approx(score, [i / buckets for i in range(1, buckets)], 10 * buckets).alias("c")
    ).scalar()
    s = F.col(score)
    # Bound as a column first: a subquery may not sit inside a higher-order function.
    bucketed = (
        df.withColumn("_cuts", F.array_distinct(cuts))
        .withColumn("_b", F.size(F.filter(F.col("_cuts"), lambda c: c < s)))
        .drop("_cuts")
    )
    sizes = bucketed.groupBy("_b").agg(F.count(F.lit(1)).alias("_rows"))
    higher = Window.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # At most `buckets` rows, so one window task and a broadcast are bounded.
    offsets = sizes.select("_b", F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_offset"))
    local = F.rank().over(Window.partitionBy("_b").orderBy(s.desc()))
    return (
        bucketed.join(F.broadcast(offsets), "_b")
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_b", "_offset")
    )


def passes_filters(
    under_budget: bool | Column, budget: float | Column, min_pop: float | Column
) -> Column:
    """Price within budget when the switch is on, and population at least the floor;
    an unknown population fails even at floor 0, an unknown price fails the budget."""
    ub = under_budget if isinstance(under_budget, Column) else F.lit(bool(under_budget))
    price_ok = ~ub | F.coalesce(F.col("median_sale_price_12m") <= _w(budget), F.lit(False))
    pop_ok = F.coalesce(F.col("total_pop") >= _w(min_pop), F.lit(False))
    return price_ok & pop_ok


def top_by(df: DataFrame, score: str, k: int, tie: str = "suburb_id") -> DataFrame:
    """At most k rows with the highest score, ties by `tie` ascending; ties at the cut are
    not extended. Planned as a single top-k, not a full sort."""
    return df.orderBy(F.col(score).desc_nulls_last(), F.col(tie).asc()).limit(k)


def ranked(fact: DataFrame, weights: Weights = Weights()) -> DataFrame:
    """The fact with `composite` and its whole-fact `rank`, before any filter.

    Ranked in parallel, whatever the size of the fact."""
    return with_global_rank(fact.withColumn("composite", composite_score(weights)), "composite")


def ranked_per(fact: DataFrame, group: str, weights: Weights = Weights()) -> DataFrame:
    """Several facts in one table, each with `composite` and its own `rank`."""
    return fact.withColumn("composite", composite_score(weights)).withColumn("rank", competition_rank("composite", group))


def filtered(ranked_fact: DataFrame, s: ShortlistParams = ShortlistParams()) -> DataFrame:
    """Rows of a ranked fact that pass the budget and population filters."""
    return ranked_fact.where(passes_filters(s.under_budget, s.budget, s.min_pop))


SHORTLIST_COLUMNS = (
    "suburb_id",
    "rank",
    "suburb_name",
    "composite",
    "affordability_norm",
    "commute_norm",
    "lifestyle_norm",
    "growth_norm",
    "median_sale_price_12m",
    "commute_minutes_cbd",
    "crime_per_1000",
    "price_5yr_cagr",
)


def shortlist(
    fact: DataFrame, weights: Weights = Weights(), s: ShortlistParams = ShortlistParams()
) -> DataFrame:
    """Rank the whole fact by composite, filter, and keep the k best (shown ranks may
    have gaps because ranking precedes the filters)."""
    return top_by(filtered(ranked(fact, weights), s), "composite", s.k).select(*SHORTLIST_COLUMNS)


def grouped_composite(
    fact: DataFrame,
    weights: Weights = Weights(),
    under_budget: bool = False,
    budget: float = 1_200_000.0,
    k: int = 20,
    by: str = "suburb_name",
) -> DataFrame:
    """Composite of pillar averages per group, divided by the plain weight sum (NULL when
    any average is NULL or the sum is 0), competition-ranked and cut at rank k so ties at
    the cut all stay."""
    src = fact
    if under_budget:
        src = src.where(F.col("median_sale_price_12m") <= F.lit(float(budget)))
    ws = weights.as_tuple()
    wsum = ws[0] + ws[1] + ws[2] + ws[3]
    avgs = src.groupBy(by).agg(*[F.avg(p).alias(p) for p in PILLARS])
    num = None
    for w, p in zip(ws, PILLARS):
        term = F.lit(float(w)) * F.col(p)
        num = term if num is None else num + term
    scored = avgs.select(
        by,
        F.try_divide(num, F.lit(float(wsum))).alias("composite"),
        F.lit(float(wsum)).alias("weight_sum"),
    ).where(F.col("composite").isNotNull())
    return scored.withColumn("rank", competition_rank("composite")).where(F.col("rank") <= k)
