"""Jobs that score suburbs several times over: by reporting date, by dwelling type, or from sales
drawn anew."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.config import DEFAULT_AS_OF, PILLARS, PipelineParams, ShortlistParams, Weights
from arealens.jobs.common import memory_pipeline
from arealens.jobs.scoring import PASSING_SQL, RANKED_SQL
from arealens.jobs.staging import DIMENSION_SQL, VALID_SALES_SQL
from arealens.operators import scoring
from arealens.operators.bootstrap import resampled_medians
from arealens.operators.stats import rank_correlation
from arealens.plans.growth import growth_of, medians_of, price_growth, window_label, windowed_sales
from arealens.plans.pipeline import AreaPipeline
from arealens.plans.sales import attach_suburbs, valid_sales
from arealens.sources.store import ensure_checkpoint_dir

#: The first day of each quarter over the two years before the default reporting date.
QUARTERS = tuple(dt.date(2024 + (6 + 3 * i) // 12, (6 + 3 * i) % 12 + 1, 1) for i in range(9))

#: Reporting dates that two years of sales have followed.
BACKTEST_DATES = (dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1))
SCORES = ("composite", *PILLARS)

_HISTORY_COLUMNS = "suburb_id, suburb_name, median_sale_price_12m, composite, rank"


def _as_of_sql(date: dt.date) -> str:
    # `property_sales` stands for the deliveries before the date in everything nested below.
    sql = f"""
    SELECT DATE '2026-07-01' AS as_of, {", ".join("r." + c for c in _HISTORY_COLUMNS.split(", "))}, p.position
    FROM ({RANKED_SQL}) r
    LEFT JOIN (SELECT suburb_id, row_number() OVER (ORDER BY composite DESC, suburb_id) AS position
               FROM ({PASSING_SQL}) x) p ON p.suburb_id = r.suburb_id AND p.position <= 20
    """.replace("DATE '2026-07-01'", f"DATE '{date}'")
    return f"""
    SELECT * FROM (WITH property_sales AS (SELECT * FROM all_sales WHERE download_datetime < DATE '{date}') {sql}) f
    """


SCORE_HISTORY_SQL = f"""
WITH all_sales AS (SELECT * FROM property_sales)
{" UNION ALL ".join(map(_as_of_sql, QUARTERS))}
"""


def _backtest_sql(date: dt.date) -> str:
    ranked = RANKED_SQL.replace("DATE '2026-07-01'", f"DATE '{date}'")
    year = "median(price) FILTER (WHERE year = {0}) AS p{0}, count(*) FILTER (WHERE year = {0}) AS n{0}"
    return f"""
    SELECT DATE '{date}' AS as_of, s.score, s.value, ln(p1 / p0) AS growth
    FROM (WITH property_sales AS (SELECT * FROM all_sales WHERE download_datetime < DATE '{date}')
          SELECT suburb_id, unnest([{", ".join(f"'{c}'" for c in SCORES)}]) AS score, unnest([{", ".join(SCORES)}]) AS value
          FROM ({ranked}) r) s
    JOIN (SELECT suburb_id, {year.format(0)}, {year.format(1)}
          FROM (SELECT suburb_id, CAST(round_even(sale_price, 0) AS BIGINT) AS price,
                       CASE WHEN sale_date < DATE '{date}' THEN NULL WHEN sale_date < DATE '{date}' + INTERVAL 1 YEAR THEN 0
                            WHEN sale_date < DATE '{date}' + INTERVAL 2 YEAR THEN 1 END AS year
                FROM ({VALID_SALES_SQL}) v JOIN ({DIMENSION_SQL}) d ON d.suburb_name_norm = v.locality_key) y
          GROUP BY suburb_id) g ON g.suburb_id = s.suburb_id AND n0 >= 3 AND n1 >= 3
    WHERE s.value IS NOT NULL
    """


_MEAN_RANK_SQL = (
    "rank() OVER (PARTITION BY as_of, score ORDER BY {0}) + (count(*) OVER (PARTITION BY as_of, score, {0}) - 1) / 2e0"
)
SCORE_BACKTEST_SQL = f"""
WITH all_sales AS (SELECT * FROM property_sales),
pairs AS ({" UNION ALL ".join(map(_backtest_sql, BACKTEST_DATES))}),
ranks AS (SELECT as_of, score, {_MEAN_RANK_SQL.format("value")} AS x, {_MEAN_RANK_SQL.format("growth")} AS y FROM pairs)
SELECT as_of, score, count(x) AS n_suburbs, CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS rank_correlation
FROM (SELECT unnest([{", ".join(f"DATE '{d}'" for d in BACKTEST_DATES)}]) AS as_of) d
CROSS JOIN (SELECT unnest([{", ".join(f"'{c}'" for c in SCORES)}]) AS score) c
LEFT JOIN ranks USING (as_of, score) GROUP BY ALL
"""

_DWELLING_COLUMNS = (
    "suburb_id",
    "suburb_name",
    "median_sale_price_12m",
    "n_sales_12m",
    "price_5yr_cagr",
    "affordability_norm",
    "commute_norm",
    "lifestyle_norm",
    "growth_norm",
    "composite",
    "rank",
)


def _dwelling_sql(kind: str, condition: str) -> str:
    return f"""
    SELECT * FROM (
      WITH property_sales AS (SELECT * FROM all_sales WHERE strata_lot_number {condition})
      SELECT '{kind}' AS dwelling_type, {", ".join(_DWELLING_COLUMNS)},
             coalesce(median_sale_price_12m <= 1200000e0, false) AND coalesce(total_pop >= 500, false) AS passes
      FROM ({RANKED_SQL}) r) f
    """


DWELLING_TYPE_SCORES_SQL = f"""
WITH all_sales AS (SELECT * FROM property_sales)
{_dwelling_sql("unit", "IS NOT NULL")} UNION ALL {_dwelling_sql("house", "IS NULL")}
"""


def _memberships(dates: Sequence[dt.date], p: PipelineParams) -> Column:
    """The dates at which a record is known and lies in a window, each with that window."""

    def at(date: dt.date) -> Column:
        known = F.col("download_datetime") < F.lit(date).cast("timestamp_ntz")
        window = F.when(known, window_label(date, p.growth))
        return F.when(window.isNotNull(), F.struct(F.lit(date).alias("as_of"), window.alias("window")))

    return F.array_compact(F.array(*map(at, dates)))


def _medians_by_date(pipe: AreaPipeline, counts_for: Column) -> DataFrame:
    """Exact medians per date, suburb and window, where `counts_for` lists a record's dates and windows.

    The sales are read once: records that count for the same dates and have the same price are
    counted together, and only these counts are dealt to the dates."""
    sales = attach_suburbs(pipe.valid_sales, pipe.dimension, F.col("download_datetime"))
    counted = (
        sales.select("suburb_id", "price", counts_for.alias("counts_for"))
        .where(F.size("counts_for") > 0)
        .groupBy("suburb_id", "price", "counts_for")
        .agg(F.count("*").alias("n"))
    )
    return medians_of(counted.select("suburb_id", "price", "n", F.inline("counts_for")), ["as_of"], weight="n")


def suburb_score_history(
    spark: SparkSession,
    tables_dir: str,
    dates: Sequence[dt.date] = QUARTERS,
    weights: Weights = Weights(),
    filters: ShortlistParams = ShortlistParams(),
) -> DataFrame:
    """Composite, rank and shortlist position of every suburb as they stood at each date.

    Only sales delivered before a date count for it."""
    pipe = memory_pipeline(spark, tables_dir)
    growth = growth_of(_medians_by_date(pipe, _memberships(dates, pipe.params)), pipe.params.growth, ["as_of"])
    facts = pipe.fact_per("as_of", F.array(*map(F.lit, dates)), growth)
    passes = scoring.passes_filters(filters.under_budget, filters.budget, filters.min_pop)
    best = Window.partitionBy("as_of", "passes").orderBy(F.desc("composite"), "suburb_id")
    placed = scoring.ranked_per(facts, "as_of", weights).withColumn("passes", passes).withColumn("place", F.row_number().over(best))
    position = F.when(F.col("passes") & (F.col("place") <= filters.k), F.col("place").cast("long"))
    return placed.select(
        "as_of", "suburb_id", "suburb_name", "median_sale_price_12m", "composite", "rank", position.alias("position")
    )


def _years_after(dates: Sequence[dt.date]) -> Column:
    """The dates in whose first or second year afterwards a record was sold, each with that year."""

    def at(date: dt.date) -> Column:
        start, second, end = (F.add_months(F.lit(date), months).cast("timestamp_ntz") for months in (0, 12, 24))
        sold = F.col("contract_date")
        year = F.when((sold >= start) & (sold < second), "first year").when((sold >= second) & (sold < end), "second year")
        return F.when(year.isNotNull(), F.struct(F.lit(date).alias("as_of"), year.alias("window")))

    return F.array_compact(F.array(*map(at, dates)))


def score_backtest(
    spark: SparkSession, tables_dir: str, dates: Sequence[dt.date] = BACKTEST_DATES, weights: Weights = Weights()
) -> DataFrame:
    """Whether past scores foretold anything: how far the ranks of each score at each date agree with
    those of the price growth that followed.

    Growth is that of the median price from the first to the second year after the date. It shares
    no sale with the scores, whose own medians would otherwise make chance look like foresight."""
    pipe = memory_pipeline(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    # Scores and growth come from one reading of the sales.
    medians = _medians_by_date(pipe, F.concat(_memberships(dates, pipe.params), _years_after(dates))).checkpoint()

    def median_in(year: str) -> Column:
        enough = (F.col("window") == year) & (F.col("n_sales") >= pipe.params.growth.min_sales)
        return F.max(F.when(enough, F.col("median_price")))

    later = medians.groupBy("as_of", "suburb_id").agg(F.log(median_in("second year") / median_in("first year")).alias("growth"))
    every_date = F.array(*map(F.lit, dates))
    facts = pipe.fact_per("as_of", every_date, growth_of(medians, pipe.params.growth, ["as_of"]))
    scores = facts.withColumn("composite", scoring.composite_score(weights)).join(later, ["as_of", "suburb_id"])
    found = rank_correlation(scores.unpivot(["as_of", "growth"], list(SCORES), "score", "value"), ["as_of", "score"], "value", "growth")
    # Dates and scores without any such suburb have a row too.
    expected = spark.range(1).select(F.explode(every_date).alias("as_of")).select("as_of", F.explode(F.array(*map(F.lit, SCORES))).alias("score"))
    n_suburbs = F.coalesce("n", F.lit(0)).cast("long").alias("n_suburbs")
    return expected.join(found, ["as_of", "score"], "left").select("as_of", "score", n_suburbs, "rank_correlation")


def dwelling_type_scores(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    weights: Weights = Weights(),
    filters: ShortlistParams = ShortlistParams(),
) -> DataFrame:
    """Suburbs scored and ranked for houses and for units, each from the sales of its own kind.

    A record with a strata lot number is a unit. Medians, growth and all scales are those of the
    type, so a suburb of cheap units doesn't look cheap to a house buyer."""
    pipe = memory_pipeline(spark, tables_dir, PipelineParams(as_of=as_of))
    kind = F.when(F.col("strata_lot_number").isNotNull(), "unit").otherwise("house").alias("dwelling_type")
    sales = attach_suburbs(valid_sales(pipe.raw.property_sales, pipe.params.sales), pipe.dimension, kind)
    growth = price_growth(sales, as_of, pipe.params.growth, ["dwelling_type"])
    facts = pipe.fact_per("dwelling_type", F.array(F.lit("house"), F.lit("unit")), growth)
    passes = scoring.passes_filters(filters.under_budget, filters.budget, filters.min_pop)
    return scoring.ranked_per(facts, "dwelling_type", weights).select("dwelling_type", *_DWELLING_COLUMNS, passes.alias("passes"))


def shortlist_certainty(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    weights: Weights = Weights(),
    filters: ShortlistParams = ShortlistParams(),
    replicates: int = 1_000,
) -> DataFrame:
    """How firm each suburb's place is when medians rest on few sales.

    Every suburb's sales are drawn anew `replicates` times, and the whole fact is scored for each:
    `top20_share` is how often the suburb makes the shortlist, the others are the 5 % and 95 %
    quantiles of its rank and of its median price. The same tables give the same figures."""
    pipe = memory_pipeline(spark, tables_dir, PipelineParams(as_of=as_of))
    windowed = windowed_sales(pipe.staged_sales, as_of, pipe.params.growth)
    medians = resampled_medians(windowed, ["suburb_id", "window"], "price", replicates, "median_price", "n_sales")
    growth = growth_of(medians, pipe.params.growth, ["replicate"])
    facts = scoring.ranked_per(pipe.fact_per("replicate", F.sequence(F.lit(1), F.lit(replicates)), growth), "replicate", weights)
    passes = scoring.passes_filters(filters.under_budget, filters.budget, filters.min_pop)
    best = Window.partitionBy("replicate", "passes").orderBy(F.desc("composite"), "suburb_id")
    listed = facts.withColumn("passes", passes).withColumn("listed", F.col("passes") & (F.row_number().over(best) <= filters.k))

    def quantile(column: str, share: float) -> Column:
        return F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY {column})")

    spread = listed.groupBy("suburb_id").agg(
        F.avg(F.col("listed").cast("double")).alias("top20_share"),
        quantile("rank", 0.05).cast("long").alias("rank_low"),
        quantile("rank", 0.95).cast("long").alias("rank_high"),
        quantile("median_sale_price_12m", 0.05).alias("median_low"),
        quantile("median_sale_price_12m", 0.95).alias("median_high"),
    )
    return scoring.ranked(pipe.fact, weights).select("suburb_id", "suburb_name", "rank").join(spread, "suburb_id")
