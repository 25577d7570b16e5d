"""Jobs that follow single properties from one sale to the next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arealens.config import ShortlistParams
from arealens.functions import round_half_even_long
from arealens.jobs.common import memory_pipeline
from arealens.jobs.staging import DIMENSION_SQL, VALID_SALES_SQL
from arealens.operators.aggregates import exact_median_of_spread
from arealens.operators.joins import join_small
from arealens.operators.repeat_sales import quarterly_index
from arealens.sources.store import ensure_checkpoint_dir

#: What tells one home from another within the suburbs.
HOME = ("locality_key", "property_id")
#: The last whole quarter before the default reporting date.
BASE_QUARTER = dt.date(2026, 4, 1)

# Successive sales of one property under one locality key, with the growth between them.
RESALE_PAIRS_SQL = f"""
WITH sales AS (
  SELECT locality_key, property_id, sale_date,
         max({{'at': download_datetime, 'price': CAST(round_even(sale_price, 0) AS BIGINT)}}).price AS price
  FROM ({VALID_SALES_SQL}) v GROUP BY ALL
), pairs AS (
  SELECT *, lag(price) OVER w AS earlier_price, lag(sale_date) OVER w AS earlier_date
  FROM sales WINDOW w AS (PARTITION BY locality_key, property_id ORDER BY sale_date)
)
SELECT locality_key, property_id, earlier_date, sale_date, earlier_price, price,
       ln(CAST(price AS DOUBLE) / earlier_price) * 365.25e0 / (sale_date - earlier_date) AS growth
FROM pairs WHERE earlier_date IS NOT NULL
"""

RESALE_GROWTH_SQL = f"""
SELECT d.suburb_id, d.suburb_name, count(DISTINCT property_id) AS n_properties, count(*) AS n_pairs,
       median(growth) AS annual_log_growth
FROM ({RESALE_PAIRS_SQL}) p JOIN ({DIMENSION_SQL}) d ON d.suburb_name_norm = p.locality_key
GROUP BY ALL
"""


def single_sales(records: DataFrame, keys: Sequence[str] = HOME) -> DataFrame:
    """Records of one home (`keys`) and contract date as one sale.

    Its price is that of the record delivered last, or the highest of several such."""
    last = F.max(F.struct("download_datetime", round_half_even_long("sale_price").alias("sale_price")))
    return records.groupBy(*keys, "sale_date").agg(last.alias("last")).select(*keys, "sale_date", "last.*")


def resale_pairs(valid: DataFrame, keys: Sequence[str] = HOME) -> DataFrame:
    """Successive sales of each home (`keys`), from valid records of any date.

    Returns the keys, `earlier_date`, `sale_date`, `earlier_price`, `price`, whether the pair is
    the home's `first`, and `growth`: the yearly change of the logarithm of the price."""
    earlier = Window.partitionBy(*keys).orderBy("sale_date")
    pairs = single_sales(valid, keys).select(
        *keys,
        F.lag("sale_date").over(earlier).alias("earlier_date"),
        "sale_date",
        F.lag("sale_price").over(earlier).alias("earlier_price"),
        F.col("sale_price").alias("price"),
        (F.row_number().over(earlier) == 2).alias("first"),
    ).where("earlier_date is not null")
    years = F.datediff("sale_date", "earlier_date") / F.lit(365.25)
    return pairs.withColumn("growth", F.log(F.col("price") / F.col("earlier_price")) / years)


def _suburbs_and_sales(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """In-scope suburbs by name key, and the valid sales records of any date under those keys."""
    pipe = memory_pipeline(spark, tables_dir)
    suburbs = pipe.dimension.select("suburb_id", "suburb_name", F.col("suburb_name_norm").alias("locality_key"))
    keys = suburbs.select("locality_key").distinct()
    return suburbs, join_small(pipe.valid_sales, keys, "locality_key", "left_semi")


def resale_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median yearly price growth per suburb over properties that sold more than once.

    Comparing a property with itself keeps shifts between cheap and dear homes out of the
    figure. Suburbs that share a name key share the figures."""
    suburbs, known = _suburbs_and_sales(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    pairs = resale_pairs(known).select("locality_key", "growth", F.col("first").cast("long").alias("n_properties")).checkpoint()
    growth = exact_median_of_spread(pairs, ["locality_key"], "growth", 0.001, "annual_log_growth", "n_pairs", ["n_properties"])
    return suburbs.join(growth, "locality_key").select(
        "suburb_id", "suburb_name", "n_properties", F.col("n_pairs").cast("long").alias("n_pairs"), "annual_log_growth"
    )


def resale_price_index(spark: SparkSession, tables_dir: str, base: dt.date = BASE_QUARTER) -> DataFrame:
    """Quarterly price level of the whole region, 100 in the quarter that starts at `base`.

    It rests on homes that sold more than once, so it doesn't move when dearer homes come up for
    sale. With it, old prices can be brought to today's level."""
    _, known = _suburbs_and_sales(spark, tables_dir)
    return quarterly_index(resale_pairs(known, ["property_id"]), base)


def homes_within_budget(
    spark: SparkSession, tables_dir: str, budget: float = ShortlistParams().budget, base: dt.date = BASE_QUARTER
) -> DataFrame:
    """How many known homes of each suburb are worth no more than the budget today.

    A home's value is its last price, brought to the level of the quarter `base` by the region's
    resale index; it is unknown where the index lacks the quarter of that sale. Suburbs that share a name
    key share the figures."""
    suburbs, known = _suburbs_and_sales(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    # Both the index and the last prices come from these few columns, so the records are parsed once.
    sales = single_sales(known).checkpoint()
    index = quarterly_index(resale_pairs(sales, ["property_id"]), base)
    last = sales.groupBy(*HOME).agg(F.max(F.struct("sale_date", "sale_price")).alias("last"))
    value = F.col("sale_price") * 100 / F.col("price_index")
    homes = (
        last.select("locality_key", F.trunc("last.sale_date", "quarter").alias("quarter"), "last.sale_price")
        # One row per calendar quarter.
        .join(F.broadcast(index), "quarter", "left")
        .select(
            "locality_key",
            value.alias("value"),
            value.isNotNull().cast("long").alias("n_valued"),
            # Rounding of the index must not push a home over the budget.
            F.coalesce(value <= budget * (1 + 1e-9), F.lit(False)).cast("long").alias("n_within_budget"),
        )
        .checkpoint()
    )
    counts = exact_median_of_spread(
        homes, ["locality_key"], "value", 1_000, "median_value", "n_homes", ["n_valued", "n_within_budget"]
    )
    return suburbs.join(counts, "locality_key").select(
        "suburb_id",
        "suburb_name",
        F.col("n_homes").cast("long").alias("n_homes"),
        "n_valued",
        "n_within_budget",
        F.try_divide("n_within_budget", "n_valued").alias("share_within_budget"),
        "median_value",
    )
