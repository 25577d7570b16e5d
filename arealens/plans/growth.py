"""Window medians, sale counts and compound growth per suburb, from staged sales."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.config import GrowthParams
from arealens.functions import guarded_cagr, round_half_even_long, years_before
from arealens.operators.aggregates import exact_median


def recent_window(as_of: dt.date, g: GrowthParams = GrowthParams()) -> Column:
    """Contract date at or after as_of minus `recent_years`; future dates count."""
    return F.col("contract_date") >= years_before(as_of, g.recent_years)


def base_window(as_of: dt.date, g: GrowthParams = GrowthParams()) -> Column:
    """Contract date between as_of minus `base_start_years` and minus `base_end_years`,
    both ends included, at midnight."""
    return F.col("contract_date").between(
        years_before(as_of, g.base_start_years), years_before(as_of, g.base_end_years)
    )


def window_label(as_of: dt.date, g: GrowthParams = GrowthParams()) -> Column:
    """'recent', 'base' or NULL."""
    return F.when(recent_window(as_of, g), "recent").when(base_window(as_of, g), "base")


def windowed_sales(staged: DataFrame, as_of: dt.date, g: GrowthParams, by: Sequence[str] = ()) -> DataFrame:
    """Sales in either window, with the `window` they lie in."""
    labelled = staged.select(*by, "suburb_id", window_label(as_of, g).alias("window"), "price")
    return labelled.where(F.col("window").isNotNull())


def medians_of(windowed: DataFrame, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Exact median price and count per suburb and `window`, within the groups `by`."""
    keys = [*by, "suburb_id", "window"]
    med = exact_median(windowed, keys, "price", "median_price", "n_sales", weight=weight)
    return med.select(*keys, "median_price", F.col("n_sales").cast("long").alias("n_sales"))


def window_medians(staged: DataFrame, as_of: dt.date, g: GrowthParams = GrowthParams()) -> DataFrame:
    """Exact median price and count per suburb and window ('recent' or 'base'), from a
    price histogram so a suburb holding many sales does not land in one task."""
    return medians_of(windowed_sales(staged, as_of, g))


def price_growth(
    staged: DataFrame, as_of: dt.date, g: GrowthParams = GrowthParams(), by: Sequence[str] = ()
) -> DataFrame:
    """One row per suburb with a recent sale: recent median and count, base count (NULL
    when zero) and the guarded growth rate. With `by`, one per group of sales and suburb.

    Both windows come from one scan of the staged sales; the exact medians come from a
    histogram of (suburb, window, price) counts."""
    return growth_of(medians_of(windowed_sales(staged, as_of, g, by), by), g, by)


def growth_of(medians: DataFrame, g: GrowthParams = GrowthParams(), by: Sequence[str] = ()) -> DataFrame:
    """Both windows' medians side by side, with the growth between them."""
    recent = F.col("window") == "recent"
    base = F.col("window") == "base"
    agg = (
        medians.groupBy(*by, "suburb_id")
        .agg(
            F.max(F.when(recent, F.col("median_price"))).alias("p_now"),
            F.max(F.when(recent, F.col("n_sales"))).alias("n_now"),
            F.max(F.when(base, F.col("median_price"))).alias("p_base"),
            F.max(F.when(base, F.col("n_sales"))).alias("n_base"),
        )
        .where(F.col("n_now") > 0)
    )
    return agg.select(
        *by,
        "suburb_id",
        F.col("p_now").cast("double").alias("median_sale_price_12m"),
        F.col("n_now").cast("long").alias("n_sales_12m"),
        F.col("n_base").cast("long").alias("n_sales_5yr_ago"),
        guarded_cagr("p_now", "p_base", "n_now", "n_base", g.exponent_years, g.min_sales).alias(
            "price_5yr_cagr"
        ),
    )


def sales_activity(
    staged: DataFrame, as_of: dt.date, min_sales: int = 5, g: GrowthParams = GrowthParams()
) -> DataFrame:
    """Per exact suburb name over the recent window: count, median rounded half to even,
    and latest sale date; names with fewer than `min_sales` recent sales are dropped."""
    recent = staged.where(recent_window(as_of, g)).select("suburb_name", "price", "contract_date")
    med = exact_median(recent, ["suburb_name"], "price", "median_price", "n_sales", maxima=["contract_date"])
    return med.where(F.col("n_sales") >= min_sales).select(
        "suburb_name",
        F.col("n_sales").cast("long").alias("n_sales"),
        round_half_even_long("median_price").alias("median_12m"),
        F.col("contract_date").cast("date").alias("latest_sale"),
    )


def busiest(activity: DataFrame, k: int = 10) -> DataFrame:
    """The k names with most recent sales, ties by name in code-point order."""
    return activity.orderBy(F.col("n_sales").desc(), F.col("suburb_name").asc()).limit(k)
