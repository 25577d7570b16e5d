"""Approximate summaries of very large sales volumes, with bounded error.

Each aggregate is a mergeable sketch: tasks build partial sketches of their rows and
only the sketches are shuffled, so a suburb holding a large share of all sales costs
one small sketch per task instead of one row per sale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.config import DEFAULT_AS_OF, PipelineParams
from arealens.functions import years_before
from arealens.jobs.common import memory_pipeline
from arealens.plans.growth import recent_window
from arealens.plans.sales import valid_sales
from arealens.sources.tables import RawTables

# Rank error of the quantile sketches is at most 1/ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
DECILES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)


def _pipe(spark: SparkSession, tables_dir: str, as_of: dt.date):
    return memory_pipeline(spark, tables_dir, PipelineParams(as_of=as_of))


def approx_recent_medians(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per suburb with a recent sale: exact recent count and a sketch median price."""
    p = _pipe(spark, tables_dir, as_of)
    return (
        p.staged_sales.where(recent_window(as_of, p.params.growth))
        .groupBy("suburb_id")
        .agg(
            F.count(F.lit(1)).alias("n_sales_12m"),
            F.percentile_approx("price", 0.5, accuracy).cast("long").alias("approx_median"),
        )
    )


def approx_price_deciles(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """The nine deciles of staged sale prices from one merged quantile sketch."""
    staged = _pipe(spark, tables_dir, as_of).staged_sales
    qs = staged.agg(F.percentile_approx("price", list(DECILES), accuracy).alias("prices"))
    return qs.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("quantile"), "prices"))
    ).select(
        F.col("col.quantile").alias("quantile"),
        F.col("col.prices").cast("long").alias("price"),
    )


def approx_distinct_properties(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per locality key, over valid records of the last five years, matched or not: exact
    record count and a HyperLogLog++ estimate of distinct properties."""
    params = PipelineParams(as_of=as_of)
    since = years_before(as_of, params.sales.history_years)
    v = valid_sales(RawTables(spark, tables_dir).property_sales, params.sales)
    return (
        v.where(F.col("sale_date").cast("timestamp_ntz") >= since)
        .groupBy("locality_key")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.approx_count_distinct("property_id", rsd).alias("approx_properties"),
        )
    )


def approx_busiest_suburbs(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """The k suburb names with most recent staged sales.

    A count per name is already a mergeable summary whose size is the number of
    suburbs, so the counts are exact (error 0) at the cost of a map-side partial
    count; ties are broken by name."""
    p = _pipe(spark, tables_dir, as_of)
    counts = (
        p.staged_sales.where(recent_window(as_of, p.params.growth))
        .groupBy("suburb_name")
        .agg(F.count(F.lit(1)).alias("approx_sales"))
    )
    return counts.orderBy(F.col("approx_sales").desc(), F.col("suburb_name").asc()).limit(k)
