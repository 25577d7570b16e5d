"""Scores by reporting date and by dwelling type, and growth between resales."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealens.jobs import resales, scoring, segments
from arealens.jobs.common import FACT_TABLES
from arealens.operators.bootstrap import resampled_medians
from arealens.operators.stats import rank_correlation
from arealens.sources.tables import read_table, table_path
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, check_against_sql, duck_connection

JOBS = [
    (segments.suburb_score_history, segments.SCORE_HISTORY_SQL),
    (segments.score_backtest, segments.SCORE_BACKTEST_SQL),
    (segments.dwelling_type_scores, segments.DWELLING_TYPE_SCORES_SQL),
    (resales.resale_growth, resales.RESALE_GROWTH_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_jobs_match_sql(spark, dataset, job, sql):
    check_against_sql(job(spark, data_dir(dataset)), duck_connection(data_dir(dataset)), sql)


@pytest.fixture
def with_sales(spark, sf001):
    """A folder of the given tables with other sales."""

    def build(change):
        folder = tempfile.mkdtemp(prefix="tables-")
        for name in FACT_TABLES[:-1]:
            os.symlink(table_path(sf001, name), table_path(folder, name))
        change(read_table(spark, sf001, "property_sales")).write.parquet(table_path(folder, "property_sales"))
        return folder

    return build


def test_sales_of_one_type_score_as_all_sales(spark, with_sales):
    folder = with_sales(lambda sales: sales.withColumn("strata_lot_number", F.lit(None).cast("long")))
    columns = ["suburb_id", "suburb_name", "composite", "rank"]
    houses = segments.dwelling_type_scores(spark, folder)
    assert {r.dwelling_type for r in houses.select("dwelling_type").collect()} == {"house"}
    assert_same_rows(houses.select(*columns).collect(), scoring.composite_ranking(spark, folder).select(*columns).collect())


def test_later_deliveries_leave_earlier_dates_alone(spark, sf001, with_sales):
    last = dt.date(2026, 7, 1)
    before = segments.suburb_score_history(spark, sf001).where(F.col("as_of") < last)
    folder = with_sales(
        lambda sales: sales.union(sales.withColumn("download_datetime", F.lit(dt.datetime(2026, 6, 30, 12))).withColumn("purchase_price", F.lit("2000000")))
    )
    after = segments.suburb_score_history(spark, folder)
    assert_same_rows(after.where(F.col("as_of") < last).collect(), before.collect())
    newest = segments.suburb_score_history(spark, sf001).where(F.col("as_of") == last)
    assert sorted(r.median_sale_price_12m for r in after.where(F.col("as_of") == last).collect()) != sorted(
        r.median_sale_price_12m for r in newest.collect()
    )


def test_pairs_of_successive_sales(spark):
    day, at = dt.date, dt.datetime
    rows = [
        ("a", 1, day(2020, 1, 1), at(2020, 2, 1), 1000.0),
        ("a", 1, day(2022, 1, 1), at(2022, 2, 1), 1900.0),
        ("a", 1, day(2022, 1, 1), at(2022, 3, 1), 2000.0),  # delivered later
        ("a", 1, day(2022, 1, 1), at(2022, 3, 1), 1950.0),
        ("a", 1, day(2024, 1, 1), at(2024, 2, 1), 4000.0),
        ("a", 2, day(2024, 1, 1), at(2024, 2, 1), 4000.0),  # sold once
        ("b", 1, day(2025, 1, 1), at(2025, 2, 1), 4000.0),  # another place
    ]
    sales = spark.createDataFrame(
        rows + rows[:3], "locality_key string, property_id long, sale_date date, download_datetime timestamp_ntz, sale_price double"
    )
    got = resales.resale_pairs(sales).orderBy("sale_date").collect()
    assert [(r.earlier_price, r.price, r.first) for r in got] == [(1000, 2000, True), (2000, 4000, False)]
    assert got[0].growth == pytest.approx(math.log(2) * 365.25 / 731) and got[1].growth == pytest.approx(math.log(2) * 365.25 / 730)


def test_rank_correlation(spark):
    rng = np.random.default_rng(4)
    x, y = rng.integers(0, 9, 60), rng.integers(0, 9, 60)
    rows = [("a", float(i), float(j)) for i, j in zip(x, y)] + [("a", None, 1.0), ("a", 2.0, None)]
    rows += [("same order", 1.0, 10.0), ("same order", 3.0, 11.0), ("constant", 1.0, 1.0), ("constant", 1.0, 2.0), ("one", 1.0, 1.0)]
    got = {r.k: (r.n, r.rank_correlation) for r in rank_correlation(spark.createDataFrame(rows, "k string, x double, y double"), ["k"], "x", "y").collect()}

    def ranks(values):
        return [(values < v).sum() + (values == v).sum() / 2 for v in values]

    assert got.pop("a") == (60, pytest.approx(np.corrcoef(ranks(x), ranks(y))[0, 1]))
    assert got == {"same order": (2, pytest.approx(1)), "constant": (2, None), "one": (1, None)}


@pytest.mark.parametrize("prices", [[1, 2, 3, 4, 100], [5, 5, 5, 9], [7], [3, 8], list(range(50))], ids=len)
def test_resampled_medians_spread_like_direct_draws(spark, prices):
    df = spark.createDataFrame([("a", p) for p in prices], "k string, price long")
    got = sorted(r.median for r in resampled_medians(df, ["k"], "price", 4000).collect())
    direct = np.sort(np.median(np.random.default_rng(0).choice(prices, (4000, len(prices))), axis=1))
    # The greatest difference between both distribution functions.
    at = np.unique([*got, *direct])
    apart = np.searchsorted(got, at, side="right") - np.searchsorted(direct, at, side="right")
    assert np.abs(apart).max() / 4000 < 0.05


def test_certainty_of_the_shortlist(spark, sf001):
    got = segments.shortlist_certainty(spark, sf001, replicates=200).collect()
    ranks = {r.suburb_id: (r.rank, r.composite) for r in scoring.composite_ranking(spark, sf001).collect()}
    assert {r.suburb_id: r.rank for r in got} == {k: v[0] for k, v in ranks.items()}
    assert all(r.rank_low <= r.rank_high and r.median_low <= r.median_high and 0 <= r.top20_share <= 1 for r in got)
    assert sum(r.top20_share for r in got) <= 20 + 1e-9
    again = segments.shortlist_certainty(spark, sf001, replicates=200).collect()
    assert_same_rows(again, got)


def test_equal_prices_leave_no_doubt(spark, with_sales, sf001):
    folder = with_sales(lambda sales: sales.withColumn("purchase_price", F.lit("900000")))
    got = segments.shortlist_certainty(spark, folder, replicates=20).collect()
    assert got and all(r.median_low == r.median_high == 900_000 and r.rank_low == r.rank == r.rank_high for r in got)
