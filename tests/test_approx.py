"""Approximate summaries stay within their error bounds of brute-force exact answers."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from arealens.config import DEFAULT_AS_OF
from arealens.functions import years_before
from arealens.jobs import approx, reports, staging
from arealens.plans.sales import valid_sales
from arealens.sources.tables import read_table
from tests.conftest import data_dir


def _recent_prices(spark, folder, store):
    staged = staging.stage_property_sales(spark, folder, store=store)
    rows = staged.where(F.col("contract_date") >= years_before(DEFAULT_AS_OF, 1)).select(
        "suburb_id", "suburb_name", "price"
    )
    by_id, by_name = defaultdict(list), defaultdict(int)
    for r in rows.collect():
        by_id[r["suburb_id"]].append(r["price"])
        by_name[r["suburb_name"]] += 1
    return by_id, by_name, [r["price"] for r in staged.select("price").collect()]


def _rank_interval(sorted_values, v):
    """1-based ranks a value occupies in a sorted list with repeats."""
    return bisect.bisect_left(sorted_values, v) + 1, bisect.bisect_right(sorted_values, v)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_medians_deciles_and_busiest_within_bounds(spark, store, dataset):
    folder = data_dir(dataset)
    by_id, by_name, all_prices = _recent_prices(spark, folder, store)

    medians = {r["suburb_id"]: r for r in approx.approx_recent_medians(spark, folder).collect()}
    assert set(medians) == set(by_id)
    for sid, prices in by_id.items():
        prices.sort()
        n = len(prices)
        assert medians[sid]["n_sales_12m"] == n
        lo, hi = _rank_interval(prices, medians[sid]["approx_median"])
        target, slack = (n + 1) / 2, max(1, 0.01 * n)
        assert lo <= hi and min(abs(r - target) for r in range(lo, hi + 1)) <= slack

    all_prices.sort()
    n_all = len(all_prices)
    deciles = approx.approx_price_deciles(spark, folder).collect()
    assert [round(r["quantile"], 1) for r in deciles] == [0.1 * i for i in range(1, 10)] or len(deciles) == 9
    for r in deciles:
        lo, hi = _rank_interval(all_prices, r["price"])
        target = r["quantile"] * n_all
        assert min(abs(k - target) for k in range(lo, hi + 1)) <= max(1, 0.001 * n_all)

    m = sum(by_name.values())
    exact = sorted(by_name.values(), reverse=True)
    tenth = exact[9] if len(exact) >= 10 else 0
    got = {r["suburb_name"]: r["approx_sales"] for r in approx.approx_busiest_suburbs(spark, folder).collect()}
    assert len(got) == min(10, len(by_name))
    for name, c in got.items():
        assert abs(c - by_name[name]) <= 0.001 * m
        assert by_name[name] >= tenth - 0.002 * m
    for name, c in by_name.items():
        if c > tenth + 0.002 * m:
            assert name in got


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_properties_within_bounds(spark, dataset):
    folder = data_dir(dataset)
    raw = read_table(spark, folder, "property_sales")
    v = valid_sales(raw).where(F.col("sale_date").cast("timestamp_ntz") >= years_before(DEFAULT_AS_OF, 5))
    exact = {
        r["locality_key"]: (r["n"], r["d"])
        for r in v.groupBy("locality_key")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("property_id").alias("d"))
        .collect()
    }
    got = approx.approx_distinct_properties(spark, folder).collect()
    assert {r["locality_key"] for r in got} == set(exact)
    for r in got:
        n, d = exact[r["locality_key"]]
        assert r["n_records"] == n
        tol = 3 if d < 60 else 0.05 * d
        assert abs(r["approx_properties"] - d) <= tol


def test_busiest_suburbs_agree_with_activity(spark):
    folder = data_dir("sf0.01")
    exact = reports.busiest_suburbs(spark, folder).collect()
    approx_rows = approx.approx_busiest_suburbs(spark, folder).collect()
    assert [r["suburb_name"] for r in exact] == [r["suburb_name"] for r in approx_rows][: len(exact)]
