"""The resale index and the homes within a budget equal plain least squares and plain counts."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import numpy as np
import pytest

from arealens.jobs import resales
from arealens.jobs.staging import DIMENSION_SQL, VALID_SALES_SQL
from arealens.operators.aggregates import exact_median, exact_median_of_spread
from arealens.operators.repeat_sales import quarterly_index
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, duck_connection

BASE = dt.date(2026, 4, 1)


def quarter(day):
    return day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1)


def plain_index(sales):
    """The index from (home, date, price), with one equation for every pair."""
    histories = defaultdict(list)
    for home, day, price in sorted(sales):
        histories[home].append((quarter(day), price))
    pairs = [(a, b) for h in histories.values() for a, b in zip(h, h[1:]) if a[0] != b[0]]
    linked, n_linked = {BASE}, 0
    while len(linked) > n_linked:
        n_linked = len(linked)
        for (a, _), (b, _) in pairs:
            if a in linked or b in linked:
                linked |= {a, b}
    place = {q: i for i, q in enumerate(sorted(linked - {BASE}))}
    pairs = [(a, b) for a, b in pairs if a[0] in linked]
    equations, changes = np.zeros((len(pairs), len(place))), np.zeros(len(pairs))
    for i, ((a, paid), (b, got)) in enumerate(pairs):
        for q, sign in ((a, -1), (b, 1)):
            if q != BASE:
                equations[i, place[q]] = sign
        changes[i] = math.log(got / paid)
    levels = np.linalg.lstsq(equations, changes, rcond=None)[0] if place else []
    index = {BASE: 100.0} | {q: 100 * math.exp(levels[i]) for q, i in place.items()}
    return [(q, index[q], sum(q in (a[0], b[0]) for a, b in pairs)) for q in sorted(index)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def given(request):
    """A folder, its suburbs, and its records by delivery and price, so that the last of a sale counts."""
    con = duck_connection(data_dir(request.param))
    suburbs = con.execute(f"SELECT suburb_id, suburb_name, suburb_name_norm FROM ({DIMENSION_SQL}) d").fetchall()
    records = con.execute(f"""
        SELECT locality_key, property_id, sale_date, CAST(round_even(sale_price, 0) AS BIGINT) AS price
        FROM ({VALID_SALES_SQL}) v WHERE locality_key IN (SELECT suburb_name_norm FROM ({DIMENSION_SQL}) d)
        ORDER BY download_datetime, price""").fetchall()
    return data_dir(request.param), suburbs, records


def test_index_equals_least_squares_over_all_pairs(spark, given):
    folder, _, records = given
    sales = {(home, day): price for _, home, day, price in records}
    want = plain_index([(*key, price) for key, price in sales.items()])
    assert_same_rows(resales.resale_price_index(spark, folder).collect(), want)


def test_homes_within_budget_equal_plain_counts(spark, given):
    folder, suburbs, records = given
    sales = {(home, day): price for _, home, day, price in records}
    index = {q: level for q, level, _ in plain_index([(*key, price) for key, price in sales.items()])}
    last = {}
    for key, home, day, price in records:
        if (key, home) not in last or last[key, home][0] <= day:
            last[key, home] = day, price
    values = defaultdict(list)
    for (key, _), (day, price) in last.items():
        level = index.get(quarter(day))
        values[key].append(None if level is None else price * 100 / level)
    want = []
    for ident, name, key in suburbs:
        known = [v for v in values[key] if v is not None]
        within = sum(v <= 1_200_000 * (1 + 1e-9) for v in known)
        if values[key]:
            want.append((ident, name, len(values[key]), len(known), within, within / len(known) if known else None, statistics.median(known) if known else None))
    assert_same_rows(resales.homes_within_budget(spark, folder).collect(), want)


def test_quarters_apart_from_the_base_have_no_level(spark):
    schema = "earlier_date date, sale_date date, earlier_price long, price long"
    day = dt.date
    pairs = [
        (day(2025, 2, 3), day(2026, 5, 1), 100, 200),
        (day(2024, 1, 1), day(2025, 3, 31), 50, 100),
        (day(2025, 1, 1), day(2025, 3, 1), 10, 90),  # within one quarter
        (day(2010, 1, 1), day(2011, 1, 1), 10, 20),  # linked to nothing else
    ]
    got = quarterly_index(spark.createDataFrame(pairs, schema), BASE).collect()
    assert_same_rows(got, [(day(2024, 1, 1), 25.0, 1), (day(2025, 1, 1), 50.0, 2), (BASE, 100.0, 1)])
    assert_same_rows(quarterly_index(spark.createDataFrame([], schema), BASE).collect(), [(BASE, 100.0, 0)])


@pytest.mark.parametrize("step", [0.01, 1.0, 1000.0])
def test_median_in_steps_equals_the_median(spark, step):
    rng = random.Random(3)
    rows = [(f"{size}", rng.choice([None, 2.5, -2.5, rng.uniform(-9, 9)]), 1) for size in range(1, 40) for _ in range(size)]
    rows += [("none", None, 1), ("equal", 4.0, 1), ("equal", 4.0, 1), ("apart", -50.0, 1), ("apart", 70.0, 1)]
    df = spark.createDataFrame(rows, "k string, v double, one long")
    columns = ["k", "n", "one", "median"]
    got = exact_median_of_spread(df, ["k"], "v", step, sums=["one"]).select(*columns).collect()
    assert_same_rows(got, exact_median(df, ["k"], "v", sums=["one"]).select(*columns).collect())
