"""Hand-derived cases for the scalar functions, statistics and scoring rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from arealens.config import FactParams, ShortlistParams, Weights
from arealens.functions import (
    canonical_name,
    clean_postcode,
    coerce_date,
    coerce_number,
    guarded_cagr,
    haversine_km,
    round_half_away,
    row_mean,
    row_sum,
    simple_name_key,
    strip_code_prefix,
    suppressed_rate,
    years_before,
)
from arealens.operators import scoring
from arealens.operators.stats import with_clipped_scores, with_zscores


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def vals(df, expr):
    return [r[0] for r in df.select(expr).collect()]


def close(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, abs_tol=tol)


def test_name_keys(spark):
    df = one_col(spark, [" Abbotsford (NSW) ", "Hill (West - NSW)", "a   b", "\tBondi ", None])
    assert vals(df, canonical_name("x")) == ["abbotsford", "hill (west - nsw)", "a  b", "bondi", None]
    assert vals(df, simple_name_key("x")) == [" abbotsford (nsw)".strip(), "hill (west - nsw)", "a   b", "bondi", ""]


def test_postcode_and_code_prefix(spark):
    assert vals(one_col(spark, ["2026.0", "2026", None, "20.06"]), clean_postcode("x")) == ["2026", "2026", None, "20.06"]
    assert vals(one_col(spark, ["SAL10002", "sal1", "SALSAL3"]), strip_code_prefix("x")) == ["10002", "sal1", "3"]


def test_price_and_date_parsing(spark):
    prices = ["1000", "1001", "withheld", "NaN", "1e3", "-5", "12d", "1e999", " 5", ".5", None]
    got = vals(one_col(spark, prices), coerce_number("x"))
    assert got == [1000.0, 1001.0, None, None, 1000.0, -5.0, None, None, None, 0.5, None]
    dates = ["2024-02-29", "2023-02-29", "2024-02-30", "unknown", "2024-2-3", None]
    assert vals(one_col(spark, dates), coerce_date("x")) == [
        dt.date(2024, 2, 29), None, None, None, None, None
    ]


def test_calendar_windows(spark):
    df = spark.range(1).select(
        years_before(dt.date(2024, 2, 29), 1).alias("a"), years_before(dt.date(2026, 5, 17), 5).alias("b")
    )
    a, b = df.first()
    assert a == dt.datetime(2023, 2, 28) and b == dt.datetime(2021, 5, 17)


def test_row_sum_and_mean(spark):
    df = spark.createDataFrame([(1, None, 2), (None, None, None)], "a long, b long, c long")
    assert vals(df, row_sum(["a", "b", "c"])) == [3, 0]
    df2 = spark.createDataFrame([(1.0, 3.0), (1.0, None), (None, None)], "a double, b double")
    assert vals(df2, row_mean(["a", "b"])) == [2.0, 1.0, None]


def test_suppressed_rate(spark):
    df = spark.createDataFrame([(25, 500), (25, 499), (None, 1000), (25, None)], "n long, p long")
    assert vals(df, suppressed_rate("n", "p")) == [50.0, None, None, None]


def test_haversine_anchor_and_one_degree(spark):
    df = spark.createDataFrame([(-33.8731, 151.2069), (-32.8731, 151.2069)], "lat double, lon double")
    km = vals(df, haversine_km("lat", "lon", -33.8731, 151.2069, 6371.0088))
    assert km[0] == 0.0 and close(km[1], 111.195080) and close(km[1] * 1.5, 166.792620)


def test_guarded_growth(spark):
    df = spark.createDataFrame(
        [(1_000_000.0, 500_000.0, 3, 3), (1_000_000.0, 500_000.0, 2, 3), (1.0, None, 3, 3)],
        "a double, b double, n long, m long",
    )
    got = vals(df, guarded_cagr("a", "b", "n", "m"))
    assert close(got[0], 0.148698) and got[1] is None and got[2] is None


def test_zscore_cases(spark):
    df = one_col(spark, [2.0, 4.0, 4.0, 4.0, 5.0, 5.0, 7.0, 9.0], "double")
    z = vals(with_zscores(df, {"z": F.col("x")}), "z")
    assert all(close(a, b) for a, b in zip(z, [-1.5, -0.5, -0.5, -0.5, 0, 0, 1, 2]))
    for values in ([3.0, 3.0, None], [None, None]):
        z = vals(with_zscores(one_col(spark, values, "double"), {"z": F.col("x")}), "z")
        assert z == [0.0] * len(values)


def test_clipped_scores(spark):
    df = one_col(spark, [0.0, 10.0, 20.0, 30.0, 40.0, None], "double")
    out = with_clipped_scores(df, {"n": "x"}).collect()
    expected = [0, 24.489796, 50, 75.510204, 100, None]
    assert all(close(r["n"], e) for r, e in zip(out, expected))
    assert vals(with_clipped_scores(one_col(spark, [7.0, 7.0, None], "double"), {"n": "x"}), "n") == [50.0] * 3
    assert vals(with_clipped_scores(one_col(spark, [None, None], "double"), {"n": "x"}), "n") == [None, None]


PILLAR_SCHEMA = (
    "suburb_id string, suburb_name string, affordability_norm double, commute_norm double, "
    "lifestyle_norm double, growth_norm double, median_sale_price_12m double, total_pop long, "
    "commute_minutes_cbd double, crime_per_1000 double, price_5yr_cagr double"
)


def test_composites_and_weighted_sum(spark):
    df = spark.createDataFrame([("1", "a", 80.0, 60.0, 40.0, None, 1.0, 1, None, None, None)], PILLAR_SCHEMA)
    assert close(vals(df, scoring.composite_score(Weights()))[0], 50.0)
    assert close(vals(df, scoring.composite_score(Weights(0.2, 0.2, 0.5, 0.2)))[0], 43.636364)
    assert vals(df, scoring.composite_score(Weights(0, 0, 0, 0)))[0] == 0.0
    assert close(vals(df, scoring.weighted_sum(Weights(0.2, 0.2, 0.5, 0.2)))[0], 48.0)
    grouped = scoring.grouped_composite(df, Weights()).collect()
    assert grouped == []  # an all-NULL pillar average makes the composite NULL, so it is dropped


def test_rank_precedes_filters(spark):
    rows = [
        ("1", "a", 90.0, 90.0, 90.0, 90.0, 500_000.0, 1000, 10.0, 1.0, 0.1),
        ("2", "b", 80.0, 80.0, 80.0, 80.0, 2_000_000.0, 1000, 10.0, 1.0, 0.1),
        ("3", "c", 70.0, 70.0, 70.0, 70.0, 500_000.0, 1000, 10.0, 1.0, 0.1),
        ("4", "d", 90.0, 90.0, 90.0, 90.0, 500_000.0, None, 10.0, 1.0, 0.1),
    ]
    df = spark.createDataFrame(rows, PILLAR_SCHEMA)
    ranked = {r["suburb_id"]: r["rank"] for r in scoring.ranked(df).collect()}
    assert ranked == {"1": 1, "4": 1, "2": 3, "3": 4}
    short = scoring.shortlist(df, Weights(), ShortlistParams(min_pop=0)).collect()
    assert [(r["suburb_id"], r["rank"]) for r in short] == [("1", 1), ("3", 4)]


def test_kpis_with_no_passing_row(spark):
    from arealens.jobs.scoring import kpis_of

    empty = spark.createDataFrame([], PILLAR_SCHEMA + ", composite double")
    row = kpis_of(empty).first()
    assert row["n_in_scope"] == 0 and row["top_suburb"] is None and row["median_price"] is None


@pytest.mark.parametrize("value,places,expected", [(2.25, 1, 2.3), (-2.25, 1, -2.3), (0.04, 1, 0.0), (1.0049, 2, 1.0)])
def test_round_half_away(spark, value, places, expected):
    got = vals(one_col(spark, [value], "double"), round_half_away("x", places))[0]
    assert got == expected and math.copysign(1.0, got) == math.copysign(1.0, expected)


def test_fact_params_defaults():
    p = FactParams()
    assert (p.budget, p.clip_low, p.clip_high) == (1_200_000.0, 0.01, 0.99)


def test_exact_median_from_histogram(spark):
    from arealens.operators.aggregates import exact_median

    rows = [("a", v) for v in (2000, 3000, 5000, 9000)] + [("b", 7), ("b", None), ("c", None)]
    rows += [("hot", v) for v in [1, 1, 1, 2, 3, 3, 100]]
    df = spark.createDataFrame(rows, "k string, v long")
    got = {r["k"]: (r["median"], r["n"]) for r in exact_median(df, ["k"], "v").collect()}
    assert got == {"a": (4000.0, 4), "b": (7.0, 2), "c": (None, 1), "hot": (2.0, 7)}


def test_bucketed_rank_equals_window_rank(spark):
    from pyspark.sql import Window

    from arealens.operators.scoring import with_global_rank

    # Many ties and a hot value holding a third of the rows.
    df = spark.range(3000).select(
        F.col("id").alias("i"),
        F.when(F.col("id") % 3 == 0, F.lit(50.0)).otherwise(F.floor(F.sin(F.col("id")) * 40)).alias("s"),
    )
    got = {r["i"]: r["rank"] for r in with_global_rank(df, "s", buckets=16).collect()}
    want = {
        r["i"]: r["rank"]
        for r in df.withColumn("rank", F.rank().over(Window.orderBy(F.col("s").desc()))).collect()
    }
    assert got == want
