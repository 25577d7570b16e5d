"""Properties of the scoring rules over generated inputs."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from arealens.config import Weights
from arealens.operators import scoring
from arealens.operators.stats import with_clipped_scores

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.one_of(st.none(), finite), min_size=1, max_size=30))
def test_clipped_scores_stay_in_range_and_keep_order(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    out = sorted(with_clipped_scores(df, {"n": "x"}).collect(), key=lambda r: r["i"])
    present = [(v, r["n"]) for v, r in zip(values, out) if v is not None]
    if not present:
        assert all(r["n"] is None for r in out)
        return
    for v, r in zip(values, out):
        assert r["n"] is not None or v is None
        if r["n"] is not None:
            assert -1e-9 <= r["n"] <= 100 + 1e-9
    ordered = sorted(present)
    for (a, na), (b, nb) in zip(ordered, ordered[1:]):
        if a < b:
            assert na <= nb + 1e-9


pillar = st.one_of(st.none(), st.floats(min_value=0, max_value=100, allow_nan=False))
weight = st.sampled_from([i / 20 for i in range(21)])


@SLOW
@given(
    st.lists(st.tuples(pillar, pillar, pillar, pillar), min_size=1, max_size=15),
    st.tuples(weight, weight, weight, weight),
    st.sampled_from([0.5, 2.0, 3.0]),
)
def test_scaling_weights_keeps_composite_and_rank(spark, rows, w, factor):
    schema = "suburb_id string, affordability_norm double, commute_norm double, lifestyle_norm double, growth_norm double"
    df = spark.createDataFrame([(f"{i:05d}", *r) for i, r in enumerate(rows)], schema)
    base = scoring.ranked(df, Weights(*w)).orderBy("suburb_id").collect()
    scaled = scoring.ranked(df, Weights(*(x * factor for x in w))).orderBy("suburb_id").collect()
    for a, b in zip(base, scaled):
        assert abs(a["composite"] - b["composite"]) <= 1e-9 * max(1.0, abs(a["composite"]))
    if sum(w) > 0:
        # Ties may split under rounding, so compare the order of clearly different scores only.
        for a in base:
            for b in base:
                if a["composite"] > b["composite"] + 1e-9:
                    sa = next(r for r in scaled if r["suburb_id"] == a["suburb_id"])
                    sb = next(r for r in scaled if r["suburb_id"] == b["suburb_id"])
                    assert sa["rank"] < sb["rank"]


@SLOW
@given(st.integers(min_value=1, max_value=7))
def test_repartitioning_keeps_pillar_scores(spark, n):
    df = spark.range(200).select(
        F.col("id").alias("i"), (F.sin(F.col("id")) * 1000).alias("x")
    )
    a = {r["i"]: r["n"] for r in with_clipped_scores(df, {"n": "x"}).collect()}
    b = {r["i"]: r["n"] for r in with_clipped_scores(df.repartition(n), {"n": "x"}).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) <= 1e-9 for k in a)
