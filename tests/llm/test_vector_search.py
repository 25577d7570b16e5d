"""Neighbours equal those of a full comparison, wherever the vectors lie."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from arealens.llm.vector_search import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, id string, vector int"


def brute_force(rows, k):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    out = {}
    for q, query in whole:
        if q % 7 == 0:
            scores = [(-sum(a * b for a, b in zip(query, v)), i) for i, v in whole if i != q]
            out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def found(spark, rows, k=5, **options):
    df = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    out = nearest_vectors(df, F.col("vec_id") % 7 == 0, k, **options).collect()
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in out}
    assert len(got) == len(out)
    return got


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    spread = [[c + rng.gauss(0, 0.05) for c in centres[i % 8]] for i in range(1200)]
    copies = [centres[0]] * 700  # more equal vectors than fit on a page
    return list(enumerate(spread + copies))


def test_equals_full_comparison(spark, rows):
    assert found(spark, rows, branch_rows=200) == brute_force(rows, 5)


def test_split_branches_and_queries(spark, rows):
    assert found(spark, rows[::2], branch_rows=300, most_branch_rows=60) == brute_force(rows[::2], 5)


def test_long_vectors_stay_exact(spark):
    rng = random.Random(4)
    rows = [(i, [rng.uniform(-1e5, 1e5) for _ in range(5)]) for i in range(60)]
    assert found(spark, rows) == brute_force(rows, 5)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    taking_part = [(0, [1.0, 2.0]), (7, [1.0]), (1, []), (2, [-3.0, 0.5])]
    left_out = [(14, None), (21, [1.0, None]), (28, [nan, 1.0]), (3, [inf, 0.0]), (None, [1.0, 1.0]), (35, [1e300, 1.0])]
    padded = [(i, v + [0.0] * (2 - len(v))) for i, v in taking_part]
    assert found(spark, taking_part + left_out) == brute_force(padded, 5)
    # A repeated row is no neighbour of itself, but counts twice for others.
    assert found(spark, [*taking_part, taking_part[0]]) == brute_force([*padded, padded[0]], 5)
    assert found(spark, left_out) == found(spark, []) == found(spark, [(1, [1.0])]) == {}
    assert found(spark, [(0, []), (7, [])]) == {(0, 1): (7, 0), (7, 1): (0, 0)}
