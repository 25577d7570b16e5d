"""Neighbours, undominated rows, similar names and level shifts equal plain comparisons."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from arealens.jobs import comparisons
from arealens.jobs.common import memory_pipeline
from arealens.operators.level_shifts import steady_stretches
from arealens.operators.name_matching import comparable_name, similar_names
from arealens.operators.neighbours import filled_from_neighbours, nearest_points
from arealens.operators.skyline import undominated
from tests.conftest import data_dir
from tests.oracle import check_against_sql, duck_connection

JOBS = [
    (comparisons.suburb_neighbours, comparisons.SUBURB_NEIGHBOURS_SQL),
    (comparisons.gap_filled_ranking, comparisons.GAP_FILLED_RANKING_SQL),
    (comparisons.undominated_suburbs, comparisons.UNDOMINATED_SUBURBS_SQL),
    (comparisons.likely_suburb_matches, comparisons.LIKELY_SUBURB_MATCHES_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", JOBS, ids=lambda x: getattr(x, "__name__", "sql"))
def test_jobs_match_sql(spark, dataset, job, sql):
    check_against_sql(job(spark, data_dir(dataset)), duck_connection(data_dir(dataset)), sql)


def km(a, b):
    p, q = math.radians(a[1]), math.radians(b[1])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a[2] - b[2]) / 2) ** 2
    return 6371.0088 * 2 * math.asin(min(math.sqrt(h), 1))


@pytest.mark.parametrize("box", [(-34.0, -33.5, 150.0, 151.0), (60.0, 85.0, -179.9, 179.9)], ids=["city", "far north"])
def test_neighbours_equal_all_pairs(spark, box):
    rng = random.Random(2)
    points = [(f"{i:03}", rng.uniform(*box[:2]), rng.uniform(*box[2:])) for i in range(150)]
    # A crowd in one place, and one point far from all others.
    points += [(f"c{i}", points[0][1], points[0][2]) for i in range(12)] + [("far", box[0] - 20, box[2])]
    got = nearest_points(spark.createDataFrame(points + [("none", None, 1.0)], "suburb_id string, centroid_lat double, centroid_lon double")).collect()
    assert len(got) == 5 * len(points)
    found = {(r.suburb_id, r.position): (r.neighbour_id, r.distance_km) for r in got}
    for a in points:
        others = sorted((km(a, b), b[0]) for b in points if b[0] != a[0])
        for place, (distance, ident) in enumerate(others[:5], 1):
            assert found[a[0], place][1] == pytest.approx(distance, abs=1e-6)
            if distance == 0:
                assert found[a[0], place][0] == ident


def test_gaps_take_the_mean_of_the_nearest_known_values(spark):
    rows = [(f"{i}", 0.0, float(i), i, None, 1 if i == 9 else None) for i in range(10)]
    rows += [("gap", 0.0, 2.2, None, None, None), ("next", 0.0, 2.1, None, None, None)]
    df = spark.createDataFrame(rows, "suburb_id string, centroid_lat double, centroid_lon double, a long, none long, one long")
    got = {r.suburb_id: r for r in filled_from_neighbours(df, ["a", "none", "one"], 3).collect()}
    assert len(got) == len(rows)
    # The nearest known are 2, 3 and 1; the other gap, though nearer, gives nothing.
    assert got["gap"].a == got["next"].a == 2.0 and got["7"].a == 7.0
    assert all(r.none is None and r.one == 1.0 for r in got.values())
    assert {k: r.n_filled for k, r in got.items() if k in ("gap", "9", "1")} == {"gap": 2, "9": 0, "1": 1}


def test_few_points(spark):
    schema = "suburb_id string, centroid_lat double, centroid_lon double"
    assert nearest_points(spark.createDataFrame([], schema)).count() == 0
    assert nearest_points(spark.createDataFrame([("a", 1.0, 1.0)], schema)).count() == 0
    two = nearest_points(spark.createDataFrame([("a", 1.0, 1.0), ("b", 50.0, 90.0)], schema)).collect()
    assert {(r.suburb_id, r.neighbour_id, r.position) for r in two} == {("a", "b", 1), ("b", "a", 1)}


@pytest.mark.parametrize("block_rows", [7, 5000])
def test_undominated_equals_all_pairs(spark, block_rows):
    rng = random.Random(5)
    rows = [(i, *(rng.choice([None, 0.0, 1.0, 2.0, 3.0, 4.0]) for _ in range(3))) for i in range(300)]
    rows = [r for r in rows if sum(x or 0 for x in r[1:]) < 9] + [(900, 4.0, 4.0, None), (901, 4.0, 4.0, 0.0)]
    values = {r[0]: [x or 0 for x in r[1:]] for r in rows}
    beats = lambda a, b: a != b and all(x >= y for x, y in zip(a, b))
    want = {i for i, v in values.items() if not any(beats(o, v) for o in values.values())}
    df = spark.createDataFrame(rows, "id long, a double, b double, c double").repartition(4)
    assert {r.id for r in undominated(df, "id", ["a", "b", "c"], block_rows).collect()} == want
    assert {900, 901} <= want


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_equal_all_pairs(spark):
    rng = random.Random(7)
    stems = ["a", "ab", "aaaaaaaaaa", "éclair bay", "north ryde", "wickra heights", "moregoo vale junction"]
    changed = lambda s: "".join(c for x in s for c in rng.choice([x, x, x, x, x, x, "", x + x, "e"]))
    left, right = ([changed(s) for s in stems * 12] + stems for _ in range(2))
    frame = lambda names: spark.createDataFrame([(n,) for n in [*names, None, ""]], "name string")
    got = {tuple(r) for r in similar_names(frame(left), frame(right)).collect()}
    pairs = {(a, b, edits(a, b)) for a in set(left) for b in set(right) if a and b}
    assert got == {p for p in pairs if 5 * p[2] <= max(len(p[0]), len(p[1]))}


def test_names_as_compared(spark):
    df = spark.createDataFrame([(" north  \tryde (nsw) x",), ("(nsw)",), (None,)], "n string")
    assert [r[0] for r in df.select(comparable_name("n")).collect()] == ["north ryde", "", None]


def test_level_shifts(spark):
    rng = np.random.default_rng(1)
    planted = np.concatenate([rng.poisson(20, 100), rng.poisson(60, 50), rng.poisson(5, 90)]).tolist()
    series = [planted, [7] * 240, [0] * 240, [0] * 120 + [9] * 120, [5] * 11 + [500] * 5, []]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(series)], "i int, counts array<long>")
    got = {r.i: [(s.first, s.last, s.total) for s in r.s] for r in df.select("i", steady_stretches("counts").alias("s")).collect()}
    cuts = [s[0] for s in got[0]]
    assert len(cuts) == 3 and abs(cuts[1] - 100) <= 2 and abs(cuts[2] - 150) <= 2
    assert got[1] == [(0, 239, 1680)] and got[2] == [(0, 239, 0)] and got[3] == [(0, 119, 0), (120, 239, 1080)]
    assert got[4] == [(0, 15, 2555)] and got[5] == []


def test_stretches_cover_all_months_once(spark, odd):
    rows = comparisons.offence_level_shifts(spark, odd).orderBy("suburb_id", "first_month").collect()
    by_suburb = {}
    for r in rows:
        by_suburb.setdefault(r.suburb_id, []).append(r)
    for stretches in by_suburb.values():
        assert sum(s.n_months for s in stretches) == 372
        assert stretches[0].first_month == dt.date(1995, 1, 1) and stretches[-1].last_month == dt.date(2025, 12, 1)
        assert all((b.first_month - a.last_month).days in range(28, 32) for a, b in zip(stretches, stretches[1:]))
    matched = memory_pipeline(spark, odd).offences.where(F.col("offences_12mo").isNotNull())
    assert set(by_suburb) == {r.suburb_id for r in matched.collect()}
