"""Scenario scoring against DuckDB, the join-based fallback and the weight grid."""

from __future__ import annotations

import pytest

from arealens.jobs import scenarios
from arealens.operators import scenarios as scen_ops
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, check_against_sql, duck_connection

CASES = [
    (scenarios.scenario_composites, scenarios.SCENARIO_COMPOSITES_SQL),
    (scenarios.scenario_shortlists, scenarios.SCENARIO_SHORTLISTS_SQL),
    (scenarios.scenario_comparison, scenarios.SCENARIO_COMPARISON_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_scenarios_match_sql(spark, dataset, job, sql):
    folder = data_dir(dataset)
    check_against_sql(job(spark, folder), duck_connection(folder), sql)


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_weight_grid_matches_sql(spark, dataset):
    folder = data_dir(dataset)
    check_against_sql(
        scenarios.weight_grid_top20_frequency(spark, folder),
        duck_connection(folder),
        scenarios.WEIGHT_GRID_TOP20_FREQUENCY_SQL,
    )


def test_join_fallback_equals_in_task_scoring(spark, monkeypatch):
    folder = data_dir("sf0.1")
    fast_pairs = scenarios.scenario_composites(spark, folder).collect()
    fast_top = scenarios.scenario_shortlists(spark, folder).collect()
    monkeypatch.setattr(scen_ops, "MAX_IN_TASK_FACT_ROWS", 0)
    slow_pairs = scenarios.scenario_composites(spark, folder).collect()
    slow_top = scenarios.scenario_shortlists(spark, folder).collect()
    assert_same_rows(slow_pairs, fast_pairs)
    assert_same_rows(slow_top, fast_top)


def test_grid_is_complete(spark):
    grid = scen_ops.weight_grid(spark)
    assert grid.count() == 194_481
    zero = grid.where("w_aff = 0 and w_com = 0 and w_lif = 0 and w_gro = 0").count()
    assert zero == 1
    assert grid.agg({"w_aff": "max"}).first()[0] == 1.0


def test_kernels_match_brute_force():
    import numpy as np

    rng = np.random.default_rng(7)
    for _ in range(300):
        c = rng.integers(0, 5, size=(4, 9)).astype(float)
        want = np.array([[1 + (row > v).sum() for v in row] for row in c])
        assert (scen_ops._ranks(c) == want).all()
        ok = rng.random((4, 9)) > 0.3
        top, n = scen_ops._top_positions(c, ok, 3)
        for i in range(4):
            best = sorted((j for j in range(9) if ok[i, j]), key=lambda j: (-c[i, j], j))[:3]
            assert list(top[i, : n[i]]) == best
