"""Staging jobs against their DuckDB statements, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from arealens.jobs import staging
from tests.oracle import check_against_sql, duck_connection

CASES = [
    (staging.build_area_dimension, staging.DIMENSION_SQL),
    (staging.stage_property_sales, staging.STAGED_SALES_SQL),
    (staging.stage_census_population, staging.CENSUS_POPULATION_SQL),
    (staging.stage_census_medians, staging.CENSUS_MEDIANS_SQL),
    (staging.stage_offence_rates, staging.OFFENCE_RATES_SQL),
    (staging.stage_commute_estimates, staging.COMMUTE_SQL),
    (staging.sales_price_growth, staging.PRICE_GROWTH_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stage_matches_sql(spark, store, dataset, job, sql):
    from tests.conftest import data_dir

    folder = data_dir(dataset)
    df = job(spark, folder, store=store)
    check_against_sql(df, duck_connection(folder), sql)


def test_stage_tables_are_committed(spark, store, sf001):
    staging.sales_price_growth(spark, sf001, store=store)
    current = store.current("stg_vg_sales")
    assert current.count() > 0
    stages = {r["stage"] for r in store.commits().collect()}
    assert {"dim_suburb", "stg_vg_sales", "stg_sales_agg"} <= stages
