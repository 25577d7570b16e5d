"""Fact jobs against their DuckDB statements, CSV round trips and restartable refresh."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest

from arealens.jobs import fact as fact_jobs
from arealens.jobs.common import FACT_TABLES, stored_fact, stored_pipeline
from arealens.plans.fact import FACT_COLUMNS
from tests.conftest import data_dir
from tests.oracle import assert_same_rows, check_against_sql, duck_connection


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_fact_matches_sql(spark, store, dataset):
    folder = data_dir(dataset)
    df = fact_jobs.build_suburb_fact(spark, folder, store=store)
    assert df.columns == list(FACT_COLUMNS)
    check_against_sql(df, duck_connection(folder), fact_jobs.FACT_SQL)


@pytest.mark.parametrize(
    "job,sql",
    [
        (fact_jobs.unfiltered_pillar_scores, fact_jobs.UNFILTERED_PILLARS_SQL),
        (fact_jobs.lifestyle_scores, fact_jobs.LIFESTYLE_SQL),
        (fact_jobs.fact_column_coverage, fact_jobs.FACT_COVERAGE_SQL),
        (fact_jobs.stage_row_counts, fact_jobs.STAGE_ROW_COUNTS_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", "sql"),
)
def test_fact_reports_match_sql(spark, sf001, job, sql):
    check_against_sql(job(spark, sf001), duck_connection(sf001), sql)


def test_export_reads_back_exactly(spark, store, sf001):
    exported = fact_jobs.export_fact_csv(spark, sf001, store=store)
    stored = store.current("fact_suburb_metrics")
    assert exported.schema == stored.select(*FACT_COLUMNS).schema
    # Doubles are written in round-trip form, so the comparison is exact.
    assert_same_rows(exported.collect(), stored.collect(), rel=0.0, abs_=0.0)


def test_load_fact_csv_binds_by_header(spark, tmp_path):
    from arealens.jobs.fact import load_fact_csv_at

    # Columns in another order than the fact, a quoted comma and a doubled quote; made up for the test.
    header = ",".join(reversed(FACT_COLUMNS))
    values = ["" for _ in FACT_COLUMNS]
    values[FACT_COLUMNS.index("suburb_name")] = '"Smith\'s ""Hill"", North"'
    values[FACT_COLUMNS.index("suburb_id")] = "10001"
    values[FACT_COLUMNS.index("total_pop")] = "1500"
    values[FACT_COLUMNS.index("centroid_lat")] = "-33.5"
    line = ",".join(reversed(values))
    path = tmp_path / "fact"
    path.mkdir()
    (path / "part-0.csv").write_text(header + "\n" + line + "\n")
    row = load_fact_csv_at(spark, str(path)).collect()[0]
    assert row["suburb_id"] == "10001"
    assert row["suburb_name"] == 'Smith\'s "Hill", North'
    assert row["total_pop"] == 1500
    assert row["centroid_lat"] == -33.5
    assert row["area_sqkm"] is None


def test_refresh_resumes_after_stop(spark, store, sf001):
    clean = fact_jobs.refresh_area_scores(spark, sf001, store=store).collect()

    # A run stopped after three stages, plus a half-written attempt that was never committed.
    stopped = stored_pipeline(spark, sf001, store=store)
    stopped.staged_sales
    stopped.population
    partial = f"{stopped.run.root}/stg_crime/attempt-partial"
    spark.range(3).write.parquet(partial)
    paths_before = {s: r["path"] for s, r in stopped.run.committed().items()}
    assert set(paths_before) == {"dim_suburb", "stg_vg_sales", "stg_census_g01"}

    resumed = fact_jobs.refresh_area_scores(spark, sf001, store=store, run_id=stopped.run.run_id)
    assert_same_rows(resumed.collect(), clean, rel=0.0, abs_=0.0)
    committed = store.run(stopped.run.run_id).committed()
    assert committed["stg_crime"]["path"] != partial
    # Committed stages were reused, not rewritten.
    assert all(committed[s]["path"] == p for s, p in paths_before.items())
    again = fact_jobs.refresh_area_scores(spark, sf001, store=store, run_id=stopped.run.run_id)
    assert again.count() == len(clean)
    after = store.run(stopped.run.run_id).committed()
    assert after["stg_vg_sales"]["path"] == committed["stg_vg_sales"]["path"]
    assert set(after) == set(committed)


def test_resume_refuses_other_inputs(spark, store, sf001):
    stopped = stored_pipeline(spark, sf001, store=store)
    stopped.population
    with pytest.raises(ValueError, match="other tables or parameters"):
        fact_jobs.refresh_area_scores(spark, sf001, dt.date(2024, 1, 1), store, stopped.run.run_id)


def test_scores_come_from_the_stored_fact(spark, store, tmp_path, sf001):
    for name in FACT_TABLES:
        shutil.copy(f"{sf001}/{name}.parquet", tmp_path)
    built = stored_fact(spark, str(tmp_path), store=store)
    again = stored_fact(spark, str(tmp_path), store=store)
    assert again.inputFiles() == built.inputFiles()
    assert "property_sales" not in again._jdf.queryExecution().toString()
    os.utime(tmp_path / "census_g01.parquet", (0, 0))
    changed = stored_fact(spark, str(tmp_path), store=store)
    assert changed.inputFiles() != built.inputFiles()


def test_refresh_stores_reports(spark, store, sf001):
    from arealens.jobs.staging import STAGED_SALES_SQL, VALID_SALES_SQL

    run = fact_jobs.refresh(spark, sf001, store=store).run
    con = duck_connection(sf001)
    check_against_sql(run.read("report_stage_row_counts"), con, fact_jobs.STAGE_ROW_COUNTS_SQL)
    check_against_sql(run.read("report_fact_coverage"), con, fact_jobs.FACT_COVERAGE_SQL)
    sales_sql = f"""
        SELECT (SELECT count(*) FROM property_sales) AS raw_records,
               (SELECT count(*) FROM ({VALID_SALES_SQL}) v) AS valid_records,
               (SELECT count(*) FROM ({STAGED_SALES_SQL}) s) AS staged_records,
               (SELECT min(sale_date) FROM ({VALID_SALES_SQL}) v) AS first_valid_date,
               (SELECT max(sale_date) FROM ({VALID_SALES_SQL}) v) AS last_valid_date"""
    check_against_sql(run.read("report_sales_staging"), con, sales_sql)
    dropped = run.read("report_dropped_suburbs").first()
    assert dropped["in_scope"] - dropped["fact_rows"] == dropped["dropped_suburbs"]
    assert run.committed()["fact_csv"]["rows"] == dropped["fact_rows"]
