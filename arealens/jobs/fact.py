"""Jobs that build, store, export and inspect the suburb fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.config import DEFAULT_AS_OF, PipelineParams
from arealens.jobs.common import memory_pipeline, store_report, stored_pipeline
from arealens.jobs.staging import (
    CENSUS_MEDIANS_SQL,
    CENSUS_POPULATION_SQL,
    COMMUTE_SQL,
    DIMENSION_SQL,
    OFFENCE_RATES_SQL,
    PRICE_GROWTH_SQL,
    STAGED_SALES_SQL,
    VALID_SALES_SQL,
)
from arealens.operators.stats import column_coverage
from arealens.plans.dimension import in_state_condition
from arealens.plans.fact import FACT_COLUMNS, FACT_SCHEMA, NORM_PILLARS, RAW_PILLARS
from arealens.plans.offences import match_summary
from arealens.plans.pipeline import AreaPipeline
from arealens.plans.quality import dropped_suburbs_report
from arealens.plans.sales import valid_sales
from arealens.sources.csv_io import read_csv_typed
from arealens.sources.store import StageStore

# Every metric of every dimension row.
STAR_SQL = f"""
SELECT d.suburb_id, d.suburb_name, d.centroid_lat, d.centroid_lon, d.area_sqkm,
       p.total_pop, m.median_hhd_inc_weekly, m.median_rent_weekly, m.median_age,
       g.median_sale_price_12m, g.n_sales_12m, g.price_5yr_cagr,
       o.offences_12mo, o.crime_per_1000, c.distance_km, c.commute_minutes_cbd
FROM ({DIMENSION_SQL}) d
LEFT JOIN ({CENSUS_POPULATION_SQL}) p ON p.suburb_id = d.suburb_id
LEFT JOIN ({CENSUS_MEDIANS_SQL}) m ON m.suburb_id = d.suburb_id
LEFT JOIN ({PRICE_GROWTH_SQL}) g ON g.suburb_id = d.suburb_id
LEFT JOIN ({OFFENCE_RATES_SQL}) o ON o.suburb_id = d.suburb_id
LEFT JOIN ({COMMUTE_SQL}) c ON c.suburb_id = d.suburb_id
"""

# Lifestyle z-scores over all dimension rows.
LIFESTYLE_SQL = f"""
WITH star AS ({STAR_SQL}),
mom AS (
  SELECT avg(-crime_per_1000) AS mc, stddev_pop(-crime_per_1000) AS sc,
         avg(CAST(median_hhd_inc_weekly AS DOUBLE)) AS mi,
         stddev_pop(CAST(median_hhd_inc_weekly AS DOUBLE)) AS si
  FROM star
),
z AS (
  SELECT star.suburb_id,
         CASE WHEN sc IS NULL OR sc = 0 THEN 0e0 ELSE (-crime_per_1000 - mc) / sc END AS z_low_crime,
         CASE WHEN si IS NULL OR si = 0 THEN 0e0
              ELSE (CAST(median_hhd_inc_weekly AS DOUBLE) - mi) / si END AS z_income
  FROM star, mom
)
SELECT suburb_id, z_low_crime, z_income,
       CASE WHEN z_low_crime IS NULL AND z_income IS NULL THEN NULL
            ELSE (coalesce(z_low_crime, 0e0) + coalesce(z_income, 0e0))
                 / (CAST(z_low_crime IS NOT NULL AS INT) + CAST(z_income IS NOT NULL AS INT)) END
           AS lifestyle_raw
FROM z
"""


def _norm_sql(raw: str, q: str) -> str:
    return (
        f"CASE WHEN {q} IS NULL THEN NULL WHEN {q}[1] = {q}[2] THEN 50e0 "
        f"WHEN {raw} IS NOT NULL THEN 100e0 * (least(greatest({raw}, {q}[1]), {q}[2]) - {q}[1]) "
        f"/ ({q}[2] - {q}[1]) END"
    )


# Raw and 0-100 pillars for every dimension row, before unpriced suburbs are dropped.
SCORED_SUBURBS_SQL = f"""
WITH star AS ({STAR_SQL}),
life AS ({LIFESTYLE_SQL}),
raw AS (
  SELECT star.*,
         (1200000e0 - median_sale_price_12m) / median_sale_price_12m AS affordability_raw,
         -commute_minutes_cbd AS commute_raw,
         price_5yr_cagr AS growth_raw,
         life.lifestyle_raw
  FROM star JOIN life ON life.suburb_id = star.suburb_id
),
q AS (
  SELECT quantile_cont(affordability_raw, [0.01, 0.99]) AS qa,
         quantile_cont(commute_raw, [0.01, 0.99]) AS qc,
         quantile_cont(lifestyle_raw, [0.01, 0.99]) AS ql,
         quantile_cont(growth_raw, [0.01, 0.99]) AS qg
  FROM raw
)
SELECT {", ".join(c for c in FACT_COLUMNS[:20])},
       {_norm_sql("affordability_raw", "qa")} AS affordability_norm,
       {_norm_sql("commute_raw", "qc")} AS commute_norm,
       {_norm_sql("lifestyle_raw", "ql")} AS lifestyle_norm,
       {_norm_sql("growth_raw", "qg")} AS growth_norm
FROM raw, q
"""

# The fact: scored suburbs with a recent median price.
FACT_SQL = f"SELECT * FROM ({SCORED_SUBURBS_SQL}) s WHERE median_sale_price_12m IS NOT NULL"

UNFILTERED_PILLARS_SQL = f"""
SELECT suburb_id, {", ".join(RAW_PILLARS)}, {", ".join(NORM_PILLARS)}
FROM ({SCORED_SUBURBS_SQL}) s
"""

REFRESH_SQL = f"""
SELECT suburb_id, suburb_name, median_sale_price_12m, {", ".join(NORM_PILLARS)} FROM ({FACT_SQL}) f
"""

FACT_COVERAGE_SQL = f"""
UNPIVOT (SELECT {", ".join(f"count({c}) AS {c}" for c in FACT_COLUMNS)} FROM ({FACT_SQL}) f)
ON {", ".join(FACT_COLUMNS)} INTO NAME column_name VALUE non_null
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT stage, CAST(n AS BIGINT) AS n FROM (
  SELECT 'all_shapes' AS stage, (SELECT count(*) FROM area_shapes) AS n
  UNION ALL SELECT 'in_state', (SELECT count(*) FROM area_shapes WHERE lon_min IS NOT NULL
      AND lat_min IS NOT NULL AND lon_max IS NOT NULL AND lat_max IS NOT NULL AND ste_code21 = '1')
  UNION ALL SELECT 'in_box', (SELECT count(*) FROM ({DIMENSION_SQL}) x)
  UNION ALL SELECT 'raw_sales', (SELECT count(*) FROM property_sales)
  UNION ALL SELECT 'valid_sales', (SELECT count(*) FROM ({VALID_SALES_SQL}) x)
  UNION ALL SELECT 'staged_sales', (SELECT count(*) FROM ({STAGED_SALES_SQL}) x)
  UNION ALL SELECT 'census_g01_rows', (SELECT count(*) FROM census_g01)
  UNION ALL SELECT 'census_g02_rows', (SELECT count(*) FROM census_g02)
  UNION ALL SELECT 'population_matched', (SELECT count(*) FROM ({CENSUS_POPULATION_SQL}) x)
  UNION ALL SELECT 'medians_matched', (SELECT count(*) FROM ({CENSUS_MEDIANS_SQL}) x)
  UNION ALL SELECT 'offence_rows', (SELECT count(*) FROM offence_months)
  UNION ALL SELECT 'offence_matched', (SELECT count(offences_12mo) FROM ({OFFENCE_RATES_SQL}) x)
  UNION ALL SELECT 'commute_rows', (SELECT count(*) FROM ({COMMUTE_SQL}) x)
  UNION ALL SELECT 'priced_suburbs', (SELECT count(*) FROM ({PRICE_GROWTH_SQL}) x)
  UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM ({FACT_SQL}) x)
  UNION ALL SELECT 'dropped_suburbs', (SELECT count(*) FROM ({DIMENSION_SQL}) x)
                                    - (SELECT count(*) FROM ({FACT_SQL}) x)
) t
"""


def _params(as_of: dt.date) -> PipelineParams:
    return PipelineParams(as_of=as_of)


def refresh(
    spark: SparkSession,
    tables_dir: str,
    params: PipelineParams = PipelineParams(),
    store: StageStore | None = None,
    run_id: str | None = None,
) -> AreaPipeline:
    """Run (or resume) every stage into one run of the store, then store the headed CSV
    export of the fact and the run's reports: staged-sales counts, offence matches,
    fact column coverage, dropped suburbs and row counts per stage. Passing the
    `run_id` of a stopped run resumes it: committed stages and reports are read back,
    the rest are rebuilt from the committed ones."""
    pipe = stored_pipeline(spark, tables_dir, params, store, run_id)
    fact = pipe.build_all()
    if "fact_csv" not in pipe.run.committed():
        pipe.run.write_csv("fact_csv", fact.select(*FACT_COLUMNS), single_file=True)
    store_report(pipe, "report_sales_staging", pipe.sales_report)
    store_report(pipe, "report_offence_match", lambda: match_summary(pipe.offences))
    store_report(pipe, "report_fact_coverage", lambda: column_coverage(fact, FACT_COLUMNS))
    store_report(pipe, "report_dropped_suburbs", lambda: dropped_suburbs_report(pipe.dimension, fact))
    store_report(
        pipe, "report_stage_row_counts", lambda: stage_row_counts_of(pipe, pipe.run.read("report_sales_staging"))
    )
    return pipe


def stage_row_counts_of(pipe: AreaPipeline, sales_report: DataFrame | None = None) -> DataFrame:
    """Row counts at each stage as (stage, n), as one union of one-row aggregates.

    Stages already committed in the pipeline's run take their row count from the commit
    record instead of being read again, and a stored sales staging report, when given,
    supplies the raw and valid sales counts so the raw sales are not parsed twice."""
    raw = pipe.raw
    committed = pipe.run.committed() if pipe.run is not None else {}

    def count_of(label: str, stage: str, frame) -> DataFrame:
        rec = committed.get(stage)
        if rec is not None and rec.get("rows", -1) >= 0:
            return pipe.spark.range(1).select(F.lit(label).alias("stage"), F.lit(rec["rows"]).cast("long").alias("n"))
        return _count(label, frame())

    if sales_report is None:
        sales_counts = [
            _count("raw_sales", raw.property_sales),
            _count("valid_sales", valid_sales(raw.property_sales, pipe.params.sales)),
        ]
    else:
        sales_counts = [
            sales_report.select(F.lit("raw_sales").alias("stage"), F.col("raw_records").alias("n")),
            sales_report.select(F.lit("valid_sales").alias("stage"), F.col("valid_records").alias("n")),
        ]
    in_box = count_of("in_box", "dim_suburb", lambda: pipe.dimension)
    fact_rows = count_of("fact_rows", "fact_suburb_metrics", lambda: pipe.fact)
    dropped = in_box.select(
        F.lit("dropped_suburbs").alias("stage"), (F.col("n") - fact_rows.select("n").scalar()).alias("n")
    )
    # Both boundary counts come from one pass over the shapes.
    shapes = raw.area_shapes.agg(
        F.count(F.lit(1)).alias("all_shapes"),
        F.count_if(in_state_condition(pipe.params.region)).alias("in_state"),
    ).unpivot([], ["all_shapes", "in_state"], "stage", "n")
    counts = [
        shapes,
        in_box,
        *sales_counts,
        count_of("staged_sales", "stg_vg_sales", lambda: pipe.staged_sales),
        _count("census_g01_rows", raw.census_g01),
        _count("census_g02_rows", raw.census_g02),
        count_of("population_matched", "stg_census_g01", lambda: pipe.population),
        count_of("medians_matched", "stg_census_g02", lambda: pipe.medians),
        _count("offence_rows", raw.offence_months),
        pipe.offences.agg(F.count("offences_12mo").alias("n")).select(
            F.lit("offence_matched").alias("stage"), "n"
        ),
        count_of("commute_rows", "stg_commute", lambda: pipe.commute),
        count_of("priced_suburbs", "stg_sales_agg", lambda: pipe.growth),
        fact_rows,
        dropped,
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("stage", F.col("n").cast("long").alias("n"))


def _count(stage: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(stage).alias("stage"), "n")


def build_suburb_fact(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    store: StageStore | None = None,
) -> DataFrame:
    """Build every stage, store the fact, its single headed CSV export and the run's
    reports (column coverage, suburbs dropped for lack of recent sales, row counts per
    stage), and return the stored fact."""
    return refresh(spark, tables_dir, _params(as_of), store).fact


def refresh_area_scores(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    store: StageStore | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Restartable refresh from the raw tables to the stored fact and its CSV export.

    Stage row counts of the run are in its commit records (`StageRun.committed()`)."""
    pipe = refresh(spark, tables_dir, _params(as_of), store, run_id)
    return pipe.fact.select(
        "suburb_id", "suburb_name", "median_sale_price_12m", *NORM_PILLARS
    )


def export_fact_csv(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    store: StageStore | None = None,
) -> DataFrame:
    """Store the fact as headed CSV and return the rows as they read back, typed."""
    pipe = stored_pipeline(spark, tables_dir, _params(as_of), store)
    path = pipe.run.write_csv("fact_export", pipe.build_all().select(*FACT_COLUMNS))
    return load_fact_csv_at(spark, path)


def load_fact_csv_at(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported fact by header name with the fact's column types."""
    return read_csv_typed(spark, path, FACT_SCHEMA)


def load_fact_csv(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    store: StageStore | None = None,
) -> DataFrame:
    """Export the fact of the given tables, then load the export back for scoring jobs."""
    pipe = refresh(spark, tables_dir, _params(as_of), store)
    return load_fact_csv_at(spark, pipe.run.path("fact_csv"))


def unfiltered_pillar_scores(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Raw and 0-100 pillars of every in-scope suburb, priced or not."""
    scored = memory_pipeline(spark, tables_dir, _params(as_of)).scored
    return scored.select("suburb_id", *RAW_PILLARS, *NORM_PILLARS)


def lifestyle_scores(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The two lifestyle z-scores and their mean for every in-scope suburb."""
    from arealens.plans.fact import with_lifestyle

    star = memory_pipeline(spark, tables_dir, _params(as_of)).star
    return with_lifestyle(star).select("suburb_id", "z_low_crime", "z_income", "lifestyle_raw")


def fact_column_coverage(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Non-NULL count of every fact column, highest first."""
    fact = memory_pipeline(spark, tables_dir, _params(as_of)).fact
    return column_coverage(fact, FACT_COLUMNS)


def stage_row_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Row counts from raw inputs to the fact, one row per stage."""
    return stage_row_counts_of(memory_pipeline(spark, tables_dir, _params(as_of)))
