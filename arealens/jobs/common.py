"""Shared plumbing of the jobs: the stage store a job writes to and the in-memory pipeline."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from arealens import __version__
from arealens.config import PipelineParams
from arealens.plans.pipeline import AreaPipeline
from arealens.sources.store import StageStore
from arealens.sources.tables import files_digest

#: The tables that the fact is built from.
FACT_TABLES = ("area_shapes", "census_g01", "census_g02", "offence_months", "property_sales")


def default_store(spark: SparkSession) -> StageStore:
    """Stage tables live under the cluster's shared checkpoint folder."""
    return StageStore.in_checkpoint_dir(spark)


def inputs_of(spark: SparkSession, tables_dir: str, params: PipelineParams) -> str:
    """Identifies what the fact is built from: table files, parameters and library version."""
    parts = (files_digest(spark, tables_dir, FACT_TABLES), repr(params), __version__)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:32]


def stored_pipeline(
    spark: SparkSession,
    tables_dir: str,
    params: PipelineParams = PipelineParams(),
    store: StageStore | None = None,
    run_id: str | None = None,
) -> AreaPipeline:
    """A pipeline whose stages are written to (or resumed from) a run of the store."""
    run = (store or default_store(spark)).run(run_id, inputs_of(spark, tables_dir, params))
    return AreaPipeline(spark, tables_dir, params, run)


def stored_fact(
    spark: SparkSession,
    tables_dir: str,
    params: PipelineParams = PipelineParams(),
    store: StageStore | None = None,
) -> DataFrame:
    """The fact as last stored; built and stored first if tables or parameters changed since."""
    store = store or default_store(spark)
    inputs = inputs_of(spark, tables_dir, params)
    fact = store.built_from(inputs, "fact_suburb_metrics")
    return AreaPipeline(spark, tables_dir, params, store.run(inputs=inputs)).build_all() if fact is None else fact


def store_report(pipe: AreaPipeline, name: str, build) -> None:
    """Store a report table in the pipeline's run unless the run already has it."""
    if pipe.run is not None and name not in pipe.run.committed():
        pipe.run.write(name, build())


def memory_pipeline(
    spark: SparkSession, tables_dir: str, params: PipelineParams = PipelineParams()
) -> AreaPipeline:
    """A pipeline whose stages stay lazy, for read-only reports."""
    return AreaPipeline(spark, tables_dir, params)
