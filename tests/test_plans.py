"""Physical-plan shape of the heavy stages: no Python in the core path, sales never
shuffled to attach suburbs, one scan of sales for both growth windows, filters pushed
to the scan."""

from __future__ import annotations

import contextlib
import io
import re

from arealens.jobs.common import memory_pipeline
from arealens.jobs.reports import repeated_sale_records
from tests.conftest import data_dir


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_staged_sales_broadcasts_the_dimension(spark):
    p = memory_pipeline(spark, data_dir("sf0.01"))
    plan = plan_of(p.staged_sales)
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    # The only exchange is the broadcast of the dimension.
    assert "hashpartitioning" not in plan
    assert "PushedFilters: [IsNotNull(nature_of_property), EqualTo(nature_of_property,R)]" in plan


def test_growth_scans_sales_once(spark):
    p = memory_pipeline(spark, data_dir("sf0.01"))
    plan = plan_of(p.growth)
    assert plan.count("property_sales.parquet") == 1
    assert "HashAggregate" in plan  # a partial histogram of prices before the shuffle


def test_fact_has_no_python(spark):
    p = memory_pipeline(spark, data_dir("sf0.01"))
    plan = plan_of(p.fact)
    assert "EvalPython" not in plan and "FlatMap" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_offence_scan_reads_only_latest_months(spark):
    p = memory_pipeline(spark, data_dir("sf0.01"))
    plan = plan_of(p.offence_totals)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    cols = [c.split(":")[0] for c in schema.split(",")]
    assert len(cols) == 13 and cols[0] == "suburb" and "jan_1995" not in cols


def test_repeated_records_are_not_shuffled_whole(spark):
    plan = plan_of(repeated_sale_records(spark, data_dir("sf0.01")))
    exchanged = re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert exchanged and not any("property_legal_description" in columns for columns in exchanged)
