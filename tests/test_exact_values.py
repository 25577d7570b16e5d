"""Values that are easily bent on the way: padded and multi-line text, constant columns,
fields that end in a line break, and archives whose members differ."""

from __future__ import annotations

import os
import tempfile
import zipfile

import pytest
from pyspark.sql import functions as F

from arealens.functions.parse import coerce_number, coerce_timestamp
from arealens.jobs import scenarios
from arealens.operators.stats import with_zscores
from arealens.sources.csv_io import export_csv, read_csv_typed
from arealens.sources.landing import land_offences


def test_csv_keeps_text_exactly(spark):
    rows = [(i, t) for i, t in enumerate([" Lead", "trail ", 'a, "b"', "two\nlines", "plain"])]
    df = spark.createDataFrame(rows, "i long, t string")
    path = os.path.join(tempfile.mkdtemp(), "out")
    export_csv(df, path)
    assert sorted(map(tuple, read_csv_typed(spark, path, df.schema).collect())) == rows


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_constant_column_scores_zero(spark, parts):
    df = spark.range(50).repartition(parts).select(F.lit(-17.3).alias("x"))
    assert {r.z for r in with_zscores(df, {"z": F.col("x")}).collect()} == {0.0}


def test_final_line_break_is_malformed(spark):
    df = spark.createDataFrame([("500000\n", "2024-01-05\n"), ("500000", "2024-01-05")], "p string, d string")
    out = df.select(coerce_number("p").alias("p"), coerce_timestamp("d").alias("d")).collect()
    assert [(r.p is None, r.d is None) for r in out] == [(True, True), (False, False)]


def test_offences_from_all_members_and_months(spark):
    folder = tempfile.mkdtemp()
    head = "Suburb,Offence category,Subcategory"
    members = {
        "one.zip": {"a.csv": f"{head},Nov 2025,Dec 2025\nA,x,y,1,2\n", "b.csv": f"{head},Nov 2025,Dec 2025\nB,x,y,3,4\n"},
        "two.zip": {"c.csv": f"{head},Dec 2025,Jan 2026\nC,x,y,5,6\n"},
    }
    for archive, files in members.items():
        with zipfile.ZipFile(os.path.join(folder, archive), "w") as zf:
            for name, text in files.items():
                zf.writestr(name, text)
    out = land_offences(spark, folder)
    assert out.columns[3:] == ["nov_2025", "dec_2025", "jan_2026"]
    assert sorted((r.suburb, r.nov_2025, r.dec_2025, r.jan_2026) for r in out.collect()) == [
        ("A", 1, 2, None), ("B", 3, 4, None), ("C", None, 5, 6)
    ]


def test_comparison_needs_two_known_settings(spark, sf001):
    with pytest.raises(ValueError):
        scenarios.scenario_comparison(spark, sf001, scenario_a=1)
    with pytest.raises(ValueError):
        scenarios.scenario_comparison(spark, sf001, scenario_a=-5, scenario_b=-6)
    ids = [r[0] for r in spark.read.parquet(f"{sf001}/weight_scenarios.parquet").select("scenario_id").limit(1).collect()]
    same = scenarios.scenario_comparison(spark, sf001, ids[0], ids[0]).collect()
    assert same and all(r.rank_a == r.rank_b and r.position_a == r.position_b for r in same)
