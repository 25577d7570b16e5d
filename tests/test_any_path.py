"""Stages, restarts and archives work on paths that only Spark's file systems reach."""

from __future__ import annotations

import tempfile
import zipfile

import pyarrow.fs
import pytest

from arealens.jobs import fact
from arealens.sources import landing
from arealens.sources.store import StageStore


@pytest.fixture(scope="module")
def far_folder(spark):
    """A folder under a path of the session's own, and the local folder behind it."""
    folder = tempfile.mkdtemp(prefix="far-")
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.far.link./data", f"file://{folder}")
    with pytest.raises((OSError, pyarrow.ArrowException)):
        pyarrow.fs.FileSystem.from_uri("viewfs://far/data")
    return "viewfs://far/data", folder


def test_stored_stages_resume(spark, sf001, far_folder):
    store = StageStore(spark, f"{far_folder[0]}/store")
    first = fact.refresh(spark, sf001, store=store)
    stages = len(store.commit_records())
    again = fact.refresh(spark, sf001, store=store, run_id=first.run.run_id)
    assert again.run.committed() == first.run.committed() and len(store.commit_records()) == stages > 8
    assert again.fact.exceptAll(first.fact).isEmpty() and store.current("fact_suburb_metrics").count() == first.fact.count()
    report = first.run.read("report_sales_staging").first()
    assert report.raw_records == first.raw.property_sales.count() and report.valid_records == first.valid_sales.count()


def test_archives_land(spark, far_folder):
    source, folder = far_folder
    headers = [h for h, _ in landing.CENSUS_COLUMNS["G01"]]
    for name in "ab":
        with zipfile.ZipFile(f"{folder}/{name}.zip", "w") as archive:
            rows = [",".join(headers)] + [",".join([f"SAL{i}{ord(name)}", *["7"] * (len(headers) - 1)]) for i in range(3)]
            archive.writestr("2021_G01_NSW_SAL.csv", "\n".join(rows) + "\n")
    got = landing.land_census(spark, source, "G01")
    assert got.count() == 6 and got.exceptAll(landing.land_census(spark, folder, "G01")).isEmpty()
