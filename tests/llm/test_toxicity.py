"""Scores on labels the model never saw, and on odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from arealens.llm.toxicity import learn_toxicity, score_toxicity
from tests.llm.conftest import ODD_ROWS


@pytest.fixture(scope="module")
def labelled(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    return spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id").where("label is not null")


@pytest.fixture(scope="module")
def model(labelled):
    return learn_toxicity(labelled.where("doc_id % 5 != 0"))


def test_held_out_accuracy(labelled, model):
    scored = score_toxicity(labelled.where("doc_id % 5 = 0"), model).select("doc.label", "score").collect()
    toxic = [r.score >= 0.5 for r in scored if r.label == 1]
    clean = [r.score >= 0.5 for r in scored if r.label == 0]
    assert sum(toxic) > 0.85 * len(toxic)
    assert sum(clean) < 0.01 * len(clean)


def test_scores_after_observed_metrics(spark, labelled, model):
    rows = Observation("rows")
    spark.range(3).observe(rows, F.count("*").alias("n")).collect()
    assert rows.get["n"] == 3
    fresh = learn_toxicity(labelled.where("doc_id % 5 = 1"), most_rows=300)
    assert score_toxicity(labelled.limit(20), fresh).count() == 20
    assert len(score_toxicity(labelled.limit(20), fresh).collect()) == 20


def test_odd_rows(make_docs, model):
    out = score_toxicity(make_docs(ODD_ROWS), model).collect()
    assert len(out) == len(ODD_ROWS)
    assert all(0 <= r.score < 0.5 for r in out)
    assert score_toxicity(make_docs([]), model).count() == 0


def test_labels_of_one_kind(make_docs):
    docs = make_docs(ODD_ROWS)
    assert learn_toxicity(docs.withColumn("label", F.lit(0))) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}
