"""Benchmark passages are found as a plain search over all windows finds them."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from arealens.llm.decontamination import find_passages
from tests.llm.conftest import ODD_ROWS

LOWER = {i: i + 32 for i in range(65, 91)}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        n = min(13, len(w))
        windows = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in windows:
                hit.update(range(i, i + n))
                found |= set() if item is None else {str(item)}
    return len(own), len(hit), sorted(found)


def check(docs, benchmark, **options):
    items = [tuple(r) for r in benchmark.select("item_id", "text").collect()]
    out = docs.select("text", find_passages(F.col("text"), benchmark, **options).alias("f")).collect()
    for r in out:
        assert (r.f.n_words, r.f.n_hit, r.f["items"]) == expected(r.text, items)
    return sum(r.f.n_hit > 0 for r in out)


def test_odd_rows_and_short_items(spark, make_docs):
    items = [(1, "a b c d e " * 4), (2, "ONE, two"), (3, ""), (4, None), (None, "tail end"), (5, "É"), (2, "long"), (10, "one two three")]
    assert check(make_docs(ODD_ROWS), spark.createDataFrame(items, "item_id long, text string"))


def test_items_without_an_id_count(spark, make_docs):
    items = spark.createDataFrame([(None, "red green blue")], "item_id long, text string")
    found = make_docs([(1, "Red, green, blue!")]).select(find_passages(F.col("text"), items).alias("f")).first().f
    assert (found.n_hit, found["items"]) == (3, [])


def test_documents(spark, sf001):
    assert check(spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/benchmark.parquet"))


def test_benchmark_in_parts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id % 4 = 0")
    assert check(docs, spark.read.parquet(f"{sf001}/benchmark.parquet"), part_bytes=3_000)


def test_empty_benchmark(spark, make_docs):
    assert check(make_docs(ODD_ROWS), spark.createDataFrame([], "item_id long, text string")) == 0
