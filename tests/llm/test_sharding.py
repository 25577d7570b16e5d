"""Every document has one place, shards weigh alike, and one common text can't unbalance them."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from arealens.llm.sharding import shard_by_metadata
from tests.llm.conftest import ODD_ROWS


def check(docs, shards, most):
    out = shard_by_metadata(docs, shards).collect()
    key = lambda x: (x[0] is None, x[0] or 0, x[1:])
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.select("doc_id", "text").collect()]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in out), key=key) == sorted(
        ((i, len(t) + 8, zlib.crc32(t)) for i, t in texts), key=key
    )
    weights, slots = [0] * shards, [[] for _ in range(shards)]
    for r in out:
        weights[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    largest = max((r.size for r in out), default=0)
    mean = sum(weights) / shards
    assert max(weights) <= most * mean + largest and min(weights) >= mean / most - largest


def test_odd_rows(make_docs):
    check(make_docs(ODD_ROWS), 4, 1.1)


def test_documents(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"), 24, 1.1)


def test_copies_share_a_shard(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    placed = shard_by_metadata(docs, 24, divisible=0.5).collect()
    shards, weights = defaultdict(set), Counter()
    for r in placed:
        shards[r.text_crc32, r.size].add(r.shard)
        weights[r.text_crc32, r.size] += r.size
    most = sum(weights.values()) / 24 / 2
    assert sum(n > k[1] for k, n in weights.items()) > 20
    assert all(len(s) == 1 for k, s in shards.items() if weights[k] <= most)


def test_one_text_in_most_documents(make_docs):
    check(make_docs([(i, "the same text" if i % 3 else f"text {i}") for i in range(3000)]), 24, 1.1)


def test_empty_table(make_docs):
    assert shard_by_metadata(make_docs([])).count() == 0
