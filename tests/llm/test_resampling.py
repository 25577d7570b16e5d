"""Weights, draw and ranks equal a plain computation over joined n-grams."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from arealens.llm.resampling import resample_like
from tests.llm.conftest import ODD_ROWS


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [crc32(r.encode()) % 10000 for r in runs]


def plain(docs, target, percent, longest, min_words):
    s, t = (Counter(b for text in texts for b in features(text, longest)[1]) for texts in ([x for _, x in docs], target))
    n_s, n_t = s.total() + 10000, t.total() + 10000
    rows = []
    for i, text in docs:
        n_words, buckets = features(text, longest)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * n_s / ((s[b] + 1) * n_t))) for b in buckets)
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0, -r[1]))
    drawn = able[: len(able) * percent // 100]
    return Counter([(*r, place) for place, r in enumerate(drawn, 1)] + [(*r, None) for r in rows if r not in drawn])


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_plain_computation(spark, sf001, longest):
    read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{sf001}/{name}.parquet").select(*columns).collect()]
    docs, target = read("documents", "doc_id", "text"), [t for (t,) in read("benchmark", "text")]
    drawn = resample_like(
        spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/benchmark.parquet"), longest=longest
    )
    assert Counter(tuple(r) for r in drawn.collect()) == plain(docs, target, 10, longest, 20)


def test_odd_rows(make_docs):
    docs = make_docs(ODD_ROWS)
    got = resample_like(docs, docs.where("doc_id = 9"), percent=70, min_words=1, longest=2)
    want = plain(ODD_ROWS, [t for i, t in ODD_ROWS if i == 9], 70, 2, 1)
    # Equal rows take neighbouring ranks.
    assert Counter(tuple(r)[:5] for r in got.collect()) == Counter({k[:5]: 0 for k in want}) + Counter(k[:5] for k in want.elements())
    ranks = [r.rank for r in got.collect() if r.rank]
    assert sorted(ranks) == list(range(1, len(ranks) + 1)) and len(ranks) == sum(n for k, n in want.items() if k[5])


def test_empty_tables(make_docs):
    none = make_docs([])
    assert resample_like(none, none).count() == 0
    assert resample_like(make_docs(ODD_ROWS), none).count() == len(ODD_ROWS)
