"""Text counts against plain Python; learned rules against labels they never saw."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from arealens.llm.quality_rules import judge_quality, learn_rules
from tests.llm.conftest import ODD_ROWS


def counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit))


def key(x):
    return (x[0] is None, x[0] or 0, x[1:])


def check(docs):
    out = judge_quality(docs).collect()
    got = sorted(((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out), key=key)
    assert got == sorted(((r.doc_id, *counts(r.text)) for r in docs.select("doc_id", "text").collect()), key=key)
    for r in out:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert r.kept == (not r.base_failed and r.quality >= 0.5)
    return out


def test_odd_rows(make_docs):
    check(make_docs(ODD_ROWS))


def test_documents_and_held_out_labels(spark, sf001):
    out = check(spark.read.parquet(f"{sf001}/documents.parquet"))
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    judged = [(labels[r.doc_id], r.kept) for r in out if labels.get(r.doc_id) is not None and not r.base_failed]
    good = [k for q, k in judged if q == 1]
    bad = [k for q, k in judged if q == 0]
    assert sum(good) > 0.95 * len(good)
    assert sum(bad) < 0.4 * len(bad)


def test_empty_table(make_docs, spark):
    assert judge_quality(make_docs([])).count() == 0
    assert learn_rules(spark.createDataFrame([], "votes array<int>"))["share"][0] == pytest.approx(0.8)
