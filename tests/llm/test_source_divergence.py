"""Distances between sources and their marking terms equal a plain count."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from arealens.llm.source_divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain_count(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall("".join(c.lower() if c < "\x7f" else c for c in text or ""))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        groups = {s: c for (of, s), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


#: Made up for the tests: odd characters, nulls, repeated rows, a language without frequent terms.
ROWS = [
    ("Red red GREEN blue1blue", "en", "a"), ("red green İstanbul straße", "en", "a"), ("red green green", "en", "b"),
    ("red green green", "en", "b"), ("straße STRASSE é red", "en", None), (None, "en", "c"), ("", "en", "d"), ("blue\x00green red", "en", "d"),
    ("only once", "de", "a"), (None, None, None), ("a b c d e f", None, "x"), ("a b c d e f", None, "y"), ("f f f", None, "y"),
]


@pytest.mark.parametrize("options", [{}, {"digest_bits": 2}, {"rows_per_block": 3}])
def test_equals_plain_count(spark, options):
    docs = spark.createDataFrame([(*r, 1, "x", 5) for r in ROWS], "text string, lang string, source string, digest long, item string, part int")
    got = source_divergence(docs, min_docs=2, top=3, **options).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == plain_count(ROWS, 2, 3)


def test_whole_table(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    want = plain_count([tuple(r) for r in docs.select("text", "lang", "source").collect()], 30, 50)
    assert {tuple(r) for r in source_divergence(docs).collect()} == want


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
