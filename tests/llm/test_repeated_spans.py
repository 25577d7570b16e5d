"""Bytes in repeated passages go, and only those; checked against a dictionary of all windows."""

from __future__ import annotations

import random
from collections import Counter

from arealens.llm import repeated_spans
from arealens.llm.repeated_spans import drop_repeated_spans
from tests.llm.conftest import ODD_ROWS


def expected(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        yield len(t), bytes(b for b, g in zip(t, gone) if not g), sum(gone), runs


def check(docs, length):
    rows = docs.select("doc_id", "text").collect()
    wanted = expected([(r.text or "").encode() for r in rows], length)
    key = lambda x: (x[0] is None, x[0] or 0, x[1:])
    got = [(r.doc_id, r.n_bytes, bytes(r.kept), r.n_removed, r.n_spans) for r in drop_repeated_spans(docs, length).collect()]
    assert sorted(got, key=key) == sorted(((r.doc_id, *w) for r, w in zip(rows, wanted)), key=key)
    return sum(g[3] for g in got)


def test_odd_rows(make_docs):
    check(make_docs([(i, t if t is None else t[:3000]) for i, t in ODD_ROWS]), 40)
    assert drop_repeated_spans(make_docs([])).count() == 0


def test_passages_of_all_lengths(make_docs):
    """Made-up letters: passages around the least length, overlapping, within and across texts."""
    draw = random.Random(8)
    noise = lambda n: "".join(draw.choice("abcdefgé ") for _ in range(n))
    shared = [noise(n) for n in (38, 39, 40, 41, 80, 200)]
    rows = [(i, "".join(noise(draw.randrange(60)) + draw.choice(shared)[draw.randrange(3):] for _ in range(6))) for i in range(60)]
    assert check(make_docs(rows), 40) > 1000


def test_a_passage_in_most_texts_is_spread_over_groups(make_docs, monkeypatch):
    """Made-up letters around one passage; no group may hold all its windows."""
    draw = random.Random(4)
    noise = lambda n: "".join(draw.choice("abcdefgh ") for _ in range(n))
    passage, find = noise(44), repeated_spans._repeats

    def bounded(length):
        def checked(group):
            assert sum(map(len, group["names"])) < 16_000
            return find(length)(group)

        return checked

    monkeypatch.setattr(repeated_spans, "GROUP_BYTES", 4_000)
    monkeypatch.setattr(repeated_spans, "_repeats", bounded)
    assert check(make_docs([(i, noise(50) + passage + noise(50)) for i in range(400)]), 40) >= 400 * 44


def test_bytes_between_two_repeated_strings_stay(make_docs, monkeypatch):
    """Made-up letters: a pattern of 13 bytes, whose two ends stand in other texts but not its middle byte."""
    draw = random.Random(1)
    noise = lambda letters, n: "".join(draw.choice(letters) for _ in range(n))
    texts = []
    for _ in range(300):
        text = noise("ijklmn", 15) + (noise("abcdefgh", 13) * 4)[:51] + noise("ijklmn", 15)
        texts += [text, *(noise("stuvwxyz", 20) + x + noise("stuvwxyz", 20) for x in (text[:40], text[41:]))]
    docs = make_docs(list(enumerate(texts)))
    assert check(docs, 40) == 300 * 4 * 40
    monkeypatch.setattr(repeated_spans, "GROUP_BYTES", 200)  # anchors split by window name
    assert check(docs, 40) == 300 * 4 * 40


def test_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 250")
    assert check(docs, 400) > 1000
