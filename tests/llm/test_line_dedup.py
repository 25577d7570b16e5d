"""Shared lines go everywhere but in the first document; checked against plain Python."""

from __future__ import annotations

from collections import defaultdict

from arealens.llm.line_dedup import NO_ID, drop_shared_lines
from tests.llm.conftest import ODD_ROWS

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}


def expected(rows):
    holders = defaultdict(set)
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 10:
                holders[key(line)].add(NO_ID if i is None else i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        own = NO_ID if i is None else i
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == own]
        out.append((own, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def found(df):
    return sorted((NO_ID if r.doc.doc_id is None else r.doc.doc_id, r.text, r.n_lines, r.n_dropped) for r in df.collect())


def test_matches_plain_python_on_odd_rows(make_docs):
    assert found(drop_shared_lines(make_docs(ODD_ROWS))) == expected(ODD_ROWS)


def test_matches_plain_python_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    assert found(drop_shared_lines(docs)) == expected([(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()])


def test_empty_table(make_docs):
    assert drop_shared_lines(make_docs([])).count() == 0
