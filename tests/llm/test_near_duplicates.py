"""Groups of near copies against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re

from arealens.llm.components import connected_components
from arealens.llm.near_duplicates import NO_ID, near_duplicate_groups
from tests.llm.conftest import ODD_ROWS

LOWER = {i: i + 32 for i in range(65, 91)}


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    n = min(k, len(words))
    return frozenset(tuple(words[i : i + n]) for i in range(len(words) - n + 1)) if words else frozenset()


def expected(rows, k):
    sets = [shingles(t, k) for _, t in rows]
    ids = [NO_ID if i is None else i for i, _ in rows]
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    by_shingle = {}
    for i, s in enumerate(sets):
        for x in s:
            by_shingle.setdefault(x, []).append(i)
    for i, s in enumerate(sets):
        for j in {j for x in s for j in by_shingle[x] if j < i}:
            both = len(s & sets[j])
            if 100 * both >= 80 * (len(s) + len(sets[j]) - both):
                root[find(i)] = find(j)
    least = {}
    for i, own in enumerate(ids):
        least[find(i)] = min(own, least.get(find(i), own))
    return sorted((own, len(sets[i]), least[find(i)]) for i, own in enumerate(ids))


def check(docs, k):
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    out = near_duplicate_groups(docs, k).collect()
    assert sorted((NO_ID if r.doc_id is None else r.doc_id, r.n_shingles, r.component_id) for r in out) == expected(rows, k)


def test_odd_rows(make_docs):
    rows = [r for r in ODD_ROWS if r != (4, "one")] + [(20, "one"), (21, "One "), (None, "one"), (20, "one")]
    check(make_docs(rows), 4)


def test_one_row_of_each_group_is_first(make_docs):
    """Missing and repeated ids don't merge groups of different texts."""
    rows = [(None, "one two three four"), (None, "five six seven eight"), (7, "red green blue"), (7, "salt and pepper")]
    rows += [(None, "One two  three four"), (7, "red green blue"), (8, "salt and pepper"), (None, " "), (None, None)]
    out = near_duplicate_groups(make_docs(rows), 4).collect()
    assert len({r.group_id for r in out if r.n_shingles}) == 4
    first = [r for r in out if r.is_first and r.n_shingles]
    assert len({r.group_id for r in first}) == len(first) == 4
    assert sorted(r.doc_id or 0 for r in first) == [0, 0, 7, 7]
    assert all(r.is_first and r.group_id is None for r in out if not r.n_shingles)


def test_chains_and_large_groups(make_docs):
    """Made-up words: copies drift, so that only neighbours in a chain are similar."""
    draw = random.Random(3)
    word = lambda: f"w{draw.randrange(10**6)}"
    base = [word() for _ in range(200)]
    rows = [(i, " ".join(base)) for i in range(900, 930)]
    for i in range(60):
        base[draw.randrange(200)] = word()
        base[draw.randrange(200)] = word()
        rows.append((1000 - i, " ".join(base)))
    rows += [(2000 + i, " ".join(word() for _ in range(50))) for i in range(50)]
    check(make_docs(rows), 5)


def test_copies_of_a_template(make_docs):
    """Made-up words: fields of a template are filled from a small list, so edits recur."""
    draw = random.Random(5)
    base = [f"b{i}" for i in range(60)]
    rows = []
    for i in range(400):
        words = list(base)
        for _ in range(draw.randrange(6)):
            words[draw.randrange(60)] = f"w{draw.randrange(8)}"
        rows.append((i, " ".join(words)))
    check(make_docs(rows), 4)


def test_documents(spark, sf001):
    check(spark.read.parquet(f"{sf001}/documents.parquet"), 4)


def test_empty_table(make_docs):
    assert near_duplicate_groups(make_docs([])).count() == 0


def test_components_of_a_path(spark):
    order = list(range(100))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {(i, 0) for i in range(100)}
