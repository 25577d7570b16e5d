"""Every stage keeps the table's columns, and its decisions reach the packed sequences."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.conftest import ODD_ROWS


def test_stages_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    sizes, columns = [docs.count()], docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        rows = docs.select("doc_id", "text", "n_chars").collect()
        assert len({r.doc_id for r in rows}) == len(rows)
        assert all(r.n_chars == len(r.text) for r in rows if r.text is not None and r.n_chars is not None)
        sizes.append(len(rows))
    toxic, lines, near, clean = sizes[1:]
    assert sizes[0] > toxic > lines > near > clean > 0.7 * sizes[0]


def test_odd_rows_pass_through(spark, make_docs, sf001):
    docs = make_docs(ODD_ROWS)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, sf001)
    assert kept.columns == docs.columns
    # (4, "one") repeats, and documents 6 and 7 are copies.
    assert kept.count() == len(ODD_ROWS) - 2
    # Document 7 has only the line of document 6; no other loses all its lines.
    assert corpus_pipeline.drop_repeated_lines(spark, docs, sf001).count() == len(ODD_ROWS) - 1


def test_every_stage_on_odd_rows_and_none(spark, make_docs, sf001):
    rename = {"id": "_id", "key": "_text"}
    gone = {"line_dedup": 1, "near_duplicates": 2}
    for rows in (ODD_ROWS, []):
        docs = make_docs(rows).withColumnsRenamed(rename)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, sf001)
            assert kept.columns == docs.columns
            assert kept.count() == len(rows) - (gone.get(name, 0) if rows else 0), name
        assert corpus_pipeline.pack(spark, docs, sf001).select("doc_id").distinct().count() == len({i for i, _ in rows})


def test_near_copies_and_emptied_documents_go(spark, make_docs, sf001):
    """The texts are made up for the test."""
    words = [f"word{i}" for i in range(200)]
    lines = [" ".join(words[i : i + 10]) for i in range(0, 200, 10)]
    changed = " ".join([*words[:100], "other", *words[101:]])
    docs = make_docs([(1, "\n".join(lines)), (2, "\n".join(lines)), (3, changed), (4, "\n".join(lines[:3])), (5, "something else altogether")])
    left = corpus_pipeline.drop_repeated_lines(spark, docs, sf001)
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 5]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, left, sf001).collect()) == [1, 5]


def test_texts_without_or_with_repeated_ids_stay(spark, make_docs, sf001):
    rows = [(None, "one two three four five"), (None, "six seven eight nine ten"), (7, "red green blue"), (7, "salt and pepper")]
    kept = corpus_pipeline.drop_near_duplicates(spark, make_docs([*rows, (9, "salt and pepper")]), sf001)
    assert sorted(r.text for r in kept.collect()) == sorted(t for _, t in rows)
