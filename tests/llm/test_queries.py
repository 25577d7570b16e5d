"""Results of the corpus queries over whole tables, column by column, against plain Python."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from tokenizers import Tokenizer

from arealens.llm import queries
from tests.llm.test_decontamination import expected

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def docs(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def compare(df, columns, want):
    got = {r.doc_id: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}
    assert got == want


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_shared_lines(spark, folder, docs):
    key = lambda line: line.strip(BLANKS).translate(LOWER)
    holders = defaultdict(set)
    for i, text in docs.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, text in docs.items():
        lines = text.split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        want[i] = (len(lines), len(lines) - len(kept), digest("\n".join(kept)))
    compare(queries.shared_lines(spark, folder), ["n_lines", "n_dropped", "kept_sha256"], want)


def test_document_quality(spark, folder, docs):
    want = {}
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        often, repeated = Counter(windows), set()
        for j, w in enumerate(windows):
            repeated |= set(range(j, j + 5)) if often[w] > 1 else set()
        counts = sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        want[i] = (len(words), *counts, len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    out = queries.document_quality(spark, folder).cache()
    compare(out, ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"], want)
    assert out.where("base_failed and kept").isEmpty() and not out.where("kept").isEmpty()


def test_token_counts(spark, folder, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    n_tokens = {i: len(tokenizer.encode(t, add_special_tokens=False).ids) for i, t in docs.items()}
    want = {i: (len(t.encode()), n_tokens[i], n_tokens[i] > 1024) for i, t in docs.items()}
    compare(queries.token_counts(spark, folder), ["n_bytes", "n_tokens", "over_limit"], want)


def test_toxicity_scores(spark, folder, docs):
    rows = queries.toxicity_scores(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: crc32(str(i).encode()) % 5 == 0 for i in docs}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_repeated_spans(spark, folder, docs):
    texts = {i: t.encode() for i, t in docs.items()}
    often = Counter(hash(t[j : j + 400]) for t in texts.values() for j in range(len(t) - 399))
    want = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for j in range(len(t) - 399):
            if often[hash(t[j : j + 400])] > 1:
                gone[j : j + 400] = b"\1" * 400
        spans = len(re.findall(b"\1+", gone))
        want[i] = (len(t), sum(gone), spans, digest(bytes(c for c, g in zip(t, gone) if not g)))
    compare(queries.repeated_spans(spark, folder), ["n_bytes", "n_removed", "n_spans", "kept_sha256"], want)


def test_document_shards(spark, folder, docs):
    rows = queries.document_shards(spark, folder).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in rows} == {i: (len(t.encode()) + 8, crc32(t.encode())) for i, t in docs.items()}
    assert {(r.law, r.grown_shard) for r in rows} == {("bytes", None)} and all(0 <= r.shard < 24 for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_benchmark_passages(spark, folder, docs):
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    want = {}
    for i, text in docs.items():
        n_words, n_hit, found = expected(text, items)
        want[i] = (n_words, n_hit, len(found), digest(",".join(found)), n_hit > 0 and 20 * n_hit >= n_words)
    compare(queries.benchmark_passages(spark, folder), ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"], want)


def test_near_duplicates(spark, folder, docs):
    shingles = {}
    for i, text in docs.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        shingles[i] = {tuple(words[j : j + 4]) for j in range(max(1, len(words) - 3))} if words else set()
    first = {i: i for i in docs}

    def root(i):
        while first[i] != i:
            i = first[i]
        return i

    for i in docs:
        for j in docs:
            both = len(shingles[i] & shingles[j]) if i < j else 0
            if both and 100 * both >= 80 * len(shingles[i] | shingles[j]):
                low, high = sorted((root(i), root(j)))
                first[high] = low
    want = {i: (len(s), root(i), root(i) == i) for i, s in shingles.items()}
    compare(queries.near_duplicates(spark, folder), ["n_shingles", "component_id", "kept"], want)
