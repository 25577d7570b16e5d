"""Token counts and packed sequences against the tokenizers library, text by text."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from arealens.llm.packing import _cut, pack_documents, plan_sequences
from arealens.llm.token_counts import count_tokens
from tests.llm.conftest import ODD_ROWS

#: Made up for the tests: white space and special tokens where words can't simply be cut out.
BLANKS = ["  ", " a", "a ", "a  b", "a \n b", "\n \n", "a\n\n  b", "<|endoftext|> x<|endoftext|>", "a  b   c", "don't  I'll", "été  à", "x\t y"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def ids(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def key(x):
    return (x[0] is None, x[0] or 0, x[1:])


@pytest.mark.parametrize("frequent", [0, 65_536])
def test_counts(make_docs, path, ids, frequent):
    rows = ODD_ROWS + [(100 + i, t) for i, t in enumerate(BLANKS)]
    out = count_tokens(make_docs(rows), path, frequent).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_tokens) for r in out), key=key) == sorted(
        ((i, len((t or "").encode()), len(ids(t))) for i, t in rows), key=key
    )


def check_packing(docs, path, ids, capacity=2048):
    pieces = pack_documents(docs, path).collect()
    sequences = defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for spans in sequences.values():
        ends = [0]
        for offset, length in sorted(spans):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= capacity
    wanted = []
    for i, t in docs.select("doc_id", "text").collect():
        own = np.array([*ids(t), 1], "<u4")
        wanted += [(i, s, len(own[s : s + capacity]), zlib.crc32(own[s : s + capacity]), len(own)) for s in range(0, len(own), capacity)]
    assert sorted(((p.doc_id, p.start, p.length, p.ids_crc32, p.doc_tokens) for p in pieces), key=key) == sorted(wanted, key=key)
    return sum(p.length for p in pieces) / (capacity * max(1, len(sequences)))


def test_packing_odd_rows(make_docs, path, ids):
    check_packing(make_docs(ODD_ROWS + [(100 + i, t) for i, t in enumerate(BLANKS)]), path, ids)
    assert pack_documents(make_docs([]), path).count() == 0


def test_packing_documents(spark, sf001, path, ids):
    assert check_packing(spark.read.parquet(f"{sf001}/documents.parquet"), path, ids) > 0.97


def test_cutting_gives_memory_back(path):
    def own_mb():
        with open("/proc/self/status") as status:
            return int(re.search(r"RssAnon:\s+(\d+)", status.read())[1]) / 1024

    def texts(rows):
        # Made up for the test.
        yield pa.record_batch({"doc_id": pa.array(range(rows)), "text": pa.array([f"text number {i} " * 200 for i in range(rows)])})

    cut = _cut(path, 2048, 1)
    assert sum(b.num_rows for b in cut(texts(1))) == 1
    before = own_mb()
    assert sum(b.num_rows for b in cut(texts(4000))) >= 4000
    assert own_mb() - before < 40


def test_plan_places_every_piece():
    # Many short pieces and few long ones, as documents have, so that sequences can be full.
    lengths = np.random.default_rng(5).lognormal(2, 1, 20_000).astype(int) % 64
    counts = np.bincount(lengths, minlength=64)
    plan = plan_sequences(counts)
    assert (sum(p * n for p, n in plan) == counts).all()
    assert all(p @ np.arange(1, 65) <= 64 for p, _ in plan)
    assert sum(n for _, n in plan) < 1.01 * (counts @ np.arange(1, 65)) / 64 + 2
