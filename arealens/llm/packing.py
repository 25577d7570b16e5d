"""Packing of tokenized documents into training sequences of one length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from arealens.llm.common import number_within, stored
from arealens.llm.tokens import WordTokenizer, token_ids

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _cut(tokenizer_path: str, capacity: int, end_id: int):
    """Cuts each document into full sequences and a rest."""

    def pieces(tokenizer: WordTokenizer, batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, starts, lengths, sums, totals = [], [], [], [], []
        for row, ids in enumerate(token_ids(tokenizer, pc.fill_null(batch.column("text"), ""))):
            ids = np.append(ids, np.uint32(end_id)).astype("<u4")
            for start in range(0, len(ids), capacity):
                piece = ids[start : start + capacity]
                rows.append(row)
                starts.append(start)
                lengths.append(len(piece))
                sums.append(zlib.crc32(piece))
                totals.append(len(ids))
        columns = [batch.column("doc_id").take(pa.array(rows, pa.int64()))]
        columns += [pa.array(c, pa.int64()) for c in (starts, lengths, sums, totals)]
        return pa.record_batch(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(partial(pieces, WordTokenizer(tokenizer_path)), batches)
        # Spark keeps the Python process for later tasks, and Arrow the memory of the texts.
        pa.default_memory_pool().release_unused()

    return cut


def best_pattern(values: np.ndarray, capacity: int) -> np.ndarray:
    """How many pieces of each size (1, 2, ... units) give the most value within `capacity`."""
    best, taken = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        sums = best[room - 1 :: -1][: len(values)] + values[:room]
        taken[room] = np.argmax(sums)
        best[room] = sums[taken[room]]
        if best[room - 1] >= best[room]:
            best[room], taken[room] = best[room - 1], -1
    pattern, room = np.zeros(len(values), np.int64), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            pattern[taken[room]] += 1
            room -= int(taken[room]) + 1
    return pattern


def plan_sequences(counts: np.ndarray, iterations: int = 3000) -> list[tuple[np.ndarray, int]]:
    """Patterns of piece sizes, and how many sequences to fill by each.

    `counts[i]` pieces have a size of i + 1 units; a sequence holds `len(counts)` units. The
    linear program over patterns is solved by column generation: its prices value each size,
    and a knapsack over these values finds the pattern to bring in. Whole parts of the
    solution are kept; the few pieces left go into sequences by first fit, largest first.
    """
    size = len(counts)
    sizes = np.arange(1, size + 1)
    patterns = np.diag(size // sizes)  # a column each
    inverse = np.diag(1.0 / (size // sizes))
    amounts = inverse @ counts
    for _ in range(iterations):
        prices = np.maximum(inverse.sum(axis=0), 0)
        new = best_pattern(prices, size)
        if prices @ new <= 1 + 1e-6:
            break
        change = inverse @ new
        ratio = np.where(change > 1e-9, amounts / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        amounts = amounts - ratio[out] * change
        amounts[out] = ratio[out]
        patterns[:, out] = new
        pivot = inverse[out] / change[out]
        inverse -= np.outer(change, pivot)
        inverse[out] = pivot
    plan, left = [], counts.astype(np.int64).copy()
    for column in np.argsort(-amounts):
        pattern = patterns[:, column].copy()
        used = pattern > 0
        times = int(min(np.floor(amounts[column] + 1e-6), (left[used] // pattern[used]).min()))
        if times > 0:
            plan.append((pattern, times))
            left -= pattern * times
    while left.any():
        pattern, room = np.zeros(size, np.int64), size
        while room and (fits := np.flatnonzero(left[:room] > pattern[:room])).size:
            largest = int(fits[-1])
            n = int(min(left[largest] - pattern[largest], room // (largest + 1)))
            pattern[largest] += n
            room -= n * (largest + 1)
        used = pattern > 0
        times = int((left[used] // pattern[used]).min())
        plan.append((pattern, times))
        left -= pattern * times
    return plan


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, units: int = 256, end_id: int = 1
) -> DataFrame:
    """Pack all documents into sequences of `capacity` tokens with little padding.

    A document is its token ids and `end_id`; it is cut into full sequences and a rest.
    Piece lengths are rounded up to `capacity / units` tokens for the plan only. Returns per
    piece `doc_id`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id` and `offset`.
    A null text is empty (one token); null ids and repeated rows are packed each on their
    own; an empty table gives no pieces.

    Each text is tokenized once. The driver sees only the histogram of at most `units`
    lengths. Pieces of a length are numbered, and ranges of numbers go to patterns.
    """
    pieces = stored(docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_path, capacity, end_id), PIECES))
    unit = capacity // units
    sized = pieces.withColumn("units", F.ceil(F.col("length") / unit).cast("int"))
    counts = np.zeros(units, np.int64)
    for r in sized.groupBy("units").count().collect():
        counts[r["units"] - 1] = r["count"]
    ranges, sequence, given = [], 0, np.zeros(units, np.int64)
    for pattern, times in plan_sequences(counts):
        for i in np.flatnonzero(pattern):
            n, start = int(pattern[i]), int(given[i])
            ranges.append((int(i) + 1, start, start + n * times, n, sequence))
            given[i] += n * times
        sequence += times
    # At most one range for each pattern and size in it: bounded by `units`, not by the input.
    allotted = docs.sparkSession.createDataFrame(ranges, "units int, low long, high long, n long, first long")
    numbered = number_within(sized, "units", ["doc_id", "start", "ids_crc32"], "number")
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("units"), "number")
    return (
        numbered.join(F.broadcast(allotted), "units")
        .where("number >= low and number < high")
        .withColumn("sequence_id", F.expr("first + (number - low) div n"))
        .withColumn("offset", F.sum("length").over(inside) - F.col("length"))
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )
