"""Search of documents for passages of a benchmark."""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters and digits in lower case, and every character beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "n_words long, n_hit long, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    """Words of a text, with A-Z in lower case. A null text has none."""
    return WORD.findall((text or "").encode().lower())


class WindowSearch:
    """Multi-pattern search for windows of one length, over words in place of letters.

    The last words before a position say how far the search may skip: to the next place
    where any window could end. Where that is nowhere further, the windows ending in those
    words are compared in full.
    """

    def __init__(self, length: int, windows: dict[tuple, set[str]], block: int = 3):
        self.length, self.block = length, min(block, length)
        self.skips: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set[str]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                words = window[end - self.block : end]
                self.skips[words] = min(self.skips.get(words, length), length - end)
            self.ending[window[-self.block :]][window] = items

    def find(self, words: tuple):
        """Yields the end of each occurrence and the items that hold the window."""
        end, block, skips, furthest = self.length, self.block, self.skips, self.length - self.block + 1
        while end <= len(words):
            last = words[end - block : end]
            skip = skips.get(last, furthest)
            if not skip:
                items = self.ending[last].get(words[end - self.length : end])
                if items:
                    yield end, items
                skip = 1
            end += skip


def in_parts(items: list[tuple[str | None, str | None]], part_bytes: int) -> list[list]:
    """The items in lists of about `part_bytes` of text each."""
    parts, size = [[]], 0
    for item in items:
        if size > part_bytes:
            parts.append([])
            size = 0
        parts[-1].append(item)
        size += len(item[1])
    return parts


def searches(items: list[tuple[str | None, str | None]], window: int) -> list[WindowSearch]:
    """One search per window length: `window`, and the length of each shorter item."""
    by_length: dict[int, dict[tuple, set[str]]] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(words_of(text))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            by_length[length][words[start : start + length]].add(item)
    return [WindowSearch(n, dict(windows)) for n, windows in sorted(by_length.items())]


def find_passages(
    text: Column, benchmark: DataFrame, window: int = 13, max_bytes: int = 200_000_000, part_bytes: int = 4_000_000
) -> Column:
    """A struct column: `n_words` of a text, `n_hit` of them inside a passage that also
    stands in the benchmark, and the `items` (ids as text) that hold such passages.

    `benchmark` has `item_id` and `text`. A passage is `window` consecutive words of an item,
    or a whole shorter item; items without words are found nowhere, and those without an id
    count in `n_hit` but can't be listed in `items`. The benchmark is
    the stated query set: it is sent to every task after its size is checked against
    `max_bytes`. The tables of a search take about 140 times the bytes of its items, so a task
    holds those of `part_bytes` at a time; a larger benchmark is searched for part by part.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"the benchmark has {size} bytes of text, more than {max_bytes}")
    shared = benchmark.sparkSession.sparkContext.broadcast([tuple(r) for r in items.collect()])
    ready: dict[int, list[WindowSearch]] = {}

    def search(texts: pa.Array) -> pa.Array:
        n_words, hits, found = [0] * len(texts), [set() for _ in texts], [set() for _ in texts]
        for number, part in enumerate(in_parts(shared.value, part_bytes)):
            if number not in ready:
                ready.clear()
                ready[number] = searches(part, window)
            for i, text in enumerate(texts):
                words = tuple(words_of(text.as_py()))
                n_words[i] = len(words)
                for s in ready[number]:
                    for end, items in s.find(words):
                        hits[i].update(range(end - s.length, end))
                        found[i] |= items
        out = [{"n_words": n, "n_hit": len(h), "items": sorted(f - {None})} for n, h, f in zip(n_words, hits, found)]
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string()))]))

    return F.arrow_udf(search, FOUND)(text)


def is_contaminated(found: Column) -> Column:
    """At least one word in twenty of the document stands in benchmark passages."""
    return (found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"])
