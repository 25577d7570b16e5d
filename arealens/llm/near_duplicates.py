"""Groups of documents that share most of their word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.common import stored
from arealens.llm.components import connected_components
from arealens.llm.hashing import RollingHash

#: 36 bands of 5 minima miss a pair of similarity 0.8 once in about two million.
BANDS, ROWS = 36, 5
NO_ID = 2**63 - 1
SPACE = 32
#: A shingle that at most so many of the compared nodes hold is rare.
RARE = 128
_coefficients = np.random.default_rng(10).integers(0, 2**32, (2, BANDS * ROWS, 1), dtype=np.uint32)
FACTORS, OFFSETS = _coefficients[0] | np.uint32(1), _coefficients[1]


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted fingerprints of the distinct runs of `words` words; of all words if fewer.

    A-Z count as lower case; words are what ASCII white space separates.
    """
    data = np.frombuffer(b" ".join((text or "").encode().lower().split()), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    gaps = np.flatnonzero(data == SPACE)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    n = min(words, len(starts))
    return np.unique(RollingHash(data).parts(starts[: len(starts) - n + 1], ends[n - 1 :]))


def bands(own: np.ndarray) -> np.ndarray:
    """One number per band: of the minima of its universal hash functions."""
    low = (own >> np.uint64(20)).astype(np.uint32)
    least = np.full((BANDS * ROWS, 1), 2**32 - 1, np.uint32)
    for start in range(0, len(low), 4096):
        least = np.minimum(least, (FACTORS * low[start : start + 4096] + OFFSETS).min(axis=1, keepdims=True))
    data = np.concatenate((np.repeat(np.arange(BANDS, dtype="<u4"), 1).reshape(BANDS, 1), least.reshape(BANDS, ROWS).astype("<u4")), axis=1)
    rows = np.arange(BANDS + 1) * 4 * (ROWS + 1)
    return RollingHash(data.reshape(-1).view(np.uint8)).parts(rows[:-1], rows[1:]).view(np.int64)


def _signatures(words: int):
    def sign(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            own = shingles(text.as_py(), words)
            n = len(own)
            out.append(
                {
                    "n": n,
                    "set_sum": int(own.sum(dtype=np.uint64).view(np.int64)) if n else 0,
                    "set_xor": int(np.bitwise_xor.reduce(own * own).view(np.int64)) if n else 0,
                    "bands": bands(own) if n else None,
                }
            )
        long = pa.int64()
        return pa.array(out, pa.struct([("n", long), ("set_sum", long), ("set_xor", long), ("bands", pa.list_(long))]))

    return F.arrow_udf(sign, "n long, set_sum long, set_xor long, bands array<long>")


def _similar(words: int, percent: int):
    """Whether two texts share at least `percent` of their shingles, on the full sets."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        known: dict[int, tuple] = {0: (None, None), 1: (None, None)}
        out = []
        for pair in zip(left, right):
            sets = []
            for side, text in enumerate(pair):
                text = text.as_py()
                if known[side][0] != text:  # neighbours often have a text in common
                    known[side] = (text, shingles(text, words))
                sets.append(known[side][1])
            both = len(np.intersect1d(*sets, assume_unique=True))
            out.append(100 * both >= percent * (len(sets[0]) + len(sets[1]) - both))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(compare, "boolean")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of `pairs` whose texts are similar, judged on whole texts."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    similar = _similar(words, percent)(F.col("left"), F.col("right"))
    return stored(pairs.join(left, "a").join(right, "b").where(similar).select("a", "b"))


def _rare_shingles(nodes: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Each shingle of `nodes` that at most RARE of them hold, with its number of `holders`."""
    own = F.arrow_udf(lambda t: pa.array([shingles(x.as_py(), words).view(np.int64) for x in t], pa.list_(pa.int64())), "array<long>")
    found = stored(nodes.join(texts, "node").select("node", F.explode(own(F.col("text"))).alias("shingle")))
    held = found.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") <= RARE)
    return stored(found.join(held, "shingle"))


def _possible_pairs(apart: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes of different groups that share a band and could be similar.

    `apart` has band, node, n (shingles) and group. What two sets have in common is at most
    the rare shingles that both hold, which are counted by joining on them, and as many others
    as the one with fewer others has. Copies of a template differ in rare shingles, so this
    settles nearly all pairs of a large group without forming them.
    """
    nodes = apart.select("node", "n", "group").distinct()
    rare = _rare_shingles(nodes.select("node"), texts, words)
    others = F.expr("n - coalesce(rare, 0)").alias("others")
    counted = nodes.join(rare.groupBy("node").agg(F.count("*").alias("rare")), "node", "left")
    nodes = stored(counted.select("node", "n", "group", others))

    def other(rows: DataFrame, key: str) -> DataFrame:
        return rows.select(key, *[F.col(c).alias(f"other_{c}") for c in nodes.columns])

    spare = F.expr(f"{100 + percent} * least(others, other_others) - {percent} * (n + other_n)")
    most_shared = (100 + percent) * F.expr("least(n - others, other_n - other_others)")
    banded = apart.select("band", "node").join(nodes, "node")
    by_band = banded.join(other(banded, "band"), "band").where("group < other_group").where(spare >= 0)
    shared = rare.where("holders > 1").select("shingle", "node").join(nodes, "node")
    by_shingle = (
        shared.join(other(shared, "shingle"), "shingle")
        .where(F.expr("group < other_group") & (spare + most_shared >= 0))
        .groupBy(*_ordered("node", "other_node"))
        .agg((F.min(spare) + (100 + percent) * F.count("*")).alias("spare"))
        .where("spare >= 0")
    )
    return by_band.select(*_ordered("node", "other_node")).union(by_shingle.select("a", "b")).distinct()


def _ordered(one: str, other: str) -> list:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least `percent` of their shingles.

    `docs` needs `doc_id` (long) and `text`. Returns per input row `doc_id`, `text_id` (tells
    rows apart that share an id), `n_shingles`, `component_id`, the least id that links lead
    to, `group_id` and `is_first`. Texts without words have no shingles, no links and no
    group. Rows without an id group with others but never name a group, unless all its rows
    lack one. As ids can be missing or repeated, only `group_id` tells groups apart.
    `is_first` is true for one row of each group, one with the least id, and for all texts
    without words.

    Documents with the same shingles form one node. Bands of minima put nodes into buckets.
    First every node is compared with the most central node of each of its buckets, the one
    that meets most others over all bands; this joins nearly all that belongs together, at a
    cost in proportion to a group's size. Then nodes that share a bucket but not yet a group
    are compared with each other, unless a bound on their common shingles rules a link out;
    so no candidate pair that could be similar is left out.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "text")
    signed = stored(
        docs.select(
            "id", F.xxhash64("text").alias("copy"), F.monotonically_increasing_id().alias("row"), _signatures(words)(F.col("text")).alias("s")
        ).select(
            "id", "copy", "row", "s.n", F.xxhash64("s.n", "s.set_sum", "s.set_xor").alias("node"), "s.bands"
        )
    )
    nodes = stored(
        signed.where("n > 0")
        .groupBy("node")
        .agg(F.min("n").alias("n"), F.min(F.struct("id", "copy", "row")).alias("first"), F.first("bands").alias("bands"))
    )
    entries = nodes.select(F.explode("bands").alias("band"), "node", "n")
    sizes = entries.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    entries = stored(entries.join(stored(sizes), "band"))
    met = stored(entries.groupBy("node").agg(F.sum("size").alias("met")))
    centers = entries.join(met, "node").groupBy("band").agg(F.max_by("node", "met").alias("center"))
    texts = stored(
        met.join(nodes, "node")
        .select("node", "first.id", "first.copy")
        .join(docs.withColumn("copy", F.xxhash64("text")).dropDuplicates(["id", "copy"]), ["id", "copy"])
        .select("node", "text")
    )
    pairs = entries.join(stored(centers), "band").where("node != center")
    pairs = stored(pairs.select(*_ordered("node", "center")).distinct())
    links = _confirmed(pairs, texts, words, percent)

    groups = stored(connected_components(links))
    placed = entries.join(groups, "node", "left").select("band", "n", "node", F.coalesce("component", "node").alias("group"))
    split = placed.groupBy("band").agg(F.min("group").alias("g"), F.max("group").alias("h")).where("g < h").select("band")
    apart = stored(placed.join(stored(split), "band"))
    rest = _possible_pairs(apart, texts, words, percent)
    links = links.union(_confirmed(rest.join(pairs, ["a", "b"], "left_anti"), texts, words, percent))

    found = nodes.join(stored(connected_components(links)), "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("group_id")
    )
    least = found.groupBy("group_id").agg(F.min("first").alias("least"))
    found = found.join(least, "group_id").select(
        "node", "group_id", F.col("least.id").alias("component_id"), F.col("least.row").alias("first_row")
    )
    return signed.join(found, "node", "left").select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"),
        F.col("copy").alias("text_id"),
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"),
        "group_id",
        F.coalesce(F.col("row") == F.col("first_row"), F.lit(True)).alias("is_first"),
    )
