"""Removal of long passages that stand in the corpus more than once."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.common import stored
from arealens.llm.hashing import RollingHash

#: Bytes of window names that one group of anchors should hold.
GROUP_BYTES = 8_000_000
RUNS = "array<struct<anchor: long, part: long, start: long, names: binary, places: binary, low: long, high: long>>"
ANCHORS = "n_bytes long, anchors array<long>, times array<int>"


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    n = len(values)
    padded = np.append(values, np.full(-n % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def _anchored(data: np.ndarray, length: int) -> tuple[RollingHash, np.ndarray, np.ndarray]:
    """Hashes of a text, the fingerprints of its inner parts, and the anchor of each window.

    A window's anchor is the least fingerprint of the parts of 5/8 of its length in it, so
    equal windows have equal anchors and neighbouring windows mostly share one.
    """
    part = length * 5 // 8
    hashes = RollingHash(data)
    parts = hashes.windows(part)
    return hashes, parts, _sliding_least(parts, length - part + 1)


def _bytes_of(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _anchors(length: int):
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            data = _bytes_of(text.as_py())
            row = {"n_bytes": len(data), "anchors": [], "times": []}
            if len(data) >= length:
                _, parts, anchors = _anchored(data, length)
                own = np.unique(anchors)
                values, times = np.unique(parts[np.isin(parts, own)], return_counts=True)
                row |= {"anchors": values.view(np.int64), "times": np.minimum(times, 2).astype(np.int32)}
            out.append(row)
        kind = pa.struct([("n_bytes", pa.int64()), ("anchors", pa.list_(pa.int64())), ("times", pa.list_(pa.int32()))])
        return pa.array(out, kind)

    return F.arrow_udf(find, ANCHORS)


def _covered(places: np.ndarray, length: int) -> list[tuple[int, int]]:
    """The stretches that windows of `length` bytes at these ascending places cover.

    Mostly one per run, but in text with a pattern an anchor can stand in a run several times,
    and bytes between two repeated windows can be free.
    """
    if not len(places):
        return []
    if places[-1] - places[0] <= length:
        return [(int(places[0]), int(places[-1]) + length)]
    cuts = np.flatnonzero(np.diff(places) > length)
    lows, highs = places[np.append(0, cuts + 1)], places[np.append(cuts, len(places) - 1)] + length
    return list(zip(lows.tolist(), highs.tolist()))


def _split(runs: list[dict], length: int) -> list[dict]:
    """Runs of anchors with many holders, split by window name into the anchor's `parts`.

    Names that occur more than once among `runs` are known to repeat: what they cover is
    returned as `low` and `high`, and one of each goes on to meet the names of other texts.
    """
    if not runs:
        return []
    names = np.concatenate([r["names"] for r in runs])
    _, first, which, times = np.unique(names, return_index=True, return_inverse=True, return_counts=True)
    known = times[which] > 1
    sent = ~known
    sent[first] = True
    out, at = [], 0
    for r in runs:
        here = slice(at, at + len(r["names"]))
        at = here.stop
        row = {"text": r["text"], "anchor": r["anchor"], "start": r["start"]}
        for low, high in _covered(np.flatnonzero(known[here]), length):
            out.append(row | {"low": r["start"] + low, "high": r["start"] + high})
        places = np.flatnonzero(sent[here]).astype(np.int32)
        parts = r["names"][places] % np.uint64(r["parts"])
        for part in np.unique(parts):
            own = places[parts == part]
            out.append(row | {"part": int(part), "names": r["names"][own].tobytes(), "places": own.tobytes()})
    return out


def _windows(length: int):
    """Runs of neighbouring windows whose anchor stands in the corpus more than once."""

    def name(texts: pa.Array, repeated: pa.Array, large: pa.Array) -> pa.Array:
        out, split = [], []
        for text, wanted, many in zip(texts, repeated, large):
            hashes, _, anchors = _anchored(_bytes_of(text.as_py()), length)
            names = hashes.windows(length)
            cuts = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            starts, ends = np.append(0, cuts), np.append(cuts, len(anchors))
            open_ = np.isin(anchors[starts], np.array(wanted.as_py(), np.int64).view(np.uint64))
            parts = {m["anchors"]: m["parts"] for m in many.as_py()}
            own = []
            for s, e in zip(starts[open_].tolist(), ends[open_].tolist()):
                anchor = int(anchors[s : s + 1].view(np.int64)[0])
                if anchor in parts:
                    split.append({"text": len(out), "anchor": anchor, "parts": parts[anchor], "start": s, "names": names[s:e]})
                else:
                    own.append({"anchor": anchor, "part": 0, "start": s, "names": names[s:e].tobytes()})
            out.append(own)
        for run in _split(split, length):
            out[run.pop("text")].append(run)
        long, binary = pa.int64(), pa.binary()
        fields = [("anchor", long), ("part", long), ("start", long), ("names", binary), ("places", binary), ("low", long), ("high", long)]
        return pa.array(out, pa.list_(pa.struct(fields)))

    return F.arrow_udf(name, RUNS)


def _repeats(length: int):
    """Parts of texts covered by windows whose name occurs more than once in the group."""

    def find(group: pd.DataFrame) -> pd.DataFrame:
        names = np.frombuffer(b"".join(group["names"]), np.uint64)
        order = np.argsort(names, kind="stable")
        equal = names[order][1:] == names[order][:-1]
        repeated = np.zeros(len(names), bool)
        repeated[order[1:][equal]] = True
        repeated[order[:-1][equal]] = True
        rows, first = [], 0
        for text, start, own, places in zip(group["text_id"], group["start"], group["names"], group["places"]):
            found = np.flatnonzero(repeated[first : first + len(own) // 8])
            first += len(own) // 8
            if places is not None and len(found):
                found = np.frombuffer(places, np.int32)[found]
            rows.extend((text, start + low, start + high) for low, high in _covered(found, length))
        return pd.DataFrame(rows, columns=["text_id", "low", "high"])

    return find


def _keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without its spans, as bytes."""
    out = []
    for text, cuts in zip(texts, spans):
        data, kept, at, removed, count = (text.as_py() or "").encode(), [], 0, 0, 0
        for low, high in sorted((c["low"], c["high"]) for c in cuts.as_py() or []):
            if low > at or not count:
                kept.append(data[at:low])
                count += 1
                at = low
            removed += max(0, high - at)
            at = max(at, high)
        kept.append(data[at:])
        out.append({"kept": b"".join(kept), "n_removed": removed, "n_spans": count})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))


def drop_repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte covered by a string of `length` bytes that also starts elsewhere.

    Texts are UTF-8 bytes, matches stay within documents, and all are judged on the input.
    Returns per input row `doc_id`, `n_bytes`, `kept` (the bytes left), `n_removed` and
    `n_spans` (runs removed). Null and short texts lose nothing unless a long enough part
    repeats; null ids and repeated rows are handled each on their own, as copies.

    Every window of `length` bytes gets a name, and equal names meet by sorting. To name few
    windows, each has an anchor, a part of it that all its copies contain; only windows whose
    anchor repeats are named. Copies of whole texts are represented by one of them. Names meet
    in groups of anchors; an anchor with too many holders for one group is split by name.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    texts = stored(
        docs.select("text_id", _anchors(length)(F.col("text")).alias("a"))
        .select("text_id", "a.*")
        .groupBy("text_id")
        .agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("n_bytes", "anchors", "times")])
    )
    anchors = texts.select("text_id", F.explode(F.arrays_zip("anchors", "times")).alias("a")).select("text_id", "a.*")
    run_bytes = 8 * (length - length * 5 // 8 + 1)
    parts = F.floor(F.col("n") * run_bytes / GROUP_BYTES) + 1
    repeated = stored(anchors.groupBy("anchors").agg(F.sum("times").alias("n")).where("n > 1").select("anchors", parts.alias("parts")))
    large = F.collect_list(F.when(F.col("parts") > 1, F.struct("anchors", "parts"))).alias("large")
    wanted = stored(anchors.join(repeated, "anchors").groupBy("text_id").agg(F.collect_list("anchors").alias("wanted"), large))
    one_each = docs.select("text_id", "text").join(wanted, "text_id").dropDuplicates(["text_id"])
    runs = stored(
        one_each.select("text_id", F.explode(_windows(length)(F.col("text"), F.col("wanted"), F.col("large"))).alias("r")).select("text_id", "r.*")
    )
    groups = (runs.agg(F.sum(F.octet_length("names"))).first()[0] or 0) // GROUP_BYTES + 1
    found = (
        runs.where("names is not null")
        .withColumn("group", F.pmod(F.pmod("anchor", F.lit(groups)) + F.col("part"), F.lit(groups)))
        .groupBy("group")
        .applyInPandas(_repeats(length), "text_id long, low long, high long")
    )
    found = found.union(runs.where("low is not null").select("text_id", "low", "high"))
    spans = found.groupBy("text_id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("low"), F.col("n_bytes").alias("high")))
    spans = texts.join(spans, "text_id", "left").select(
        "text_id", "n_bytes", F.when(F.expr(f"copies > 1 and n_bytes >= {length}"), whole).otherwise(F.col("spans")).alias("spans")
    )
    keep = F.arrow_udf(_keep, "kept binary, n_removed long, n_spans long")
    return (
        docs.join(stored(spans), "text_id")
        .select("doc_id", "n_bytes", keep(F.col("text"), F.col("spans")).alias("k"))
        .select("doc_id", "n_bytes", "k.*")
    )
