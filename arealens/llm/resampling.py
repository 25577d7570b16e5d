"""Draws documents that read like a target, by importance weights of hashed n-grams."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.llm.common import stored
from arealens.operators.scoring import with_global_rank

#: For each byte: letters in lower case, digits and bytes of other alphabets as they are, the rest blank.
WORDS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORDS).split()


def ngram_hashes(words: list[bytes], longest: int) -> Iterable[int]:
    """CRC-32 of every run of 1 to `longest` words joined by spaces.

    A run's checksum is the seed for the run that is one word longer, so no run is joined.
    """
    runs = [list(map(crc32, words))]
    following = [b" " + w for w in words] if longest > 1 else []
    for n in range(1, longest):
        runs.append(list(map(crc32, following[n:], runs[-1])))
    return chain.from_iterable(runs)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> dict[int, int]:
    """How many n-grams of the column `text` fall into each bucket: at most `buckets` counts."""

    def count(batches):
        total = Counter()
        for batch in batches:
            for text in batch.column(0):
                total.update(ngram_hashes(words_of(text.as_py()), longest))
            total = sum_by_bucket(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(total.keys(), pa.int64()), "n": pa.array(total.values(), pa.int64())})

    def sum_by_bucket(hashes: Counter) -> Counter:
        summed = Counter()
        for h, n in hashes.items():
            summed[h % buckets] += n
        return summed

    rows = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    return {r["bucket"]: r["n"] for r in rows.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}


def bucket_gains(source: dict[int, int], target: dict[int, int], buckets: int) -> np.ndarray:
    """Log ratio of each bucket's share in the target to that in the source, in thousandths, rounded down."""
    n_source, n_target = sum(source.values()) + buckets, sum(target.values()) + buckets
    return np.array(
        [
            math.floor(1000 * math.log((target.get(b, 0) + 1) * n_source / ((source.get(b, 0) + 1) * n_target)))
            for b in range(buckets)
        ],
        np.int64,
    )


def text_weight(text: Column, gains: np.ndarray, longest: int) -> Column:
    """A struct of `n_words`, `n_features` (n-grams) and `weight`, the sum of their gains."""

    def weigh(texts: pa.Array) -> pa.Array:
        n_words, n_features, weights = [], [], []
        for text in texts:
            words = words_of(text.as_py())
            hashes = np.fromiter(ngram_hashes(words, longest), np.int64)
            n_words.append(len(words))
            n_features.append(len(hashes))
            weights.append(int(gains[hashes % len(gains)].sum()))
        columns = [pa.array(c, pa.int64()) for c in (n_words, n_features, weights)]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, "n_words long, n_features long, weight long")(text.cast("binary"))


def gumbel_noise(ident: Column, seed: int) -> Column:
    """Noise in thousandths that depends on the seed and the id only: a repeated task draws alike."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), ident.cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample_like(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Rank the documents drawn to resemble `target`, without replacement.

    Returns `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` of every row of `docs`
    (`doc_id`, `text`). `percent` of the documents with at least `min_words` words are drawn, those
    with the highest sum of weight and noise; ties go to the smaller id, and to the row with more
    words where an id repeats. The others have no rank. A null text has no words, a null id counts
    as '' and comes after other ids. An empty `target` favours no text over another of rarer words.
    """
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets), buckets)
    weighed = docs.select("doc_id", text_weight(F.col("text"), gains, longest).alias("found")).select("doc_id", "found.*")
    scores = stored(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), seed)))
    long_enough = F.col("n_words") >= min_words
    most = scores.where(long_enough).count() * percent // 100
    placed = with_global_rank(scores.where(long_enough), "score", "place")
    ties = Window.partitionBy("place").orderBy(F.col("doc_id").asc_nulls_last(), F.desc("n_words"))
    rank = F.col("place") + F.row_number().over(ties) - 1
    drawn = placed.withColumn("rank", F.when(rank <= most, rank)).drop("place")
    return drawn.union(scores.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
