"""How the wording of sources differs within each language.

Terms are counted by a 64-bit digest. Their text is read for terms that many documents hold,
to see whether two of them share a digest, and joined to the terms that are reported.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.llm.common import stored

#: For each byte: letters in lower case, bytes of other alphabets as they are, the rest blank.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())
#: A task hands on its counts when it holds this many.
MOST_COUNTS = 500_000
#: Shares of terms by sources that are compared at once.
MOST_CELLS = 2_000_000
SMOOTHING = 5
SCALE = 1_000_000_000
COUNTED = "lang string, source string, term binary, n_terms long, n_docs long"


def _counts(batches):
    """Per language, source and term: occurrences and documents. A row without a term names each group."""
    schema = pa.schema(
        [("lang", pa.string()), ("source", pa.string()), ("term", pa.binary()), ("n_terms", pa.int64()), ("n_docs", pa.int64())]
    )
    terms, docs = defaultdict(Counter), defaultdict(Counter)

    def handed_on():
        for (lang, source), found in terms.items():
            words = [None, *found]
            columns = [lang] * len(words), [source] * len(words), words, [0, *found.values()], [0, *map(docs[lang, source].get, found)]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)
        terms.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = (text or b"").translate(LETTERS).split()
            terms[lang, source].update(words)
            docs[lang, source].update(set(words))
        if sum(map(len, terms.values())) > MOST_COUNTS:
            yield from handed_on()
    yield from handed_on()


def count_terms(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Occurrences and documents of each term per language and source, counted within tasks."""
    texts = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), F.col("text").cast("binary"))
    digest = F.shiftrightunsigned(F.xxhash64("term"), 64 - digest_bits) if digest_bits < 64 else F.xxhash64("term")
    return texts.mapInArrow(_counts, COUNTED).withColumns({"digest": F.when(F.col("term").isNotNull(), digest), "part": F.lit(0)})


KEY = ["lang", "digest", "part"]


def frequent_terms(counted: DataFrame, min_docs: int) -> DataFrame:
    """Digests that at least `min_docs` documents of a language hold, with the least and the
    greatest term behind each. Only digests are shuffled until the rare ones are gone; the
    frequent ones are stored first, so that their known size settles how texts are joined."""
    frequent = stored(
        counted.where("digest is not null")
        .groupBy(*KEY)
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_terms").alias("lang_terms"))
        .where(F.col("n_docs") >= min_docs)
        .select(*KEY, "lang_terms")
    )
    texts = counted.select(*KEY, "term").join(frequent, KEY).groupBy(*KEY, "lang_terms")
    return stored(texts.agg(F.min("term").alias("term"), F.max("term").alias("last_term")))


def split_shared(counted: DataFrame, frequent: DataFrame) -> DataFrame:
    """Number the terms behind each digest that stands for more than one."""
    shared = frequent.where("term < last_term").select(*KEY)
    numbered = (
        counted.join(shared, KEY, "left_semi")
        .select("lang", "digest", "term")
        .distinct()
        .withColumn("number", F.row_number().over(Window.partitionBy("lang", "digest").orderBy("term")))
    )
    return counted.join(numbered, ["lang", "digest", "term"], "left").withColumn("part", F.coalesce("number", F.lit(0))).drop("number")


def scaled_share(count: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed share of a term in all, in billionths, from 1 on; exact at any count."""
    above = (count + SMOOTHING).cast("decimal(20,0)") * SCALE
    return 1 + F.call_function("div", above, (total + SMOOTHING * n_terms).cast("decimal(20,0)"))


def _distances(terms: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """Sums of absolute differences between the shares of all sources, over the given terms."""
    groups = groups.sort_values("source", ignore_index=True)
    sources, base = groups["source"].to_numpy(), groups["base"].to_numpy(np.int64)
    column = pd.Index(sources).get_indexer(terms["source"])
    row, _ = pd.factorize(pd.MultiIndex.from_frame(terms[["digest", "part"]])) if len(terms) else (np.zeros(0, int), None)
    order = np.argsort(row, kind="stable")
    row, column, share = row[order], column[order], terms["share"].to_numpy(np.int64)[order]
    sums = np.zeros((len(base), len(base)), np.int64)
    n_rows, step = int(row[-1]) + 1 if len(row) else 0, max(1, MOST_CELLS // len(base))
    for start in range(0, n_rows, step):
        held = slice(*np.searchsorted(row, [start, start + step]))
        shares = np.tile(base, (min(step, n_rows - start), 1))
        shares[row[held] - start, column[held]] = share[held]
        for i in range(len(base)):
            sums[i] += np.abs(shares - shares[:, i : i + 1]).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(base), dtype=bool))
    lang = groups["lang"].iloc[0]
    return pd.DataFrame({"lang": lang, "source": sources[one], "item": sources[other], "value": sums[one, other]})


def source_divergence(
    docs: DataFrame, min_docs: int = 30, top: int = 50, digest_bits: int = 64, rows_per_block: int = 200_000
) -> DataFrame:
    """Compare the term frequencies of the sources of each language.

    `docs` has `text`, `lang` and `source`; nulls count as ''. Terms are runs of letters and of
    characters beyond ASCII, with A-Z in lower case. A language keeps the terms that at least
    `min_docs` of its documents hold; repeated rows count each time. Two kinds of rows return:

    - part `pair`: `value` is how far the source is from the source `item`, as the sum of the
      differences of all kept terms' shares, in billionths; 0 without kept terms.
    - part `term`: `value` is by how much the share of the term `item` in the source exceeds that
      in the whole language; the `top` greatest of each source.

    `rank` numbers both from 1 per source, ties by item. No documents give no rows.
    """
    counted = stored(count_terms(docs, digest_bits))
    frequent = frequent_terms(counted, min_docs)
    if not frequent.where("term < last_term").isEmpty():
        counted = stored(split_shared(counted, frequent))
        frequent = frequent_terms(counted, min_docs)
    held = stored(
        counted.select(*KEY, "source", "n_terms").join(frequent.select(*KEY, "lang_terms"), KEY)
        .groupBy(*KEY, "source", "lang_terms")
        .agg(F.sum("n_terms").alias("n_terms"))
    )
    langs = frequent.groupBy("lang").agg(F.count("*").alias("n_kept"), F.sum("lang_terms").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n_terms").alias("total"))
    groups = stored(
        counted.where("digest is null").select("lang", "source").distinct()
        .join(totals, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "n_kept", "lang_total"])
    )
    shares = held.join(groups, ["lang", "source"]).withColumn("share", scaled_share(F.col("n_terms"), F.col("total"), F.col("n_kept")))

    blocks = held.count() // rows_per_block + 1
    block = F.pmod(F.xxhash64("digest", "part"), F.lit(blocks)).cast("int").alias("block")
    base = F.when(F.col("n_kept") > 0, scaled_share(F.lit(0), F.col("total"), F.col("n_kept"))).otherwise(0).alias("base")
    bases = groups.select("lang", "source", base, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    pairs = (
        shares.select("lang", "source", "digest", "part", "share", block).groupBy("lang", "block")
        .cogroup(bases.groupBy("lang", "block"))
        .applyInPandas(_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )
    excess = F.col("share") - scaled_share(F.col("lang_terms"), F.col("lang_total"), F.col("n_kept"))
    by_source = Window.partitionBy("lang", "source")
    leading = (
        shares.withColumn("value", excess).where("value > 0").select(*KEY, "source", "value")
        .withColumn("place", F.rank().over(by_source.orderBy(F.desc("value"))))
        .where(F.col("place") <= top)
    )
    terms = leading.join(frequent, KEY).select("lang", "source", F.col("term").cast("string").alias("item"), "value")

    def ranked(part: str, rows: DataFrame) -> DataFrame:
        place = F.row_number().over(by_source.orderBy(F.desc("value"), "item"))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))

    return ranked("pair", pairs).union(ranked("term", terms).where(F.col("rank") <= top))
