"""Token counts of documents from the counts of their distinct words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.llm.common import stored
from arealens.llm.tokens import WordTokenizer, slices, split_words

COUNTED = "row long, doc_id long, n_bytes long, word string, times long, known long"


def _texts(batch: pa.RecordBatch) -> pa.Array:
    return pc.fill_null(batch.column("text"), "")


def _word_totals(tokenizer_path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            texts = _texts(batch)
            texts = texts.filter(pa.array(~tokenizer.whole(texts)))
            for start, stop in slices(texts):
                words, codes, _ = split_words(texts.slice(start, stop - start))
                n = np.bincount(codes, minlength=len(words))
                used = n > 0
                yield pa.record_batch([words.filter(pa.array(used)), pa.array(n[used])], ["word", "n"])

    return count


def _pieces(tokenizer_path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            _, ends = tokenizer.encode_words(batch.column("word"))
            yield pa.record_batch([batch.column("word"), batch.column("n"), pa.array(np.diff(ends, prepend=0))], ["word", "n", "pieces"])

    return count


def _frequencies(tokenizer_path: str, frequent):
    """Per document: the pieces of its frequent words, and how often each other word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        common, pieces = frequent.value
        common = pa.array(common, pa.string())
        for batch in batches:
            texts, rows, ids = _texts(batch), batch.column("row"), batch.column("doc_id")
            whole = tokenizer.whole(texts)
            plain = pc.if_else(pa.array(whole), pa.scalar("", texts.type), texts)
            for start, stop in slices(plain):
                words, codes, ends = split_words(plain.slice(start, stop - start))
                place = pc.fill_null(pc.index_in(words, common), -1).to_numpy(zero_copy_only=False)
                known = np.where(place >= 0, np.append(pieces, 0)[place], 0)
                doc = np.repeat(np.arange(stop - start), np.diff(ends, prepend=0))
                sums = np.bincount(doc, known[codes], stop - start).astype(np.int64)
                for i in np.flatnonzero(whole[start:stop]):
                    sums[i] = len(tokenizer.encode_whole(texts[start + int(i)].as_py()))
                rare = place[codes] < 0
                pairs, times = np.unique(doc[rare] * len(words) + codes[rare], return_counts=True)
                doc, word = pairs // len(words), pairs % len(words)
                own = rows.slice(start, stop - start)
                # Rows that carry a document's known pieces join no word; their keys differ.
                key = pc.binary_join_element_wise("row", pc.cast(own, pa.string()), "\0")
                yield pa.record_batch(
                    [
                        pa.concat_arrays([own, own.take(pa.array(doc))]),
                        pa.concat_arrays([ids.slice(start, stop - start), pa.nulls(len(doc), pa.int64())]),
                        pa.concat_arrays([pc.binary_length(texts.slice(start, stop - start)).cast(pa.int64()), pa.nulls(len(doc), pa.int64())]),
                        pa.concat_arrays([key, words.take(pa.array(word))]),
                        pa.array(np.concatenate((np.zeros(stop - start, np.int64), times))),
                        pa.array(np.concatenate((sums, np.zeros(len(doc), np.int64)))),
                    ],
                    ["row", "doc_id", "n_bytes", "word", "times", "known"],
                )

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, frequent_words: int = 262_144) -> DataFrame:
    """Tokens of every text, as the `tokenizers` library counts them for a byte-level BPE file.

    Each distinct word of the corpus is tokenized once. The pieces of at most
    `frequent_words` frequent words go to every task, which settles most of each text;
    the frequencies of the other words are joined to the table of pieces. Returns `doc_id`,
    `n_bytes` (UTF-8) and `n_tokens` per input row. A null text is empty; null ids and
    repeated rows are counted each on their own.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    totals = docs.select("text").mapInArrow(_word_totals(tokenizer_path), "word string, n long")
    words = stored(
        totals.groupBy("word").agg(F.sum("n").alias("n")).mapInArrow(_pieces(tokenizer_path), "word string, n long, pieces long")
    )
    # The least frequency at which the words fit the bound, in steps of a power of two.
    steps = words.groupBy(F.floor(F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    least, held = 63, 0
    for r in steps:
        held += r["count"]
        if held > frequent_words:
            break
        least = r["step"]
    common = words.where(F.floor(F.log2("n")) >= least).select("word", "pieces").toPandas()
    frequent = spark.sparkContext.broadcast((common["word"].tolist(), common["pieces"].to_numpy(np.int64)))
    counted = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(_frequencies(tokenizer_path, frequent), COUNTED)
    return (
        counted.join(words.select("word", "pieces"), "word", "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_bytes").alias("n_bytes"),
            F.sum(F.col("known") + F.col("times") * F.coalesce("pieces", F.lit(0))).alias("n_tokens"),
        )
        .drop("row")
    )
