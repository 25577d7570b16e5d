"""From raw documents to training sequences, in stages that can be run one by one.

Each stage takes (spark, docs, folder of tables) and gets what the stage before it kept.
All stages take nulls in any column, repeated rows, further columns of any name and tables
without rows. Null, empty and blank texts pass all of them and are packed as texts of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm.common import stored
from arealens.llm.decontamination import find_passages, is_contaminated
from arealens.llm.line_dedup import NO_ID, drop_shared_lines
from arealens.llm.near_duplicates import near_duplicate_groups
from arealens.llm.packing import pack_documents
from arealens.llm.toxicity import learn_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model learned from the labels doesn't call toxic.

    Without labels of both kinds, all stay. Repeated rows share their fate.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    return score_toxicity(docs, model).where("score < 0.5").select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; `n_chars` follows the text.

    A document that loses all its lines goes: earlier ones hold every one of them.
    """
    new = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long").alias("n_chars")}
    left = drop_shared_lines(docs).where("n_dropped < n_lines")
    return left.select(*[new.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id.

    Texts without words are no copies of each other; all of them stay, repeated rows too.
    """
    groups = near_duplicate_groups(docs, words=5, percent=80)
    ident = F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.col("text_id").alias("_text"))
    first = groups.where("n_shingles > 0 and is_first").select(ident.alias("first")).select("first.*")
    wordless = groups.where("n_shingles = 0").select(ident.alias("first")).select("first.*")
    whole = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    keyed = docs.select(whole, F.coalesce("doc_id", F.lit(NO_ID)).alias("_id"), F.xxhash64("text").alias("_text"))
    one_each = keyed.join(first, ["_id", "_text"], "left_semi").dropDuplicates(["_id", "_text"])
    return one_each.union(keyed.join(wordless, ["_id", "_text"], "left_semi")).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark passages.

    Without benchmark items, all stay.
    """
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.where(~is_contaminated(find_passages(F.col("text"), benchmark)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each piece of each document in training sequences of 2,048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each one's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
