"""The corpus operators applied to whole tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.llm.common import sha256_hex
from arealens.llm.decontamination import find_passages, is_contaminated
from arealens.llm.html_text import extract_text
from arealens.llm.line_dedup import drop_shared_lines
from arealens.llm.near_duplicates import near_duplicate_groups
from arealens.llm.packing import pack_documents
from arealens.llm.quality_rules import judge_quality
from arealens.llm.repeated_spans import drop_repeated_spans
from arealens.llm.resampling import resample_like
from arealens.llm.sharding import shard_by_metadata
from arealens.llm.source_divergence import source_divergence
from arealens.llm.token_counts import count_tokens
from arealens.llm.toxicity import learn_toxicity, score_toxicity
from arealens.llm.vector_search import nearest_vectors


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many lines went because an earlier document holds them too."""
    return drop_shared_lines(_table(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "doc.doc_id", "n_lines", "n_dropped", sha256_hex(F.col("text")).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its text statistics and whether the weighted rules keep it."""
    return judge_quality(_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, in 24 shards of near equal bytes."""
    return shard_by_metadata(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def token_counts(spark: SparkSession, sf_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Per document, its bytes and tokens, and whether it exceeds a context of 1,024 tokens."""
    counted = count_tokens(_table(spark, sf_dir, "documents"), _tokenizer(tokenizer))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Where each piece of each document lies in the training sequences of 2,048 tokens."""
    return pack_documents(_table(spark, sf_dir, "documents"), _tokenizer(tokenizer))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark passages, and in which items."""
    found = find_passages(F.col("text"), _table(spark, sf_dir, "benchmark"))
    return (
        _table(spark, sf_dir, "documents")
        .select("doc_id", found.alias("found"))
        .select(
            "doc_id",
            "found.n_words",
            "found.n_hit",
            F.size("found.items").cast("long").alias("n_items"),
            sha256_hex(F.array_join("found.items", ",")).alias("items_sha256"),
            is_contaminated(F.col("found")).alias("contaminated"),
        )
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, its group of near copies by four-word shingles, and whether it stays."""
    groups = near_duplicate_groups(_table(spark, sf_dir, "documents"), words=4)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("is_first").alias("kept"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of a fifth of them."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))
    model = learn_toxicity(docs.join(labels.where(~held_out), "doc_id"))
    return (
        score_toxicity(docs, model)
        .select("doc.doc_id", "score")
        .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
    )


def repeated_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the bytes that stand in strings of 400 bytes found more than once."""
    return drop_repeated_spans(_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def source_wording(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that mark each source."""
    return source_divergence(_table(spark, sf_dir, "documents"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten vectors with the greatest inner product to every hundredth vector."""
    return nearest_vectors(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark in their single words."""
    drawn = resample_like(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
