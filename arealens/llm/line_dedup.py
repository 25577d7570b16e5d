"""Removal of lines that several documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arealens.llm.common import BLANKS, ascii_lower, stored

#: Rows without an id count as one document that comes after all others.
NO_ID = 2**63 - 1


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without outer blanks, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def drop_shared_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Drop every line of at least `min_chars` characters that two or more documents hold,
    except in the document with the smallest id.

    `docs` needs `doc_id` (long) and `text`. Returns one row per input row: `doc` (all
    input columns as a struct, so no name can clash), `text` (the lines kept, joined by
    line breaks), `n_lines` and `n_dropped`. A null or empty text is one empty line.
    Repeats of a line within its first document stay; rows that repeat an id count as one
    document; rows without an id count together as the last document.

    Only fingerprints of lines are grouped and joined; a line that very many documents
    hold is pre-counted in each task, and the join back to its documents can be split.
    """
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
        F.coalesce("doc_id", F.lit(NO_ID)).alias("id"),
    ).withColumn("copy", F.xxhash64("doc.text"))
    split = F.split(F.coalesce("doc.text", F.lit("")), "\n")
    lines = stored(
        rows.select("id", "copy", F.posexplode(split).alias("pos", "line"))
        .withColumn("key", line_key(F.col("line")))
        .where(F.char_length("key") >= min_chars)
        .select("id", "copy", "pos", F.xxhash64("key").alias("k1"), F.xxhash64(F.lit(1), "key").alias("k2"))
    )
    shared = stored(
        lines.groupBy("k1", "k2")
        .agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .where("last > first")
        .select("k1", "k2", "first")
    )
    drops = (
        lines.join(shared, ["k1", "k2"])
        .where("id > first")
        .groupBy("id", "copy")
        .agg(F.collect_set("pos").alias("drops"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("drops"))
    return (
        rows.join(drops, ["id", "copy"], "left")
        .withColumn("lines", split)
        .select(
            "doc",
            F.when(F.col("drops").isNull(), F.coalesce("doc.text", F.lit("")))
            .otherwise(F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
            .alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.size("drops"), F.lit(0)).cast("long").alias("n_dropped"),
        )
    )
