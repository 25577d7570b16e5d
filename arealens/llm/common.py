"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Space and the control characters from tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def shared_folder(spark: SparkSession) -> str:
    """A new folder name below the one that `spark.checkpoint.dir` names.

    A session without that setting runs on one machine, where a scratch folder serves.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir is not set; point it at a folder that all machines share")
        root = tempfile.mkdtemp(prefix="corpus-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/corpus-{uuid.uuid4().hex}"


def stored(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder and read back.

    Cuts the lineage: the rows are computed once, and a lost executor costs a re-read.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only. Plain ASCII takes the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower())
    )


def let(value: Column, body) -> Column:
    """`body` of `value`, with `value` computed once however often `body` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sha256_hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def number_within(rows: DataFrame, group: str, order: list[str], name: str, rows_per_task: int = 100_000) -> DataFrame:
    """Add column `name`, numbering the rows of each `group` from 0 without gaps.

    A group is numbered in parts of about `rows_per_task` rows, each shifted by the rows of
    the parts before it, so that no task holds a whole group. The part and the place in it
    depend on the `order` columns only, so a repeated task numbers its rows alike.
    """
    parts = rows.count() // rows_per_task + 1
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parted.groupBy(group, "_part")
        .agg(F.count("*").alias("n"))
        .select(group, "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_start"))
    )
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (
        parted.withColumn("_place", place)
        .join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_part", "_place", "_start")
    )
