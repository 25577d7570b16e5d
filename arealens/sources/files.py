"""Files on any path that Spark can open, through the file systems its session is configured with."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def is_local(spark: SparkSession, path: str) -> bool:
    return _located(spark, path)[0].getUri().getScheme() == "file"


def read_texts(spark: SparkSession, pattern: str) -> list[str]:
    """Contents of the small files whose paths match a glob pattern; none if no file does."""
    fs, place = _located(spark, pattern)
    texts = []
    for status in fs.globStatus(place) or []:
        stream = fs.open(status.getPath())
        try:
            texts.append(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()
    return texts


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name whole or not at all."""
    fs, place = _located(spark, path)
    part = _located(spark, f"{path}.{uuid.uuid4().hex[:8]}")[1]
    stream = fs.create(part, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(part, place):
        raise OSError(f"can't write {path}")
