"""Landing CSV members of many ZIP archives as typed tables.

Spark cannot split a ZIP member, so parallelism comes from the archives: the files
are listed without reading their content, spread one archive per task, and each
task streams the matching members through a CSV reader in bounded batches. From a store
that isn't mounted as a folder, Spark reads the archives, each whole, up to `LARGEST_READ`
bytes; larger ones are streamed from there too, where pyarrow knows the store.
Columns are chosen by header name and typed afterwards by Spark. An empty unquoted
field is NULL; a quoted empty field is the empty string.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Collection, Iterator, Mapping

import pyarrow as pa
import pyarrow.csv as pacsv
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.sources.files import is_local

BLOCK_BYTES = 8 << 20
LARGEST_READ = 1 << 30


def list_archives(spark: SparkSession, source: str, glob: str = "*.zip") -> DataFrame:
    """`path` of each archive under `source`, and its `content` where only Spark may reach it."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(source)
    )

    def streamed(found: DataFrame) -> DataFrame:
        paths = found.select("path", F.lit(None).cast("binary").alias("content"))
        return paths.repartition(max(1, spark.sparkContext.defaultParallelism), "path")

    if is_local(spark, source):
        return streamed(files)
    return files.where(F.col("length") <= LARGEST_READ).select("path", "content").union(
        streamed(files.where(F.col("length") > LARGEST_READ))
    )


def open_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, zipfile.ZipFile]]:
    """Path and open archive of each row of `list_archives`, one after another."""
    for batch in batches:
        for uri, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            if content.is_valid:
                opened = pa.BufferReader(content.as_buffer())
            else:
                fs, path = pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
                opened = fs.open_input_file(path)
            with opened, zipfile.ZipFile(opened) as archive:
                yield uri, archive


def member_header(zf: zipfile.ZipFile, member: str) -> list[str]:
    """Header of a CSV member, from its first few kilobytes."""
    with zf.open(member) as raw:
        options = pacsv.ReadOptions(block_size=1 << 16)
        return list(pacsv.open_csv(io.BufferedReader(raw), read_options=options, parse_options=pacsv.ParseOptions(newlines_in_values=True)).schema.names)


def _member_batches(
    zf: zipfile.ZipFile, member: str, headers: list[str], optional: Collection[str]
) -> Iterator[pa.RecordBatch]:
    missing = set(headers) - set(optional) - set(member_header(zf, member))
    if missing:
        raise ValueError(f"{member} lacks the columns {sorted(missing)}")
    with zf.open(member) as raw:
        reader = pacsv.open_csv(
            io.BufferedReader(raw, BLOCK_BYTES),
            read_options=pacsv.ReadOptions(block_size=BLOCK_BYTES),
            parse_options=pacsv.ParseOptions(newlines_in_values=True),
            convert_options=pacsv.ConvertOptions(
                include_columns=headers,
                include_missing_columns=True,
                column_types={h: pa.string() for h in headers},
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
            ),
        )
        for batch in reader:
            yield batch


def scan_zipped_csv(
    spark: SparkSession,
    source: str,
    member_pattern: str,
    columns: Mapping[str, tuple[str, T.DataType]],
    optional: Collection[str] = (),
) -> DataFrame:
    """Rows of every CSV member whose name matches `member_pattern` (a regular
    expression searched in the member name) in every archive under `source`.

    `columns` maps a header name to (output name, Spark type); values are read as
    text and cast, so malformed values fail loudly rather than shifting columns.
    Members may lack the `optional` headers, which are then NULL; a missing other header
    is an error.
    """
    headers = list(columns)
    pattern = re.compile(member_pattern)
    text_schema = T.StructType(
        [T.StructField(f"c{i}", T.StringType()) for i in range(len(headers))]
        + [T.StructField("archive", T.StringType()), T.StructField("member", T.StringType())]
    )
    arrow_schema = pa.schema([(f.name, pa.string()) for f in text_schema.fields])

    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, zf in open_archives(batches):
            for member in filter(pattern.search, zf.namelist()):
                for rb in _member_batches(zf, member, headers, optional):
                    n = rb.num_rows
                    arrays = [rb.column(h) for h in headers]
                    arrays += [pa.array([uri] * n, pa.string()), pa.array([member] * n, pa.string())]
                    yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    text = list_archives(spark, source).mapInArrow(land, text_schema)
    return text.select(
        *[
            F.col(f"c{i}").cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(columns.values())
        ],
        "archive",
        "member",
    )
