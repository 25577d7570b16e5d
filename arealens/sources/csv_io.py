"""Headed CSV export of the fact and the typed reader that scoring jobs use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write `df` as headed CSV: no index, NULL as an empty field, fields with commas or
    quotes quoted and inner quotes doubled. Doubles are written in their shortest
    round-trip form; text keeps its outer spaces. `single_file` gathers the rows into one file for desktop tools,
    which is only sensible for tables at suburb grain."""
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def scan_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read headed CSV with every field as text, keeping the named columns by header.
    Quoted fields may hold line breaks."""
    df = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("inferSchema", False)
        .option("multiLine", True)
        .csv(path)
    )
    return df.select(*columns) if columns else df


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None) -> DataFrame:
    """Read headed CSV choosing columns by header name and casting to the declared types.

    Spark binds a CSV schema by position, so the file is read as text with its own
    header and each declared column is then selected by name and cast."""
    raw = scan_csv(spark, path)
    if schema is None:
        return raw
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
