"""Readers for the landed raw tables and their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_TABLES = (
    "area_shapes",
    "census_g01",
    "census_g02",
    "offence_months",
    "property_sales",
    "weight_scenarios",
)

PROPERTY_SALES_SCHEMA = T.StructType(
    [
        T.StructField("property_id", T.LongType()),
        T.StructField("sale_counter", T.LongType()),
        T.StructField("download_datetime", T.TimestampNTZType()),
        T.StructField("property_name", T.StringType()),
        T.StructField("property_unit_number", T.StringType()),
        T.StructField("property_house_number", T.StringType()),
        T.StructField("property_street_name", T.StringType()),
        T.StructField("property_locality", T.StringType()),
        T.StructField("property_post_code", T.StringType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("area_type", T.StringType()),
        T.StructField("contract_date", T.StringType()),
        T.StructField("settlement_date", T.StringType()),
        T.StructField("purchase_price", T.StringType()),
        T.StructField("zoning", T.StringType()),
        T.StructField("nature_of_property", T.StringType()),
        T.StructField("primary_purpose", T.StringType()),
        T.StructField("strata_lot_number", T.LongType()),
        T.StructField("dealing_number", T.StringType()),
        T.StructField("property_legal_description", T.StringType()),
    ]
)

PROPERTY_SALES_COLUMNS = tuple(f.name for f in PROPERTY_SALES_SCHEMA.fields)


def table_path(root: str, name: str) -> str:
    """Location of a landed table: `<root>/<name>.parquet` (a file or a folder of parts)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def files_digest(spark: SparkSession, root: str, names: tuple[str, ...]) -> str:
    """Changes when any file of the named tables is added, removed or rewritten.

    Looks at names, sizes and times of the files, not into them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    one = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    found = files.load([table_path(root, n) for n in names]).agg(
        F.count("*"), F.sum("length"), F.bit_xor(one), F.sum(F.shiftright(one, 24))
    )
    return hashlib.sha256(repr(tuple(found.first())).encode()).hexdigest()[:32]


class RawTables:
    """Lazy access to the raw tables of one landing folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
