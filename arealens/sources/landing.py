"""Landing the delivered archives as the raw tables the pipeline reads.

Sales arrive as zipped CSV with spelled-out headers, census tables as CSV members
named by table id inside one archive, offences as one wide zipped CSV with a column
per month, and boundaries as zipped shapefiles. Each lander picks members by name
pattern and columns by header, and returns the table with the raw tables' names
and types.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.sources.archives import list_archives, member_header, open_archives, scan_zipped_csv
from arealens.sources.shapefile import scan_boundaries

# Headers of the bulk sales file, in file order, with the landed names and types.
SALES_COLUMNS = {
    "Property ID": ("property_id", T.LongType()),
    "Sale counter": ("sale_counter", T.LongType()),
    "Download date / time": ("download_datetime", T.TimestampNTZType()),
    "Property name": ("property_name", T.StringType()),
    "Property unit number": ("property_unit_number", T.StringType()),
    "Property house number": ("property_house_number", T.StringType()),
    "Property street name": ("property_street_name", T.StringType()),
    "Property locality": ("property_locality", T.StringType()),
    "Property post code": ("property_post_code", T.StringType()),
    "Area": ("area", T.DoubleType()),
    "Area type": ("area_type", T.StringType()),
    "Contract date": ("contract_date", T.StringType()),
    "Settlement date": ("settlement_date", T.StringType()),
    "Purchase price": ("purchase_price", T.StringType()),
    "Zoning": ("zoning", T.StringType()),
    "Nature of property": ("nature_of_property", T.StringType()),
    "Primary purpose": ("primary_purpose", T.StringType()),
    "Strata lot number": ("strata_lot_number", T.LongType()),
    "Dealing number": ("dealing_number", T.StringType()),
    "Property legal description": ("property_legal_description", T.StringType()),
}

# Census headers kept per table; every value but the code is a count, median or average.
CENSUS_COLUMNS = {
    "G01": [
        ("SAL_CODE_2021", T.StringType()),
        ("Tot_P_M", T.LongType()),
        ("Tot_P_F", T.LongType()),
        ("Tot_P_P", T.LongType()),
        ("Age_0_4_yr_P", T.LongType()),
        ("Age_85ov_P", T.LongType()),
        ("Counted_Census_Night_home_P", T.LongType()),
        ("Australian_citizen_P", T.LongType()),
    ],
    "G02": [
        ("SAL_CODE_2021", T.StringType()),
        ("Median_age_persons", T.LongType()),
        ("Median_mortgage_repay_monthly", T.LongType()),
        ("Median_tot_prsnl_inc_weekly", T.LongType()),
        ("Median_rent_weekly", T.LongType()),
        ("Median_tot_fam_inc_weekly", T.LongType()),
        ("Average_num_psns_per_bedroom", T.DoubleType()),
        ("Median_tot_hhd_inc_weekly", T.LongType()),
        ("Average_household_size", T.DoubleType()),
    ],
}

# Attribute fields of the boundary shapefiles.
BOUNDARY_FIELDS = [
    ("SAL_CODE21", T.StringType()),
    ("SAL_NAME21", T.StringType()),
    ("STE_CODE21", T.StringType()),
    ("STE_NAME21", T.StringType()),
    ("AREASQKM21", T.DoubleType()),
    ("LOCI_URI21", T.StringType()),
]

OFFENCE_LABELS = ("Suburb", "Offence category", "Subcategory")


def snake(header: str) -> str:
    """'Offence category' -> 'offence_category', 'Jan 2025' -> 'jan_2025'."""
    return re.sub(r"[^0-9a-z]+", "_", header.strip().lower()).strip("_")


def land_sales(spark: SparkSession, source: str, member_pattern: str = r"\.csv$") -> DataFrame:
    """Every bulk sales CSV member of every archive."""
    df = scan_zipped_csv(spark, source, member_pattern, SALES_COLUMNS)
    return df.drop("archive", "member")


def land_census(spark: SparkSession, source: str, table_id: str) -> DataFrame:
    """One census table, from members whose name contains `_<table_id>_` and ends in
    `_SAL.csv`, with lower-case column names."""
    cols = {h: (h.lower(), t) for h, t in CENSUS_COLUMNS[table_id]}
    pattern = rf"_{re.escape(table_id)}_[A-Za-z]+_SAL\.csv$"
    return scan_zipped_csv(spark, source, pattern, cols).drop("archive", "member")


def offence_headers(spark: SparkSession, source: str, member_pattern: str) -> list[str]:
    """The label headers and every monthly header that any member has, in calendar order."""
    pattern = re.compile(member_pattern)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, zf in open_archives(batches):
            for member in filter(pattern.search, zf.namelist()):
                yield pa.record_batch([pa.array(member_header(zf, member), pa.string())], ["header"])

    # Distinct headers only: a label or month each, however many archives there are.
    found = {r["header"] for r in list_archives(spark, source).mapInArrow(read, "header string").distinct().collect()}
    if not found:
        raise FileNotFoundError(f"no matching member in the archives under {source}")
    months = found - set(OFFENCE_LABELS)
    return [*OFFENCE_LABELS, *sorted(months, key=lambda h: dt.datetime.strptime(h, "%b %Y"))]


def land_offences(
    spark: SparkSession,
    source: str,
    months: int | None = None,
    member_pattern: str = r"\.csv$",
) -> DataFrame:
    """The wide offence table: the three label columns and the monthly counts, or only
    the last `months` monthly columns, so the rest are never parsed. Months that only some
    members have are NULL in the rows of the others."""
    header = offence_headers(spark, source, member_pattern)
    labels, periods = header[: len(OFFENCE_LABELS)], header[len(OFFENCE_LABELS) :]
    if months is not None:
        periods = periods[-months:] if months > 0 else []
    cols = {h: (snake(h), T.StringType()) for h in labels}
    cols.update({h: (snake(h), T.LongType()) for h in periods})
    return scan_zipped_csv(spark, source, member_pattern, cols, optional=periods).drop("archive", "member")


def offences_by_month(wide: DataFrame) -> DataFrame:
    """The wide offence table as one row per suburb, offence and month with a count.

    Empty labels become NULL; repeated rows stay."""
    labels = [snake(h) for h in OFFENCE_LABELS]
    months = [c for c in wide.columns if c not in labels]
    return (
        wide.unpivot(labels, months, "month", "offences")
        .where("offences is not null")
        .select(*[F.nullif(c, F.lit("")).alias(c) for c in labels], F.to_date(F.initcap("month"), "MMM_yyyy").alias("month"), "offences")
    )


def census_by_code(population: DataFrame, medians: DataFrame) -> DataFrame:
    """Both census tables side by side, one row per suburb code found in either."""
    return population.join(medians, "sal_code_2021", "full")


def land_boundaries(spark: SparkSession, source: str) -> DataFrame:
    """Boundary shapefiles as one row per shape with the area_shapes columns."""
    return scan_boundaries(spark, source, BOUNDARY_FIELDS)
