"""Latest-year offence totals and per-1000 rates from the wide monthly offence table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from arealens.config import OffenceParams
from arealens.functions import row_sum, simple_name_key, suppressed_rate


def trailing_period_columns(wide: DataFrame, n_labels: int = 3, n: int = 12) -> list[str]:
    """The last `n` period columns by position after the label columns (all if fewer)."""
    periods = wide.columns[n_labels:]
    return periods[-n:] if n > 0 else []


def latest_months(wide: DataFrame, n_labels: int = 3, n: int = 12) -> DataFrame:
    """Label columns plus the latest `n` monthly columns; the scan reads only these."""
    return wide.select(*wide.columns[:n_labels], *trailing_period_columns(wide, n_labels, n))


def offence_totals(wide: DataFrame, p: OffenceParams = OffenceParams()) -> DataFrame:
    """Per suburb key (stripped, lower-cased; NULL names dropped): input rows and the sum of
    the latest months, NULL cells counting 0. Spellings differing in case or padding merge.

    Each row is reduced to one number before the shuffle, and the aggregate is partial
    on the map side, so hot names cost one row per task."""
    name = wide.columns[0]
    months = trailing_period_columns(wide, p.n_labels, p.months)
    return (
        wide.where(F.col(name).isNotNull())
        .select(
            simple_name_key(name, null_as_empty=False).alias("suburb_key"),
            row_sum(months).alias("offences"),
        )
        .groupBy("suburb_key")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("offences").cast("long").alias("offences_12mo"))
    )


def category_breakdown(wide: DataFrame, dim: DataFrame, p: OffenceParams = OffenceParams()) -> DataFrame:
    """Latest-year offences per in-scope suburb and offence category, matched by name key
    as the offence stage is, with each category's share of the suburb's total (NULL when
    the total is 0). The share's window holds one suburb's categories only."""
    name, category = wide.columns[0], wide.columns[1]
    months = trailing_period_columns(wide, p.n_labels, p.months)
    totals = (
        wide.where(F.col(name).isNotNull())
        .select(
            simple_name_key(name, null_as_empty=False).alias("suburb_key"),
            F.col(category).alias("offence_category"),
            row_sum(months).alias("offences"),
        )
        .groupBy("suburb_key", "offence_category")
        .agg(F.sum("offences").cast("long").alias("offences_12mo"))
    )
    joined = dim.select("suburb_id", "suburb_name", F.col("suburb_name_norm").alias("suburb_key")).join(
        totals, "suburb_key"
    )
    suburb_total = F.sum("offences_12mo").over(Window.partitionBy("suburb_id"))
    return joined.select(
        "suburb_id",
        "suburb_name",
        "offence_category",
        "offences_12mo",
        F.when(suburb_total != 0, F.col("offences_12mo") / suburb_total).alias("share"),
    )


def stage_offences(
    totals: DataFrame, dim: DataFrame, population: DataFrame, p: OffenceParams = OffenceParams()
) -> DataFrame:
    """One row per dimension row: offences by name key, population by id, and the rate,
    suppressed for unknown or small populations."""
    return (
        dim.select("suburb_id", "suburb_name", "suburb_name_norm")
        .join(
            totals.select(F.col("suburb_key").alias("suburb_name_norm"), "offences_12mo"),
            "suburb_name_norm",
            "left",
        )
        .join(population.select("suburb_id", "total_pop"), "suburb_id", "left")
        .select(
            "suburb_id",
            "suburb_name",
            "offences_12mo",
            "total_pop",
            suppressed_rate("offences_12mo", "total_pop", p.per, p.min_population).alias(
                "crime_per_1000"
            ),
        )
    )


def offence_name_gaps(totals: DataFrame, dim: DataFrame) -> DataFrame:
    """Offence name keys that equal no dimension name key."""
    keys = dim.select(F.col("suburb_name_norm").alias("suburb_key"))
    return totals.join(keys, "suburb_key", "left_anti").select("suburb_key", "n_rows", "offences_12mo")


def match_summary(offences: DataFrame) -> DataFrame:
    """Rows, rows matched to offence records, rows with a rate, and rows without one."""
    return offences.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("offences_12mo").alias("n_matched"),
        F.count("crime_per_1000").alias("n_rated"),
    ).select(
        "n_rows", "n_matched", "n_rated", (F.col("n_rows") - F.col("n_rated")).alias("n_suppressed")
    )
