"""Census population and medians attached to in-scope suburbs by cleaned area code."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arealens.functions import strip_code_prefix

# Census columns kept by each staging table, with their staged names.
POPULATION_COLUMNS = {"tot_p_p": "total_pop"}
MEDIAN_COLUMNS = {
    "median_tot_hhd_inc_weekly": "median_hhd_inc_weekly",
    "median_rent_weekly": "median_rent_weekly",
    "median_age_persons": "median_age",
}


def stage_census(
    census: DataFrame,
    dim: DataFrame,
    columns: Mapping[str, str],
    code_column: str = "sal_code_2021",
    prefix: str = "SAL",
) -> DataFrame:
    """Inner-join census rows to the dimension on the code minus its prefix.

    Both sides are at suburb grain, so the planner's own size estimates pick the join."""
    c = census.select(
        strip_code_prefix(code_column, prefix).alias("suburb_id"),
        *[F.col(src).cast("long").alias(dst) for src, dst in columns.items()],
    )
    return dim.select("suburb_id", "suburb_name").join(c, "suburb_id", "inner")


def stage_population(g01: DataFrame, dim: DataFrame) -> DataFrame:
    return stage_census(g01, dim, POPULATION_COLUMNS)


def stage_medians(g02: DataFrame, dim: DataFrame) -> DataFrame:
    return stage_census(g02, dim, MEDIAN_COLUMNS)


def census_profile(dim: DataFrame, population: DataFrame, medians: DataFrame) -> DataFrame:
    """Every dimension row with its population and medians, NULL where a table lacks it."""
    return (
        dim.select("suburb_id", "suburb_name")
        .join(population.select("suburb_id", "total_pop"), "suburb_id", "left")
        .join(
            medians.select("suburb_id", *MEDIAN_COLUMNS.values()),
            "suburb_id",
            "left",
        )
    )


def census_gaps(dim: DataFrame, population: DataFrame, medians: DataFrame) -> DataFrame:
    """Dimension rows missing a population row, a medians row, or both."""
    return (
        dim.select("suburb_id", "suburb_name")
        .join(population.select("suburb_id", F.lit(True).alias("has_population")), "suburb_id", "left")
        .join(medians.select("suburb_id", F.lit(True).alias("has_medians")), "suburb_id", "left")
        .select(
            "suburb_id",
            "suburb_name",
            F.coalesce("has_population", F.lit(False)).alias("has_population"),
            F.coalesce("has_medians", F.lit(False)).alias("has_medians"),
        )
        .where(~F.col("has_population") | ~F.col("has_medians"))
    )
