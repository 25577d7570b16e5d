"""Validation and staging of raw property sales records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from arealens.config import SalesParams
from arealens.functions import (
    clean_postcode,
    coerce_date,
    coerce_number,
    round_half_even_long,
    simple_name_key,
    years_before,
)
from arealens.operators.joins import checked_broadcast, join_small
from arealens.plans.dimension import dimension_keys
from arealens.sources.tables import PROPERTY_SALES_COLUMNS

# Validation outcomes, in the order they are tested; a record gets the first that applies.
STATUSES = ("not_residential", "bad_price", "bad_date", "unmatched", "too_old", "staged")


def parsed_price() -> Column:
    return coerce_number("purchase_price")


def parsed_contract_date() -> Column:
    return coerce_date("contract_date")


def locality_key() -> Column:
    """Join key of a typed locality: NULL as '', Unicode-stripped, lower-cased."""
    return simple_name_key("property_locality")


def is_residential(p: SalesParams = SalesParams()) -> Column:
    return F.coalesce(F.col("nature_of_property") == F.lit(p.nature), F.lit(False))


def has_price(price: Column, p: SalesParams = SalesParams()) -> Column:
    return F.coalesce(price > F.lit(p.min_price), F.lit(False))


def valid_sales(
    raw: DataFrame, p: SalesParams = SalesParams(), outcome: Observation | None = None
) -> DataFrame:
    """Records that are residential, priced above the minimum and dated, with the parsed
    price (`sale_price`), date (`sale_date`) and locality key (`locality_key`).

    `outcome` observes `raw_records`, `valid_records` and the `first_valid_date` and
    `last_valid_date` while the records are read; all of them are then read."""
    # Plain comparisons, not the NULL-safe forms, so the nature test reaches the Parquet
    # scan as a pushed filter; a NULL comparison drops the row either way.
    residential = F.col("nature_of_property") == F.lit(p.nature)
    valid = residential & (F.col("sale_price") > F.lit(p.min_price)) & F.col("sale_date").isNotNull()
    parsed = (raw.where(residential) if outcome is None else raw).withColumns(
        {"sale_price": parsed_price(), "sale_date": parsed_contract_date()}
    )
    if outcome is not None:
        parsed = parsed.observe(
            outcome,
            F.count(F.lit(1)).alias("raw_records"),
            F.count_if(valid).alias("valid_records"),
            F.min(F.when(valid, F.col("sale_date"))).alias("first_valid_date"),
            F.max(F.when(valid, F.col("sale_date"))).alias("last_valid_date"),
        )
    return parsed.where(valid).withColumn("locality_key", locality_key())


def stage_sales(
    raw: DataFrame, dim: DataFrame, as_of: dt.date, p: SalesParams = SalesParams(), outcome: Observation | None = None
) -> DataFrame:
    """Valid sales attached to every dimension row with an equal name key, cut to the last
    `history_years` years (no upper bound). Repeated records stay repeated. `outcome` is
    that of `valid_sales`.

    The dimension is broadcast after a size check, so sales are neither shuffled nor
    skewed by a suburb that holds many of them."""
    since = years_before(as_of, p.history_years)
    return attach_suburbs(valid_sales(raw, p, outcome).where(F.col("sale_date").cast("timestamp_ntz") >= since), dim)


def attach_suburbs(sales: DataFrame, dim: DataFrame, *carried: Column) -> DataFrame:
    """Staged columns of valid sales for every dimension row with an equal name key, and the
    `carried` columns of the records."""
    d = dim.select("suburb_id", "suburb_name", F.col("suburb_name_norm").alias("locality_key"))
    return join_small(sales, d, "locality_key", "inner").select(
        "suburb_id",
        "suburb_name",
        F.col("property_locality").alias("vg_locality"),
        clean_postcode("property_post_code").alias("postcode"),
        F.col("sale_date").cast("timestamp_ntz").alias("contract_date"),
        round_half_even_long("sale_price").alias("price"),
        F.col("primary_purpose").alias("purpose"),
        *carried,
    )


def with_status(
    raw: DataFrame, dim: DataFrame, as_of: dt.date, p: SalesParams = SalesParams()
) -> DataFrame:
    """Every raw record with `reject_reason`-style `status`: the first failed test among
    nature, price, date, name match and age, or 'staged'."""
    price = parsed_price()
    date = parsed_contract_date()
    keys = checked_broadcast(
        dimension_keys(dim).select(
            F.col("suburb_name_norm").alias("locality_key"), F.lit(True).alias("matched")
        )
    )
    since = years_before(as_of, p.history_years)
    return (
        raw.withColumn("locality_key", locality_key())
        .join(keys, "locality_key", "left")
        .withColumn(
            "status",
            F.when(~is_residential(p), "not_residential")
            .when(~has_price(price, p), "bad_price")
            .when(date.isNull(), "bad_date")
            .when(F.col("matched").isNull(), "unmatched")
            .when(date.cast("timestamp_ntz") < since, "too_old")
            .otherwise("staged"),
        )
        .drop("matched")
    )


def rejected_sales(raw: DataFrame, p: SalesParams = SalesParams()) -> DataFrame:
    """Records failing nature, price or date validation, unchanged, with `reject_reason`."""
    price = parsed_price()
    date = parsed_contract_date()
    reason = (
        F.when(~is_residential(p), "not_residential")
        .when(~has_price(price, p), "bad_price")
        .when(date.isNull(), "bad_date")
    )
    return (
        raw.select(*PROPERTY_SALES_COLUMNS, reason.alias("reject_reason"))
        .where(F.col("reject_reason").isNotNull())
    )
