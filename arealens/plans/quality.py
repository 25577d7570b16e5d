"""One-row data-quality reports that the staging and fact jobs store beside their stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from arealens.config import SalesParams
from arealens.plans.sales import valid_sales

REPORT_SCHEMA = "raw_records long, valid_records long, staged_records long, first_valid_date date, last_valid_date date"


def sales_staging_report(
    raw: DataFrame, staged: DataFrame, p: SalesParams = SalesParams(), outcome: Observation | None = None
) -> DataFrame:
    """Raw, valid and staged record counts and the contract-date range of valid records.

    Taken from what was observed while staging; without that, the raw records are read again."""
    if outcome is None:
        outcome = Observation()
        valid_sales(raw, p, outcome).agg(F.count(F.lit(1))).collect()
    seen = outcome.get | {"staged_records": staged.count()}
    return raw.sparkSession.createDataFrame([seen], REPORT_SCHEMA)


def dropped_suburbs_report(dim: DataFrame, fact: DataFrame) -> DataFrame:
    """In-scope suburbs, suburbs in the fact, and suburbs dropped for lack of recent sales."""
    in_fact = fact.agg(F.count(F.lit(1))).scalar()
    return dim.agg(F.count(F.lit(1)).alias("in_scope")).select(
        "in_scope", in_fact.alias("fact_rows"), (F.col("in_scope") - in_fact).alias("dropped_suburbs")
    )
