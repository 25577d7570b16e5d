"""Jobs that build the dimension and the staging tables from the landed raw tables.

Each job writes its stage tables whole into a new run of the stage store (a run
folder under the cluster's checkpoint folder) and returns the stored result. The
SQL constants state the same results in DuckDB SQL over the raw tables; the tests
compare each job with its statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from arealens.config import DEFAULT_AS_OF, PipelineParams
from arealens.functions.text import WHITESPACE
from arealens.jobs.common import store_report, stored_pipeline
from arealens.plans.offences import match_summary
from arealens.sources.store import StageStore

# The white-space set as a DuckDB expression, for trim(text, characters).
WHITESPACE_SQL = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

# In-scope suburb dimension.
DIMENSION_SQL = f"""
SELECT CAST(sal_code21 AS VARCHAR) AS suburb_id,
       sal_name21 AS suburb_name,
       replace(replace(lower(trim(sal_name21, {WHITESPACE_SQL})), ' (nsw)', ''), '  ', ' ')
           AS suburb_name_norm,
       (lat_min + lat_max) / 2 AS centroid_lat,
       (lon_min + lon_max) / 2 AS centroid_lon,
       CAST(areasqkm21 AS DOUBLE) AS area_sqkm
FROM area_shapes
WHERE lon_min IS NOT NULL AND lat_min IS NOT NULL AND lon_max IS NOT NULL AND lat_max IS NOT NULL
  AND ste_code21 = '1'
  AND (lat_min + lat_max) / 2 BETWEEN -34.2e0 AND -33.4e0
  AND (lon_min + lon_max) / 2 BETWEEN 150.5e0 AND 151.45e0
"""

# Every raw sale with its parsed price, parsed date and locality key.
PARSED_SALES_SQL = f"""
SELECT *,
       CASE WHEN regexp_full_match(purchase_price, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(purchase_price AS DOUBLE))
            THEN TRY_CAST(purchase_price AS DOUBLE) END AS sale_price,
       CASE WHEN regexp_full_match(contract_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(contract_date AS DATE) END AS sale_date,
       lower(trim(coalesce(property_locality, ''), {WHITESPACE_SQL})) AS locality_key
FROM property_sales
"""

# Residential, priced above 1000 and dated records.
VALID_SALES_SQL = f"""
SELECT * FROM ({PARSED_SALES_SQL}) p
WHERE nature_of_property = 'R' AND sale_price > 1000 AND sale_date IS NOT NULL
"""

FIVE_YEARS_BEFORE_AS_OF_SQL = "(DATE '2026-07-01' - INTERVAL 5 YEAR)"
ONE_YEAR_BEFORE_AS_OF_SQL = "(DATE '2026-07-01' - INTERVAL 1 YEAR)"
FOUR_YEARS_BEFORE_AS_OF_SQL = "(DATE '2026-07-01' - INTERVAL 4 YEAR)"

# Valid sales attached to the dimension by name key, last five years.
STAGED_SALES_SQL = f"""
SELECT d.suburb_id, d.suburb_name,
       v.property_locality AS vg_locality,
       CASE WHEN v.property_post_code LIKE '%.0'
            THEN left(v.property_post_code, length(v.property_post_code) - 2)
            ELSE v.property_post_code END AS postcode,
       CAST(v.sale_date AS TIMESTAMP) AS contract_date,
       CAST(round_even(v.sale_price, 0) AS BIGINT) AS price,
       v.primary_purpose AS purpose
FROM ({VALID_SALES_SQL}) v
JOIN ({DIMENSION_SQL}) d ON d.suburb_name_norm = v.locality_key
WHERE v.sale_date >= {FIVE_YEARS_BEFORE_AS_OF_SQL}
"""

# Census population and medians attached by cleaned code.
CENSUS_POPULATION_SQL = f"""
SELECT d.suburb_id, d.suburb_name, CAST(g.tot_p_p AS BIGINT) AS total_pop
FROM census_g01 g JOIN ({DIMENSION_SQL}) d ON d.suburb_id = replace(CAST(g.sal_code_2021 AS VARCHAR), 'SAL', '')
"""

CENSUS_MEDIANS_SQL = f"""
SELECT d.suburb_id, d.suburb_name,
       CAST(g.median_tot_hhd_inc_weekly AS BIGINT) AS median_hhd_inc_weekly,
       CAST(g.median_rent_weekly AS BIGINT) AS median_rent_weekly,
       CAST(g.median_age_persons AS BIGINT) AS median_age
FROM census_g02 g JOIN ({DIMENSION_SQL}) d ON d.suburb_id = replace(CAST(g.sal_code_2021 AS VARCHAR), 'SAL', '')
"""

_LATEST_MONTHS = (
    "jan_2025", "feb_2025", "mar_2025", "apr_2025", "may_2025", "jun_2025",
    "jul_2025", "aug_2025", "sep_2025", "oct_2025", "nov_2025", "dec_2025",
)
ROW_SUM_SQL = " + ".join(f"coalesce({m}, 0)" for m in _LATEST_MONTHS)

# Offence totals per normalised name over the latest twelve months.
OFFENCE_TOTALS_SQL = f"""
SELECT lower(trim(suburb, {WHITESPACE_SQL})) AS suburb_key,
       COUNT(*) AS n_rows,
       CAST(SUM({ROW_SUM_SQL}) AS BIGINT) AS offences_12mo
FROM offence_months
WHERE suburb IS NOT NULL
GROUP BY 1
"""

OFFENCE_RATES_SQL = f"""
SELECT d.suburb_id, d.suburb_name, t.offences_12mo, p.total_pop,
       CASE WHEN p.total_pop IS NOT NULL AND p.total_pop >= 500 AND t.offences_12mo IS NOT NULL
            THEN CAST(t.offences_12mo AS DOUBLE) / p.total_pop * 1000e0 END AS crime_per_1000
FROM ({DIMENSION_SQL}) d
LEFT JOIN ({OFFENCE_TOTALS_SQL}) t ON t.suburb_key = d.suburb_name_norm
LEFT JOIN ({CENSUS_POPULATION_SQL}) p ON p.suburb_id = d.suburb_id
"""

_HAVERSINE_SQL = """6371.0088e0 * 2 * asin(least(sqrt(
        pow(sin(radians(centroid_lat - (-33.8731e0)) / 2), 2)
        + cos(radians(centroid_lat)) * cos(radians(-33.8731e0))
          * pow(sin(radians(centroid_lon - 151.2069e0) / 2), 2)), 1e0))"""

COMMUTE_SQL = f"""
SELECT suburb_id, suburb_name, centroid_lat, centroid_lon,
       {_HAVERSINE_SQL} AS distance_km,
       {_HAVERSINE_SQL} * 1.5e0 AS commute_minutes_cbd
FROM ({DIMENSION_SQL}) d
"""

# Recent and base window aggregates with the guarded growth rate.
PRICE_GROWTH_SQL = f"""
WITH s AS ({STAGED_SALES_SQL}),
agg AS (
  SELECT suburb_id,
         median(price) FILTER (WHERE contract_date >= {ONE_YEAR_BEFORE_AS_OF_SQL}) AS p_now,
         count(*) FILTER (WHERE contract_date >= {ONE_YEAR_BEFORE_AS_OF_SQL}) AS n_now,
         median(price) FILTER (WHERE contract_date BETWEEN {FIVE_YEARS_BEFORE_AS_OF_SQL}
                                                       AND {FOUR_YEARS_BEFORE_AS_OF_SQL}) AS p_base,
         count(*) FILTER (WHERE contract_date BETWEEN {FIVE_YEARS_BEFORE_AS_OF_SQL}
                                                  AND {FOUR_YEARS_BEFORE_AS_OF_SQL}) AS n_base
  FROM s GROUP BY suburb_id
)
SELECT suburb_id,
       CAST(p_now AS DOUBLE) AS median_sale_price_12m,
       CAST(n_now AS BIGINT) AS n_sales_12m,
       CAST(CASE WHEN n_base > 0 THEN n_base END AS BIGINT) AS n_sales_5yr_ago,
       CASE WHEN p_now > 0 AND p_base > 0 AND n_now >= 3 AND n_base >= 3
            THEN pow(CAST(p_now AS DOUBLE) / p_base, 1e0 / 5e0) - 1 END AS price_5yr_cagr
FROM agg WHERE n_now > 0
"""


def _params(as_of: dt.date) -> PipelineParams:
    return PipelineParams(as_of=as_of)


def build_area_dimension(
    spark: SparkSession, tables_dir: str, store: StageStore | None = None
) -> DataFrame:
    """Write the in-scope suburb dimension as a stage table and return it as stored."""
    return stored_pipeline(spark, tables_dir, store=store).dimension


def stage_property_sales(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    store: StageStore | None = None,
) -> DataFrame:
    """Validate raw sales, attach suburbs by name key, keep the last five years, and write
    the staged sales as a stage table, with a report of raw, valid and staged record
    counts and the valid contract-date range beside it in the same run."""
    pipe = stored_pipeline(spark, tables_dir, _params(as_of), store)
    staged = pipe.staged_sales
    store_report(pipe, "report_sales_staging", pipe.sales_report)
    return staged


def stage_census_population(
    spark: SparkSession, tables_dir: str, store: StageStore | None = None
) -> DataFrame:
    """Write census population attached to in-scope suburbs by cleaned code."""
    return stored_pipeline(spark, tables_dir, store=store).population


def stage_census_medians(
    spark: SparkSession, tables_dir: str, store: StageStore | None = None
) -> DataFrame:
    """Write census income, rent and age medians attached to in-scope suburbs."""
    return stored_pipeline(spark, tables_dir, store=store).medians


def stage_offence_rates(
    spark: SparkSession, tables_dir: str, store: StageStore | None = None
) -> DataFrame:
    """Write latest-year offences and per-1000 rates per in-scope suburb, with a report
    of rows, matched, rated and suppressed suburbs beside it in the same run."""
    pipe = stored_pipeline(spark, tables_dir, store=store)
    rates = pipe.offences
    store_report(pipe, "report_offence_match", lambda: match_summary(rates))
    return rates


def stage_commute_estimates(
    spark: SparkSession, tables_dir: str, store: StageStore | None = None
) -> DataFrame:
    """Write great-circle distance and commute minutes per in-scope suburb."""
    return stored_pipeline(spark, tables_dir, store=store).commute


def sales_price_growth(
    spark: SparkSession,
    tables_dir: str,
    as_of: dt.date = DEFAULT_AS_OF,
    store: StageStore | None = None,
) -> DataFrame:
    """Write recent medians, counts and guarded growth per suburb with a recent sale."""
    return stored_pipeline(spark, tables_dir, _params(as_of), store).growth
