"""Data-quality and inspection reports over the raw tables and the stages.

These are read-only: each builds the stages it needs lazily and returns one small
DataFrame. The SQL constants state the same results in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arealens.config import DEFAULT_AS_OF, OffenceParams, PipelineParams
from arealens.functions import round_half_away
from arealens.jobs.common import default_store, memory_pipeline
from arealens.operators.joins import checked_broadcast
from arealens.jobs.staging import (
    CENSUS_MEDIANS_SQL,
    CENSUS_POPULATION_SQL,
    COMMUTE_SQL,
    DIMENSION_SQL,
    FIVE_YEARS_BEFORE_AS_OF_SQL,
    FOUR_YEARS_BEFORE_AS_OF_SQL,
    OFFENCE_RATES_SQL,
    OFFENCE_TOTALS_SQL,
    ONE_YEAR_BEFORE_AS_OF_SQL,
    PARSED_SALES_SQL,
    ROW_SUM_SQL,
    STAGED_SALES_SQL,
    VALID_SALES_SQL,
    WHITESPACE_SQL,
)
from arealens.plans import census, commute, growth, offences, sales
from arealens.plans.dimension import DIMENSION_COLUMNS
from arealens.sources.tables import PROPERTY_SALES_COLUMNS, RawTables


def _pipe(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF):
    return memory_pipeline(spark, tables_dir, PipelineParams(as_of=as_of))


# ---------------------------------------------------------------- sales reports

WINDOW_MEDIAN_PRICES_SQL = f"""
SELECT suburb_id, "window", CAST(median(price) AS DOUBLE) AS median_price, count(*) AS n_sales
FROM (SELECT suburb_id, price,
             CASE WHEN contract_date >= {ONE_YEAR_BEFORE_AS_OF_SQL} THEN 'recent'
                  WHEN contract_date BETWEEN {FIVE_YEARS_BEFORE_AS_OF_SQL} AND {FOUR_YEARS_BEFORE_AS_OF_SQL}
                  THEN 'base' END AS "window"
      FROM ({STAGED_SALES_SQL}) s) w
WHERE "window" IS NOT NULL GROUP BY suburb_id, "window"
"""


def window_median_prices(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Exact median price and count per suburb in the recent and base windows."""
    p = _pipe(spark, tables_dir, as_of)
    return growth.window_medians(p.staged_sales, as_of, p.params.growth)


RECENT_SALES_ACTIVITY_SQL = f"""
SELECT suburb_name, count(*) AS n_sales, CAST(round_even(median(price), 0) AS BIGINT) AS median_12m,
       CAST(max(contract_date) AS DATE) AS latest_sale
FROM ({STAGED_SALES_SQL}) s WHERE contract_date >= {ONE_YEAR_BEFORE_AS_OF_SQL}
GROUP BY suburb_name HAVING count(*) >= 5
"""

BUSIEST_SUBURBS_SQL = f"""
SELECT * FROM ({RECENT_SALES_ACTIVITY_SQL}) a ORDER BY n_sales DESC, suburb_name LIMIT 10
"""


def recent_sales_activity(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, min_sales: int = 5
) -> DataFrame:
    """Per suburb name with at least `min_sales` recent sales: count, median, latest date."""
    p = _pipe(spark, tables_dir, as_of)
    return growth.sales_activity(p.staged_sales, as_of, min_sales, p.params.growth)


def busiest_suburbs(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF, k: int = 10
) -> DataFrame:
    """The k suburb names with most recent sales."""
    return growth.busiest(recent_sales_activity(spark, tables_dir, as_of), k)


SALES_DATE_RANGE_SQL = f"""
SELECT min(sale_date) AS first_date, max(sale_date) AS last_date FROM ({VALID_SALES_SQL}) v
"""


def sales_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest contract date of valid records, before matching."""
    v = sales.valid_sales(RawTables(spark, tables_dir).property_sales)
    return v.agg(F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"))


SUBURBS_WITH_SALES_SQL = f"""
SELECT count(DISTINCT suburb_id) AS n_suburbs, count(*) AS n_rows FROM ({STAGED_SALES_SQL}) s
"""


def suburbs_with_sales(spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct suburbs and rows among staged sales."""
    staged = _pipe(spark, tables_dir, as_of).staged_sales
    return staged.agg(
        F.count_distinct("suburb_id").alias("n_suburbs"), F.count(F.lit(1)).alias("n_rows")
    )


_STATUS_SQL = f"""
SELECT p.*,
       CASE WHEN coalesce(nature_of_property = 'R', false) = false THEN 'not_residential'
            WHEN coalesce(sale_price > 1000, false) = false THEN 'bad_price'
            WHEN sale_date IS NULL THEN 'bad_date'
            WHEN locality_key NOT IN (SELECT suburb_name_norm FROM ({DIMENSION_SQL}) d) THEN 'unmatched'
            WHEN sale_date < {FIVE_YEARS_BEFORE_AS_OF_SQL} THEN 'too_old'
            ELSE 'staged' END AS status
FROM ({PARSED_SALES_SQL}) p
"""

SALES_VALIDATION_COUNTS_SQL = f"""
SELECT s.status, coalesce(c.n, 0) AS n
FROM (VALUES ('not_residential'), ('bad_price'), ('bad_date'), ('unmatched'), ('too_old'), ('staged'))
     s(status)
LEFT JOIN (SELECT status, count(*) AS n FROM ({_STATUS_SQL}) x GROUP BY status) c ON c.status = s.status
"""


def sales_validation_counts(
    spark: SparkSession, tables_dir: str, as_of: dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Raw sales records per validation outcome; all six outcomes appear."""
    p = _pipe(spark, tables_dir, as_of)
    counts = (
        sales.with_status(p.raw.property_sales, p.dimension, as_of, p.params.sales)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    statuses = spark.createDataFrame([(s,) for s in sales.STATUSES], "status string")
    # Grouped by a six-valued status, so the counts are at most six rows.
    return statuses.join(F.broadcast(counts), "status", "left").select(
        "status", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


SALES_QUARANTINE_SQL = f"""
SELECT {", ".join(PROPERTY_SALES_COLUMNS)}, status AS reject_reason
FROM ({_STATUS_SQL}) x WHERE status IN ('not_residential', 'bad_price', 'bad_date')
"""


def sales_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write raw records failing nature, price or date validation, unchanged but for the
    reason, to a quarantine table in the stage store, and return them as stored."""
    rejected = sales.rejected_sales(RawTables(spark, tables_dir).property_sales)
    return default_store(spark).run().write("sales_quarantine", rejected)


UNMATCHED_LOCALITIES_SQL = f"""
SELECT locality_key, count(*) AS n_records, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM ({VALID_SALES_SQL}) v
WHERE locality_key NOT IN (SELECT suburb_name_norm FROM ({DIMENSION_SQL}) d)
GROUP BY locality_key
"""


def unmatched_localities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid localities matching no in-scope suburb, with counts and date span."""
    p = _pipe(spark, tables_dir)
    keys = p.dimension.select(F.col("suburb_name_norm").alias("locality_key"))
    return (
        p.valid_sales.join(checked_broadcast(keys.distinct()), "locality_key", "left_anti")
        .groupBy("locality_key")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
        )
    )


REPEATED_SALE_RECORDS_SQL = f"""
SELECT dealing_number, property_id, download_datetime, count(*) AS copies
FROM property_sales GROUP BY ALL_COLUMNS HAVING count(*) >= 2
""".replace("ALL_COLUMNS", ", ".join(PROPERTY_SALES_COLUMNS))


def repeated_sale_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records delivered more than once with identical content in all columns.

    Only the columns returned are sent between tasks. The whole records are compared by two
    64-bit digests of all values and of which are NULL."""
    keys = ("dealing_number", "property_id", "download_datetime")
    # A digest passes over NULLs, so their places are part of it.
    content = [part for c in PROPERTY_SALES_COLUMNS for part in (F.isnull(c), F.col(c))]
    digests = (F.xxhash64(*content).alias("digest"), F.xxhash64(F.lit(1), *content).alias("other_digest"))
    return (
        RawTables(spark, tables_dir)
        .property_sales.groupBy(*keys, *digests)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select(*keys, "copies")
    )


# ---------------------------------------------------------------- census reports

CENSUS_PROFILE_SQL = f"""
SELECT d.suburb_id, d.suburb_name, p.total_pop, m.median_hhd_inc_weekly, m.median_rent_weekly, m.median_age
FROM ({DIMENSION_SQL}) d
LEFT JOIN ({CENSUS_POPULATION_SQL}) p ON p.suburb_id = d.suburb_id
LEFT JOIN ({CENSUS_MEDIANS_SQL}) m ON m.suburb_id = d.suburb_id
"""


def census_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every in-scope suburb with population, income, rent and age (NULL when missing)."""
    p = _pipe(spark, tables_dir)
    return census.census_profile(p.dimension, p.population, p.medians)


CENSUS_GAPS_SQL = f"""
SELECT d.suburb_id, d.suburb_name, p.suburb_id IS NOT NULL AS has_population,
       m.suburb_id IS NOT NULL AS has_medians
FROM ({DIMENSION_SQL}) d
LEFT JOIN ({CENSUS_POPULATION_SQL}) p ON p.suburb_id = d.suburb_id
LEFT JOIN ({CENSUS_MEDIANS_SQL}) m ON m.suburb_id = d.suburb_id
WHERE p.suburb_id IS NULL OR m.suburb_id IS NULL
"""


def census_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-scope suburbs missing a population row or a medians row."""
    p = _pipe(spark, tables_dir)
    return census.census_gaps(p.dimension, p.population, p.medians)


TOP_INCOME_SUBURBS_SQL = f"""
SELECT * FROM ({CENSUS_PROFILE_SQL}) c WHERE total_pop > 1000
ORDER BY median_hhd_inc_weekly DESC NULLS LAST, suburb_id LIMIT 5
"""


def top_income_suburbs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k suburbs above 1000 people with the highest household income."""
    prof = census_profile(spark, tables_dir).where(F.col("total_pop") > 1000)
    return prof.orderBy(F.col("median_hhd_inc_weekly").desc_nulls_last(), F.col("suburb_id").asc()).limit(k)


# ---------------------------------------------------------------- offence reports

OFFENCE_TOTALS_REPORT_SQL = OFFENCE_TOTALS_SQL


def offence_totals(spark: SparkSession, tables_dir: str, p: OffenceParams = OffenceParams()) -> DataFrame:
    """Latest-year offences and input rows per normalised suburb name, matched or not."""
    return offences.offence_totals(RawTables(spark, tables_dir).offence_months, p)


OFFENCE_NAME_GAPS_SQL = f"""
SELECT t.suburb_key, t.n_rows, t.offences_12mo FROM ({OFFENCE_TOTALS_SQL}) t
WHERE t.suburb_key NOT IN (SELECT suburb_name_norm FROM ({DIMENSION_SQL}) d)
"""


def offence_name_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offence name keys that match no in-scope suburb key, with their totals."""
    p = _pipe(spark, tables_dir)
    return offences.offence_name_gaps(p.offence_totals, p.dimension)


OFFENCE_MATCH_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows, count(offences_12mo) AS n_matched, count(crime_per_1000) AS n_rated,
       count(*) - count(crime_per_1000) AS n_suppressed
FROM ({OFFENCE_RATES_SQL}) o
"""


def offence_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the offence stage, matched, rated and suppressed."""
    return offences.match_summary(_pipe(spark, tables_dir).offences)


def _rate_list_sql(direction: str) -> str:
    return f"""
SELECT suburb_id, suburb_name, total_pop, offences_12mo,
       round(crime_per_1000, 1) + 0e0 AS crime_per_1000
FROM ({OFFENCE_RATES_SQL}) o
WHERE crime_per_1000 IS NOT NULL AND total_pop >= 1000
ORDER BY round(crime_per_1000, 1) {direction}, suburb_id LIMIT 5
"""


LOWEST_OFFENCE_RATE_SQL = _rate_list_sql("ASC")
HIGHEST_OFFENCE_RATE_SQL = _rate_list_sql("DESC")


def _rate_list(spark: SparkSession, tables_dir: str, ascending: bool, k: int) -> DataFrame:
    rated = (
        _pipe(spark, tables_dir)
        .offences.where(F.col("crime_per_1000").isNotNull() & (F.col("total_pop") >= 1000))
        .withColumn("crime_per_1000", round_half_away("crime_per_1000", 1))
    )
    rate = F.col("crime_per_1000")
    order = rate.asc() if ascending else rate.desc()
    return rated.orderBy(order, F.col("suburb_id").asc()).limit(k).select(
        "suburb_id", "suburb_name", "total_pop", "offences_12mo", "crime_per_1000"
    )


def lowest_offence_rate_suburbs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k suburbs of at least 1000 people with the lowest rounded offence rate."""
    return _rate_list(spark, tables_dir, True, k)


def highest_offence_rate_suburbs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k suburbs of at least 1000 people with the highest rounded offence rate."""
    return _rate_list(spark, tables_dir, False, k)


OFFENCE_CATEGORY_BREAKDOWN_SQL = f"""
WITH ct AS (
  SELECT lower(trim(suburb, {WHITESPACE_SQL})) AS suburb_key, offence_category,
         CAST(SUM({ROW_SUM_SQL}) AS BIGINT) AS offences_12mo
  FROM offence_months WHERE suburb IS NOT NULL GROUP BY 1, 2
)
SELECT d.suburb_id, d.suburb_name, ct.offence_category, ct.offences_12mo,
       CASE WHEN sum(ct.offences_12mo) OVER (PARTITION BY d.suburb_id) <> 0
            THEN CAST(ct.offences_12mo AS DOUBLE)
                 / CAST(sum(ct.offences_12mo) OVER (PARTITION BY d.suburb_id) AS DOUBLE) END AS share
FROM ({DIMENSION_SQL}) d JOIN ct ON ct.suburb_key = d.suburb_name_norm
"""


def offence_category_breakdown(spark: SparkSession, tables_dir: str, p: OffenceParams = OffenceParams()) -> DataFrame:
    """Latest-year offences per in-scope suburb and offence category, with shares."""
    pipe = _pipe(spark, tables_dir)
    return offences.category_breakdown(pipe.raw.offence_months, pipe.dimension, p)


def latest_offence_months(
    spark: SparkSession, tables_dir: str, n_labels: int = 3, n: int = 12
) -> DataFrame:
    """Label columns and the latest n monthly columns by position, values unchanged."""
    return offences.latest_months(RawTables(spark, tables_dir).offence_months, n_labels, n)


LATEST_OFFENCE_MONTHS_SQL = """
SELECT suburb, offence_category, subcategory, jan_2025, feb_2025, mar_2025, apr_2025, may_2025,
       jun_2025, jul_2025, aug_2025, sep_2025, oct_2025, nov_2025, dec_2025
FROM offence_months
"""

# ---------------------------------------------------------------- dimension and commute reports

DIMENSION_KEY_COLLISIONS_SQL = f"""
SELECT suburb_name_norm, count(*) AS n_rows, list_sort(list(suburb_id)) AS suburb_ids
FROM ({DIMENSION_SQL}) d GROUP BY suburb_name_norm HAVING count(*) >= 2
"""


def dimension_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name keys held by two or more in-scope suburbs, with their ids sorted."""
    dim = _pipe(spark, tables_dir).dimension
    return (
        dim.groupBy("suburb_name_norm")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sort_array(F.collect_list("suburb_id")).alias("suburb_ids"))
        .where(F.col("n_rows") >= 2)
    )


DIMENSION_SORTED_SAMPLE_SQL = f"""
SELECT * FROM ({DIMENSION_SQL}) d ORDER BY suburb_name, suburb_id LIMIT 5
"""


def dimension_sorted_sample(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n dimension rows by name in code-point order, ties by id."""
    dim = _pipe(spark, tables_dir).dimension
    return dim.orderBy(F.col("suburb_name").asc(), F.col("suburb_id").asc()).limit(n).select(*DIMENSION_COLUMNS)


SUBURB_NAME_SEARCH_SQL = f"""
SELECT suburb_id, suburb_name,
       round(centroid_lat, 4) + 0e0 AS centroid_lat, round(centroid_lon, 4) + 0e0 AS centroid_lon,
       round(area_sqkm, 2) + 0e0 AS area_sqkm
FROM ({DIMENSION_SQL}) d WHERE contains(suburb_name_norm, 'creek')
"""


def suburb_name_search(spark: SparkSession, tables_dir: str, fragment: str = "creek") -> DataFrame:
    """In-scope suburbs whose name key contains `fragment` (case-sensitive)."""
    dim = _pipe(spark, tables_dir).dimension
    return dim.where(F.col("suburb_name_norm").contains(fragment)).select(
        "suburb_id",
        "suburb_name",
        round_half_away("centroid_lat", 4).alias("centroid_lat"),
        round_half_away("centroid_lon", 4).alias("centroid_lon"),
        round_half_away("area_sqkm", 2).alias("area_sqkm"),
    )


def _commute_display_sql(order: str) -> str:
    return f"""
SELECT suburb_id, suburb_name, round(distance_km, 2) + 0e0 AS distance_km,
       round(commute_minutes_cbd, 1) + 0e0 AS commute_minutes_cbd
FROM ({COMMUTE_SQL}) c ORDER BY distance_km {order}, suburb_id LIMIT 5
"""


NEAREST_SUBURBS_SQL = _commute_display_sql("ASC")
FARTHEST_SUBURBS_SQL = _commute_display_sql("DESC")

COMMUTE_SPREAD_SQL = f"""
SELECT round(min(commute_minutes_cbd), 1) + 0e0 AS min_minutes,
       round(median(commute_minutes_cbd), 1) + 0e0 AS median_minutes,
       round(max(commute_minutes_cbd), 1) + 0e0 AS max_minutes
FROM ({COMMUTE_SQL}) c
"""

COMMUTE_LOOKUP_SQL = f"""
SELECT suburb_id, suburb_name, round(distance_km, 2) + 0e0 AS distance_km,
       round(commute_minutes_cbd, 1) + 0e0 AS commute_minutes_cbd
FROM ({COMMUTE_SQL}) c
WHERE suburb_name IN (SELECT DISTINCT suburb_name FROM ({DIMENSION_SQL}) d ORDER BY suburb_name LIMIT 5)
"""


def nearest_suburbs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k in-scope suburbs closest to the city anchor."""
    return commute.nearest(_pipe(spark, tables_dir).commute, k)


def farthest_suburbs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k in-scope suburbs farthest from the city anchor."""
    return commute.farthest(_pipe(spark, tables_dir).commute, k)


def commute_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimum, median and maximum commute minutes over in-scope suburbs."""
    return commute.spread(_pipe(spark, tables_dir).commute)


def commute_lookup(
    spark: SparkSession, tables_dir: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Distance and commute for a list of display names, nearest first; without a list,
    for the first five names of the dimension."""
    pipe = _pipe(spark, tables_dir)
    if names is None:
        first = pipe.dimension.select("suburb_name").distinct().orderBy("suburb_name").limit(5)
        names = [r["suburb_name"] for r in first.collect()]
    return commute.lookup(pipe.commute, names)
