"""Report and scoring jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from arealens.jobs import reports, scoring
from arealens.sources.tables import PROPERTY_SALES_COLUMNS, PROPERTY_SALES_SCHEMA
from tests.conftest import data_dir
from tests.oracle import check_against_sql, duck_connection

CASES = [
    (reports.window_median_prices, reports.WINDOW_MEDIAN_PRICES_SQL),
    (reports.recent_sales_activity, reports.RECENT_SALES_ACTIVITY_SQL),
    (reports.busiest_suburbs, reports.BUSIEST_SUBURBS_SQL),
    (reports.sales_date_range, reports.SALES_DATE_RANGE_SQL),
    (reports.suburbs_with_sales, reports.SUBURBS_WITH_SALES_SQL),
    (reports.sales_validation_counts, reports.SALES_VALIDATION_COUNTS_SQL),
    (reports.sales_quarantine, reports.SALES_QUARANTINE_SQL),
    (reports.unmatched_localities, reports.UNMATCHED_LOCALITIES_SQL),
    (reports.repeated_sale_records, reports.REPEATED_SALE_RECORDS_SQL),
    (reports.census_profile, reports.CENSUS_PROFILE_SQL),
    (reports.census_gaps, reports.CENSUS_GAPS_SQL),
    (reports.top_income_suburbs, reports.TOP_INCOME_SUBURBS_SQL),
    (reports.offence_totals, reports.OFFENCE_TOTALS_REPORT_SQL),
    (reports.offence_name_gaps, reports.OFFENCE_NAME_GAPS_SQL),
    (reports.offence_match_summary, reports.OFFENCE_MATCH_SUMMARY_SQL),
    (reports.lowest_offence_rate_suburbs, reports.LOWEST_OFFENCE_RATE_SQL),
    (reports.highest_offence_rate_suburbs, reports.HIGHEST_OFFENCE_RATE_SQL),
    (reports.latest_offence_months, reports.LATEST_OFFENCE_MONTHS_SQL),
    (reports.offence_category_breakdown, reports.OFFENCE_CATEGORY_BREAKDOWN_SQL),
    (reports.dimension_key_collisions, reports.DIMENSION_KEY_COLLISIONS_SQL),
    (reports.dimension_sorted_sample, reports.DIMENSION_SORTED_SAMPLE_SQL),
    (reports.suburb_name_search, reports.SUBURB_NAME_SEARCH_SQL),
    (reports.nearest_suburbs, reports.NEAREST_SUBURBS_SQL),
    (reports.farthest_suburbs, reports.FARTHEST_SUBURBS_SQL),
    (reports.commute_spread, reports.COMMUTE_SPREAD_SQL),
    (reports.commute_lookup, reports.COMMUTE_LOOKUP_SQL),
    (scoring.composite_ranking, scoring.COMPOSITE_RANKING_SQL),
    (scoring.suburb_shortlist, scoring.SUBURB_SHORTLIST_SQL),
    (scoring.weighted_sum_scores, scoring.WEIGHTED_SUM_SQL),
    (scoring.budget_preview_top10, scoring.BUDGET_PREVIEW_SQL),
    (scoring.name_grouped_composite, scoring.NAME_GROUPED_COMPOSITE_SQL),
    (scoring.under_budget_flags, scoring.UNDER_BUDGET_FLAGS_SQL),
    (scoring.shortlist_kpis, scoring.SHORTLIST_KPIS_SQL),
    (scoring.map_points, scoring.MAP_POINTS_SQL),
    (scoring.measure_pairs, scoring.MEASURE_PAIRS_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, dataset, job, sql):
    folder = data_dir(dataset)
    check_against_sql(job(spark, folder), duck_connection(folder), sql)


def test_search_and_lookup_find_rows(spark):
    folder = data_dir("sf0.1")
    found = reports.suburb_name_search(spark, folder).collect()
    assert found and all("creek" in r["suburb_name"].lower() for r in found)
    names = [r["suburb_name"] for r in found[:2]] + ["No Such Place"]
    looked = reports.commute_lookup(spark, folder, names).collect()
    assert {r["suburb_name"] for r in looked} == set(names[:2])
    assert [r["distance_km"] for r in looked] == sorted(r["distance_km"] for r in looked)


def test_records_with_nulls_in_other_places_are_no_repeats(spark, tmp_path):
    def record(**values):
        values = {"property_id": 1, "dealing_number": "A1"} | values
        return tuple(values.get(c) for c in PROPERTY_SALES_COLUMNS)

    rows = [record(property_name="5"), record(property_unit_number="5"), record(property_name=""), record()]
    rows += [record(property_id=2, area=float("nan"))] * 2 + [record(property_id=3, zoning="R2")] * 3
    spark.createDataFrame(rows, PROPERTY_SALES_SCHEMA).write.parquet(f"{tmp_path}/property_sales.parquet")
    got = reports.repeated_sale_records(spark, str(tmp_path)).collect()
    assert sorted((r["property_id"], r["copies"]) for r in got) == [(2, 2), (3, 3)]
