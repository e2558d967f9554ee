"""Every job with a SQL statement of its result matches DuckDB on the same tables.

Runs at sf0.01 and on the odd folder, whose tables carry NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from ratelens.plans import (
    adjustments,
    areas,
    audits,
    categories,
    clusters,
    compare,
    disclosure,
    ingest,
    publish,
    rate_models,
    record_rates,
    records,
    release,
    surveillance,
    trends,
)
from ratelens.streaming import monthly_counts
from ratelens.streaming import records as record_stream
from ratelens.streaming import sheets as sheet_stream
from tests.frames import assert_same_rows, duckdb_over

CASES = {
    "ingest_cohort_sheets": (ingest.ingest_cohort_sheets, ingest.TYPED_COHORT_SHEETS_SQL),
    "ingest_yearly_by_sex": (ingest.ingest_yearly_by_sex, ingest.YEARLY_BY_SEX_SQL),
    "ingest_category": (ingest.ingest_category, ingest.CATEGORY_EXPORTS_SQL),
    "ingest_area_by_sex": (ingest.ingest_area_by_sex, ingest.AREA_BY_SEX_EXPORTS_SQL),
    "ingest_area_panel": (ingest.ingest_area_panel, ingest.TYPED_AREA_PANEL_SQL),
    "ingest_area_sex_panel": (ingest.ingest_area_sex_panel, ingest.TYPED_AREA_SEX_PANEL_SQL),
    "ingest_sheets_incremental": (sheet_stream.ingest_sheets_incremental, ingest.TYPED_AREA_PANEL_SQL),
    "classify_export_rows": (ingest.classify_export_rows, ingest.CLASSIFIED_EXPORTS_SQL),
    "load_all_sources": (ingest.load_all_sources, ingest.LOADED_TABLE_SIZES_SQL),
    "rate_gap": (compare.rate_gap, compare.RATE_GAP_SQL),
    "rate_gap_crude": (compare.rate_gap_crude, compare.RATE_GAP_CRUDE_SQL),
    "sex_ratio": (compare.sex_ratio, compare.SEX_RATIO_SQL),
    "sex_ratio_crude": (compare.sex_ratio_crude, compare.SEX_RATIO_CRUDE_SQL),
    "cohort_gap": (compare.cohort_gap, compare.COHORT_GAP_SQL),
    "cohort_gap_crude": (compare.cohort_gap_crude, compare.COHORT_GAP_CRUDE_SQL),
    "excess_ratio": (compare.excess_ratio, compare.EXCESS_RATIO_2022_SQL),
    "yoy_change": (trends.yoy_change, trends.YOY_CHANGE_SQL),
    "area_yoy_change": (trends.area_yoy_change, trends.AREA_YOY_CHANGE_SQL),
    "headline_change": (trends.headline_change, trends.HEADLINE_CHANGE_SQL),
    "cohort_growth": (trends.cohort_growth, trends.COHORT_GROWTH_SQL),
    "trend_series": (trends.trend_series, trends.TREND_SERIES_SQL),
    "area_snapshot": (trends.area_snapshot, trends.AREA_SNAPSHOT_SQL),
    "area_panel": (areas.area_panel, areas.AREA_PANEL_SQL),
    "area_sex_panel": (areas.area_sex_panel, areas.AREA_SEX_PANEL_SQL),
    "dimension_domains": (areas.dimension_domains, areas.DIMENSION_DOMAINS_SQL),
    "pooled_area_rate": (areas.pooled_area_rate, areas.POOLED_AREA_RATE_SQL),
    "pooled_area_rate_excluding_suppressed": (
        areas.pooled_area_rate_excluding_suppressed,
        areas.POOLED_AREA_RATE_EXCLUDING_SUPPRESSED_SQL,
    ),
    "region_highlight": (areas.region_highlight, areas.REGION_HIGHLIGHT_ALL_SQL),
    "national_rate": (areas.national_rate, areas.NATIONAL_RATE_SQL),
    "area_vs_national": (areas.area_vs_national, areas.AREA_VS_NATIONAL_SQL),
    "area_sex_series": (areas.area_sex_series, areas.AREA_SEX_SERIES_SQL),
    "area_extremes": (areas.area_extremes, areas.AREA_EXTREMES_SQL),
    "suppression_summary": (areas.suppression_summary, areas.SUPPRESSION_SUMMARY_SQL),
    "unmapped_areas": (areas.unmapped_areas, areas.UNMAPPED_AREAS_SQL),
    "panel_total_reconciliation": (areas.panel_total_reconciliation, areas.PANEL_TOTAL_RECONCILIATION_SQL),
    "published_rate_consistency": (areas.published_rate_consistency, areas.PUBLISHED_RATE_CONSISTENCY_SQL),
    "check_unique_keys": (audits.check_unique_keys, audits.DUPLICATE_KEYS_SQL),
    "check_not_null": (audits.check_not_null, audits.NULL_COUNTS_SQL),
    "duplicate_year_report": (audits.duplicate_year_report, audits.DUPLICATE_YEAR_REPORT_SQL),
    "total_reconciliation": (audits.total_reconciliation, audits.TOTAL_RECONCILIATION_SQL),
    "quarantine_unparsable_cells": (audits.quarantine_unparsable_cells, audits.UNPARSABLE_CELLS_SQL),
    "merge_death_records": (records.merge_death_records, records.CURRENT_RECORDS_SQL),
    "stream_death_records": (record_stream.stream_death_records, records.CURRENT_RECORDS_SQL),
    "standardise_death_records": (records.standardise_death_records, records.STANDARDISED_RECORDS_SQL),
    "latest_population_estimates": (records.latest_population_estimates, records.LATEST_ESTIMATES_SQL),
    "event_counts_by_cell": (records.event_counts_by_cell, records.EVENT_COUNTS_BY_CELL_SQL),
    "quarantine_invalid_records": (records.quarantine_invalid_records, records.QUARANTINED_RECORDS_SQL),
    "record_quality_profile": (records.record_quality_profile, records.RECORD_QUALITY_PROFILE_SQL),
    "late_registration_profile": (records.late_registration_profile, records.LATE_REGISTRATION_PROFILE_SQL),
    "registration_completeness": (records.registration_completeness, records.REGISTRATION_COMPLETENESS_SQL),
    "crude_rates_from_records": (record_rates.crude_rates_from_records, record_rates.CRUDE_RATES_FROM_RECORDS_SQL),
    "national_rate_from_records": (record_rates.national_rate_from_records, record_rates.NATIONAL_RATE_FROM_RECORDS_SQL),
    "age_standardised_rates": (record_rates.age_standardised_rates, record_rates.AGE_STANDARDISED_RATES_SQL),
    "rate_gap_from_records": (record_rates.rate_gap_from_records, record_rates.RATE_GAP_FROM_RECORDS_SQL),
    "cohort_gap_from_records": (record_rates.cohort_gap_from_records, record_rates.COHORT_GAP_FROM_RECORDS_SQL),
    "relative_excess_growth": (record_rates.relative_excess_growth, record_rates.RELATIVE_EXCESS_GROWTH_SQL),
    "subgroup_rate_share_growth": (
        record_rates.subgroup_rate_share_growth,
        record_rates.SUBGROUP_RATE_SHARE_GROWTH_SQL,
    ),
    "events_per_day": (record_rates.events_per_day, record_rates.EVENTS_PER_DAY_SQL),
    "rolling_pooled_rate": (record_rates.rolling_pooled_rate, record_rates.ROLLING_POOLED_RATE_SQL),
    "district_rank_within_state": (
        record_rates.district_rank_within_state,
        record_rates.DISTRICT_RANK_WITHIN_STATE_SQL,
    ),
    "standardised_mortality_ratio": (
        record_rates.standardised_mortality_ratio,
        record_rates.STANDARDISED_MORTALITY_RATIO_SQL,
    ),
    "rate_trend_forecast": (record_rates.rate_trend_forecast, record_rates.RATE_TREND_FORECAST_SQL),
    "small_cell_suppression": (record_rates.small_cell_suppression, record_rates.SMALL_CELL_SUPPRESSION_SQL),
    "reconcile_records_with_panel": (
        record_rates.reconcile_records_with_panel,
        record_rates.RECONCILE_RECORDS_WITH_PANEL_SQL,
    ),
    "publish_marts": (publish.publish_marts, publish.MART_SIZES_SQL),
    "refresh_dashboard_data": (publish.refresh_dashboard_data, publish.DASHBOARD_SIZES_SQL),
    "category_rate_shares": (categories.category_rate_shares, categories.CATEGORY_RATE_SHARES_SQL),
    "area_sex_ratio": (areas.area_sex_ratio, areas.AREA_SEX_RATIO_SQL),
    "pooled_area_rate_bounds": (areas.pooled_area_rate_bounds, areas.POOLED_AREA_RATE_BOUNDS_SQL),
    "area_rates_all_year_ranges": (areas.area_rates_all_year_ranges, areas.AREA_RATES_ALL_YEAR_RANGES_SQL),
    "publish_area_table": (publish.publish_area_table, publish.PUBLISHED_AREA_TABLE_SQL),
    "stream_monthly_counts": (monthly_counts.stream_monthly_counts, monthly_counts.MONTHLY_COUNTS_SQL),
    "monthly_excess_alerts": (surveillance.monthly_excess_alerts, surveillance.MONTHLY_EXCESS_ALERTS_SQL),
    "nowcast_recent_events": (surveillance.nowcast_recent_events, surveillance.NOWCAST_RECENT_EVENTS_SQL),
    "release_changes": (surveillance.release_changes, surveillance.RELEASE_CHANGES_SQL),
    "rate_gap_decomposition": (rate_models.rate_gap_decomposition, rate_models.RATE_GAP_DECOMPOSITION_SQL),
    "event_clusters": (clusters.event_clusters, clusters.EVENT_CLUSTERS_SQL),
    "publish_record_file": (release.publish_record_file, release.PUBLISH_RECORD_FILE_SQL),
    "withheld_count_disclosure": (disclosure.withheld_count_disclosure, disclosure.WITHHELD_COUNT_DISCLOSURE_SQL),
    "allocate_unknown_attributes": (adjustments.allocate_unknown_attributes, adjustments.ALLOCATE_UNKNOWN_ATTRIBUTES_SQL),
    "smoothed_district_risk": (adjustments.smoothed_district_risk, adjustments.SMOOTHED_DISTRICT_RISK_SQL),
    "cohort_rate_from_sheets_vs_records": (
        adjustments.cohort_rate_from_sheets_vs_records,
        adjustments.COHORT_RATE_FROM_SHEETS_VS_RECORDS_SQL,
    ),
    "published_vs_records_rates": (
        record_rates.published_vs_records_rates,
        record_rates.PUBLISHED_VS_RECORDS_RATES_SQL,
    ),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_over(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    source_dir, con = folder
    job, sql = CASES[name]
    assert_same_rows(job(spark, source_dir), con.sql(sql))
