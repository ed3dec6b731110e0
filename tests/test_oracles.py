"""Every job with a plain-SQL statement of its result is compared with DuckDB.

Runs on sf0.01 and on the small set with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from doseflow.plans import activity, clusters, completion, coverage, curation, dashboard, export, feed, \
    forecasts, history, incremental, monthly, planning, quality
from tests.oracle import assert_same, duck

CASES = [
    (monthly.run_monthly_site_average, monthly.MONTHLY_SITE_AVERAGE_SQL),
    (monthly.run_monthly_site_average_report, monthly.MONTHLY_SITE_AVERAGE_REPORT_SQL),
    (monthly.run_weekly_site_average, monthly.WEEKLY_SITE_AVERAGE_SQL),
    (monthly.run_sites_per_area, monthly.SITES_PER_AREA_SQL),
    (monthly.run_daily_with_site_counts, monthly.DAILY_WITH_SITE_COUNTS_SQL),
    (monthly.run_monthly_area_totals, monthly.MONTHLY_AREA_TOTALS_SQL),
    (forecasts.run_daily_female_doses, forecasts.DAILY_FEMALE_DOSES_SQL),
    (forecasts.run_area_band_month_trend, forecasts.AREA_BAND_MONTH_TREND_SQL),
    (forecasts.run_next_month_forecasts, forecasts.NEXT_MONTH_FORECASTS_SQL),
    (forecasts.run_top_area_forecasts, forecasts.TOP_AREA_FORECASTS_SQL),
    (forecasts.run_top_area_forecasts_min2, forecasts.TOP_AREA_FORECASTS_MIN2_SQL),
    (forecasts.run_top_area_forecasts_report, forecasts.TOP_AREA_FORECASTS_REPORT_SQL),
    (forecasts.run_min_observation_groups, forecasts.MIN_OBSERVATION_GROUPS_SQL),
    (forecasts.run_forecast_backtest, forecasts.FORECAST_BACKTEST_SQL),
    (forecasts.run_export_key_collisions, forecasts.EXPORT_KEY_COLLISIONS_SQL),
    (coverage.run_area_forecast_at_date, coverage.AREA_FORECAST_AT_DATE_SQL),
    (coverage.run_area_coverage, coverage.AREA_COVERAGE_SQL),
    (coverage.run_coverage_ranking, coverage.COVERAGE_RANKING_SQL),
    (coverage.run_coverage_name_mismatches, coverage.COVERAGE_NAME_MISMATCHES_SQL),
    (clusters.run_coverage_silhouette_by_macro_area,
     clusters.COVERAGE_SILHOUETTE_BY_MACRO_AREA_SQL),
    (clusters.run_areas_by_macro_area, clusters.AREAS_BY_MACRO_AREA_SQL),
    (activity.run_monthly_doses_per_active_site, activity.MONTHLY_DOSES_PER_ACTIVE_SITE_SQL),
    (activity.run_supplier_month_mix, activity.SUPPLIER_MONTH_MIX_SQL),
    (activity.run_cumulative_area_doses, activity.CUMULATIVE_AREA_DOSES_SQL),
    (activity.run_month_over_month_growth, activity.MONTH_OVER_MONTH_GROWTH_SQL),
    (activity.run_late_arrival_profile, activity.LATE_ARRIVAL_PROFILE_SQL),
    (activity.run_top_sites_by_doses, activity.TOP_SITES_BY_DOSES_SQL),
    (activity.run_unexpected_age_bands, activity.UNEXPECTED_AGE_BANDS_SQL),
    (activity.run_calendar_columns, activity.CALENDAR_COLUMNS_SQL),
    (activity.run_month_labels_it, activity.MONTH_LABELS_IT_SQL),
    (quality.run_duplicate_rows_audit, quality.DUPLICATE_ROWS_AUDIT_SQL),
    (quality.run_dedupe_administrations, quality.DEDUPE_ADMINISTRATIONS_SQL),
    (quality.run_validate_administrations, quality.VALIDATE_ADMINISTRATIONS_SQL),
    (quality.run_activity_outside_site_dates, quality.ACTIVITY_OUTSIDE_SITE_DATES_SQL),
    (quality.run_sites_register_clean, quality.SITES_REGISTER_CLEAN_SQL),
    (quality.run_missing_office_days, quality.MISSING_OFFICE_DAYS_SQL),
    (quality.run_area_report_gaps, quality.AREA_REPORT_GAPS_SQL),
    (quality.run_latest_daily_reports, quality.LATEST_DAILY_REPORTS_SQL),
    (quality.run_detail_vs_daily_reconciliation, quality.DETAIL_VS_DAILY_RECONCILIATION_SQL),
    (feed.run_ingest_daily_feed, feed.INGEST_DAILY_FEED_SQL),
    (feed.run_feed_quarantine, feed.FEED_QUARANTINE_SQL),
    (feed.run_feed_drop_headers, feed.FEED_DROP_HEADERS_SQL),
    (feed.run_feed_project_positions, feed.FEED_PROJECT_POSITIONS_SQL),
    (feed.run_parse_feed_dates, feed.PARSE_FEED_DATES_SQL),
    (feed.run_feed_file_summary, feed.FEED_FILE_SUMMARY_SQL),
    (export.run_keyed_cells_monthly, export.KEYED_CELLS_MONTHLY_SQL),
    (export.run_keyed_cells_forecasts, export.KEYED_CELLS_FORECASTS_SQL),
    (export.run_keyed_table_replace, export.KEYED_TABLE_REPLACE_SQL),
    (export.run_keyed_upsert_cells, export.KEYED_UPSERT_CELLS_SQL),
    (export.run_keyed_scan_family, export.KEYED_SCAN_FAMILY_SQL),
    (export.run_keyed_row_view, export.KEYED_ROW_VIEW_SQL),
    (export.run_cell_write_conflicts, export.CELL_WRITE_CONFLICTS_SQL),
    (incremental.run_load_administrations_incremental,
     incremental.LOAD_ADMINISTRATIONS_INCREMENTAL_SQL),
    (activity.run_area_dose_kind_mix, activity.AREA_DOSE_KIND_MIX_SQL),
    (quality.run_office_reporting_lag, quality.OFFICE_REPORTING_LAG_SQL),
    (forecasts.run_forecast_error_by_band, forecasts.FORECAST_ERROR_BY_BAND_SQL),
    (activity.run_site_activity_streaks, activity.SITE_ACTIVITY_STREAKS_SQL),
    (activity.run_dose_kind_mismatches, activity.DOSE_KIND_MISMATCHES_SQL),
    (activity.run_band_uptake_curve, activity.BAND_UPTAKE_CURVE_SQL),
    (activity.run_supplier_area_shift, activity.SUPPLIER_AREA_SHIFT_SQL),
    (monthly.run_monthly_report_from_files, monthly.MONTHLY_REPORT_FROM_FILES_SQL),
    (coverage.run_area_coverage_by_code, coverage.AREA_COVERAGE_BY_CODE_SQL),
    (curation.run_curated_site_day_doses, curation.CURATED_SITE_DAY_DOSES_SQL),
    (planning.run_days_to_coverage_target, planning.DAYS_TO_COVERAGE_TARGET_SQL),
    (planning.run_dose_interval_estimate, planning.DOSE_INTERVAL_ESTIMATE_SQL),
    (dashboard.run_campaign_dashboard_totals, dashboard.CAMPAIGN_DASHBOARD_TOTALS_SQL),
    (history.run_report_revision_history, history.REPORT_REVISION_HISTORY_SQL),
    (history.run_cell_value_history, history.CELL_VALUE_HISTORY_SQL),
    (completion.run_complete_area_reports, completion.COMPLETE_AREA_REPORTS_SQL),
    (completion.run_nowcast_recent_doses, completion.NOWCAST_RECENT_DOSES_SQL),
    (planning.run_second_dose_demand, planning.SECOND_DOSE_DEMAND_SQL),
    (export.run_published_average_audit, export.PUBLISHED_AVERAGE_AUDIT_SQL),
]


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, duck(sf001)), "odd": (odd, duck(odd))}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__[4:] for c in CASES])
def test_job_matches_sql(spark, connections, data, job, sql):
    data_dir, con = connections[data]
    assert_same(job(spark, data_dir), con, sql)


def test_reruns_give_the_same_rows(spark, sf001, connections):
    """Jobs that replace or merge stored tables are idempotent."""
    _, con = connections["sf0.01"]
    for job, sql in [(export.run_keyed_table_replace, export.KEYED_TABLE_REPLACE_SQL),
                     (export.run_keyed_upsert_cells, export.KEYED_UPSERT_CELLS_SQL),
                     (quality.run_latest_daily_reports, quality.LATEST_DAILY_REPORTS_SQL),
                     (incremental.run_load_administrations_incremental,
                      incremental.LOAD_ADMINISTRATIONS_INCREMENTAL_SQL)]:
        job(spark, sf001)
        assert_same(job(spark, sf001), con, sql)


def test_revision_months_are_utc_in_any_session_zone(spark, sf001, connections):
    _, con = connections["sf0.01"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same(history.run_report_revision_history(spark, sf001), con, history.REPORT_REVISION_HISTORY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
