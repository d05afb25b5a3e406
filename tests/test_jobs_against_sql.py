"""Every job with a reference query gives the same rows as that query on DuckDB.

Run on the smallest table set and on the odd copy (NULLs, repeated rows and
repeated keys).
"""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from conftest import duck_for
from daypanel.operators import rain as rain_ops
from daypanel.plans import cases, counties, geography, profiles, rain, survey, temperature, vaccine

JOBS = [
    (rain.streak_outcomes, rain.RAIN_STREAK_OUTCOMES_SQL),
    (rain.streak_outcomes_by_season, rain.RAIN_STREAK_OUTCOMES_BY_SEASON_SQL),
    (rain.station_summary, rain.RAIN_STATION_SUMMARY_SQL),
    (rain.station_manifest, rain.RAIN_STATION_MANIFEST_SQL),
    (rain.station_row_audit, rain.RAIN_STATION_ROW_AUDIT_SQL),
    (rain.spell_lengths, rain.RAIN_SPELL_LENGTHS_SQL),
    (rain.markov_transition, rain.RAIN_MARKOV_TRANSITION_SQL),
    (rain.load_station_rain, rain.LOAD_STATION_RAIN_SQL),
    (rain.monthly_totals, rain.RAIN_MONTHLY_TOTALS_SQL),
    (rain.rain_annual_maxima, rain.RAIN_ANNUAL_MAXIMA_SQL),
    (rain.rain_wet_day_climatology, rain.RAIN_WET_DAY_CLIMATOLOGY_SQL),
    (rain.coverage_audit, rain.STATION_COVERAGE_AUDIT_SQL),
    (cases.coverage_audit, cases.CASE_COVERAGE_AUDIT_SQL),
    (cases.case_coverage_history, cases.CASE_COVERAGE_HISTORY_SQL),
    (cases.category_counts, cases.CASE_CATEGORY_COUNTS_SQL),
    (cases.daily_counts, cases.LINE_LIST_DAILY_COUNTS_SQL),
    (cases.line_list_vs_official, cases.LINE_LIST_VS_OFFICIAL_DAILY_SQL),
    (cases.official_daily_new, cases.OFFICIAL_DAILY_NEW_SQL),
    (cases.official_latest_totals, cases.OFFICIAL_LATEST_TOTALS_SQL),
    (cases.load_case_line_list, cases.LOAD_CASE_LINE_LIST_SQL),
    (cases.table_preview, cases.TABLE_PREVIEW_SQL),
    (counties.load_county_counts, counties.LOAD_COUNTY_COUNTS_SQL),
    (counties.parse_county_income, counties.PARSE_COUNTY_INCOME_SQL),
    (counties.latest_county_rates, counties.LATEST_COUNTY_RATES_SQL),
    (counties.income_rate_correlation, counties.INCOME_RATE_CORRELATION_SQL),
    (counties.income_quintile_rates, counties.INCOME_QUINTILE_RATES_SQL),
    (counties.numeric_profile, counties.NUMERIC_PROFILE_SQL),
    (counties.preventable_deaths, counties.PREVENTABLE_DEATHS_SQL),
    (counties.preventable_control_totals, counties.PREVENTABLE_CONTROL_TOTALS_SQL),
    (counties.weekly_county_rates, counties.WEEKLY_COUNTY_RATES_SQL),
    (counties.county_daily_new_counts, counties.COUNTY_DAILY_NEW_COUNTS_SQL),
    (counties.county_wave_peaks, counties.COUNTY_WAVE_PEAKS_SQL),
    (counties.county_freshness_audit, counties.COUNTY_FRESHNESS_AUDIT_SQL),
    (vaccine.vaccine_mortality_panel, vaccine.VACCINE_MORTALITY_PANEL_SQL),
    (vaccine.vaccine_mortality_panel_monthly, vaccine.VACCINE_MORTALITY_PANEL_MONTHLY_SQL),
    (vaccine.county_rate_trend, vaccine.COUNTY_RATE_TREND_SQL),
    (vaccine.panel_spearman, vaccine.PANEL_SPEARMAN_SQL),
    (vaccine.panel_spearman_by_state, vaccine.PANEL_SPEARMAN_BY_STATE_SQL),
    (vaccine.panel_exposure_tier_rates, vaccine.PANEL_EXPOSURE_TIER_RATES_SQL),
    (vaccine.vaccine_panel_state_rollup, vaccine.VACCINE_PANEL_STATE_ROLLUP_SQL),
    (vaccine.panel_histograms, vaccine.PANEL_HISTOGRAMS_SQL),
    (vaccine.panel_histogram_fixed_range, vaccine.PANEL_HISTOGRAM_FIXED_RANGE_SQL),
    (vaccine.panel_scatter_points, vaccine.PANEL_SCATTER_POINTS_SQL),
    (vaccine.panel_two_tail_spearman, vaccine.PANEL_TWO_TAIL_SPEARMAN_SQL),
    (vaccine.load_vaccinations, vaccine.LOAD_VACCINATIONS_SQL),
    (vaccine.county_key_normalize, vaccine.COUNTY_KEY_NORMALIZE_SQL),
    (vaccine.vaccination_population_check, vaccine.VACCINATION_POPULATION_CHECK_SQL),
    (geography.county_crosswalk, geography.COUNTY_CROSSWALK_SQL),
    (geography.state_name_to_abbreviation, geography.STATE_NAME_TO_ABBREVIATION_SQL),
    (geography.crosswalk_unmatched_counties, geography.CROSSWALK_UNMATCHED_COUNTIES_SQL),
    (survey.survey_slice, survey.SURVEY_SLICE_SQL),
    (survey.load_survey_records, survey.LOAD_SURVEY_RECORDS_SQL),
    (survey.survey_latest_season, survey.SURVEY_LATEST_SEASON_SQL),
    (temperature.parse_temperature_lines, temperature.PARSE_TEMPERATURE_LINES_SQL),
    (temperature.hot_school_days, temperature.HOT_SCHOOL_DAYS_SQL),
    (temperature.hot_days_per_year, temperature.HOT_DAYS_PER_YEAR_SQL),
    (temperature.hot_days_era_comparison, temperature.HOT_DAYS_ERA_COMPARISON_SQL),
    (temperature.annual_hot_days_estimate, temperature.ANNUAL_HOT_DAYS_ESTIMATE_SQL),
    (temperature.hot_days_station_trend, temperature.HOT_DAYS_STATION_TREND_SQL),
    (temperature.temperature_monthly_extremes, temperature.TEMPERATURE_MONTHLY_EXTREMES_SQL),
    (profiles.column_profile, profiles.COLUMN_PROFILE_SQL),
]

IDS = [f"{job.__module__.rsplit('.', 1)[-1]}.{job.__name__}" for job, _ in JOBS]


@pytest.fixture(scope="module", params=["small", "odd"])
def tables(request, small_dir, odd_dir):
    folder = small_dir if request.param == "small" else odd_dir
    return folder, duck_for(folder)


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_job_matches_reference_sql(spark, tables, job, sql):
    folder, con = tables
    assert_same_rows(job(spark, folder), con, sql)


def test_odd_tables_reach_the_streak_rows(spark, odd_dir):
    days = rain_ops.qualifying_days(spark.read.parquet(f"{odd_dir}/station_rain.parquet")).count()
    assert days > 0
