"""Each job with a SQL statement of its result is compared with DuckDB over the same tables."""

import pytest

from tests.compare import assert_same_rows, duckdb_result
from velocast.plans import profiles, quality, recipes, stations, tables

CASES = {
    "validate_training_readings": (quality.validate_training_readings, quality.VALIDATE_TRAINING_READINGS_SQL),
    "validate_scoring_readings": (quality.validate_scoring_readings, quality.VALIDATE_SCORING_READINGS_SQL),
    "curate_training_readings": (quality.curate_training_readings, quality.CURATED_TRAINING_READINGS_SQL),
    "duplicate_delivery_report": (quality.duplicate_delivery_report, quality.DUPLICATE_DELIVERY_REPORT_SQL),
    "late_arrival_report": (quality.late_arrival_report, quality.LATE_ARRIVAL_REPORT_SQL),
    "station_reference_check": (quality.station_reference_check, quality.STATION_REFERENCE_CHECK_SQL),
    "basic_features": (recipes.basic_features, recipes.BASIC_FEATURES_SQL),
    "recipe_statistics": (recipes.recipe_statistics, recipes.RECIPE_STATISTICS_SQL),
    "encoded_features": (recipes.encoded_features, recipes.ENCODED_FEATURES_SQL),
    "encoded_scoring_features": (recipes.encoded_scoring_features, recipes.ENCODED_SCORING_FEATURES_SQL),
    "infer_factor_levels": (recipes.infer_factor_levels, recipes.INFER_FACTOR_LEVELS_SQL),
    "assign_folds": (recipes.assign_folds, recipes.ASSIGN_FOLDS_SQL),
    "table_overview": (profiles.table_overview, profiles.TABLE_OVERVIEW_SQL),
    "category_frequencies": (profiles.category_frequencies, profiles.CATEGORY_FREQUENCIES_SQL),
    "weather_counts": (profiles.weather_counts, profiles.WEATHER_COUNTS_SQL),
    "numeric_histograms": (profiles.numeric_histograms, profiles.NUMERIC_HISTOGRAMS_SQL),
    "count_scatter_density": (profiles.count_scatter_density, profiles.COUNT_SCATTER_DENSITY_SQL),
    "correlation_matrix": (profiles.correlation_matrix, profiles.CORRELATION_MATRIX_SQL),
    "profile_training_table": (profiles.profile_training_table, profiles.PROFILE_TRAINING_TABLE_SQL),
    "hourly_demand_curve": (profiles.hourly_demand_curve, profiles.HOURLY_DEMAND_CURVE_SQL),
    "weather_season_summary": (profiles.weather_season_summary, profiles.WEATHER_SEASON_SUMMARY_SQL),
    "casual_share_by_hour": (profiles.casual_share_by_hour, profiles.CASUAL_SHARE_BY_HOUR_SQL),
    "system_daily_totals": (stations.system_daily_totals, stations.SYSTEM_DAILY_TOTALS_SQL),
    "station_hour_profile": (stations.station_hour_profile, stations.STATION_HOUR_PROFILE_SQL),
    "top_stations_by_system": (stations.top_stations_by_system, stations.TOP_STATIONS_BY_SYSTEM_SQL),
    "station_coverage_gaps": (stations.station_coverage_gaps, stations.STATION_COVERAGE_GAPS_SQL),
    "approx_heavy_stations": (stations.approx_heavy_stations, stations.APPROX_HEAVY_STATIONS_SQL),
    "merge_late_revisions": (tables.merge_late_revisions, tables.MERGE_LATE_REVISIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duckdb_result(sf001, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_tables(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duckdb_result(odd, sql))
