"""Each query against a DuckDB statement of what it returns, on the small and the odd tables."""

import importlib
import os

import pytest

import oracle

EXACT = [
    ("incident_table", "incident_table", "INCIDENT_TABLE_SQL"),
    ("analytics", "incidents_by_area_day", "INCIDENTS_BY_AREA_DAY_SQL"),
    ("analytics", "incidents_by_type_year", "INCIDENTS_BY_TYPE_YEAR_SQL"),
    ("analytics", "arrest_rate_by_area", "ARREST_RATE_BY_AREA_SQL"),
    ("analytics", "top_types_per_area", "TOP_TYPES_PER_AREA_SQL"),
    ("analytics", "area_daily_rolling", "AREA_DAILY_ROLLING_SQL"),
    ("analytics", "hour_of_day_profile", "HOUR_OF_DAY_PROFILE_SQL"),
    ("analytics", "monthly_trend_yoy", "MONTHLY_TREND_YOY_SQL"),
    ("analytics", "domestic_share_by_district", "DOMESTIC_SHARE_BY_DISTRICT_SQL"),
    ("analytics", "area_rank", "AREA_RANK_SQL"),
    ("analytics", "incident_rollup", "INCIDENT_ROLLUP_SQL"),
    ("analytics", "grid_hotspots", "GRID_HOTSPOTS_SQL"),
    ("downloads", "block_top20", "BLOCK_TOP20_SQL"),
    ("downloads", "report_lag_by_type", "REPORT_LAG_BY_TYPE_SQL"),
    ("downloads", "iucr_type_consistency", "IUCR_TYPE_CONSISTENCY_SQL"),
    ("downloads", "location_text_mismatch", "LOCATION_TEXT_MISMATCH_SQL"),
    ("downloads", "coordinate_bounds_check", "COORDINATE_BOUNDS_CHECK_SQL"),
    ("downloads", "year_date_mismatch", "YEAR_DATE_MISMATCH_SQL"),
    ("downloads", "feed_overlap", "FEED_OVERLAP_SQL"),
    ("downloads", "cap_per_feed", "CAP_PER_FEED_SQL"),
    ("downloads", "near_duplicate_incidents", "NEAR_DUPLICATE_INCIDENTS_SQL"),
    ("downloads", "feed_freshness", "FEED_FRESHNESS_SQL"),
    ("downloads", "run_health", "RUN_HEALTH_SQL"),
    ("history", "latest_incident_version", "LATEST_INCIDENT_VERSION_SQL"),
    ("history", "deleted_incidents", "DELETED_INCIDENTS_SQL"),
    ("history", "late_arrivals", "LATE_ARRIVALS_SQL"),
    ("history", "case_number_reuse", "CASE_NUMBER_REUSE_SQL"),
    ("history", "arrest_flip_updates", "ARREST_FLIP_UPDATES_SQL"),
    ("history", "snapshot_diff", "SNAPSHOT_DIFF_SQL"),
    ("history", "incident_history_scd2", "INCIDENT_HISTORY_SCD2_SQL"),
    ("history", "merge_current_incidents", "MERGE_CURRENT_INCIDENTS_SQL"),
    ("history", "published_table_diff", "PUBLISHED_TABLE_DIFF_SQL"),
    ("history", "duplicate_incident_clusters", "DUPLICATE_INCIDENT_CLUSTERS_SQL"),
    ("values", "decode_community_area", "DECODE_COMMUNITY_AREA_SQL"),
    ("values", "coerce_area_key", "COERCE_AREA_KEY_SQL"),
    ("values", "incident_day", "INCIDENT_DAY_SQL"),
    ("values", "location_labels", "LOCATION_LABELS_SQL"),
    ("values", "primary_type_variants", "PRIMARY_TYPE_VARIANTS_SQL"),
    ("values", "area_name_variants", "AREA_NAME_VARIANTS_SQL"),
    ("values", "area_key_conflicts", "AREA_KEY_CONFLICTS_SQL"),
    ("analytics", "area_incident_density", "AREA_INCIDENT_DENSITY_SQL"),
    ("incident_table", "published_incident_table", "INCIDENT_TABLE_SQL"),
    ("incident_table", "table_published_twice", "INCIDENT_TABLE_SQL"),
    ("validation", "quarantine_bad_incidents", "QUARANTINE_BAD_INCIDENTS_SQL"),
    ("validation", "incident_quality_report", "INCIDENT_QUALITY_REPORT_SQL"),
    ("validation", "orphan_incidents", "ORPHAN_INCIDENTS_SQL"),
    ("landed", "scan_feed_text_strict", "SCAN_FEED_TEXT_STRICT_SQL"),
    ("landed", "header_check", "HEADER_CHECK_SQL"),
    ("landed", "record_width_check", "RECORD_WIDTH_CHECK_SQL"),
    ("landed", "feed_text_repeated_records", "FEED_TEXT_REPEATED_RECORDS_SQL"),
    ("landed", "incident_table_from_csv", "INCIDENT_TABLE_FROM_CSV_SQL"),
    ("spatial", "area_from_coordinates", "AREA_FROM_COORDINATES_SQL"),
    ("spatial", "area_coordinate_mismatch", "AREA_COORDINATE_MISMATCH_SQL"),
    ("refresh", "refresh_snapshot", "REFRESH_SNAPSHOT_SQL"),
    ("refresh", "resume_refresh", "RESUME_REFRESH_SQL"),
    ("refresh", "incremental_refresh", "INCREMENTAL_REFRESH_SQL"),
    ("steps", "renamed_rows", "RENAMED_ROWS_SQL"),
    ("steps", "derived_rows", "DERIVED_ROWS_SQL"),
    ("steps", "joined_rows", "JOINED_ROWS_SQL"),
    ("steps", "typed_fields", "TYPED_FIELDS_SQL"),
    ("steps", "land_raw_rows", "LAND_RAW_ROWS_SQL"),
    ("steps", "compact_output", "COMPACT_OUTPUT_SQL"),
    ("profile", "download_column_profile", "DOWNLOAD_COLUMN_PROFILE_SQL"),
    ("forecast", "area_weekly_forecast", "AREA_WEEKLY_FORECAST_SQL"),
    ("clean", "clean_incident_table", "CLEAN_INCIDENT_TABLE_SQL"),
    ("clean", "near_repeat_incidents", "NEAR_REPEAT_INCIDENTS_SQL"),
    ("hotspots", "crime_hotspots", "CRIME_HOTSPOTS_SQL"),
    ("revisions", "published_count_revisions", "PUBLISHED_COUNT_REVISIONS_SQL"),
    ("landed", "load_files_by_header", "LOAD_FILES_BY_HEADER_SQL"),
    ("ledger", "merge_current_incidents", "MERGE_CURRENT_INCIDENTS_SQL"),
    ("ledger", "incident_history_scd2", "INCIDENT_HISTORY_SCD2_SQL"),
]

SETS = [s for s in ("sf0.001", "odd") if os.path.isdir(oracle.data_root(s))]


@pytest.mark.parametrize("sf", SETS)
@pytest.mark.parametrize("module,name,sql", EXACT, ids=[e[1] for e in EXACT])
def test_matches_sql(spark, sf, module, name, sql):
    mod = importlib.import_module(f"blotter.plans.{module}")
    root = oracle.data_root(sf)
    oracle.assert_matches(getattr(mod, name)(spark, root), oracle.duck(root), getattr(mod, sql), digits=9)
