"""Each job equals its reference SQL (DuckDB over the same tables) on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from tripmart.plans import analysis, quality, refresh, staging, star
from tripmart.streaming import staging_stream

CASES = {
    "scan_file_list": (staging.scan_file_list, staging.RAW_COMMON_SQL),
    "coerce_timestamps": (staging.coerce_timestamps, staging.COERCED_SQL),
    "drop_null_timestamps": (staging.drop_null_timestamps, staging.WITH_TIMESTAMPS_SQL),
    "filter_valid_trips": (staging.filter_valid_trips, staging.VALID_TRIPS_SQL),
    "filter_source_period": (staging.filter_source_period, staging.IN_PERIOD_SQL),
    "dedup_by_key": (staging.dedup_by_key, staging.DEDUPLICATED_SQL),
    "project_staging": (staging.project_staging, staging.STAGED_TRIPS_SQL),
    "trip_duration": (staging.trip_duration, staging.TRIP_DURATION_SQL),
    "calendar_features": (staging.calendar_features, staging.CALENDAR_FEATURES_SQL),
    "hash_key": (staging.hash_key, staging.HASH_KEY_SQL),
    "decode_codes": (staging.decode_codes, staging.DECODE_CODES_SQL),
    "fare_ratios": (staging.fare_ratios, staging.FARE_RATIOS_SQL),
    "average_speed": (staging.average_speed, staging.AVERAGE_SPEED_SQL),
    "trip_revenue": (staging.trip_revenue, staging.TRIP_REVENUE_SQL),
    "date_key": (staging.date_key, staging.DATE_KEY_SQL),
    "time_key": (staging.time_key, staging.TIME_KEY_SQL),
    "part_of_day": (staging.part_of_day, staging.PART_OF_DAY_SQL),
    "late_arrivals": (staging.late_arrivals, staging.LATE_ARRIVALS_SQL),
    "rejection_counts": (staging.rejection_counts, staging.REJECTION_COUNTS_SQL),
    "duplicate_report": (staging.duplicate_report, staging.DUPLICATE_REPORT_SQL),
    "fact_trips": (star.fact_trips, star.FACT_TRIPS_SQL),
    "dim_date": (star.dim_date, star.DIM_DATE_SQL),
    "dim_location": (star.dim_location, star.DIM_LOCATION_SQL),
    "star_join": (star.star_join, star.STAR_JOIN_SQL),
    "trip_volume_trend": (analysis.trip_volume_trend, analysis.TRIP_VOLUME_TREND_SQL),
    "fare_analysis": (analysis.fare_analysis, analysis.FARE_ANALYSIS_SQL),
    "location_patterns": (analysis.location_patterns, analysis.LOCATION_PATTERNS_SQL),
    "monthly_kpis": (analysis.monthly_kpis, analysis.MONTHLY_KPIS_SQL),
    "vendor_monthly_summary": (analysis.vendor_monthly_summary, analysis.VENDOR_MONTHLY_SUMMARY_SQL),
    "tip_rate_by_hour": (analysis.tip_rate_by_hour, analysis.TIP_RATE_BY_HOUR_SQL),
    "speed_by_borough": (analysis.speed_by_borough, analysis.SPEED_BY_BOROUGH_SQL),
    "hourly_zone_demand": (analysis.hourly_zone_demand, analysis.HOURLY_ZONE_DEMAND_SQL),
    "top_pickup_zones": (analysis.top_pickup_zones, analysis.TOP_PICKUP_ZONES_SQL),
    "zone_pair_trips": (analysis.zone_pair_trips, analysis.ZONE_PAIR_TRIPS_SQL),
    "monthly_growth": (analysis.monthly_growth, analysis.MONTHLY_GROWTH_SQL),
    "daily_trip_series": (analysis.daily_trip_series, analysis.DAILY_TRIP_SERIES_SQL),
    "staged_month_summary": (analysis.staged_month_summary, analysis.STAGED_MONTH_SUMMARY_SQL),
    "payment_mix_by_borough": (analysis.payment_mix_by_borough, analysis.PAYMENT_MIX_BY_BOROUGH_SQL),
    "fk_payment": (quality.fk_payment, quality.FK_PAYMENT_SQL),
    "fk_pickup_location": (quality.fk_pickup_location, quality.FK_PICKUP_LOCATION_SQL),
    "fk_dropoff_location": (quality.fk_dropoff_location, quality.FK_DROPOFF_LOCATION_SQL),
    "fk_time": (quality.fk_time, quality.FK_TIME_SQL),
    "fk_date": (quality.fk_date, quality.FK_DATE_SQL),
    "check_key_unique": (quality.check_key_unique, quality.CHECK_KEY_UNIQUE_SQL),
    "check_key_not_null": (quality.check_key_not_null, quality.CHECK_KEY_NOT_NULL_SQL),
    "check_curated_min_rows": (quality.check_curated_min_rows, quality.CHECK_CURATED_MIN_ROWS_SQL),
    "check_cross_month_duplicates": (quality.check_cross_month_duplicates, quality.CHECK_CROSS_MONTH_DUPLICATES_SQL),
    "check_min_rows": (quality.check_min_rows, quality.CHECK_MIN_ROWS_SQL),
    "check_not_null": (quality.check_not_null, quality.CHECK_NOT_NULL_SQL),
    "check_negative_duration": (quality.check_negative_duration, quality.CHECK_NEGATIVE_DURATION_SQL),
    "check_column_null_rate": (quality.check_column_null_rate, quality.CHECK_COLUMN_NULL_RATE_SQL),
    "check_total_null_rate": (quality.check_total_null_rate, quality.CHECK_TOTAL_NULL_RATE_SQL),
    "check_source_present": (quality.check_source_present, quality.CHECK_SOURCE_PRESENT_SQL),
    "check_required_columns": (quality.check_required_columns, quality.CHECK_REQUIRED_COLUMNS_SQL),
    "check_column_types": (quality.check_column_types, quality.CHECK_COLUMN_TYPES_SQL),
    "raw_quality_report": (quality.raw_quality_report, quality.RAW_QUALITY_REPORT_SQL),
    "raw_quality_gate": (quality.raw_quality_gate, quality.RAW_QUALITY_GATE_SQL),
    "curated_audit": (quality.curated_audit, quality.CURATED_AUDIT_SQL),
    "land_raw_months": (quality.land_raw_months, quality.LAND_RAW_MONTHS_SQL),
    "scan_raw_periods": (staging.scan_raw_periods, staging.SCAN_RAW_PERIODS_SQL),
    "scan_csv_lookup": (staging.scan_csv_lookup, staging.SCAN_CSV_LOOKUP_SQL),
    "scan_partitioned": (star.scan_partitioned, star.SCAN_PARTITIONED_SQL),
    "rejected_rows": (staging.rejected_rows, staging.REJECTED_ROWS_SQL),
    "sequence_key": (staging.sequence_key, staging.SEQUENCE_KEY_SQL),
    "register_star": (star.register_star, star.REGISTER_STAR_SQL),
    "hourly_trips_stream": (staging_stream.hourly_trips_stream, staging_stream.HOURLY_TRIPS_SQL),
    "stage_trips_stream": (staging_stream.stage_trips_stream, staging.STAGED_TRIPS_SQL),
    "stage_trips": (staging.stage_trips, staging.STAGED_TRIPS_SQL),
    "build_star": (star.build_star, star.FACT_TRIPS_SQL),
    "refresh_periods": (refresh.refresh_periods, refresh.REFRESH_PERIODS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf_medium, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_medium), sf_medium, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, data_root, name):
    job, sql = CASES[name]
    odd = f"{data_root}/odd"
    assert_same(job(spark, odd), odd, sql)
