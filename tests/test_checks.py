"""Raw gate checks at their thresholds, and the gate decision."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import GOLDEN, raw_frame, row
from tripmart import settings
from tripmart.operators import raw_checks
from tripmart.operators.cleaning import REJECTION_REASONS
from tripmart.plans import quality, staging

P = GOLDEN["tpep_pickup_datetime"]


def report_for(spark, rows, listing=("raw/2024/01/part-0.parquet",), **limits):
    spine = raw_checks.month_spine(spark, "2024-01", "2024-01")
    gens = {"trip_records": raw_frame(spark, rows)}
    paths = spark.createDataFrame([(p,) for p in listing], "path string")
    return raw_checks.raw_quality_report(spine, gens, paths, **limits)


def outcome(report, check, column=None):
    cond = F.col("check_name") == check
    if column:
        cond = cond & (F.col("column_name") == column)
    rows = report.where(cond).collect()
    assert len(rows) == 1, rows
    return rows[0].observed, rows[0].passed


def bulk(n, **changes):
    return [row(**changes)] * n


def test_min_rows_passes_at_its_limit(spark):
    assert outcome(report_for(spark, bulk(100), min_rows=100), "min_rows") == (100, True)
    assert outcome(report_for(spark, bulk(99), min_rows=100), "min_rows") == (99, False)


def test_negative_duration_share_equal_to_limit_passes(spark):
    neg = {"tpep_dropoff_datetime": P - dt.timedelta(minutes=1)}
    ok = report_for(spark, bulk(99) + bulk(1, **neg), max_neg_duration_pct=0.01, min_rows=1)
    bad = report_for(spark, bulk(98) + bulk(2, **neg), max_neg_duration_pct=0.01, min_rows=1)
    assert outcome(ok, "negative_duration")[1] is True
    assert outcome(bad, "negative_duration")[1] is False


def test_column_null_rate_counts_nan_as_null(spark):
    ok = report_for(spark, bulk(95) + bulk(5, fare_amount=float("nan")), min_rows=1)
    bad = report_for(spark, bulk(94) + bulk(6, fare_amount=None), min_rows=1)
    assert outcome(ok, "column_null_rate", "fare_amount") == (0.05, True)
    assert outcome(bad, "column_null_rate", "fare_amount")[1] is False


def test_total_null_rate_with_column_limit_raised(spark):
    ok = report_for(spark, bulk(65) + bulk(35, fare_amount=None), max_col_null_pct=1.0, min_rows=1)
    bad = report_for(spark, bulk(64) + bulk(36, fare_amount=None), max_col_null_pct=1.0, min_rows=1)
    assert outcome(ok, "total_null_rate")[1] is True
    assert outcome(bad, "total_null_rate")[1] is False


def test_one_null_pickup_fails_not_null(spark):
    rep = report_for(spark, bulk(10) + bulk(1, tpep_pickup_datetime=None), min_rows=1)
    assert outcome(rep, "not_null", "tpep_pickup_datetime") == (1, False)
    assert outcome(rep, "not_null", "tpep_dropoff_datetime") == (0, True)


def test_missing_column_and_wrong_type(spark):
    spine = raw_checks.month_spine(spark, "2024-01", "2024-01")
    base = raw_frame(spark, bulk(3)).drop("fare_amount").withColumn("PULocationID", F.col("PULocationID").cast("bigint"))
    profile = raw_checks.raw_month_profile({"g": base})
    req = {r.column_name: r.passed for r in raw_checks.check_required_columns(spine, profile).collect()}
    types = {r.column_name: r.passed for r in raw_checks.check_column_types(spine, profile).collect()}
    assert req["fare_amount"] is False and req["trip_distance"] is True
    assert "fare_amount" not in types
    assert types["PULocationID"] is False and types["tpep_pickup_datetime"] is True


def test_text_timestamps_fail_the_type_check(spark):
    spine = raw_checks.month_spine(spark, "2024-01", "2024-01")
    text = raw_frame(spark, bulk(2)).withColumn("tpep_pickup_datetime", F.col("tpep_pickup_datetime").cast("string"))
    types = {r.column_name: r.passed for r in raw_checks.check_column_types(spine, raw_checks.raw_month_profile({"g": text})).collect()}
    assert types["tpep_pickup_datetime"] is False and types["tpep_dropoff_datetime"] is True


@pytest.mark.parametrize(
    "path, counts",
    [
        ("raw/2024/01/part-0.parquet", True),
        ("raw/source_year=2024/source_month=1/part-0.parquet", True),
        ("raw/2024/01/_SUCCESS", False),
        ("raw/2024/01/.part-0.parquet.crc", False),
        ("raw/2024/1/trips.parquet.tmp", False),
        ("raw/2024/01/_temporary/0/part-0.parquet", False),
        ("raw/source_year=2024/source_month=01/part-0.parquet", False),
        ("raw/README.txt", False),
    ],
)
def test_data_file_paths(spark, path, counts):
    months = raw_checks.data_file_months(spark.createDataFrame([(path,)], "path string")).collect()
    assert (len(months) == 1) == counts


def test_gate_reports_first_failure_in_check_order(spark):
    spine = raw_checks.month_spine(spark, "2024-01", "2024-02")
    rows = bulk(5) + bulk(1, tpep_pickup_datetime=None)
    gens = {"trip_records": raw_frame(spark, rows)}
    listing = spark.createDataFrame([("raw/2024/01/a.parquet",)], "path string")
    report = raw_checks.raw_quality_report(spine, gens, listing, min_rows=1)
    gate = {(r.year, r.month): r for r in raw_checks.quality_gate(spine, report).collect()}
    assert gate[(2024, 1)].first_failed_check == "not_null" and not gate[(2024, 1)].passed
    assert gate[(2024, 2)].first_failed_check == "source_present"
    with pytest.raises(raw_checks.GateFailed) as err:
        raw_checks.enforce_gate(raw_checks.quality_gate(spine, report))
    assert set(err.value.failures) == {(2024, 1), (2024, 2)}


def test_reports_have_the_shared_report_schema(spark, sf_small):
    expected = [(f.name, f.dataType.simpleString()) for f in settings.REPORT_SCHEMA.fields]
    for job in (quality.raw_quality_report, quality.curated_audit, quality.check_min_rows):
        assert [(f.name, f.dataType.simpleString()) for f in job(spark, sf_small).schema.fields] == expected


def test_rejection_reasons_come_from_the_known_list(spark, sf_small):
    seen = {r.reason for r in staging.rejection_counts(spark, sf_small).select("reason").distinct().collect()}
    assert seen <= set(REJECTION_REASONS) and "kept" in seen
