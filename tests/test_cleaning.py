"""Validity rules, the period rule and deduplication on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import GOLDEN, raw_frame, row
from tripmart.operators import cleaning
from tripmart.plans.common import raw_common, staged_trips
from tripmart.plans.staging import stage_trips
from tripmart.sources.raw import MissingRawColumns, combine_generations

P = GOLDEN["tpep_pickup_datetime"]


def kept(spark, rows) -> int:
    return cleaning.stage(raw_frame(spark, rows)).count()


@pytest.mark.parametrize(
    "changes",
    [
        {"tpep_dropoff_datetime": P + dt.timedelta(seconds=60)},
        {"tpep_dropoff_datetime": P + dt.timedelta(seconds=7200)},
        {"passenger_count": 1},
        {"passenger_count": 6},
        {"PULocationID": 1},
        {"DOLocationID": 265},
        {"tip_amount": None},
        {"payment_type": 9},
        {"payment_type": None},
        {"tpep_pickup_datetime": dt.datetime(2024, 1, 31, 23, 55), "tpep_dropoff_datetime": dt.datetime(2024, 2, 1, 0, 10)},
    ],
)
def test_rows_that_are_kept(spark, changes):
    assert kept(spark, [row(**changes)]) == 1


@pytest.mark.parametrize(
    "changes",
    [
        {"tpep_dropoff_datetime": P + dt.timedelta(seconds=59)},
        {"tpep_dropoff_datetime": P + dt.timedelta(seconds=7201)},
        {"tpep_dropoff_datetime": P},
        {"tpep_dropoff_datetime": P - dt.timedelta(minutes=5)},
        {"passenger_count": 0},
        {"passenger_count": 7},
        {"passenger_count": None},
        {"PULocationID": 0},
        {"DOLocationID": 266},
        {"trip_distance": 0.0},
        {"trip_distance": -1.0},
        {"trip_distance": float("nan")},
        {"fare_amount": None},
        {"fare_amount": float("nan")},
        {"total_amount": 0.0},
        {"tpep_pickup_datetime": None},
        {"source_month": 2},
    ],
)
def test_rows_that_are_dropped(spark, changes):
    assert kept(spark, [row(**changes)]) == 0


def test_null_tip_keeps_row_with_null_ratio_and_revenue(spark):
    r = cleaning.stage(raw_frame(spark, [row(tip_amount=None)])).collect()[0]
    assert r.tip_rate is None and r.revenue is None


def test_higher_total_survives(spark):
    rows = cleaning.stage(raw_frame(spark, [row(), row(total_amount=20.5)])).collect()
    assert len(rows) == 1 and rows[0].total_amount == 20.5


def test_invalid_copy_never_displaces_valid_one(spark):
    rows = cleaning.stage(raw_frame(spark, [row(fare_amount=-15.0, total_amount=99.0), row()])).collect()
    assert len(rows) == 1 and rows[0].fare_amount == 15.0


def test_exact_repeats_add_no_rows(spark):
    assert kept(spark, [row(), row(), row()]) == 1


def test_result_does_not_depend_on_partitioning(spark, sf_small):
    raw = raw_common(spark, sf_small)
    one = cleaning.stage(raw.repartition(1)).collect()
    many = cleaning.stage(raw.repartition(13)).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_all_months_equal_union_of_single_months(spark, sf_small):
    raw = raw_common(spark, sf_small)
    whole = sorted(map(tuple, cleaning.stage(raw).collect()))
    months = [(r.source_year, r.source_month) for r in raw.select("source_year", "source_month").distinct().collect()]
    parts = []
    for y, m in months:
        one = raw.where((F.col("source_year") == y) & (F.col("source_month") == m))
        parts.extend(map(tuple, cleaning.stage(one).collect()))
    assert whole == sorted(parts)


def test_sequence_key_is_gapless_and_stable(spark, sf_small):
    staged = staged_trips(spark, sf_small)
    first = {r.trip_id: r.trip_seq for r in cleaning.sequence_key(staged).collect()}
    again = {r.trip_id: r.trip_seq for r in cleaning.sequence_key(staged.repartition(5), bucket_chars=2).collect()}
    assert sorted(first.values()) == list(range(1, len(first) + 1))
    assert first == again


def test_rejections_and_survivors_make_up_the_input(spark, sf_small):
    raw = raw_common(spark, sf_small)
    rejected = cleaning.rejected_rows(cleaning.tagged_rows(raw).cache())
    counts = {(r.source_year, r.source_month, r.reason): r.rows for r in cleaning.rejection_counts(raw).collect()}
    from_rows = {}
    for r in rejected.groupBy("source_year", "source_month", "reason").count().collect():
        from_rows[(r.source_year, r.source_month, r.reason)] = r["count"]
    assert {k: v for k, v in counts.items() if k[2] != "kept"} == from_rows
    assert sum(counts.values()) == raw.count()
    assert sum(v for k, v in counts.items() if k[2] == "kept") == cleaning.stage(raw).count()


def test_staging_names_missing_raw_columns(spark, sf_small, scratch):
    tables = f"{scratch}/tables"
    spark.read.parquet(f"{sf_small}/trip_records.parquet").drop("fare_amount", "extra").write.parquet(f"{tables}/trip_records.parquet")
    spark.read.parquet(f"{sf_small}/legacy_trip_records.parquet").write.parquet(f"{tables}/legacy_trip_records.parquet")
    with pytest.raises(MissingRawColumns) as err:
        stage_trips(spark, tables, root=f"{scratch}/out")
    assert err.value.missing == {"trip_records": ["fare_amount", "extra"]}


def test_generations_with_different_types_read_together(spark):
    bigint_month = raw_frame(spark, [row()])
    double_month = raw_frame(spark, [row(source_month=2, tpep_pickup_datetime=dt.datetime(2024, 2, 1, 8, 0),
                                         tpep_dropoff_datetime=dt.datetime(2024, 2, 1, 8, 20))])
    double_month = double_month.withColumn("passenger_count", F.col("passenger_count").cast("double"))
    combined = combine_generations([bigint_month, double_month])
    assert dict(combined.dtypes)["passenger_count"] == "bigint"
    assert sorted(r.passenger_count for r in combined.collect()) == [2, 2]


def test_staging_does_not_depend_on_session_time_zone(spark, sf_small):
    old = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(sorted(map(tuple, staged_trips(spark, sf_small).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert results[0] == results[1] == results[2]


def test_staging_does_not_depend_on_ansi_mode(spark, sf_small):
    old = spark.conf.get("spark.sql.ansi.enabled")
    results = []
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            results.append(sorted(map(tuple, staged_trips(spark, sf_small).collect())))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert results[0] == results[1]
