"""Column functions on the golden trip and at their boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.rows import GOLDEN, GOLDEN_KEY, NULL_RATE_KEY, raw_frame, row
from tripmart.functions import part_of_day, trip_duration_minutes
from tripmart.operators import cleaning
from tripmart.operators.dimensions import fact_trips
from tripmart.sources.raw import to_common_schema


def staged_row(spark, **changes):
    rows = cleaning.stage(raw_frame(spark, [row(**changes)])).collect()
    assert len(rows) == 1
    return rows[0]


def test_golden_row_is_staged_with_all_derived_values(spark):
    r = staged_row(spark)
    assert r.trip_id == GOLDEN_KEY
    assert r.trip_duration_minutes == 15.0
    assert (r.pickup_hour, r.pickup_dayofweek, r.pickup_weekend) == (9, 2, 0)
    assert r.tip_rate == pytest.approx(0.2)
    assert (r.fare_per_mile, r.fare_per_minute, r.avg_speed_mph, r.revenue) == (5.0, 1.0, 12.0, 19.0)
    assert (r.payment_type_name, r.rate_code_name) == ("Credit", "Standard")
    assert (r.year, r.month) == (2024, 1)


def test_null_rate_code_gives_unknown_label_and_second_digest(spark):
    r = staged_row(spark, RatecodeID=None)
    assert r.trip_id == NULL_RATE_KEY
    assert r.rate_code_name == "Unknown"


def test_rate_code_stored_as_double_hashes_like_an_integer(spark):
    legacy = spark.createDataFrame(
        [("2024-01-15 09:30:00", "2024-01-15 09:45:00", 1.0, 2.0)],
        "tpep_pickup_datetime string, tpep_dropoff_datetime string, RatecodeID double, passenger_count double",
    )
    golden = {k: v for k, v in GOLDEN.items() if k not in legacy.columns}
    for name, value in golden.items():
        legacy = legacy.withColumn(name, F.lit(value))
    common = to_common_schema(legacy)
    r = cleaning.stage(common).collect()[0]
    assert r.trip_id == GOLDEN_KEY


@pytest.mark.parametrize(
    "payment, label", [(0, "Flex Fare"), (2, "Cash"), (6, "Voided"), (9, "Unknown"), (None, "Unknown")]
)
def test_payment_labels(spark, payment, label):
    assert staged_row(spark, payment_type=payment).payment_type_name == label


def test_parts_of_day_at_their_boundaries(spark):
    hours = [0, 11, 12, 16, 17, 21, 22, 23]
    df = spark.createDataFrame([(h,) for h in hours], "h int").select("h", part_of_day(F.col("h")).alias("p"))
    got = {r.h: r.p for r in df.collect()}
    assert [got[h] for h in hours] == ["Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"]


def test_duration_truncates_each_end_and_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [("2024-01-01 00:00:00.9", "2024-01-01 00:01:00.1"), ("2024-03-10 01:50:00", "2024-03-10 03:10:00")],
            "p string, d string",
        )
        df = df.select(F.col("p").cast("timestamp_ntz").alias("p"), F.col("d").cast("timestamp_ntz").alias("d"))
        got = [r.m for r in df.select(trip_duration_minutes(F.col("p"), F.col("d")).alias("m")).collect()]
        assert got == [1.0, 80.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_last_day_of_leap_year_has_date_key_366(spark):
    pickup = dt.datetime(2024, 12, 31, 10, 0, 0)
    r = staged_row(spark, tpep_pickup_datetime=pickup, tpep_dropoff_datetime=pickup + dt.timedelta(minutes=15), source_month=12)
    fact = fact_trips(spark.createDataFrame([r])).collect()[0]
    assert fact.pickup_date_id == 366
    assert fact.pickup_time_id == 10 * 100 + 3 * 10


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_code_outside_int_range_becomes_null_in_either_ansi_mode(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        r = staged_row(spark, RatecodeID=5_000_000_000, payment_type=-7_000_000_000)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert r.RatecodeID is None and r.rate_code_name == "Unknown"
    assert r.payment_type is None and r.payment_type_name == "Unknown"
