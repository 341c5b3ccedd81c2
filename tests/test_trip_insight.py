"""Expected fares, refunds and trips on the road; hand-built rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same
from tests.rows import raw_frame, row
from tripmart.operators import cleaning, expected_fares, refunds, road_load
from tripmart.plans import trip_insight
from tripmart.plans.common import staged_trips

JOBS = {
    "reversed_trips": (trip_insight.reversed_trips, trip_insight.REVERSED_TRIPS_SQL),
    "trips_under_way": (trip_insight.trips_under_way, trip_insight.TRIPS_UNDER_WAY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    job, sql = JOBS[name]
    assert_same(job(spark, f"{data_root}/{folder}"), f"{data_root}/{folder}", sql)


def _trip(start: str, stop: str, **changes) -> dict:
    day = "2024-01-15 "
    times = {"tpep_pickup_datetime": dt.datetime.fromisoformat(day + start), "tpep_dropoff_datetime": dt.datetime.fromisoformat(day + stop)}
    return row(**times, **changes)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_trips_on_the_road_by_hand(spark, zone):
    rows = [
        _trip("09:50:00", "10:10:00"),
        _trip("10:10:00", "10:20:00"),  # begins as the first one ends
        _trip("10:15:00.250000", "10:30:00"),
        _trip("11:30:00", "12:00:00"),  # not on the road at 12
    ]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = {r.hour_start.hour: (r.peak_trips, r.peak_at.time().isoformat(), r.road_minutes) for r in road_load.trips_under_way(cleaning.stage(raw_frame(spark, rows))).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {
        9: (1, "09:50:00", 10.0),
        10: (2, "10:15:00.250000", pytest.approx(10 + 10 + 14.75 - 0.25 / 60 + 0.25)),
        11: (1, "11:30:00", 30.0),
    }


def test_only_the_exact_fare_of_the_staged_copy_is_taken_back(spark):
    rows = [
        row(VendorID=1), row(VendorID=1, fare_amount=-15.0, total_amount=-19.5, source_month=3), row(VendorID=1, fare_amount=-15.0, passenger_count=None),
        row(VendorID=2), row(VendorID=2, fare_amount=-15.5),
        row(VendorID=6, fare_amount=20.0, total_amount=30.0), row(VendorID=6), row(VendorID=6, fare_amount=-15.0),
        row(VendorID=7), row(VendorID=7, fare_amount=None),
    ]
    raw = raw_frame(spark, rows)
    want = cleaning.stage(raw).where("VendorID = 1").select("trip_id", "year", "month", "fare_amount", "revenue").collect()
    assert refunds.reversed_trips(raw).collect() == want and len(want) == 1
    assert refunds.reversed_trips(raw.limit(0)).count() == 0


def _estimates(trips):
    return {r.trip_id: r for r in expected_fares.expected_fares(trips, expected_fares.tariffs(trips)).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_fares_are_four_times_closer_than_a_price_per_mile(spark, data_root, folder):
    trips = staged_trips(spark, f"{data_root}/{folder}").select("trip_id", "trip_distance", "fare_amount", "fare_per_mile").collect()
    got = {r.trip_id: r for r in trip_insight.expected_fares(spark, f"{data_root}/{folder}").collect()}
    assert len(got) == len(trips)
    price = statistics.median(r.fare_per_mile for r in trips)
    simple = statistics.median(abs(r.fare_amount - r.trip_distance * price) for r in trips)
    assert statistics.median(abs(r.fare_amount - got[r.trip_id].expected_fare) for r in trips) <= simple / 4


def test_a_month_never_learns_from_its_own_fares(spark, sf_small):
    trips = staged_trips(spark, sf_small).coalesce(1).sortWithinPartitions("trip_id")
    own = F.when((F.col("year") == 2024) & (F.col("month") == 3), F.col("fare_amount") * 7 + 1).otherwise(F.col("fare_amount"))
    before, after = _estimates(trips), _estimates(trips.withColumn("fare_amount", own.cast("float")))
    march = [r.trip_id for r in trips.where("year = 2024 and month = 3").collect()]
    assert march and all(before[k].expected_fare == pytest.approx(after[k].expected_fare, rel=1e-12) for k in march)
    assert any(before[k].expected_fare != after[k].expected_fare for k in before)


def test_sparse_months_fall_back_to_the_mean_fare(spark):
    one = cleaning.stage(raw_frame(spark, [row(), row(VendorID=2, RatecodeID=None)]))
    assert {r.expected_fare for r in _estimates(one).values()} == {None}
    february = {"source_month": 2, "tpep_pickup_datetime": dt.datetime(2024, 2, 1, 9), "tpep_dropoff_datetime": dt.datetime(2024, 2, 1, 9, 20)}
    two = cleaning.stage(raw_frame(spark, [row(), row(VendorID=2, RatecodeID=None), row(fare_amount=40.0, RatecodeID=5, **february)]))
    assert sorted((r.fare_amount, r.expected_fare) for r in _estimates(two).values()) == [(15.0, 40.0), (15.0, 40.0), (40.0, 15.0)]
    assert _estimates(one.limit(0)) == {}
