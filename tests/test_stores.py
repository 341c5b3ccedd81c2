"""Tables that later runs build on: trip keys, monthly summaries and published months; all rows are made up."""

from __future__ import annotations

import bisect
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.operators import cleaning
from tripmart.plans import month_sketches, publish, trip_keys
from tripmart.plans.common import raw_common
from tripmart.sources.storage import file_names


def numbered(keys):
    return {r.trip_id: r.trip_seq for r in keys.collect()}


def test_new_trips_are_numbered_after_the_old_ones(spark, scratch, monkeypatch):
    trips = lambda *ids: spark.createDataFrame([(i, 2024, 1) for i in ids], "trip_id string, year int, month int")
    first = numbered(trip_keys.extend_trip_keys(spark, trips("b", "d", "d", "B"), scratch))
    assert sorted(first.values()) == [1, 2, 3] and set(first) == {"b", "d", "B"}
    assert numbered(trip_keys.extend_trip_keys(spark, trips("d"), scratch)) == first

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(trip_keys, "mark", stop)  # the part is written, but not complete
        with pytest.raises(KeyboardInterrupt):
            trip_keys.extend_trip_keys(spark, trips("a", "c", "e"), scratch)
    assert numbered(trip_keys.trip_keys(spark, scratch)) == first
    last = numbered(trip_keys.extend_trip_keys(spark, trips("a", "b", "c"), scratch))
    assert {i: last[i] for i in first} == first and sorted(last.values()) == [1, 2, 3, 4, 5]


def test_a_repeated_run_stores_nothing(spark, scratch):
    trips = spark.createDataFrame([("a", 2024, 1), ("b", 2024, 2)], "trip_id string, year int, month int")
    first = numbered(trip_keys.extend_trip_keys(spark, trips, scratch))
    files = file_names(spark, scratch)
    assert numbered(trip_keys.extend_trip_keys(spark, trips, scratch)) == first == {"a": 1, "b": 2}
    assert file_names(spark, scratch) == files


def test_ranges_of_months_are_answered_within_their_error(spark, sf_medium, scratch):
    got = month_sketches.month_range_summary(spark, sf_medium, scratch).collect()
    valid = cleaning.with_trip_id(cleaning.valid_in_period(raw_common(spark, sf_medium)))
    rows = {}
    for r in valid.select("year", "month", "trip_id", "fare_amount").collect():
        rows.setdefault((r.year, r.month), []).append((r.trip_id, r.fare_amount))
    assert len(got) == len(rows) * (len(rows) + 1) // 2
    for r in got:
        inside = [x for month, found in rows.items() if (r.first_year, r.first_month) <= month <= (r.last_year, r.last_month) for x in found]
        assert r.valid_rows == len(inside)
        assert abs(r.approx_trips / len({trip for trip, _ in inside}) - 1) <= 0.05
        fares = sorted(fare for _, fare in inside)
        for rank, fare in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            # The fare stands at these ranks; one of them must be within a hundredth.
            low, high = bisect.bisect_left(fares, fare) / len(fares), bisect.bisect_right(fares, fare) / len(fares)
            assert low < high and low < rank + 0.01 + 1e-9 and high >= rank - 0.01 - 1e-9


def test_a_month_delivered_again_replaces_only_its_summary(spark, scratch):
    def sketches(*rows):
        frame = spark.createDataFrame([(2024, m, t, f) for m, t, f in rows], "year int, month int, trip_id string, fare_amount double")
        month_sketches.sinks.write_partitioned(month_sketches.sketch_months(frame), scratch)
        stored = month_sketches.sinks.read_back(spark, scratch, month_sketches.SKETCH_SCHEMA)
        return {(r.first_month, r.last_month): (r.valid_rows, round(r.approx_trips), r.p50) for r in month_sketches.summarise_ranges(stored).collect()}

    assert sketches((1, "a", 5.0), (1, "a", 5.0), (3, "b", 9.0)) == {(1, 1): (2, 1, 5.0), (3, 3): (1, 1, 9.0), (1, 3): (3, 2, 5.0)}
    assert sketches((3, "c", 7.0), (3, "d", 7.0), (3, "e", 7.0)) == {(1, 1): (2, 1, 5.0), (3, 3): (3, 3, 7.0), (1, 3): (5, 4, 7.0)}


def fact(spark, *rows):
    """Fact rows from (trip, month, revenue)."""
    own = [{"trip_id": t, "year": 2024, "month": m, "revenue": v} for t, m, v in rows]
    return spark.createDataFrame([tuple(r.get(name) for name in settings.FACT_SCHEMA.fieldNames()) for r in own], settings.FACT_SCHEMA)


def test_readers_see_sound_months_only(spark, scratch, monkeypatch):
    table = f"published_{dt.datetime.now():%H%M%S%f}"
    live = lambda: sorted((r.month, r.trip_id, r.revenue) for r in spark.table(table).collect())
    report = lambda df: sorted((r.month, r.offered_rows, r.published, r.live_rows, r.live_publication) for r in df.collect())
    try:
        first = fact(spark, ("a", 1, 1.0), ("b", 1, 1.0), ("a", 2, 1.0), ("x", 3, 1.0), ("x", 3, 2.0))
        assert report(publish.publish_months(spark, first, 1, scratch, table)) == [(1, 2, True, 2, 1), (2, 1, True, 1, 1), (3, 2, False, 0, None)]
        second = fact(spark, ("a", 1, 9.0), (None, 2, 9.0), ("A", 3, 9.0), ("a", 3, 9.0))

        calls = []
        switch = publish.point_month

        def stop_at_second(*args):
            calls.append(args)
            if len(calls) == 2:
                raise KeyboardInterrupt
            switch(*args)

        with monkeypatch.context() as patched:
            patched.setattr(publish, "point_month", stop_at_second)
            with pytest.raises(KeyboardInterrupt):
                publish.publish_months(spark, second, 2, scratch, table)
        # Each month is wholly old or wholly new, whichever was switched before the stop.
        one = [r[1:] for r in live() if r[0] == 1]
        assert one in ([("a", 1.0), ("b", 1.0)], [("a", 9.0)]) and (2, "a", 1.0) in live()

        expected = [(1, 1, True, 1, 2), (2, 1, False, 1, 1), (3, 2, True, 2, 2)]
        for _ in range(2):
            assert report(publish.publish_months(spark, second, 2, scratch, table)) == expected
        reasons = spark.read.parquet(f"{scratch}/publication-2-checks").where(F.col("reason").isNotNull()).collect()
        assert [(r.month, r.reason) for r in reasons] == [(2, "null_key")]
        publish.point_month(spark, table, 2024, 1, f"{scratch}/publication-1")
        assert [r for r in live() if r[0] == 1] == [(1, "a", 1.0), (1, "b", 1.0)]
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
