"""Months delivered again; all rows are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tests.rows import raw_frame, row
from tripmart import settings
from tripmart.operators import cleaning
from tripmart.operators.fingerprints import fingerprints
from tripmart.plans import redelivery
from tripmart.sources import sinks


def january(count, **values):
    """``count`` trips that differ in their minute."""
    start = dt.datetime(2024, 1, 15, 9, 0)
    return [row(tpep_pickup_datetime=start + dt.timedelta(minutes=k), tpep_dropoff_datetime=start + dt.timedelta(minutes=k + 20), **values) for k in range(count)]


def february():
    return [row(tpep_pickup_datetime=dt.datetime(2024, 2, 3, 9, 0), tpep_dropoff_datetime=dt.datetime(2024, 2, 3, 9, 20), source_month=2)]


def staged_fares(spark, root):
    return sorted(r.fare_amount for r in sinks.read_back(spark, f"{root}/staging", settings.STAGING_SCHEMA).collect())


def test_fingerprints_count_repeats_and_not_order(spark):
    def of(*rows):
        (found,) = fingerprints(spark.createDataFrame([(1, *r) for r in rows], "g int, a int, b int"), ["g"]).collect()
        return tuple(found)

    one, two = (1, None), (None, 1)
    assert of(one, two, two) == of(two, one, two)
    assert len({of(one, two), of(one, two, two), of(one, one, two), of(one, one), of(two, two)}) == 5


def test_few_changed_trips_rewrite_few_files(spark, scratch, monkeypatch):
    files = lambda: {str(f): f.stat().st_mtime_ns for f in Path(f"{scratch}/staging").rglob("*.parquet")}
    rows = january(60) + february()
    first = redelivery.apply_delivery(spark, raw_frame(spark, rows), 1, scratch).collect()
    assert {r.change for r in first} == {"added"} and len(first) == 61
    before = files()

    # The same rows in another order change nothing.
    assert redelivery.apply_delivery(spark, raw_frame(spark, rows[::-1]), 2, scratch).count() == 0
    assert files() == before
    statuses = {(r.source_month, r.status) for r in redelivery.delivered_months(spark, scratch, 2).collect()}
    assert statuses == {(1, "same"), (2, "same")}

    # One corrected fare, delivered without February, by a run that stops once staging is half written.
    corrected = [{**rows[7], "fare_amount": 99.0}, *rows[:7], *rows[8:60]]

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(redelivery, "_empty_slices", stop)
        with pytest.raises(KeyboardInterrupt):
            redelivery.apply_delivery(spark, raw_frame(spark, corrected), 3, scratch)
    (change,) = redelivery.apply_delivery(spark, raw_frame(spark, corrected), 3, scratch).collect()
    assert (change.change, change.year, change.month, change.fare_before, change.fare_after) == ("changed", 2024, 1, 15.0, 99.0)
    assert staged_fares(spark, scratch) == [15.0] * 60 + [99.0]
    slice_of = lambda path: path.rsplit("/", 1)[0]
    assert {slice_of(f) for f in before.items() - files().items() for f in f[:1]} == {f"{scratch}/staging/year=2024/month=1/slice={change.trip_id[0]}"}

    # All but one of January's trips are gone: emptied slices are read as empty.
    gone = redelivery.apply_delivery(spark, raw_frame(spark, corrected[:1]), 4, scratch)
    assert {r.change for r in gone.collect()} == {"removed"} and gone.count() == 59
    assert staged_fares(spark, scratch) == [15.0, 99.0]


def test_comparing_trips_shuffles_no_whole_rows(spark, scratch):
    staged = cleaning.stage(raw_frame(spark, january(3)))
    staged.write.parquet(f"{scratch}/a")
    stored = spark.read.parquet(f"{scratch}/a")
    assert redelivery.trip_changes(stored, stored).count() == 0
    plan = redelivery.trip_changes(stored, stored)._jdf.queryExecution().optimizedPlan()
    (join,) = [line for line in plan.toString().splitlines() if "Join FullOuter" in line]
    sides = plan.toString().split(join)[1]
    assert "hash_1" in sides and "rate_code_name, rate_code_name" not in sides


def test_a_damaged_copy_is_refused(spark, scratch, monkeypatch):
    monkeypatch.setattr(redelivery.sinks, "write_partitioned", lambda df, path, by: df.limit(1).write.partitionBy(*by).parquet(path))
    with pytest.raises(redelivery.LandedRowsDiffer, match="2024-01"):
        redelivery.apply_delivery(spark, raw_frame(spark, january(3)), 1, scratch)
    assert not Path(f"{scratch}/staging").exists()
