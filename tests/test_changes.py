"""Refreshing only changed months, and the log of gate reports over runs."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from tests.compare import assert_same
from tests.rows import raw_frame, row
from tripmart.operators import gate_history as history
from tripmart.plans import changes, refresh
from tripmart.sources.gate_log import LOG_SCHEMA, GateLog

OPEN_GATE = dict(min_rows=1, max_col_null_pct=1.0, max_total_null_pct=1.0, max_neg_duration_pct=1.0)


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [(changes.refresh_changed_months, changes.REFRESH_CHANGED_MONTHS_SQL), (changes.gate_history, changes.GATE_HISTORY_SQL)])
def test_job_matches_reference_sql(spark, data_root, table_set, job, sql):
    assert_same(job(spark, f"{data_root}/{table_set}"), f"{data_root}/{table_set}", sql)


def february(**values):
    times = dict(tpep_pickup_datetime=dt.datetime(2024, 2, 3, 9, 0), tpep_dropoff_datetime=dt.datetime(2024, 2, 3, 9, 20))
    return row(**times, source_month=2, **values)


def write_tables(spark, folder, rows, files, reports):
    """A made-up table folder: ``files`` are (path, day of March), ``reports`` (run, day of March, month)."""
    march = lambda day: dt.datetime(2024, 3, day)
    raw_frame(spark, rows).write.parquet(f"{folder}/trip_records.parquet")
    raw_frame(spark, rows).limit(0).write.parquet(f"{folder}/legacy_trip_records.parquet")
    listing = [(path, march(day), 1) for path, day in files]
    spark.createDataFrame(listing, "path string, modification_time timestamp_ntz, length bigint").write.parquet(f"{folder}/raw_objects.parquet")
    logged = [(run, march(day), 2024, month, "min_rows", None, 1.0, 1.0, True) for run, day, month in reports]
    spark.createDataFrame(logged, LOG_SCHEMA).write.parquet(f"{folder}/gate_reports.parquet")
    zones = [(str(z), "Made-up borough", "Made-up zone", "x") for z in (100, 200)]
    spark.createDataFrame(zones, "LocationID string, Borough string, Zone string, service_zone string").write.parquet(f"{folder}/zone_lookup.parquet")
    return folder


def test_only_changed_months_are_rewritten(spark, scratch):
    both = [("raw/2024/01/a.parquet", 1), ("raw/2024/02/a.parquet", 1), ("raw/2024/02/_temporary/b.parquet", 9)]
    out = dict(root=f"{scratch}/out", first="2024-01", last="2024-03", **OPEN_GATE)
    new = write_tables(spark, f"{scratch}/new", [row(), february()], both, [])
    got = {r.month: r for r in changes.refresh_changed_months(spark, new, **out).collect()}
    assert [(got[m].changed, got[m].gate_passed, got[m].staged_rows) for m in (1, 2, 3)] == [(True, True, 1), (True, True, 1), (False, None, None)]

    files = lambda: {str(f): f.stat().st_mtime_ns for table in ("staging", "fact_trips") for f in Path(f"{scratch}/out/{table}").rglob("*.parquet")}
    before = files()
    # February's file is newer than its last report; January's was checked since. Both have new rows.
    later = write_tables(spark, f"{scratch}/later", [row(), row(VendorID=2), february(), february(VendorID=2)], [both[0], ("raw/2024/02/a.parquet", 5)], [(1, 2, 1), (1, 4, 2)])
    got = {r.month: r for r in changes.refresh_changed_months(spark, later, **out).collect()}
    assert [(got[m].changed, got[m].staged_rows) for m in (1, 2, 3)] == [(False, None), (True, 2), (False, None)]
    after = files()
    january = {f: t for f, t in before.items() if "month=1" in f}
    assert january and {f: t for f, t in after.items() if "month=1" in f} == january
    assert not {f for f in before if "month=2" in f} & set(after)
    assert {(r.run_id, r.month) for r in GateLog(spark, f"{scratch}/out/gate_log").reports().collect()} == {(1, 1), (1, 2), (2, 2)}

    # A changed month that fails the gate keeps its stored rows.
    strict = changes.refresh_changed_months(spark, later, **{**out, "min_rows": 100})
    assert [(r.gate_passed, r.staged_rows) for r in strict.where("month = 2").collect()] == [(False, 0)]
    assert files() == after


def test_a_stopped_run_is_logged_once(spark, scratch, monkeypatch):
    tables = write_tables(spark, f"{scratch}/tables", [row()], [], [(7, 1, 1)])
    args = dict(first="2024-01", last="2024-01", root=f"{scratch}/out", **OPEN_GATE)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(refresh, "write_star", stop)  # the report is stored by then
        with pytest.raises(KeyboardInterrupt):
            changes.gate_history(spark, tables, **args)
    got = changes.gate_history(spark, tables, **args).collect()
    assert {r.run_id for r in got} == {7, 8}
    (rows,) = [r for r in got if r.run_id == 8 and r.check_name == "min_rows"]
    assert (rows.observed, rows.previous_run_id, rows.previous_observed, rows.previous_passed) == (1.0, 7, 1.0, True)
    (present,) = [r for r in got if r.check_name == "source_present"]
    assert (present.observed, present.passed, present.previous_run_id) == (1.0, True, None)
    assert len(got) == len({(r.run_id, r.check_name, r.column_name) for r in got})
    # A new run over the same months, failing the gate, is kept as well.
    failed = changes.gate_history(spark, tables, **{**args, "min_rows": 5}).where("run_id = 9 and check_name = 'min_rows'").collect()
    assert [(r.passed, r.previous_run_id) for r in failed] == [(False, 8)]


def test_of_repeated_results_the_latest_then_highest_counts(spark):
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    nan = float("nan")
    logged = [  # made-up results of one check in three runs
        (1, first, 9.0, 1.0, True), (1, second, 2.0, 1.0, False), (1, second, nan, 1.0, True), (1, second, 2.0, 1.0, True),
        (2, first, None, 1.0, None), (4, first, 3.0, None, True), (4, first, 3.0, 1.0, False),
    ]
    reports = spark.createDataFrame([(run, at, 2024, 1, "min_rows", None, *rest) for run, at, *rest in logged], LOG_SCHEMA)
    got = history.with_previous_run(history.one_result_per_run(reports)).orderBy("run_id").collect()
    assert [(r.run_id, r.observed, r.threshold, r.passed, r.previous_run_id, r.previous_passed) for r in got] == [
        (1, 2.0, 1.0, True, None, None), (2, None, 1.0, None, 1, True), (4, 3.0, 1.0, False, 2, None),
    ]
