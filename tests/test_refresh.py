"""End-to-end refresh: gated months only, and a rerun leaves the same tables and rows."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from tests.rows import raw_frame, row
from tripmart.plans import refresh


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_refresh_stages_passing_months_and_reruns_idempotently(spark, sf_medium, scratch):
    # Lower the row minimum so that months of the small tables can pass the gate.
    args = dict(first="2024-01", last="2024-12", root=scratch, min_rows=500, max_col_null_pct=1.0, max_total_null_pct=1.0,
                max_neg_duration_pct=1.0)
    first = {(r.year, r.month): r for r in refresh.refresh_periods(spark, sf_medium, **args).collect()}
    assert len(first) == 12
    december = first[(2024, 12)]
    assert december.land_status == "missing" and not december.gate_passed and december.staged_rows == 0
    assert december.audit_passed is None
    passed = [k for k, r in first.items() if r.gate_passed]
    assert passed and all(first[k].staged_rows > 0 for k in passed)
    staging = rows_of(spark.read.parquet(f"{scratch}/staging"))
    fact = rows_of(spark.read.parquet(f"{scratch}/fact_trips"))
    second = {(r.year, r.month): r for r in refresh.refresh_periods(spark, sf_medium, **args).collect()}
    assert second == first
    assert rows_of(spark.read.parquet(f"{scratch}/staging")) == staging
    assert rows_of(spark.read.parquet(f"{scratch}/fact_trips")) == fact


def test_refresh_of_one_month_leaves_other_files_and_reports_an_emptied_month(spark, scratch):
    def tables(name, rows):
        folder = f"{scratch}/{name}"
        raw_frame(spark, rows).write.parquet(f"{folder}/trip_records.parquet")
        raw_frame(spark, rows).limit(0).write.parquet(f"{folder}/legacy_trip_records.parquet")
        spark.createDataFrame([], "path string").write.parquet(f"{folder}/raw_objects.parquet")
        zones = [(str(z), "Made-up borough", "Made-up zone", "x") for z in (100, 200)]
        spark.createDataFrame(zones, "LocationID string, Borough string, Zone string, service_zone string").write.parquet(
            f"{folder}/zone_lookup.parquet"
        )
        return folder

    february = dict(
        tpep_pickup_datetime=dt.datetime(2024, 2, 3, 9, 0), tpep_dropoff_datetime=dt.datetime(2024, 2, 3, 9, 20), source_month=2
    )
    args = dict(root=f"{scratch}/out", min_rows=1, max_col_null_pct=1.0, max_total_null_pct=1.0, max_neg_duration_pct=1.0)
    both = tables("both", [row(), row(**february)])
    assert [r.staged_rows for r in refresh.refresh_periods(spark, both, "2024-01", "2024-02", **args).collect()] == [1, 1]
    files = lambda month: sorted(str(f) for f in Path(f"{scratch}/out/fact_trips/year=2024/month={month}").glob("*.parquet"))
    january = files(1)
    refresh.refresh_periods(spark, both, "2024-02", "2024-02", **args)
    assert files(1) == january
    # Made-up February without a single valid trip: it passes the gate but stages nothing.
    emptied = tables("emptied", [row(**{**february, "passenger_count": 0})])
    (result,) = refresh.refresh_periods(spark, emptied, "2024-02", "2024-02", **args).collect()
    assert (result.gate_passed, result.staged_rows, result.audit_passed) == (True, 0, None)
