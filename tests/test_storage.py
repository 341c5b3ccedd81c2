"""Sinks, landing and registration: reruns change nothing, single-month rewrites keep the rest."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from pyspark.sql import functions as F

from tests.rows import raw_frame, row
from tripmart import settings
from tripmart.plans import quality, staging, star
from tripmart.plans.common import staged_trips
from tripmart.sources import catalog, landing, sinks
from tripmart.sources.storage import holds_table
from tripmart.sources.tables import RAW_GENERATIONS, read_table
from tripmart.streaming import staging_stream


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_writing_january_then_february_keeps_both(spark, sf_small, scratch):
    staged = staged_trips(spark, sf_small)
    path = f"{scratch}/staging"
    jan = staged.where((F.col("year") == 2024) & (F.col("month") == 1))
    feb = staged.where((F.col("year") == 2024) & (F.col("month") == 2))
    sinks.write_partitioned(jan, path)
    sinks.write_partitioned(feb, path)
    sinks.write_partitioned(feb, path)
    back = sinks.read_back(spark, path, settings.STAGING_SCHEMA)
    assert rows_of(back) == rows_of(jan.unionByName(feb))


def test_requested_month_without_rows_is_reported_and_kept(spark, sf_small, scratch):
    staged = staged_trips(spark, sf_small)
    path = f"{scratch}/staging"
    jan = staged.where((F.col("year") == 2024) & (F.col("month") == 1))
    sinks.write_partitioned(jan, path)
    empty = sinks.write_partitioned(jan.limit(0), path, requested=[(2024, 1)])
    assert empty == [(2024, 1)]
    assert spark.read.parquet(path).count() == jan.count()


def test_write_if_absent_keeps_the_first_table(spark, sf_small, scratch):
    staged = staged_trips(spark, sf_small)
    path = f"{scratch}/t"
    assert sinks.write_if_absent(spark, staged.where(F.col("month") == 1), path, settings.PERIOD)
    assert not sinks.write_if_absent(spark, staged, path, settings.PERIOD)
    assert spark.read.parquet(path).count() == staged.where(F.col("month") == 1).count()


def test_snapshot_replaces_rows_and_columns(spark, sf_small, scratch):
    path = f"{scratch}/dim"
    sinks.write_snapshot(spark.range(3).withColumn("old", F.lit(1)), path)
    result = star.write_snapshot(spark, sf_small, root=scratch)
    assert result.columns == ["location_key", "borough", "zone"]
    assert result.count() == read_table(spark, sf_small, "zone_lookup").count()


def test_landing_twice_lands_nothing_the_second_time(spark, sf_small, scratch):
    stored_files = lambda: sorted((str(f), f.stat().st_mtime_ns) for f in Path(scratch).rglob("*.parquet"))
    first = {(r.year, r.month): r for r in quality.land_raw_months(spark, sf_small, root=scratch).collect()}
    landed = [k for k, r in first.items() if r.status == "landed"]
    assert landed, "some delivered month is absent from the listing"
    before = stored_files()
    second = {(r.year, r.month): r.status for r in quality.land_raw_months(spark, sf_small, root=scratch).collect()}
    assert stored_files() == before
    assert all(second[k] == "landed" for k in landed)  # until the listing records them
    for gen in RAW_GENERATIONS:
        stored = read_table(spark, sf_small, gen)
        months = [k for k in landed if stored.where((F.col("source_year") == k[0]) & (F.col("source_month") == k[1])).count()]
        if months:
            back = spark.read.parquet(f"{scratch}/raw/{gen}")
            for y, m in months:
                want = stored.where((F.col("source_year") == y) & (F.col("source_month") == m))
                got = back.where((F.col("source_year") == y) & (F.col("source_month") == m)).select(*stored.columns)
                assert rows_of(got) == rows_of(want)


def test_register_star_twice_gives_same_rows(spark, sf_small, scratch):
    first = rows_of(star.register_star(spark, sf_small, root=scratch))
    again = rows_of(star.register_star(spark, sf_small, root=scratch))
    assert first == again
    counts = {r[0]: r for r in first}
    assert counts["fact_trips"][1] == staged_trips(spark, sf_small).count()
    assert counts["dim_time"][1] == 168 and counts["dim_payment"][1] == 7
    assert counts["fact_trips"][2] == staged_trips(spark, sf_small).select("year", "month").distinct().count()


def test_landing_completes_a_month_split_over_two_generations(spark, scratch):
    listing = spark.createDataFrame([], "path string")
    current = raw_frame(spark, [row(), row(total_amount=20.5)])
    older = raw_frame(spark, [row(VendorID=2)]).withColumn("passenger_count", F.col("passenger_count").cast("double"))
    root = f"{scratch}/raw"
    # A run that stopped after the first generation's write.
    first = {(r.year, r.month): r.status for r in landing.land_raw_months(spark, {"a": current}, listing, root, "2024-01", "2024-02").collect()}
    assert first == {(2024, 1): "landed", (2024, 2): "missing"}
    a_files = sorted(f.path for f in spark.read.format("binaryFile").load(f"{root}/a").select("path").collect())
    second = {(r.year, r.month): r.status for r in landing.land_raw_months(spark, {"a": current, "b": older}, listing, root, "2024-01", "2024-02").collect()}
    assert second[(2024, 1)] == "landed"
    assert sorted(f.path for f in spark.read.format("binaryFile").load(f"{root}/a").select("path").collect()) == a_files
    assert spark.read.parquet(f"{root}/b").count() == 1
    third = {(r.year, r.month): r.status for r in landing.land_raw_months(spark, {"a": current, "b": older}, listing, root, "2024-01", "2024-02").collect()}
    assert third[(2024, 1)] == "landed"
    assert spark.read.parquet(f"{root}/b").count() == 1


def test_writing_chosen_months_equals_filtering_staged_trips(spark, sf_small, scratch):
    months = [(2024, 2), (2023, 7)]
    got = rows_of(star.write_partitioned(spark, sf_small, root=scratch, months=months))
    staged = staged_trips(spark, sf_small)
    chosen = (((F.col("year") == 2024) & (F.col("month") == 2)) | ((F.col("year") == 2023) & (F.col("month") == 7)))
    assert got == rows_of(staged.where(chosen))


def test_folder_with_only_markers_holds_no_table(spark, scratch):
    target = f"{scratch}/empty_target"
    os.makedirs(f"{target}/_temporary/0")
    open(f"{target}/_SUCCESS", "w").close()
    open(f"{target}/.hidden.crc", "w").close()
    assert not holds_table(spark, target)
    df = spark.range(3)
    assert sinks.write_if_absent(spark, df, target)
    assert holds_table(spark, target)
    assert spark.read.parquet(target).count() == 3


def test_tables_without_rows_read_as_empty(spark, scratch):
    nothing = spark.createDataFrame([], settings.STAGING_SCHEMA)
    sinks.write_partitioned(nothing, f"{scratch}/empty")
    for path in (f"{scratch}/empty", f"{scratch}/absent"):
        back = sinks.read_back(spark, path, settings.STAGING_SCHEMA)
        assert back.count() == 0 and back.columns == settings.STAGING_SCHEMA.fieldNames()


def test_jobs_on_invalid_rows_return_empty_tables(spark, scratch):
    tables = f"{scratch}/tables"
    raw_frame(spark, [row(passenger_count=0)]).write.parquet(f"{tables}/trip_records.parquet")
    raw_frame(spark, [row()]).limit(0).write.parquet(f"{tables}/legacy_trip_records.parquet")
    spark.createDataFrame([], "LocationID string, Borough string, Zone string, service_zone string").write.parquet(f"{tables}/zone_lookup.parquet")
    for job in (staging.stage_trips, star.build_star, star.write_partitioned, star.write_if_absent, staging_stream.stage_trips_stream, staging_stream.hourly_trips_stream):
        assert job(spark, tables, root=f"{scratch}/{job.__name__}").count() == 0
    counts = {r.table_name: r.row_count for r in star.register_star(spark, tables, f"{scratch}/star", "made_up_empty_star").collect()}
    assert counts["fact_trips"] == 0
    spark.sql("DROP DATABASE made_up_empty_star CASCADE")


def test_rejected_rows_are_returned_as_delivered(spark, scratch):
    tables = f"{scratch}/tables"
    raw_frame(spark, [row(passenger_count=0, tip_amount=float("nan")), row(), row()]).write.parquet(f"{tables}/trip_records.parquet")
    raw_frame(spark, [row()]).limit(0).write.parquet(f"{tables}/legacy_trip_records.parquet")
    got = {r.reason: r.tip_amount for r in staging.rejected_rows(spark, tables, f"{scratch}/out").collect()}
    assert got["duplicate"] == 3.0 and got["passengers"] != got["passengers"]


def test_registering_refuses_a_table_of_someone_else(spark, scratch):
    spark.sql("CREATE DATABASE IF NOT EXISTS made_up_owner")
    spark.range(3).write.mode("overwrite").saveAsTable("made_up_owner.dim_time")
    spark.range(2).write.parquet(f"{scratch}/dim_time")
    with pytest.raises(catalog.NameTaken):
        catalog.register_tables(spark, {"dim_time": f"{scratch}/dim_time"}, database="made_up_owner")
    assert spark.table("made_up_owner.dim_time").count() == 3
    spark.sql("DROP DATABASE made_up_owner CASCADE")
