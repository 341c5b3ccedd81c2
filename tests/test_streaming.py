"""The streaming staging job equals the batch job, also after a restart."""

from __future__ import annotations

import os
import shutil

import pytest

from pyspark.sql import functions as F

from tests.rows import raw_frame, row
from tripmart.operators import cleaning
from tripmart.plans.common import raw_common, staged_trips
from tripmart.streaming import staging_stream


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def test_stream_equals_batch_and_restart_changes_nothing(spark, sf_small, scratch):
    batch = rows_of(staged_trips(spark, sf_small))
    staging_stream.run_staging_stream(spark, sf_small, scratch, with_hourly=True)
    first = rows_of(spark.read.parquet(f"{scratch}/staging").select(*staged_trips(spark, sf_small).columns))
    assert first == batch
    staging_stream.run_staging_stream(spark, sf_small, scratch, with_hourly=True)
    again = rows_of(spark.read.parquet(f"{scratch}/staging").select(*staged_trips(spark, sf_small).columns))
    assert again == batch


def test_hourly_stream_equals_batch_counts(spark, sf_small, scratch):
    got = {r.window_start: (r.trips, round(r.revenue, 4)) for r in staging_stream.hourly_trips_stream(spark, sf_small, scratch).collect()}
    staged = staged_trips(spark, sf_small)
    hour = F.date_format(F.col("tpep_pickup_datetime"), "yyyy-MM-dd HH:00:00").cast("timestamp_ntz")
    want = {
        r.h: (r.trips, round(r.revenue, 4))
        for r in staged.groupBy(hour.alias("h")).agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("revenue").cast("double")).alias("revenue")).collect()
    }
    assert got == want


def test_merge_replaces_a_copy_only_when_it_ranks_higher(spark, scratch):
    handler = staging_stream.MergeIntoStaging(f"{scratch}/state", f"{scratch}/staging")
    handler(raw_frame(spark, [row(total_amount=20.5)]), 0)
    handler(raw_frame(spark, [row(total_amount=19.5)]), 1)
    assert [r.total_amount for r in spark.read.parquet(f"{scratch}/staging").collect()] == [20.5]
    handler(raw_frame(spark, [row(total_amount=21.5)]), 2)
    assert [r.total_amount for r in spark.read.parquet(f"{scratch}/staging").collect()] == [21.5]


def test_resume_with_late_higher_copies_equals_batch(spark, sf_small, scratch):
    """Files arrive in two waves, one file per micro-batch; the second wave holds later copies."""
    tables = f"{scratch}/tables"
    current = spark.read.parquet(f"{sf_small}/trip_records.parquet")
    legacy = spark.read.parquet(f"{sf_small}/legacy_trip_records.parquet")
    early = current.where(F.col("source_month") <= 6)
    late = current.where(F.col("source_month") > 6)
    # Made-up resends: copies of early trips with a higher total, which must replace them.
    resends = early.where(F.col("VendorID") == 2).withColumn("total_amount", F.col("total_amount") + 1.0)
    early.repartition(3).write.parquet(f"{tables}/trip_records.parquet")
    legacy.repartition(2).write.parquet(f"{tables}/legacy_trip_records.parquet")
    root = f"{scratch}/out"
    staging_stream.run_staging_stream(spark, tables, root, files_per_batch=1)
    late.repartition(2).write.mode("append").parquet(f"{tables}/trip_records.parquet")
    resends.repartition(2).write.mode("append").parquet(f"{tables}/trip_records.parquet")
    staging_stream.run_staging_stream(spark, tables, root, files_per_batch=1)

    columns = staged_trips(spark, sf_small).columns
    got = rows_of(spark.read.parquet(f"{root}/staging").select(*columns))
    want = rows_of(cleaning.stage(raw_common(spark, tables)))
    assert got == want
    assert len(got) == staged_trips(spark, sf_small).count()
    merge_area = f"{root}/_merge"
    assert not os.path.exists(merge_area) or not [p for p in os.listdir(merge_area) if not p.startswith(".")]


def test_a_batch_stopped_between_deleting_and_replacing_a_month_loses_nothing(spark, scratch, monkeypatch):
    handler = staging_stream.MergeIntoStaging(f"{scratch}/state", f"{scratch}/staging", work_path=f"{scratch}/work")
    handler(raw_frame(spark, [row(), row(VendorID=2)]), 0)
    late = raw_frame(spark, [row(VendorID=6)])

    def stop(df, path, *args, **kwargs):
        shutil.rmtree(f"{path}/year=2024")  # a folder of this test
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(staging_stream.sinks, "write_partitioned", stop)
        handler(late, 1)
    handler(late, 1)
    assert sorted(r.VendorID for r in spark.read.parquet(f"{scratch}/staging").collect()) == [1, 2, 6]
    assert not [f for f in os.listdir(f"{scratch}/work") if not f.startswith(".")]


def test_many_batches_rewrite_a_month_once(spark, sf_small, scratch, monkeypatch):
    tables, written, write = f"{scratch}/tables", [], staging_stream.sinks.write_partitioned
    for name in ("trip_records", "legacy_trip_records"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").repartition(3).write.parquet(f"{tables}/{name}.parquet")
    monkeypatch.setattr(staging_stream.sinks, "write_partitioned", lambda df, path, *a, **k: (written.append(path), write(df, path, *a, **k)))
    staging_stream.run_staging_stream(spark, tables, f"{scratch}/out", files_per_batch=1)
    assert written == [f"{scratch}/out/staging"]
