"""Jobs that start from storage: monthly raw files, the stored star, a fact to repair."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.rows import raw_frame, row
from tripmart import settings
from tripmart.operators.audit import AuditFailed
from tripmart.plans import repair, staging, stored_star
from tripmart.plans.common import fact, staged_trips, zones
from tripmart.plans.star import write_star
from tripmart.sources.lookup import read_zone_lookup


def test_raw_files_take_their_month_from_the_folder(spark, scratch):
    plain = raw_frame(spark, [row(), row(VendorID=2)]).drop("source_year", "source_month")
    plain.write.parquet(f"{scratch}/raw/2024/01")
    plain.limit(1).write.parquet(f"{scratch}/raw/2024/02")  # its pickup lies in January: a stray
    plain.limit(1).write.parquet(f"{scratch}/raw/2024/01/_temporary/0")
    older = raw_frame(spark, [row(VendorID=6)]).drop("source_year", "source_month")
    older.write.parquet(f"{scratch}/raw/source_year=2024/source_month=1")
    got = staging.stage_raw_files(spark, scratch, f"{scratch}/out")
    assert sorted(r.VendorID for r in got.collect()) == [1, 2, 6]
    assert staging.stage_raw_files(spark, scratch, f"{scratch}/none", months=[(2023, 5)]).count() == 0


def test_star_is_audited_and_summed_up_from_storage(spark, sf_small, scratch):
    write_star(spark, staged_trips(spark, sf_small), zones(spark, sf_small), scratch)
    report = {(r.year, r.month, r.check_name): r for r in stored_star.audit_stored_star(spark, scratch, "2023-12", "2024-12").collect()}
    assert report[2024, 12, "min_rows"].observed == 0 and report[2024, 1, "key_unique"].passed
    with pytest.raises(AuditFailed):
        stored_star.audit_stored_star(spark, scratch, enforce=True)
    whole = stored_star.build_marts(spark, scratch)
    assert sum(r.trips for r in whole.collect()) == fact(spark, sf_small).count()
    before = sorted(map(str, whole.collect()))
    assert sorted(map(str, stored_star.build_marts(spark, scratch, [(2024, 1)]).collect())) == before


def test_repair_takes_out_rows_for_the_first_reason(spark, scratch):
    # Made-up fact rows: (trip, day of year, month, total).
    rows = [("a", 5, 1, 9.0), ("a", 5, 1, 12.0), ("a", 40, 2, 10.0), ("b", 40, 1, 1.0), ("c", None, 1, float("nan")), ("c", 400, 1, 2.0), (None, 5, 1, 1.0)]
    frame = spark.createDataFrame(
        [tuple({"trip_id": t, "pickup_date_id": d, "year": 2022, "month": m, "total_amount": a}.get(f) for f in settings.FACT_SCHEMA.fieldNames()) for t, d, m, a in rows],
        settings.FACT_SCHEMA,
    )
    frame.write.parquet(f"{scratch}/curated_trips.parquet")
    got = repair.repair_curated(spark, scratch, f"{scratch}/out")
    assert sorted((r.trip_id, r.total_amount) for r in got.collect()) == [("a", 12.0), ("c", 2.0)]
    out = sorted((r.reason, r.trip_id) for r in spark.read.parquet(f"{scratch}/out/quarantine").collect() if r.trip_id)
    assert out == [("duplicate", "a"), ("duplicate", "a"), ("duplicate", "c"), ("other_month", "b")]


def test_zone_file_columns_are_found_by_name(spark, scratch):
    with open(f"{scratch}/zones.csv", "w") as f:
        f.write("Zone,LocationID,Borough\nMade-up zone,7,Made-up borough\n")
    (zone,) = read_zone_lookup(spark, f"{scratch}/zones.csv").collect()
    assert (zone.LocationID, zone.Borough, zone.Zone, zone.service_zone) == ("7", "Made-up borough", "Made-up zone", None)


def test_timestamp_text_takes_long_fractions_and_no_line_end(spark):
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    from tripmart.functions import wall_clock_timestamp

    texts = ["2024-01-02 03:04:05.1234567", "2024-01-02 03:04:05\n"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(wall_clock_timestamp(F.col("t"), StringType())).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5, 123456), None]
