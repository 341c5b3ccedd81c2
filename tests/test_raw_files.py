"""Raw areas whose files differ in schema; all rows are made up."""

from __future__ import annotations

from tests.rows import raw_frame, row
from tripmart.plans import mixed_files, staging


def test_files_are_staged_by_their_own_schema(spark, scratch):
    rows = lambda **values: raw_frame(spark, [row(**values)]).coalesce(1).drop("source_year", "source_month")
    month = f"{scratch}/raw/2024/01"
    rows(VendorID=1).write.parquet(month)
    wide = rows(VendorID=2).selectExpr("*", "bigint(PULocationID) as zone", "string(tpep_pickup_datetime) as at").drop("PULocationID", "tpep_pickup_datetime")
    wide.withColumnsRenamed({"zone": "PULocationID", "at": "tpep_pickup_datetime"}).write.mode("append").parquet(month)
    rows(VendorID=6).drop("fare_amount", "extra").write.mode("append").parquet(month)
    rows(VendorID=7).drop("Airport_fee").write.mode("append").parquet(month)  # not needed for staging
    open(f"{month}/broken.parquet", "w").close()  # an upload without content
    rows().write.parquet(f"{scratch}/raw/2024/02/_temporary/0")  # a month with an unfinished upload only

    report = mixed_files.stage_mixed_files(spark, scratch, f"{scratch}/out")
    assert sorted(map(tuple, report.collect())) == [
        (2024, 1, "", "", 2, 2),
        (2024, 1, "", "PULocationID,tpep_pickup_datetime", 1, 1),
        (2024, 1, "extra,fare_amount", "", 1, 0),
    ]
    assert sorted(r.VendorID for r in spark.read.parquet(f"{scratch}/out/staging").collect()) == [1, 2, 7]
    held = spark.read.parquet(f"{scratch}/out/files").where("held_back").collect()
    assert [(r.missing_columns, "/raw/2024/01/" in r.path) for r in held] == [("extra,fare_amount", True)]
    assert mixed_files.stage_mixed_files(spark, scratch, f"{scratch}/none", months=[(2024, 2)]).count() == 0
    assert staging.stage_raw_files(spark, scratch, f"{scratch}/raw-only", months=[(2024, 2)]).count() == 0
