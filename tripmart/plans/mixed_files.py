"""Staging monthly files whose schemas differ, and holding back those that lack needed columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.operators import cleaning
from tripmart.sources import sinks
from tripmart.sources.raw import combine_generations, to_common_schema
from tripmart.sources.raw_area import RawFiles, read_raw_area
from tripmart.sources.storage import new_run_root

FILE_SCHEMA = "path string, missing_columns string, retyped_columns string, held_back boolean"
REPORT_SCHEMA = "year int, month int, missing_columns string, retyped_columns string, raw_rows bigint, accepted_trips bigint"


def delivery_report(groups: Iterable[RawFiles], spark: SparkSession) -> DataFrame:
    """Raw rows and accepted trips per month and kind of schema.

    ``accepted_trips`` counts the distinct trips that pass every row rule, 0 for files held back.
    """
    out = spark.createDataFrame([], REPORT_SCHEMA)
    keyed = None
    for files in groups:
        if files.missing_columns:
            tagged = files.rows.select(*settings.SOURCE_PERIOD, F.lit(None).cast("string").alias("trip_id"))
        else:
            checked = cleaning.with_trip_id(cleaning.with_filter_reason(to_common_schema(files.rows)))
            tagged = checked.select(*settings.SOURCE_PERIOD, F.when(F.col("reason").isNull(), F.col("trip_id")).alias("trip_id"))
        tagged = tagged.withColumns({"missing_columns": F.lit(files.missing_columns), "retyped_columns": F.lit(files.retyped_columns)})
        keyed = tagged if keyed is None else keyed.unionByName(tagged)
    if keyed is None:
        return out
    # Counted per trip first, so that no task gathers a month's trips.
    kind = [F.col("source_year").alias("year"), F.col("source_month").alias("month"), "missing_columns", "retyped_columns"]
    per_trip = keyed.groupBy(*kind, "trip_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_trip.groupBy("year", "month", "missing_columns", "retyped_columns").agg(
        F.sum("copies").alias("raw_rows"), F.count("trip_id").alias("accepted_trips")
    )


def stage_mixed_files(
    spark: SparkSession, area: str, root: str | None = None, months: Iterable[tuple[int, int]] | None = None
) -> DataFrame:
    """Stage the monthly files of the raw area ``area``, whatever schema each of them has.

    A file that lacks a column staging needs is held back; all others, of the same month too, are
    converted from their own types and staged under ``root``. ``files`` there lists every file with
    its missing and retyped columns and whether it was held back. Returns ``delivery_report``: raw
    rows and accepted trips per month and kind of schema. Months without files add nothing.
    """
    root = root or new_run_root(spark, "stage_mixed_files")
    groups = read_raw_area(spark, area, months)
    listed = [(path, g.missing_columns, g.retyped_columns, bool(g.missing_columns)) for g in groups for path in g.paths]
    spark.createDataFrame(listed, FILE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{root}/files")
    sound = [g.rows for g in groups if not g.missing_columns]
    if sound:
        sinks.write_partitioned(cleaning.stage_by_month(combine_generations(sound)), f"{root}/staging", rebalance=False)
    return delivery_report(groups, spark)
