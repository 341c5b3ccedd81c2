"""Taking in months that are delivered again, and telling which trips that changed.

The stored staging is split by month and, inside a month, by the first characters of the trip key.
A delivery rewrites only the slices that hold a changed trip. What it changes is computed and stored
before staging is touched, so a repeated run completes a stopped one with the same result.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart import settings
from tripmart.operators import cleaning
from tripmart.operators.fingerprints import FINGERPRINT, fingerprints
from tripmart.operators.joins import sized_broadcast
from tripmart.sources import sinks
from tripmart.sources.raw import month_filter
from tripmart.sources.storage import ensure_checkpoint_dir, file_names, mark, path_exists

SLICE = [*settings.PERIOD, "slice"]
SLICED_SCHEMA = StructType([*settings.STAGING_SCHEMA.fields, StructField("slice", StringType())])
CHANGE_SCHEMA = (
    "trip_id string, change string, year int, month int, fare_before float, total_before float, fare_after float, total_after float"
)
MONTH_SCHEMA = "source_year int, source_month int, rows bigint, sum_a decimal(38,0), sum_b decimal(38,0), status string"


class LandedRowsDiffer(RuntimeError):
    """Raised before staging is touched when landed months do not hold the rows delivered."""


def delivered_months(spark: SparkSession, root: str, delivery: int) -> DataFrame:
    """The fingerprint of every month after ``delivery``, and whether it was ``new``, ``changed``, ``same`` or ``absent`` in it."""
    return spark.read.schema(MONTH_SCHEMA).parquet(f"{root}/months-{delivery}")


def _compare_months(spark: SparkSession, raw: DataFrame, root: str, before: int | None) -> DataFrame:
    now = fingerprints(raw, settings.SOURCE_PERIOD)
    known = spark.createDataFrame([], MONTH_SCHEMA) if before is None else delivered_months(spark, root, before)
    known = known.select(*settings.SOURCE_PERIOD, F.struct(*FINGERPRINT).alias("known"))
    both = now.select(*settings.SOURCE_PERIOD, F.struct(*FINGERPRINT).alias("now")).join(known, settings.SOURCE_PERIOD, "full")
    status = (
        F.when(F.col("now").isNull(), "absent").when(F.col("known").isNull(), "new").when(F.col("now") == F.col("known"), "same").otherwise("changed")
    )
    return both.select(*settings.SOURCE_PERIOD, F.coalesce("now", "known").alias("print"), status.alias("status")).select(
        *settings.SOURCE_PERIOD, *[F.col(f"print.{c}").alias(c) for c in FINGERPRINT], "status"
    )


def trip_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The trips whose staged rows differ between two staged tables: ``added``, ``removed`` or ``changed``."""
    # Whether two rows are the same shows in 128 bits of hash; Spark's hash passes over nulls, so where they stand is hashed too.
    columns = settings.STAGING_SCHEMA.fieldNames()
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in columns])
    hashes = [F.xxhash64(F.lit(salt), nulls, *columns).alias(f"hash_{salt}") for salt in (1, 2)]
    side = lambda staged: staged.select("trip_id", F.struct(*settings.PERIOD, "fare_amount", "total_amount", *hashes).alias("trip"))
    both = side(before).withColumnRenamed("trip", "old").join(side(after).withColumnRenamed("trip", "new"), "trip_id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    amounts = [F.col(f"{side}.{source}").alias(name) for side, source, name in (
        ("old", "fare_amount", "fare_before"), ("old", "total_amount", "total_before"),
        ("new", "fare_amount", "fare_after"), ("new", "total_amount", "total_after"),
    )]
    period = [F.coalesce(f"new.{c}", f"old.{c}").alias(c) for c in settings.PERIOD]
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("trip_id", change.alias("change"), *period, *amounts)


def apply_delivery(spark: SparkSession, raw: DataFrame, delivery: int, root: str, slice_chars: int = 1) -> DataFrame:
    """Bring the staged trips under ``root`` to what ``raw`` delivers; returns the trips that this changed.

    ``raw`` holds whole months of common-schema rows. Months whose rows are those of the last
    delivery, repeats counted, are left alone, as are months that ``raw`` does not hold. The others
    are landed, checked against the delivery, staged and compared with the stored trips. Only slices
    with a changed trip are rewritten; ``slice_chars`` (the same for every delivery) sets their
    number, 16 a month for one character. ``delivery`` numbers the deliveries from 1; a repeated run
    of one returns the same changes and completes what a stopped run left. Months are listed in
    ``delivered_months``.
    """
    ensure_checkpoint_dir(spark)
    changes, months, staged = (f"{root}/{name}-{delivery}" for name in ("changes", "months", "staged"))
    if not path_exists(spark, f"{changes}.complete"):
        earlier = [int(m[1]) for name in file_names(spark, root) if (m := re.fullmatch(r"delivery-(\d+)\.done", name)) and int(m[1]) < delivery]
        _compare_months(spark, raw, root, max(earlier, default=None)).coalesce(1).write.mode("overwrite").parquet(months)
        compared = delivered_months(spark, root, delivery)
        # One row per delivered month.
        due = [(r.source_year, r.source_month) for r in compared.where("status in ('new', 'changed')").collect()]
        landed = _land(spark, raw, compared, due, root)
        _write(cleaning.stage_by_month(landed), staged)
        after = sinks.read_back(spark, staged, settings.STAGING_SCHEMA)
        stored = path_exists(spark, f"{root}/staging")
        # Nothing is shuffled to compare trips with none.
        before = sinks.read_back(spark, f"{root}/staging", SLICED_SCHEMA).where(month_filter(due, *settings.PERIOD)) if stored else after.limit(0)
        _write(trip_changes(before, after), changes)
        mark(spark, f"{changes}.complete")
    found = spark.read.schema(CHANGE_SCHEMA).parquet(changes)
    if not path_exists(spark, f"{root}/delivery-{delivery}.done"):
        part = F.substring("trip_id", 1, slice_chars).alias("slice")
        # At most 16 ** slice_chars slices a month.
        touched = sized_broadcast(found.select(*settings.PERIOD, part).distinct().checkpoint(eager=True))
        rows = sinks.read_back(spark, staged, settings.STAGING_SCHEMA).select("*", part).join(touched, SLICE, "left_semi")
        # The staged files hold a month or two each, so they are cut into slices where they are read.
        sinks.write_partitioned(rows.select(*SLICED_SCHEMA.fieldNames()), f"{root}/staging", SLICE, rebalance=False)
        _empty_slices(spark, found, rows, f"{root}/staging", slice_chars)
        mark(spark, f"{root}/delivery-{delivery}.done")
    return found


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", sinks.COMPRESSION).parquet(path)


def _land(spark: SparkSession, raw: DataFrame, compared: DataFrame, due: list[tuple[int, int]], root: str) -> DataFrame:
    """Copy the months ``due`` to the raw folder of ``root`` and make sure that the copy holds the rows delivered."""
    if due:
        sinks.write_partitioned(raw.where(month_filter(due)), f"{root}/raw", settings.SOURCE_PERIOD)
    landed = sinks.read_back(spark, f"{root}/raw", raw.schema).where(month_filter(due))
    expected = compared.where("status in ('new', 'changed')").select(*settings.SOURCE_PERIOD, *FINGERPRINT)
    wrong = expected.join(fingerprints(landed, settings.SOURCE_PERIOD), [*settings.SOURCE_PERIOD, *FINGERPRINT], "left_anti").collect()
    if wrong:
        raise LandedRowsDiffer(", ".join(sorted(f"{r.source_year}-{r.source_month:02d}" for r in wrong)))
    return landed


def _empty_slices(spark: SparkSession, changes: DataFrame, rows: DataFrame, staging: str, slice_chars: int) -> None:
    """Overwrite the slices that lost all their trips with a file without rows."""
    part = F.substring("trip_id", 1, slice_chars).alias("slice")
    emptied = changes.select(*settings.PERIOD, part).distinct().join(rows.select(*SLICE).distinct(), SLICE, "left_anti")
    nothing = spark.createDataFrame([], StructType([f for f in settings.STAGING_SCHEMA.fields if f.name not in settings.PERIOD]))
    for row in emptied.collect():
        nothing.write.mode("overwrite").parquet(f"{staging}/year={row.year}/month={row.month}/slice={row.slice}")
