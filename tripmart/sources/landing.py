"""Landing delivered raw months in the raw storage area, skipping months already there.

A month is present when the listing of the raw area holds a finished data file for it (object keys
such as ``raw/YYYY/MM/NAME.parquet``). A month that is not present is written unless every schema
generation that delivered rows for it has already landed them. Each generation lands in its own folder,
partitioned by ``source_year`` and ``source_month``, with its rows unchanged. Only committed
files count, and presence is tracked per generation, so a run that stopped part-way, even
between two generations' writes for the same month, lands exactly what is missing next time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.raw_checks import data_file_months, month_spine
from tripmart.sources.raw import month_filter
from tripmart.sources.storage import ensure_checkpoint_dir, path_exists


def list_landed_files(spark: SparkSession, landing_root: str, generations: list[str]) -> DataFrame:
    """Committed data files below ``landing_root`` as listing keys ``raw/source_year=Y/...``.

    Spark's file listing skips names starting with ``_`` or ``.``, so unfinished uploads
    under ``_temporary`` and checksum files never appear.
    """
    parts = []
    for gen in generations:
        folder = f"{landing_root.rstrip('/')}/{gen}"
        if not path_exists(spark, folder):
            continue
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path")
        rel = F.regexp_extract(F.col("path"), r"/(source_year=[^/]+/source_month=[^/]+/[^/]+)$", 1)
        parts.append(files.select(F.concat(F.lit("raw/"), rel).alias("path")).where(rel != ""))
    out = spark.createDataFrame([], "path string")
    for part in parts:
        out = out.unionByName(part)
    return out


def delivered_rows(generations: Mapping[str, DataFrame]) -> DataFrame:
    """Delivered raw rows per (year, month) of their file period, over all generations."""
    return delivered_by_generation(generations).groupBy("year", "month").agg(
        F.sum("n").cast("bigint").alias("delivered_rows")
    )


def delivered_by_generation(generations: Mapping[str, DataFrame]) -> DataFrame:
    """Delivered raw rows per (generation, year, month)."""
    out = None
    for name, raw in generations.items():
        counts = raw.groupBy(F.col("source_year").alias("year"), F.col("source_month").alias("month")).agg(
            F.count(F.lit(1)).alias("n")
        )
        counts = counts.withColumn("generation", F.lit(name))
        out = counts if out is None else out.unionByName(counts)
    return out


def landed_by_generation(spark: SparkSession, landing_root: str, generations: list[str]) -> DataFrame:
    """(generation, year, month) of every month with a committed file in the landing folder."""
    out = spark.createDataFrame([], "generation string, year int, month int")
    for gen in generations:
        months = data_file_months(list_landed_files(spark, landing_root, [gen])).distinct()
        out = out.unionByName(months.select(F.lit(gen).alias("generation"), "year", "month"))
    return out


def landing_plan(spine: DataFrame, delivered: DataFrame, landed: DataFrame, listing: DataFrame) -> DataFrame:
    """Per (generation, month) of the spine with delivered rows: whether it must be landed.

    A generation's month is pending when the external listing does not hold the month and the
    generation's landing folder has no committed file for it, so a run that stopped between
    two generations' writes completes the month on the next run.
    """
    external = data_file_months(listing).select("year", "month").distinct().withColumn("external", F.lit(True))
    done = landed.withColumn("done", F.lit(True))
    rows = delivered.join(spine, ["year", "month"], "left_semi").where(F.col("n") > 0)
    joined = rows.join(external, ["year", "month"], "left").join(done, ["generation", "year", "month"], "left")
    satisfied = F.coalesce(F.col("external"), F.lit(False)) | F.coalesce(F.col("done"), F.lit(False))
    return joined.select("generation", "year", "month", "n", (~satisfied).alias("pending"))


def landing_status(spine: DataFrame, plan: DataFrame, listing: DataFrame) -> DataFrame:
    """Per spine month: delivered rows and ``present``, ``landed`` or ``missing``.

    ``present``: the listing holds a data file of the month; ``landed``: it does not, but rows
    were delivered and now lie in the raw area; ``missing``: neither. Files that earlier runs
    landed do not count, so a rerun reports the same until the listing records them.
    """
    rows = plan.groupBy("year", "month").agg(F.sum("n").cast("bigint").alias("delivered_rows"))
    listed = data_file_months(listing).select("year", "month").distinct().withColumn("listed", F.lit(True))
    joined = spine.join(rows, ["year", "month"], "left").join(listed, ["year", "month"], "left")
    delivered = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("bigint")
    status = F.when(F.col("listed"), F.lit("present")).when(delivered > 0, F.lit("landed")).otherwise(F.lit("missing"))
    return joined.select(F.col("year").cast("int"), F.col("month").cast("int"), delivered.alias("delivered_rows"), status.alias("status"))


def land_raw_months(
    spark: SparkSession,
    generations: Mapping[str, DataFrame],
    listing: DataFrame,
    landing_root: str,
    first: str,
    last: str,
) -> DataFrame:
    """Land each absent month of ``first``..``last`` and return each month's status.

    The landing plan (which generation's months are pending) is checkpointed before anything
    is written, so it does not see files this run adds. Only pending
    (generation, month) pairs are written; present months are never rewritten.
    """
    ensure_checkpoint_dir(spark)
    spine = month_spine(spark, first, last)
    names = list(generations)
    ext = listing.select("path")
    landed = landed_by_generation(spark, landing_root, names)
    plan = landing_plan(spine, delivered_by_generation(generations), landed, ext).checkpoint(eager=True)
    status = landing_status(spine, plan, ext).checkpoint(eager=True)
    # At most one row per generation and requested month.
    pending = [(r.generation, r.year, r.month) for r in plan.where("pending").select("generation", "year", "month").collect()]
    for gen, raw in generations.items():
        months = [(y, m) for g, y, m in pending if g == gen]
        if not months:
            continue
        # A predicate on the stored period, so the scan reads only the months being landed.
        rows = raw.where(month_filter(months))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("source_year", "source_month")
            .parquet(f"{landing_root.rstrip('/')}/{gen}")
        )
    return status
