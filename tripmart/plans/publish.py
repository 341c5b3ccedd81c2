"""Publishing months of the trip fact to readers who know the table by name.

Each publication is written to a folder of its own and audited there. A month goes live by pointing
the table's partition at the new files, which is one change in the catalog: a reader finds the old
month or the new one, never a mixture, also if the job stops. Replaced months keep their files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.operators.fingerprints import key_hashes
from tripmart.sources import catalog, sinks
from tripmart.sources.storage import ensure_checkpoint_dir, mark, path_exists


def month_keys(fact: DataFrame) -> DataFrame:
    """Per month of ``fact`` its rows, the rows without a trip key and the keys that occur more than once."""
    keys = fact.select("year", "month", *key_hashes("trip_id"))
    per_key = keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("n"))
    no_key = F.col("no_key")
    return per_key.groupBy("year", "month").agg(
        F.sum("n").alias("offered_rows"),
        F.coalesce(F.sum(F.when(no_key, F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count_if(~no_key & (F.col("n") > 1)).alias("repeated_keys"),
    )


def point_month(spark: SparkSession, table: str, year: int, month: int, publication_path: str) -> None:
    """Make ``table`` read the month from a publication's folder; also brings a replaced month back."""
    partition = f"PARTITION (year = {int(year)}, month = {int(month)})"
    location = f"{publication_path}/year={int(year)}/month={int(month)}".replace("'", "\\'")
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition} LOCATION '{location}'")
    spark.sql(f"ALTER TABLE {table} {partition} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def publish_months(spark: SparkSession, offered: DataFrame, publication: int, root: str, table: str) -> DataFrame:
    """Publish each month of ``offered`` whose trip keys are sound as partition of ``table``.

    A month fails if a trip key is null or occurs twice in it; it then changes nothing and holds up
    no other month. One row per offered month: ``publication``, ``year``, ``month``, ``offered_rows``,
    ``published``, and what a reader finds after it, ``live_rows`` and ``live_publication``. The
    reasons are kept under ``root`` beside the rows. ``publication`` names these rows: a repeated or
    resumed run reads those it stored, so new rows need a new number. The table is created if absent.
    """
    ensure_checkpoint_dir(spark)
    path = f"{root}/publication-{publication}"
    if not path_exists(spark, f"{path}.complete"):
        rows = offered.select(*settings.FACT_SCHEMA.fieldNames()).hint("rebalance", *settings.PERIOD)
        rows.write.mode("overwrite").options(partitionOverwriteMode="static", compression=sinks.COMPRESSION).partitionBy(
            *settings.PERIOD
        ).parquet(path)
        mark(spark, f"{path}.complete")
    reason = F.when(F.col("null_keys") > 0, "null_key").when(F.col("repeated_keys") > 0, "repeated_key")
    checked = month_keys(sinks.read_back(spark, path, settings.FACT_SCHEMA)).withColumn("reason", reason)
    checked.coalesce(1).write.mode("overwrite").parquet(f"{path}-checks")
    checked = spark.read.schema(checked.schema).parquet(f"{path}-checks")

    catalog.ensure_partitioned_table(spark, table, settings.FACT_SCHEMA, f"{root}/live")
    # One row per offered month.
    for row in checked.where("reason is null").select("year", "month").collect():
        point_month(spark, table, row.year, row.month, path)
    source = F.regexp_extract(F.col("_metadata.file_path"), r"/publication-(\d+)/", 1).cast("int")
    live = spark.table(table).groupBy("year", "month").agg(F.count(F.lit(1)).alias("live_rows"), F.max(source).alias("live_publication"))
    return (
        checked.join(live, ["year", "month"], "left")
        .select(
            F.lit(publication).alias("publication"),
            "year",
            "month",
            "offered_rows",
            F.col("reason").isNull().alias("published"),
            F.coalesce("live_rows", F.lit(0)).cast("bigint").alias("live_rows"),
            "live_publication",
        )
        .checkpoint(eager=True)
    )
