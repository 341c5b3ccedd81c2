"""Repairing a stored trip fact whose keys fail the audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField, StructType

from tripmart import settings
from tripmart.operators.analytics import date_of_key
from tripmart.plans.common import curated
from tripmart.sources import sinks
from tripmart.sources.storage import new_run_root


def _preferred(fact: DataFrame) -> list[Column]:
    """Highest total first, then the highest of each other column; null and NaN last."""
    first = ["total_amount", *[c for c in fact.columns if c not in ("total_amount", "trip_id")]]
    floats = {f.name for f in fact.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    return [(F.when(~F.isnan(c), F.col(c)) if c in floats else F.col(c)).desc_nulls_last() for c in first]


def repair_fact(fact: DataFrame) -> DataFrame:
    """``fact`` with ``reason``: null for the rows to keep, else why the row is taken out.

    ``null_key``: no trip key; ``other_month``: the date key lies in another month;
    ``duplicate``: another row of the trip is preferred, in whatever month.
    """
    day = date_of_key(F.col("year"), F.col("pickup_date_id"))
    reason = F.when(F.col("trip_id").isNull(), "null_key").when(F.month(day) != F.col("month"), "other_month")
    tagged = fact.withColumn("reason", reason)
    ranked = tagged.where("reason is null").withColumn("copy", F.row_number().over(Window.partitionBy("trip_id").orderBy(*_preferred(fact))))
    kept = ranked.withColumn("reason", F.when(F.col("copy") > 1, F.lit("duplicate"))).drop("copy")
    return tagged.where("reason is not null").unionByName(kept)


def repair_curated(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the repaired fact and the rows taken out under ``root``; returns the repaired fact.

    Both tables are replaced whole, so a month that lost all its rows is gone from the fact.
    """
    root = root or new_run_root(spark, "repair_curated")
    fact = curated(spark, data_dir)
    with_reason = StructType([*fact.schema.fields, StructField("reason", StringType())])
    repair_fact(fact).write.mode("overwrite").option("compression", sinks.COMPRESSION).parquet(f"{root}/tagged")
    tagged = sinks.read_back(spark, f"{root}/tagged", with_reason)
    for name, rows in (("quarantine", tagged.where("reason is not null")), ("fact_trips", tagged.where("reason is null").drop("reason"))):
        rows.hint("rebalance", *settings.PERIOD).write.mode("overwrite").options(partitionOverwriteMode="static", compression=sinks.COMPRESSION).partitionBy(
            *settings.PERIOD
        ).parquet(f"{root}/{name}")
    return sinks.read_back(spark, f"{root}/fact_trips", fact.schema)
