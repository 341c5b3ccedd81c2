"""Jobs over a star as it lies in storage: auditing it and publishing its summary table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tripmart import settings
from tripmart.operators import audit, raw_checks
from tripmart.operators.analytics import TIME_DIM_ROWS
from tripmart.operators.joins import sized_broadcast
from tripmart.sources import sinks
from tripmart.sources.raw import month_filter
from tripmart.sources.storage import ensure_checkpoint_dir

STORED_RANGE = ("2022-01", "2024-12")
MART_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("part_of_day", StringType()),
        StructField("payment_type_id", IntegerType()),
        StructField("pickup_borough", StringType()),
        StructField("dropoff_borough", StringType()),
        StructField("trips", LongType()),
        *[StructField(name, DoubleType()) for name in ("revenue", "fares", "tips", "miles", "minutes")],
    ]
)


def stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact of the star that ``build_star`` keeps under ``root``."""
    return sinks.read_back(spark, f"{root}/fact_trips", settings.FACT_SCHEMA)


def audit_stored_star(
    spark: SparkSession,
    root: str,
    first: str = STORED_RANGE[0],
    last: str = STORED_RANGE[1],
    min_rows: int = settings.CURATED_MIN_ROWS,
    enforce: bool = False,
) -> DataFrame:
    """Every audit check for every expected or stored month of the star under ``root``.

    Fact and dimensions are read from storage. The report is complete before any decision; with
    ``enforce`` the job then raises one ``AuditFailed`` carrying every failed check.
    """
    ensure_checkpoint_dir(spark)
    dims = [spark.read.parquet(f"{root}/{name}") for name in ("dim_payment", "dim_location", "dim_time", "dim_date")]
    spine = raw_checks.month_spine(spark, first, last)
    report = audit.curated_audit(spine, stored_fact(spark, root), *dims, min_rows=min_rows).checkpoint(eager=True)
    if enforce:
        audit.enforce_audit(report)
    return report


def build_marts(spark: SparkSession, root: str, months: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Write the dashboard's summary of the star under ``root`` to ``trip_summary`` there.

    One row per month, part of day, payment type and pair of boroughs with trips, and their
    sums. Only ``months`` (all by default) are read and replaced. Returns the stored summary.
    """
    fact = stored_fact(spark, root)
    if months is not None:
        fact = fact.where(month_filter(months, "year", "month"))
    times = sized_broadcast(spark.read.parquet(f"{root}/dim_time").select("time_key", "part_of_day"), known_rows=TIME_DIM_ROWS)
    places = spark.read.parquet(f"{root}/dim_location").where("location_key is not null")
    boroughs = sized_broadcast(places.groupBy("location_key").agg(F.min_by("borough", F.struct("borough", "zone")).alias("borough")))
    pickup = boroughs.select(F.col("location_key").alias("pickup_location_id"), F.col("borough").alias("pickup_borough"))
    dropoff = boroughs.select(F.col("location_key").alias("dropoff_location_id"), F.col("borough").alias("dropoff_borough"))
    named = (
        fact.join(times.withColumnRenamed("time_key", "pickup_time_id"), "pickup_time_id", "left")
        .join(pickup, "pickup_location_id", "left")
        .join(dropoff, "dropoff_location_id", "left")
    )
    sums = {"revenue": "revenue", "fares": "fare_amount", "tips": "tip_amount", "miles": "trip_distance", "minutes": "trip_duration_minutes"}
    summary = named.groupBy("year", "month", "part_of_day", "payment_type_id", "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), *[F.sum(F.col(source).cast("double")).alias(name) for name, source in sums.items()]
    )
    sinks.write_partitioned(summary, f"{root}/trip_summary")
    return sinks.read_back(spark, f"{root}/trip_summary", MART_SCHEMA)
