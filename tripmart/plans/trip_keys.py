"""Integer trip keys that survive new months.

The keys lie in a stored table to which every run adds a part of its own. A part counts only once
its mark is set, so a run that stops leaves nothing behind that a later run could build on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.operators.fingerprints import FINGERPRINT, fingerprints
from tripmart.sources import sinks
from tripmart.sources.storage import ensure_checkpoint_dir, file_names, mark

KEY_SCHEMA = "trip_id string, year int, month int, trip_seq bigint"


def _complete_parts(spark: SparkSession, table: str) -> int:
    """Parts 0 to n - 1 of the key table are complete; returns n."""
    return sum(name.endswith(".complete") for name in file_names(spark, table))


def trip_keys(spark: SparkSession, table: str) -> DataFrame:
    """The stored key of every trip numbered so far."""
    parts = [f"{table}/part-{k}" for k in range(_complete_parts(spark, table))]
    return spark.read.schema(KEY_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], KEY_SCHEMA)


def _open_months(trips: DataFrame, known: DataFrame) -> DataFrame:
    """The trips of all months but those whose trips are exactly the ones numbered before."""
    columns = ["trip_id", *settings.PERIOD]
    now, before = (fingerprints(side.select(*columns), settings.PERIOD) for side in (trips, known))
    # One row per month.
    same = now.join(before, [*settings.PERIOD, *FINGERPRINT]).select(*settings.PERIOD).checkpoint(eager=True)
    return trips.select(*columns).join(F.broadcast(same), settings.PERIOD, "left_anti")


def extend_trip_keys(spark: SparkSession, trips: DataFrame, table: str) -> DataFrame:
    """Number the ``trips`` (``trip_id``, ``year``, ``month``) that the key table at ``table`` lacks.

    Trips that have a number keep it. The others get the numbers after the highest stored one,
    without gaps, in the order of their ids; a repeated ``trip_id`` counts once. Returns the whole
    key table. A repeated run adds nothing, and after a stop the next run starts from the same
    highest number. Two runs must not extend one table at the same time. Months that hold the same
    trips as before, as their fingerprints tell, are not compared trip by trip.
    """
    ensure_checkpoint_dir(spark)
    known = trip_keys(spark, table)
    highest = known.agg(F.max("trip_seq")).first()[0] or 0
    part = _complete_parts(spark, table)
    offered = _open_months(trips, known).where("trip_id is not null")
    if offered.isEmpty():
        return known
    # One shuffle finds repeats and known trips and puts the rest in order.
    both = offered.withColumn("known", F.lit(False)).unionByName(known.select("trip_id", *settings.PERIOD, F.lit(True).alias("known")))
    per_trip = both.repartitionByRange("trip_id").groupBy("trip_id")
    found = per_trip.agg(F.min("year").alias("year"), F.min("month").alias("month"), F.bool_or("known").alias("known"))
    new = found.where("not known").drop("known").sortWithinPartitions("trip_id").withColumn("place", F.monotonically_increasing_id())
    # Stored first: places are fixed only then. They count from 0 in every task, whose number stands above bit 33.
    new.write.mode("overwrite").option("compression", sinks.COMPRESSION).parquet(f"{table}/new-{part}")
    new = spark.read.schema(new.schema).parquet(f"{table}/new-{part}").withColumn("task", F.shiftright("place", 33))
    counts = new.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    # One row per task.
    before = F.coalesce(F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = new.join(F.broadcast(counts.select("task", before.alias("before"))), "task")
    number = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1 + highest
    numbered = placed.select("trip_id", "year", "month", number.alias("trip_seq"))
    numbered.write.mode("overwrite").option("compression", sinks.COMPRESSION).parquet(f"{table}/part-{part}")
    mark(spark, f"{table}/part-{part}.complete")
    return trip_keys(spark, table)
