"""Small monthly summaries that can be merged, so that any range of months is answered from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from tripmart.operators import cleaning
from tripmart.plans.common import raw_common
from tripmart.sources import sinks
from tripmart.sources.storage import new_run_root

SKETCH_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("valid_rows", LongType()),
        StructField("trips", BinaryType()),
        StructField("fares", BinaryType()),
    ]
)
#: Distinct counts with a standard error of 0.8 percent (16 KB a month).
TRIP_SKETCH_LOG_SIZE = 14
#: Quantiles whose rank is off by less than 0.3 percent in 99 of 100 cases (about 50 KB a month).
FARE_SKETCH_SIZE = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sketch_months(valid: DataFrame) -> DataFrame:
    """Per month of ``valid`` (rows that passed the row rules, with ``trip_id``): rows, and sketches of trips and fares."""
    return valid.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("valid_rows"),
        F.hll_sketch_agg("trip_id", TRIP_SKETCH_LOG_SIZE).alias("trips"),
        F.kll_sketch_agg_double("fare_amount", FARE_SKETCH_SIZE).alias("fares"),
    )


def summarise_ranges(sketches: DataFrame) -> DataFrame:
    """Every range of stored months, from one month to another that is not earlier.

    ``valid_rows`` is exact; ``approx_trips`` estimates the distinct trips, and ``p50``, ``p90`` and
    ``p99`` are fares near those quantiles.
    """
    number = F.col("year") * 12 + F.col("month")
    months = sketches.withColumn("number", number)
    first = months.select(F.col("year").alias("first_year"), F.col("month").alias("first_month"), F.col("number").alias("first"))
    last = months.select(F.col("year").alias("last_year"), F.col("month").alias("last_month"), F.col("number").alias("last"))
    # A few hundred months at most; their sketches meet once per range.
    ranges = F.broadcast(first.join(F.broadcast(last), F.col("first") <= F.col("last")))
    merged = (
        months.join(ranges, F.col("number").between(F.col("first"), F.col("last")))
        .groupBy("first_year", "first_month", "last_year", "last_month")
        .agg(
            F.sum("valid_rows").alias("valid_rows"),
            F.hll_union_agg("trips").alias("trips"),
            F.kll_merge_agg_double("fares").alias("fares"),
        )
    )
    estimates = [F.kll_sketch_get_quantile_double("fares", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()]
    trips = F.hll_sketch_estimate("trips").cast("double").alias("approx_trips")
    return merged.select("first_year", "first_month", "last_year", "last_month", "valid_rows", trips, *estimates)


def month_range_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store one summary per month of valid raw rows under ``root``, and answer every range of months from them.

    Only the months present in the raw tables are replaced; others stored there still count.
    """
    path = f"{root or new_run_root(spark, 'month_range_summary')}/month_sketches"
    valid = cleaning.with_trip_id(cleaning.valid_in_period(raw_common(spark, data_dir)))
    sinks.write_partitioned(sketch_months(valid), path)
    return summarise_ranges(sinks.read_back(spark, path, SKETCH_SCHEMA))
