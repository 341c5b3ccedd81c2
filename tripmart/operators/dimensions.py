"""Fact and dimensions of the trip star.

The fact's foreign keys are computed from trip values (day of year, hour and weekday, codes),
so building the fact needs no lookup join; codes a dimension lacks stay in the fact and are
reported by the audit. Dimensions are small by construction: 7 payment codes, 168 hour-weekday
keys, one row per zone, 365 or 366 days per year covered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.functions import date_attributes, date_key, part_of_day, time_key


def fact_trips(staged: DataFrame) -> DataFrame:
    """One fact row per staged trip: date and time keys plus renamed and copied columns."""
    with_keys = staged.withColumns(
        {
            "pickup_date_id": date_key(F.col(settings.PICKUP)),
            "pickup_time_id": time_key(F.col("pickup_hour"), F.col("pickup_dayofweek")),
        }
    )
    return with_keys.select(*[F.col(src).alias(name) for name, src in settings.FACT_COLUMNS])


def dim_date(years: DataFrame, year_col: str = "year") -> DataFrame:
    """One row per day of every year in ``years`` (a DataFrame with a year column)."""
    distinct_years = years.select(F.col(year_col).cast("int").alias("y")).where(F.col("y").isNotNull()).distinct()
    days = distinct_years.select(
        F.explode(F.sequence(F.make_date("y", F.lit(1), F.lit(1)), F.make_date("y", F.lit(12), F.lit(31)))).alias("d")
    )
    attrs = date_attributes(F.col("d"))
    return days.select(*[attrs[f.name].cast(f.dataType).alias(f.name) for f in settings.DIM_DATE_SCHEMA.fields])


def dim_date_for_years(spark: SparkSession, years: list[int]) -> DataFrame:
    """The date dimension for an explicit list of calendar years."""
    return dim_date(spark.createDataFrame([(int(y),) for y in years], "year int"))


def dim_time(spark: SparkSession) -> DataFrame:
    """Every hour (0-23) and weekday (1 Sunday to 7 Saturday): 168 rows."""
    # 168 rows: one partition, so the written dimension is one file.
    base = spark.range(0, 24 * 7, 1, numPartitions=1).select(
        (F.col("id") / 7).cast("int").alias("hour"), (F.col("id") % 7 + 1).cast("int").alias("day_of_week")
    )
    return base.select(
        time_key(F.col("hour"), F.col("day_of_week")).cast("int").alias("time_key"),
        "hour",
        "day_of_week",
        part_of_day(F.col("hour")).alias("part_of_day"),
    )


def dim_location(zones: DataFrame) -> DataFrame:
    """One row per zone lookup row: integer key (null if not a whole int), borough and zone as stored."""
    return zones.select(
        F.col("LocationID").try_cast("int").alias("location_key"),
        F.col("Borough").alias("borough"),
        F.col("Zone").alias("zone"),
    )


def dim_payment(spark: SparkSession) -> DataFrame:
    """The seven payment codes with their labels; ``is_cash`` is 1 only for cash."""
    pairs: list[Column] = []
    for code, label in settings.PAYMENT_TYPES.items():
        pairs.extend([F.lit(code), F.lit(label)])
    entries = spark.range(0, 1, 1, numPartitions=1).select(F.explode(F.create_map(*pairs)).alias("code", "label"))
    return entries.select(
        F.col("code").cast("int").alias("payment_key"),
        F.col("code").cast("int").alias("payment_type_id"),
        F.col("label").alias("payment_type"),
        (F.col("code") == settings.CASH_PAYMENT_CODE).cast("int").alias("is_cash"),
    )


def location_roles(zones: DataFrame) -> DataFrame:
    """One lookup row per location key, for joining a zone id to its names.

    When several lookup rows share a key, the one with the smallest LocationID text wins.
    The result has at most one row per key and at most as many rows as the lookup.
    """
    keyed = zones.select(
        F.col("LocationID").try_cast("int").alias("location_key"),
        F.struct(F.col("LocationID").alias("text_id"), F.col("Borough").alias("borough"), F.col("Zone").alias("zone")).alias("z"),
    ).where(F.col("location_key").isNotNull())
    best = keyed.groupBy("location_key").agg(F.min("z").alias("z"))
    return best.select("location_key", "z.borough", "z.zone")
