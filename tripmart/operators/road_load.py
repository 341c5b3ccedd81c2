"""How many trips are on the road at once, hour by hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.functions import wall_clock_micros, wall_clock_of_micros

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _hour_of(micros: Column) -> Column:
    return F.floor(micros / F.lit(HOUR)).cast("bigint")


def trips_under_way(trips: DataFrame) -> DataFrame:
    """Per clock hour with a trip on the road: the most trips at one moment, when first, and the minutes driven.

    ``trips`` needs a pickup before a dropoff; the pickup counts as on the road, the dropoff does
    not. A trip is cut at full hours, and each part adds one trip where it begins and takes one
    off where it ends. These steps are added up per moment, then per minute, and only the up to 60
    minutes of an hour meet in one place, so a busy hour is shared by many tasks.
    """
    ends = trips.select(wall_clock_micros(F.col(settings.PICKUP)).alias("start"), wall_clock_micros(F.col(settings.DROPOFF)).alias("stop"))
    parts = ends.where("start < stop").withColumn("hour", F.explode(F.sequence(_hour_of(F.col("start")), _hour_of(F.col("stop") - 1))))
    begin, end = F.greatest("start", F.col("hour") * HOUR), F.least("stop", (F.col("hour") + 1) * HOUR)
    up = F.struct(begin.alias("at"), F.lit(1).cast("bigint").alias("step"), (end - begin).alias("driven"))
    down = F.struct(end.alias("at"), F.lit(-1).cast("bigint").alias("step"), F.lit(0).cast("bigint").alias("driven"))
    steps = parts.select("hour", F.explode(F.when(end < (F.col("hour") + 1) * HOUR, F.array(up, down)).otherwise(F.array(up))).alias("part"))
    moments = steps.groupBy("hour", "part.at").agg(F.sum("part.step").alias("step"), F.sum("part.driven").alias("driven"))

    minute = F.floor(F.col("at") / F.lit(MINUTE)).alias("minute")
    within = Window.partitionBy("hour", "minute").orderBy("at")
    running = moments.select("*", minute).withColumn("level", F.sum("step").over(within))
    # The smallest of (-level, moment) is the highest level at its first moment.
    top = F.min(F.struct((-F.col("level")).alias("below"), "at"))
    minutes = running.groupBy("hour", "minute").agg(top.alias("top"), F.sum("step").alias("step"), F.sum("driven").alias("driven"))
    before = F.sum("step").over(Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1))
    shifted = minutes.withColumn("before", F.coalesce(before, F.lit(0)))
    peak = F.min(F.struct((F.col("top.below") - F.col("before")).alias("below"), F.col("top.at").alias("at")))
    hours = shifted.groupBy("hour").agg(peak.alias("peak"), F.sum("driven").alias("driven"))
    return hours.select(
        wall_clock_of_micros(F.col("hour") * HOUR).alias("hour_start"),
        (-F.col("peak.below")).alias("peak_trips"),
        wall_clock_of_micros(F.col("peak.at")).alias("peak_at"),
        (F.col("driven") / F.lit(float(MINUTE))).alias("road_minutes"),
    )
