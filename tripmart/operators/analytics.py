"""Analyses over the trip star and the staged trips.

Each function takes the fact (and, where needed, dimensions) and returns a small aggregate.
Aggregations combine on the map side before their shuffle, so a hot pickup zone costs no more
than any other group. Dimensions reach the fact by broadcast; the date dimension is not joined
at all, because its attributes are a function of (year, date_key).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.functions import code_label, date_attributes
from tripmart.operators.joins import sized_broadcast

# Sizes of the dimensions this module joins by construction (see ``dimensions``).
TIME_DIM_ROWS = 24 * 7
PAYMENT_DIM_ROWS = len(settings.PAYMENT_TYPES)


def _dbl(col: Column) -> Column:
    return col.cast("double")


def date_of_key(year: Column, key: Column) -> Column:
    """The date with day-of-year ``key`` in ``year``; null when the year has no such day."""
    first = F.make_date(year, F.lit(1), F.lit(1))
    days_in_year = F.dayofyear(F.make_date(year, F.lit(12), F.lit(31)))
    return F.when((key >= 1) & (key <= days_in_year), F.date_add(first, key - 1))


def star_join(fact: DataFrame, dim_time: DataFrame, dim_payment: DataFrame, locations: DataFrame) -> DataFrame:
    """The fact with its date, time, payment and both location roles; one row per fact row.

    Unmatched or null keys give nulls for that dimension. ``locations`` is
    ``dimensions.location_roles`` (one row per key). Date attributes are computed from
    (year, pickup_date_id) and equal a join with the date dimension of the fact's years.
    """
    loc = sized_broadcast(locations)
    pu = loc.select(
        F.col("location_key").alias("pu_key"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone")
    )
    do = loc.select(
        F.col("location_key").alias("do_key"), F.col("borough").alias("dropoff_borough"), F.col("zone").alias("dropoff_zone")
    )
    tdim = sized_broadcast(dim_time.select(F.col("time_key"), "part_of_day"), known_rows=TIME_DIM_ROWS)
    pdim = sized_broadcast(dim_payment.select(F.col("payment_key"), "payment_type", "is_cash"), known_rows=PAYMENT_DIM_ROWS)
    full_date = date_of_key(F.col("year"), F.col("pickup_date_id"))
    joined = (
        fact.join(tdim, fact["pickup_time_id"] == tdim["time_key"], "left")
        .join(pdim, fact["payment_type_id"] == pdim["payment_key"], "left")
        .join(pu, fact["pickup_location_id"] == pu["pu_key"], "left")
        .join(do, fact["dropoff_location_id"] == do["do_key"], "left")
        .withColumn("full_date", full_date)
    )
    return joined.select(
        "trip_id",
        "year",
        "month",
        "full_date",
        date_attributes(F.col("full_date"))["day_name"].alias("day_name"),
        "part_of_day",
        "payment_type",
        "is_cash",
        "pickup_borough",
        "pickup_zone",
        "dropoff_borough",
        "dropoff_zone",
        "revenue",
        "total_amount",
    )


def with_time_parts(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """The fact with ``hour``, ``day_of_week`` and ``part_of_day`` from the time dimension."""
    tdim = sized_broadcast(dim_time.select("time_key", "hour", "day_of_week", "part_of_day"), known_rows=TIME_DIM_ROWS)
    return fact.join(tdim, fact["pickup_time_id"] == tdim["time_key"], "left").drop("time_key")


def with_pickup_place(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """The fact with ``pickup_borough`` and ``pickup_zone`` (null when the zone is unknown)."""
    pu = sized_broadcast(locations).select(
        F.col("location_key").alias("pu_key"), F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone")
    )
    return fact.join(pu, fact["pickup_location_id"] == pu["pu_key"], "left").drop("pu_key")


def trip_volume_trend(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Trips and revenue per (year, month, part_of_day)."""
    return (
        with_time_parts(fact, dim_time)
        .groupBy("year", "month", "part_of_day")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(_dbl(F.col("revenue"))).alias("revenue"))
    )


def fare_analysis(fact: DataFrame, dim_payment: DataFrame) -> DataFrame:
    """Fare level, tip rate and fare per mile per payment code (null code included)."""
    agg = fact.groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_dbl(F.col("fare_amount"))).alias("total_fare"),
        F.avg(_dbl(F.col("fare_amount"))).alias("avg_fare"),
        F.avg(_dbl(F.col("tip_rate"))).alias("avg_tip_rate"),
        F.avg(_dbl(F.col("fare_per_mile"))).alias("avg_fare_per_mile"),
    )
    return agg.select(
        "payment_type_id",
        code_label(F.col("payment_type_id"), settings.PAYMENT_TYPES).alias("payment_type_name"),
        "trips",
        "total_fare",
        "avg_fare",
        "avg_tip_rate",
        "avg_fare_per_mile",
    )


def location_patterns(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips and revenue per (pickup borough, dropoff borough); unknown zones give null."""
    loc = sized_broadcast(locations)
    pu = loc.select(F.col("location_key").alias("pu_key"), F.col("borough").alias("pickup_borough"))
    do = loc.select(F.col("location_key").alias("do_key"), F.col("borough").alias("dropoff_borough"))
    joined = fact.join(pu, fact["pickup_location_id"] == pu["pu_key"], "left").join(
        do, fact["dropoff_location_id"] == do["do_key"], "left"
    )
    return joined.groupBy("pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(_dbl(F.col("revenue"))).alias("revenue")
    )


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """Per month: trips, revenue, average fare, distance and duration, and the card share."""
    return fact.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_dbl(F.col("revenue"))).alias("revenue"),
        F.avg(_dbl(F.col("fare_amount"))).alias("avg_fare"),
        F.avg(_dbl(F.col("trip_distance"))).alias("avg_distance"),
        F.avg(_dbl(F.col("trip_duration_minutes"))).alias("avg_duration"),
        (F.count_if(F.col("payment_type_id") == settings.CREDIT_PAYMENT_CODE) / F.count(F.lit(1))).alias("credit_share"),
    )


def vendor_monthly_summary(fact: DataFrame) -> DataFrame:
    """Per (year, month, vendor): trips, revenue and mean speed."""
    return fact.groupBy("year", "month", "vendor_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(_dbl(F.col("revenue"))).alias("revenue"),
        F.avg(_dbl(F.col("avg_speed_mph"))).alias("avg_speed_mph"),
    )


def tip_rate_by_hour(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Card trips per pickup hour: count, mean tip rate and the share with a tip."""
    card = fact.where(F.col("payment_type_id") == settings.CREDIT_PAYMENT_CODE)
    return (
        with_time_parts(card, dim_time)
        .where(F.col("hour").isNotNull())
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(_dbl(F.col("tip_rate"))).alias("avg_tip_rate"),
            (F.count_if(F.col("tip_amount") > 0) / F.count(F.lit(1))).alias("tipped_share"),
        )
    )


def speed_by_borough(fact: DataFrame, dim_time: DataFrame, locations: DataFrame) -> DataFrame:
    """Mean speed and duration per (pickup borough, part of day)."""
    joined = with_pickup_place(with_time_parts(fact, dim_time), locations)
    return joined.groupBy("pickup_borough", "part_of_day").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(_dbl(F.col("avg_speed_mph"))).alias("avg_speed_mph"),
        F.avg(_dbl(F.col("trip_duration_minutes"))).alias("avg_duration"),
    )


def hourly_zone_demand(fact: DataFrame, dim_time: DataFrame) -> DataFrame:
    """Trips, mean duration and revenue per (pickup zone, weekday, hour)."""
    return (
        with_time_parts(fact, dim_time)
        .groupBy("pickup_location_id", "day_of_week", "hour")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.avg(_dbl(F.col("trip_duration_minutes"))).alias("avg_duration"),
            F.sum(_dbl(F.col("revenue"))).alias("revenue"),
        )
    )


def top_pickup_zones(fact: DataFrame, locations: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` pickup zones by revenue (rounded to cents) in each month, with names.

    The ranking window runs over the per-month zone aggregates, which hold at most one row
    per zone and month.
    """
    per_zone = fact.groupBy("year", "month", "pickup_location_id").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(_dbl(F.col("revenue"))).alias("revenue")
    )
    rank_window = Window.partitionBy("year", "month").orderBy(
        F.round(F.col("revenue"), 2).desc_nulls_last(), F.col("pickup_location_id").asc_nulls_last()
    )
    ranked = per_zone.withColumn("rank", F.row_number().over(rank_window)).where(F.col("rank") <= top)
    named = with_pickup_place(ranked, locations)
    return named.select(
        "year", "month", F.col("rank").cast("int"), "pickup_location_id", "pickup_zone", "trips", "revenue"
    )


def zone_pair_trips(fact: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` busiest (pickup zone, dropoff zone) pairs over all trips."""
    pairs = fact.groupBy("pickup_location_id", "dropoff_location_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(_dbl(F.col("fare_amount"))).alias("avg_fare"),
        F.avg(_dbl(F.col("trip_duration_minutes"))).alias("avg_duration"),
    )
    order = [
        F.col("trips").desc(),
        F.col("pickup_location_id").asc_nulls_last(),
        F.col("dropoff_location_id").asc_nulls_last(),
    ]
    # A global top-k: each task keeps its best rows, only those meet in the final merge.
    best = pairs.orderBy(*order).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "pickup_location_id", "dropoff_location_id", "trips", "avg_fare", "avg_duration")


def month_index(year: Column, month: Column) -> Column:
    return year * 12 + (month - 1)


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Trips and revenue per month with the change from the previous calendar month.

    The previous month is found by joining the monthly aggregate to itself shifted by one
    month, so a gap month gives null rather than reaching further back.
    """
    monthly = fact.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(_dbl(F.col("revenue"))).alias("revenue")
    )
    cur = monthly.withColumn("idx", month_index(F.col("year"), F.col("month")))
    prev = monthly.select(
        (month_index(F.col("year"), F.col("month")) + 1).alias("idx"),
        F.col("trips").alias("prev_trips"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = cur.join(prev, "idx", "left")
    return joined.select(
        "year",
        "month",
        "trips",
        "revenue",
        (F.col("trips") - F.col("prev_trips")).alias("trips_change"),
        F.try_divide(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue")).alias("revenue_change_pct"),
    )


def daily_trip_series(fact: DataFrame, window_days: int = 7) -> DataFrame:
    """Trips and revenue per pickup date, with the trailing mean of trips over ``window_days``.

    Each day's count is spread to the ``window_days`` dates it contributes to and summed, so
    the trailing sum is an ordinary aggregate (dates without trips count as zero) and no
    window runs over the whole series in one task.
    """
    dated = fact.select(date_of_key(F.col("year"), F.col("pickup_date_id")).alias("pickup_date"), "revenue")
    daily = dated.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(_dbl(F.col("revenue"))).alias("revenue")
    )
    spread = daily.select(
        F.explode(F.sequence(F.col("pickup_date"), F.date_add(F.col("pickup_date"), window_days - 1))).alias("pickup_date"),
        F.col("trips").alias("t"),
    )
    trailing = spread.groupBy("pickup_date").agg((F.sum("t") / F.lit(float(window_days))).alias("trips_7d_avg"))
    return daily.join(trailing, "pickup_date", "left").select("pickup_date", "trips", "revenue", "trips_7d_avg")


def approx_distinct_trips(keyed_raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact raw rows and an estimate of distinct ``trip_id`` per source month (HyperLogLog++)."""
    return keyed_raw.groupBy("source_year", "source_month").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct("trip_id", rsd).cast("double").alias("approx_trips"),
    )


def fare_quantiles_by_payment(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact trips and approximate 50th, 90th and 99th percentiles of fare per mile per code."""
    q = F.percentile_approx(_dbl(F.col("fare_per_mile")), [0.5, 0.9, 0.99], accuracy)
    agg = fact.groupBy("payment_type_id").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return agg.select(
        "payment_type_id",
        "trips",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Raw rows whose pickup month differs from their file's month, per file and pickup month."""
    stamped = raw.select(
        "source_year",
        "source_month",
        F.year(settings.PICKUP).alias("pickup_year"),
        F.month(settings.PICKUP).alias("pickup_month"),
        settings.PICKUP,
    )
    stray = stamped.where(
        (F.col("pickup_year") != F.col("source_year")) | (F.col("pickup_month") != F.col("source_month"))
    )
    return stray.groupBy("source_year", "source_month", "pickup_year", "pickup_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(settings.PICKUP).alias("min_pickup"),
        F.max(settings.PICKUP).alias("max_pickup"),
    )


def duplicate_report(valid: DataFrame) -> DataFrame:
    """Per (year, month): valid rows, distinct trips, copies removed, exact repeats and repeated keys.

    ``valid`` holds the rows that passed the filters, with ``trip_id``. Exact repeats compare
    all 21 raw columns with null equal to null (grouping treats nulls as equal). The rows are read
    once: counted per whole row, then per key, then per month.
    """
    per_row = valid.groupBy("year", "month", "trip_id", *settings.RAW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = per_row.groupBy("year", "month", "trip_id").agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"))
    keys = per_key.groupBy("year", "month").agg(
        F.sum("copies").alias("valid_rows"),
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("copies") > 1).alias("keys_with_copies"),
        F.sum("distinct_rows").alias("distinct_rows"),
    )
    return keys.select(
        "year",
        "month",
        F.col("valid_rows").cast("bigint"),
        "trips",
        (F.col("valid_rows") - F.col("trips")).cast("bigint").alias("removed"),
        (F.col("valid_rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
        "keys_with_copies",
    )


def staged_month_summary(raw_counts: DataFrame, fact: DataFrame) -> DataFrame:
    """Per source month: delivered raw rows, staged trips, the kept share and staged revenue.

    ``raw_counts`` holds (source_year, source_month, rows) of the delivered raw rows. A staged
    trip's pickup month is its file's month, so the fact's (year, month) lines up with it.
    """
    staged = fact.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("staged_trips"), F.sum(_dbl(F.col("revenue"))).alias("revenue")
    )
    raw = raw_counts.select(F.col("source_year").alias("year"), F.col("source_month").alias("month"), F.col("rows").alias("raw_rows"))
    joined = raw.join(staged, ["year", "month"], "left")
    trips = F.coalesce(F.col("staged_trips"), F.lit(0)).cast("bigint")
    return joined.select(
        "year",
        "month",
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        trips.alias("staged_trips"),
        (trips / F.col("raw_rows")).alias("kept_share"),
        "revenue",
    )


def payment_mix_by_borough(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Trips per pickup borough and payment label, with each label's share of the borough."""
    joined = with_pickup_place(fact, locations).withColumn(
        "payment_type_name", code_label(F.col("payment_type_id"), settings.PAYMENT_TYPES)
    )
    counts = joined.groupBy("pickup_borough", "payment_type_name").agg(F.count(F.lit(1)).alias("trips"))
    # The window runs over the aggregate: at most one row per borough and payment label.
    borough_trips = F.sum("trips").over(Window.partitionBy("pickup_borough"))
    return counts.select("pickup_borough", "payment_type_name", "trips", (F.col("trips") / borough_trips).alias("share"))
