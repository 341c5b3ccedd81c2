"""What a trip should have cost, learned from the trips of other months.

A metered fare is close to a flag-fall plus a price per mile and per minute, so each rate code gets
a least-squares line through distance and duration. Its sums are kept per month; a month's own line
adds up the sums of all months before and after it, so no fare ever takes part in its own estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.joins import sized_broadcast

#: Trips without a rate code are taken as metered by the standard tariff.
STANDARD_RATE = 1
#: Trips that a line of its own needs; rarer codes use the line through all codes.
MIN_TRIPS = 30
#: Trips to learn from lie within these bounds, since a broken meter or a mistyped fare would tilt the line.
MAX_MILES, MAX_FARE_PER_MILE = 60.0, 40.0
SPEED_MPH = (1.0, 80.0)

_SUMS = {
    "n": lambda d, m, f: F.lit(1.0),
    "d": lambda d, m, f: d,
    "m": lambda d, m, f: m,
    "f": lambda d, m, f: f,
    "dd": lambda d, m, f: d * d,
    "dm": lambda d, m, f: d * m,
    "mm": lambda d, m, f: m * m,
    "df": lambda d, m, f: d * f,
    "mf": lambda d, m, f: m * f,
}


def _plausible(miles: Column, minutes: Column, fare: Column) -> Column:
    speed = F.try_divide(miles * 60, minutes)
    return (miles < MAX_MILES) & speed.between(*SPEED_MPH) & (fare < MAX_FARE_PER_MILE * F.greatest(miles, F.lit(0.5)))


def _line() -> Column:
    """Base, price per mile and price per minute from the sums; null if they do not fix a line."""
    s = {name: F.col(name) for name in _SUMS} | {"n": F.nullif("n", F.lit(0.0))}
    dd, mm, dm = s["dd"] - s["d"] * s["d"] / s["n"], s["mm"] - s["m"] * s["m"] / s["n"], s["dm"] - s["d"] * s["m"] / s["n"]
    df, mf = s["df"] - s["d"] * s["f"] / s["n"], s["mf"] - s["m"] * s["f"] / s["n"]
    det = F.nullif(dd * mm - dm * dm, F.lit(0.0))
    mile, minute = (df * mm - mf * dm) / det, (mf * dd - df * dm) / det
    base = (s["f"] - mile * s["d"] - minute * s["m"]) / s["n"]
    # Where distance and duration hardly vary apart from each other, the division would only amplify rounding.
    usable = (s["n"] >= MIN_TRIPS) & (det > 1e-6 * dd * mm)
    return F.when(usable, F.struct(base.alias("base"), mile.alias("mile"), minute.alias("minute")))


def _of_other_months(sums: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """Per row of ``sums`` the totals over the same ``keys`` in all other months.

    Months before and after are added up apart. Taking a month off a grand total instead would
    leave the rounding of its own fares behind.
    """
    by_month = Window.partitionBy(*keys).orderBy("year", "month")
    before, after = by_month.rowsBetween(Window.unboundedPreceding, -1), by_month.rowsBetween(1, Window.unboundedFollowing)
    return sums.select(
        "year", "month", *keys, *[(F.coalesce(F.sum(c).over(before), F.lit(0.0)) + F.coalesce(F.sum(c).over(after), F.lit(0.0))).alias(c) for c in names]
    )


def tariffs(trips: DataFrame) -> DataFrame:
    """Per month and rate code of ``trips``, the lines and the mean fare that all other months give.

    ``own`` is the line of the rate code and ``every`` that of all codes together; either is null
    if too few plausible trips fix it. ``mean_fare`` is null only if no other month has trips.
    The result has one row per month and code.
    """
    miles, minutes, fare = (F.col(c).cast("double") for c in ("trip_distance", "trip_duration_minutes", "fare_amount"))
    plausible = _plausible(miles, minutes, fare)
    code = F.coalesce("RatecodeID", F.lit(STANDARD_RATE)).alias("code")
    names = [*_SUMS, "trips", "fares"]
    sums = trips.groupBy("year", "month", code).agg(
        *[F.coalesce(F.sum(F.when(plausible, make(miles, minutes, fare))), F.lit(0.0)).alias(name) for name, make in _SUMS.items()],
        F.count(F.lit(1)).cast("double").alias("trips"),
        F.sum(fare).alias("fares"),
    )
    months = sums.groupBy("year", "month").agg(*[F.sum(c).alias(c) for c in names])
    # A code's line needs a row for each month in which the code has trips, which is where it is looked up.
    own = _of_other_months(sums, ["code"], names).select("year", "month", "code", _line().alias("own"))
    months = months.withColumn("everything", F.lit(1))  # one row per month, so a single group stays small
    every = _of_other_months(months, ["everything"], names).select(
        "year", "month", _line().alias("every"), F.try_divide("fares", "trips").alias("mean_fare")
    )
    return own.join(every, ["year", "month"])


def expected_fares(trips: DataFrame, prices: DataFrame) -> DataFrame:
    """Staged ``trips`` as (trip_id, fare_amount, expected_fare), by the ``tariffs`` of the same trips.

    The estimate uses distance, duration and rate code, and no amount of money of the trip's own
    month. It is null only if no other month has trips. An empty table gives an empty result.
    """
    prices = sized_broadcast(prices).withColumnsRenamed({"year": "of_year", "month": "of_month"})
    line = F.coalesce("own", "every")
    estimate = line["base"] + line["mile"] * F.col("trip_distance") + line["minute"] * F.col("trip_duration_minutes")
    same = (F.col("year") == F.col("of_year")) & (F.col("month") == F.col("of_month"))
    same &= F.coalesce("RatecodeID", F.lit(STANDARD_RATE)) == F.col("code")
    return trips.join(prices, same, "left").select("trip_id", "fare_amount", F.coalesce(estimate, "mean_fare").cast("double").alias("expected_fare"))
