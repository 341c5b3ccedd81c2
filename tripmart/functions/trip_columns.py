"""Scalar column expressions for trips: time, money, keys and labels.

All time arithmetic works on zone-less ``timestamp_ntz`` values, so no session time zone or
daylight-saving change alters a result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from tripmart import settings

# Text layout accepted for wall-clock timestamps stored as strings: date, a blank, time, and
# an optional fraction of a second, of which microseconds are kept.
WALL_CLOCK_TEXT = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?\z"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_timestamp(col: Column, stored_type: DataType) -> Column:
    """Convert a stored pickup or dropoff value to ``timestamp_ntz``.

    Text must match ``yyyy-MM-dd HH:mm:ss[.f...]`` exactly; any other layout, and impossible
    dates or times, give null. Zone-less timestamps are kept as they are.
    """
    name = stored_type.simpleString()
    if name == "timestamp_ntz":
        return col
    if name == "string":
        return F.when(col.rlike(WALL_CLOCK_TEXT), col.try_cast("timestamp_ntz"))
    if name == "timestamp":
        # An instant: take its wall clock in UTC, independent of the session zone.
        return F.timestamp_add("MICROSECOND", F.unix_micros(col), _epoch())
    return col.try_cast("timestamp_ntz")


def whole_number(col: Column, stored_type: DataType) -> Column:
    """Convert a code or count to bigint; a floating value converts only when it is whole."""
    if isinstance(stored_type, (DoubleType, FloatType)):
        as_long = col.try_cast("bigint")
        return F.when(as_long.cast("double") == col.cast("double"), as_long)
    return col.try_cast("bigint")


def nan_to_null(col: Column) -> Column:
    """NaN becomes null; every other value is unchanged."""
    return F.when(~F.isnan(col), col)


def whole_epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01 00:00:00 to the wall clock ``ts``, fraction dropped.

    Built from the calendar day and the time of day, which Spark reads from a zone-less
    timestamp without consulting the session zone (a timestamp difference would convert
    through it, and a daylight-saving change would then shift the result).
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * F.lit(86_400) + F.hour(ts) * F.lit(3_600) + F.minute(ts) * F.lit(60) + F.second(ts)


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall clock ``ts``, whatever the session zone."""
    fraction = (F.date_part(F.lit("SECOND"), ts) % 1 * 1_000_000).cast("bigint")
    return whole_epoch_seconds(ts) * 1_000_000 + fraction


def wall_clock_of_micros(micros: Column) -> Column:
    """The wall clock that lies ``micros`` microseconds after 1970-01-01 00:00:00."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def trip_duration_minutes(pickup: Column, dropoff: Column) -> Column:
    """Minutes between the whole seconds of pickup and dropoff, as double.

    Each end is truncated to its whole second first, so 00:00:00.9 to 00:01:00.1 is 1.0.
    """
    return (whole_epoch_seconds(dropoff) - whole_epoch_seconds(pickup)) / F.lit(60.0)


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Year, month, hour, weekday (1 Sunday to 7 Saturday) and weekend flag of a wall clock."""
    weekday = F.dayofweek(ts)
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "pickup_hour": F.hour(ts),
        "pickup_dayofweek": weekday,
        "pickup_weekend": weekday.isin(1, 7).cast("int"),
    }


def fare_ratios(fare: Column, tip: Column, distance: Column, minutes: Column) -> dict[str, Column]:
    """Tip rate, fare per mile and fare per minute; null on a zero divisor or null operand."""
    return {
        "tip_rate": F.try_divide(tip, fare),
        "fare_per_mile": F.try_divide(fare, distance),
        "fare_per_minute": F.try_divide(fare, minutes),
    }


def average_speed(distance: Column, minutes: Column) -> Column:
    """Miles per hour; null when the duration is zero or an operand is null."""
    return F.try_divide(distance, minutes / F.lit(60.0))


def trip_revenue(fare: Column, extra: Column, tip: Column) -> Column:
    """Fare plus extra plus tip, without tax or tolls; null when any term is null."""
    return fare + extra + tip


def code_label(code: Column, labels: Mapping[int, str], default: str = settings.UNKNOWN_LABEL) -> Column:
    """Label of a code from a dictionary; unmapped codes and null give ``default``."""
    pairs = []
    for key, label in labels.items():
        pairs.extend([F.lit(key).cast("bigint"), F.lit(label)])
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code.cast("bigint")), F.lit(default))


def trip_key(cols: Sequence[Column]) -> Column:
    """Lowercase hex SHA-256 of the values joined by ``||``, each as text and null as ``NULL``.

    Integers must already be integral types so that they render without a decimal point;
    zone-less timestamps render as ``yyyy-MM-dd HH:mm:ss`` plus any non-zero fraction.
    """
    parts = [F.coalesce(c.cast("string"), F.lit(settings.TRIP_KEY_NULL_TEXT)) for c in cols]
    return F.sha2(F.concat_ws(settings.TRIP_KEY_SEPARATOR, *parts), 256)


def date_key(ts: Column) -> Column:
    """Day of the year of a pickup, 1 to 366."""
    return F.dayofyear(ts)


def time_key(hour: Column, weekday: Column) -> Column:
    """Hour times 100 plus weekday (1 Sunday to 7 Saturday) times 10."""
    return hour * 100 + weekday * 10


def part_of_day(hour: Column) -> Column:
    """Morning, Afternoon, Evening or Night for an hour 0 to 23; null otherwise."""
    expr = None
    for first, last, label in settings.PARTS_OF_DAY:
        cond = hour.between(first, last)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def date_attributes(full_date: Column) -> dict[str, Column]:
    """Calendar attributes of a date, as the date dimension stores them."""
    weekday = F.dayofweek(full_date)
    return {
        "full_date": full_date,
        "date_key": F.dayofyear(full_date),
        "year": F.year(full_date),
        "quarter": F.quarter(full_date),
        "month": F.month(full_date),
        "month_name": F.date_format(full_date, "MMMM"),
        "day": F.dayofmonth(full_date),
        "day_name": F.date_format(full_date, "EEEE"),
        "day_of_week": weekday,
        "weekend": weekday.isin(1, 7).cast("int"),
    }
