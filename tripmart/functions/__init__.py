"""Column expressions used by the trip operators.

Each function takes and returns ``pyspark.sql.Column`` objects built only from Spark's
built-in functions, so they stay inside whole-stage code generation.
"""

from tripmart.functions.trip_columns import (
    average_speed,
    calendar_parts,
    code_label,
    date_attributes,
    date_key,
    fare_ratios,
    whole_epoch_seconds,
    nan_to_null,
    part_of_day,
    time_key,
    trip_duration_minutes,
    trip_key,
    trip_revenue,
    wall_clock_micros,
    wall_clock_of_micros,
    wall_clock_timestamp,
    whole_number,
)

__all__ = [
    "average_speed",
    "calendar_parts",
    "code_label",
    "date_attributes",
    "date_key",
    "fare_ratios",
    "whole_epoch_seconds",
    "nan_to_null",
    "part_of_day",
    "time_key",
    "trip_duration_minutes",
    "trip_key",
    "trip_revenue",
    "wall_clock_micros",
    "wall_clock_of_micros",
    "wall_clock_timestamp",
    "whole_number",
]
