"""Jobs that look at staged trips one by one: fares out of line, fares taken back, trips on the road."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import expected_fares as fares
from tripmart.operators import refunds, road_load
from tripmart.plans.common import raw_common, staged_trips
from tripmart.plans.staging import COERCED_SQL, DEDUPLICATED_SQL, STAGED_TRIPS_SQL, TRIP_KEY_SQL_EXPR
from tripmart.sources.storage import new_run_root


def expected_fares(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Each staged trip's fare beside the one expected from the trips of other months.

    The tariffs, a row per month and rate code, are stored below ``root`` (default: a fresh run
    folder), so that the trips are not staged again to learn their number.
    """
    trips = staged_trips(spark, data_dir)
    prices = fares.tariffs(trips)
    path = f"{root or new_run_root(spark, 'tariffs')}/tariffs"
    prices.write.mode("overwrite").parquet(path)
    return fares.expected_fares(trips, spark.read.schema(prices.schema).parquet(path))


def reversed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips whose fare a refund row took back."""
    return refunds.reversed_trips(raw_common(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips on the road at once in every clock hour."""
    return road_load.trips_under_way(staged_trips(spark, data_dir))


# Reference SQL (DuckDB). Trips under way are counted anew at every moment at which one begins.

REVERSED_TRIPS_SQL = f"""
SELECT trip_id, year, month, fare_amount, revenue FROM ({STAGED_TRIPS_SQL}) WHERE trip_id IN (
  SELECT d.trip_id FROM ({DEDUPLICATED_SQL}) d
  JOIN (SELECT {TRIP_KEY_SQL_EXPR} AS trip_id, fare_amount FROM ({COERCED_SQL})) r
    ON r.trip_id = d.trip_id AND r.fare_amount = -d.fare_amount
)
"""

TRIPS_UNDER_WAY_SQL = f"""
WITH trips AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM ({STAGED_TRIPS_SQL})),
parts AS (
  SELECT h AS hour_start, greatest(p, h) AS p, least(d, h + INTERVAL 1 HOUR) AS d
  FROM (SELECT p, d, unnest(generate_series(date_trunc('hour', p), d - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM trips)
),
levels AS (
  SELECT m.hour_start, m.p AS peak_at, count(*) AS peak_trips
  FROM (SELECT DISTINCT hour_start, p FROM parts) m JOIN parts o ON o.hour_start = m.hour_start AND o.p <= m.p AND m.p < o.d
  GROUP BY ALL
),
peaks AS (SELECT * FROM levels QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY peak_trips DESC, peak_at) = 1),
driven AS (SELECT hour_start, sum(date_diff('microsecond', p, d)) / 60e6 AS road_minutes FROM parts GROUP BY ALL)
SELECT hour_start, peak_trips, peak_at, road_minutes FROM peaks JOIN driven USING (hour_start)
"""
