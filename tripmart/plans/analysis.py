"""Analyses of the staged trips through the star.

Each job builds the fact from the raw tables in memory (no write is needed for a read-only
report) and aggregates it. The time and payment dimensions are fixed-size and broadcast; the
location dimension is broadcast after a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import analytics, dimensions
from tripmart.plans.common import fact, locations, raw_common
from tripmart.plans.staging import PART_OF_DAY_SQL_EXPR, RAW_COMMON_SQL, STAGED_TRIPS_SQL
from tripmart.plans.star import FACT_TRIPS_SQL, LOCATION_ROLES_SQL


def trip_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue by month and part of day."""
    return analytics.trip_volume_trend(fact(spark, data_dir), dimensions.dim_time(spark))


def fare_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare, tip rate and fare per mile by payment type."""
    return analytics.fare_analysis(fact(spark, data_dir), dimensions.dim_payment(spark))


def location_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue between pickup and dropoff boroughs."""
    return analytics.location_patterns(fact(spark, data_dir), locations(spark, data_dir))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline monthly figures of the staged trips."""
    return analytics.monthly_kpis(fact(spark, data_dir))


def vendor_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and speed per vendor and month."""
    return analytics.vendor_monthly_summary(fact(spark, data_dir))


def tip_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tipping of card trips by pickup hour."""
    return analytics.tip_rate_by_hour(fact(spark, data_dir), dimensions.dim_time(spark))


def speed_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed and duration by pickup borough and part of day."""
    return analytics.speed_by_borough(fact(spark, data_dir), dimensions.dim_time(spark), locations(spark, data_dir))


def hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup demand per zone, weekday and hour."""
    return analytics.hourly_zone_demand(fact(spark, data_dir), dimensions.dim_time(spark))


def top_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue pickup zones of each month."""
    return analytics.top_pickup_zones(fact(spark, data_dir), locations(spark, data_dir))


def zone_pair_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest pickup-to-dropoff zone pairs."""
    return analytics.zone_pair_trips(fact(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change in trips and revenue."""
    return analytics.monthly_growth(fact(spark, data_dir))


def daily_trip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips and revenue with a trailing seven-day mean of trips."""
    return analytics.daily_trip_series(fact(spark, data_dir))


def fare_quantiles_by_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate fare-per-mile percentiles by payment type."""
    return analytics.fare_quantiles_by_payment(fact(spark, data_dir))


def staged_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered raw rows against staged trips and revenue, per month."""
    delivered = raw_common(spark, data_dir).groupBy("source_year", "source_month").agg(F.count(F.lit(1)).alias("rows"))
    return analytics.staged_month_summary(delivered, fact(spark, data_dir))


def payment_mix_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each payment type among the trips picked up in each borough."""
    return analytics.payment_mix_by_borough(fact(spark, data_dir), locations(spark, data_dir))


# Reference SQL (DuckDB) for the analyses, over the fact built from the raw tables.

_POD = PART_OF_DAY_SQL_EXPR.format(h="(pickup_time_id // 100)")

TRIP_VOLUME_TREND_SQL = f"""
SELECT year, month, {_POD} AS part_of_day, count(*) AS trips, sum(CAST(revenue AS DOUBLE)) AS revenue
FROM ({FACT_TRIPS_SQL}) GROUP BY ALL
"""

FARE_ANALYSIS_SQL = f"""
SELECT payment_type_id,
  CASE payment_type_id WHEN 0 THEN 'Flex Fare' WHEN 1 THEN 'Credit' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided' ELSE 'Unknown' END AS payment_type_name,
  count(*) AS trips, sum(CAST(fare_amount AS DOUBLE)) AS total_fare, avg(CAST(fare_amount AS DOUBLE)) AS avg_fare,
  avg(CAST(tip_rate AS DOUBLE)) AS avg_tip_rate, avg(CAST(fare_per_mile AS DOUBLE)) AS avg_fare_per_mile
FROM ({FACT_TRIPS_SQL}) GROUP BY payment_type_id
"""

LOCATION_PATTERNS_SQL = f"""
WITH loc AS ({LOCATION_ROLES_SQL})
SELECT pu.borough AS pickup_borough, dr.borough AS dropoff_borough, count(*) AS trips,
  sum(CAST(revenue AS DOUBLE)) AS revenue
FROM ({FACT_TRIPS_SQL}) f LEFT JOIN loc pu ON f.pickup_location_id = pu.location_key
LEFT JOIN loc dr ON f.dropoff_location_id = dr.location_key
GROUP BY ALL
"""

MONTHLY_KPIS_SQL = f"""
SELECT year, month, count(*) AS trips, sum(CAST(revenue AS DOUBLE)) AS revenue,
  avg(CAST(fare_amount AS DOUBLE)) AS avg_fare, avg(CAST(trip_distance AS DOUBLE)) AS avg_distance,
  avg(CAST(trip_duration_minutes AS DOUBLE)) AS avg_duration,
  count(*) FILTER (WHERE payment_type_id = 1) / count(*) AS credit_share
FROM ({FACT_TRIPS_SQL}) GROUP BY ALL
"""

VENDOR_MONTHLY_SUMMARY_SQL = f"""
SELECT year, month, vendor_id, count(*) AS trips, sum(CAST(revenue AS DOUBLE)) AS revenue,
  avg(CAST(avg_speed_mph AS DOUBLE)) AS avg_speed_mph
FROM ({FACT_TRIPS_SQL}) GROUP BY ALL
"""

TIP_RATE_BY_HOUR_SQL = f"""
SELECT CAST(pickup_time_id // 100 AS INTEGER) AS hour, count(*) AS trips, avg(CAST(tip_rate AS DOUBLE)) AS avg_tip_rate,
  count(*) FILTER (WHERE tip_amount > 0) / count(*) AS tipped_share
FROM ({FACT_TRIPS_SQL}) WHERE payment_type_id = 1 GROUP BY ALL
"""

SPEED_BY_BOROUGH_SQL = f"""
WITH loc AS ({LOCATION_ROLES_SQL})
SELECT pu.borough AS pickup_borough, {_POD} AS part_of_day, count(*) AS trips,
  avg(CAST(avg_speed_mph AS DOUBLE)) AS avg_speed_mph, avg(CAST(trip_duration_minutes AS DOUBLE)) AS avg_duration
FROM ({FACT_TRIPS_SQL}) f LEFT JOIN loc pu ON f.pickup_location_id = pu.location_key
GROUP BY ALL
"""

HOURLY_ZONE_DEMAND_SQL = f"""
SELECT pickup_location_id, CAST((pickup_time_id // 10) % 10 AS INTEGER) AS day_of_week,
  CAST(pickup_time_id // 100 AS INTEGER) AS hour, count(*) AS trips,
  avg(CAST(trip_duration_minutes AS DOUBLE)) AS avg_duration, sum(CAST(revenue AS DOUBLE)) AS revenue
FROM ({FACT_TRIPS_SQL}) GROUP BY ALL
"""

TOP_PICKUP_ZONES_SQL = f"""
WITH loc AS ({LOCATION_ROLES_SQL}),
z AS (
  SELECT year, month, pickup_location_id, count(*) AS trips, sum(CAST(revenue AS DOUBLE)) AS revenue
  FROM ({FACT_TRIPS_SQL}) GROUP BY ALL
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY round(revenue, 2) DESC NULLS LAST,
    pickup_location_id ASC NULLS LAST) AS rank FROM z
)
SELECT year, month, CAST(rank AS INTEGER) AS rank, pickup_location_id, loc.zone AS pickup_zone, trips, revenue
FROM r LEFT JOIN loc ON r.pickup_location_id = loc.location_key WHERE rank <= 10
"""

ZONE_PAIR_TRIPS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY trips DESC, pickup_location_id ASC NULLS LAST, dropoff_location_id ASC NULLS LAST) AS INTEGER) AS rank,
  pickup_location_id, dropoff_location_id, trips, avg_fare, avg_duration
FROM (
  SELECT pickup_location_id, dropoff_location_id, count(*) AS trips, avg(CAST(fare_amount AS DOUBLE)) AS avg_fare,
    avg(CAST(trip_duration_minutes AS DOUBLE)) AS avg_duration
  FROM ({FACT_TRIPS_SQL}) GROUP BY ALL
)
QUALIFY rank <= 20
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT year, month, year * 12 + month - 1 AS idx, count(*) AS trips, sum(CAST(revenue AS DOUBLE)) AS revenue
  FROM ({FACT_TRIPS_SQL}) GROUP BY ALL
)
SELECT c.year, c.month, c.trips, c.revenue, c.trips - p.trips AS trips_change,
  CASE WHEN p.revenue = 0 THEN NULL ELSE (c.revenue - p.revenue) / p.revenue END AS revenue_change_pct
FROM m c LEFT JOIN m p ON p.idx = c.idx - 1
"""

DAILY_TRIP_SERIES_SQL = f"""
WITH d AS (
  SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, sum(CAST(revenue AS DOUBLE)) AS revenue
  FROM ({STAGED_TRIPS_SQL}) GROUP BY ALL
)
SELECT a.pickup_date, a.trips, a.revenue,
  (SELECT coalesce(sum(b.trips), 0) FROM d b WHERE b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date) / 7.0 AS trips_7d_avg
FROM d a
"""

STAGED_MONTH_SUMMARY_SQL = f"""
WITH raw AS (SELECT source_year AS year, source_month AS month, count(*) AS raw_rows FROM ({RAW_COMMON_SQL}) GROUP BY ALL),
f AS (SELECT year, month, count(*) AS staged_trips, sum(CAST(revenue AS DOUBLE)) AS revenue FROM ({FACT_TRIPS_SQL}) GROUP BY ALL)
SELECT raw.year, raw.month, raw_rows, coalesce(staged_trips, 0) AS staged_trips,
  coalesce(staged_trips, 0) / raw_rows AS kept_share, revenue
FROM raw LEFT JOIN f ON raw.year = f.year AND raw.month = f.month
"""

PAYMENT_MIX_BY_BOROUGH_SQL = f"""
WITH loc AS ({LOCATION_ROLES_SQL}),
c AS (
  SELECT pu.borough AS pickup_borough,
    CASE payment_type_id WHEN 0 THEN 'Flex Fare' WHEN 1 THEN 'Credit' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
      WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided' ELSE 'Unknown' END AS payment_type_name,
    count(*) AS trips
  FROM ({FACT_TRIPS_SQL}) f LEFT JOIN loc pu ON f.pickup_location_id = pu.location_key GROUP BY ALL
)
SELECT pickup_borough, payment_type_name, trips, trips / sum(trips) OVER (PARTITION BY pickup_borough) AS share FROM c
"""
