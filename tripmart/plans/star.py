"""Staging-to-star jobs: the fact, the dimensions, the star join, sinks and registration."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.operators import analytics, cleaning, dimensions
from tripmart.plans.common import curated, fact, locations, raw_generations, staged_by_month, staged_trips, zones
from tripmart.plans.staging import PART_OF_DAY_SQL_EXPR, STAGED_TRIPS_SQL
from tripmart.sources import catalog, sinks
from tripmart.sources.raw import combine_generations, month_filter, require_columns
from tripmart.sources.storage import new_run_root

log = logging.getLogger(__name__)

STAR_TABLES = ("fact_trips", "dim_date", "dim_time", "dim_location", "dim_payment")


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact of the staged trips: computed keys, renamed columns, no lookups."""
    return fact(spark, data_dir)


def dim_date(spark: SparkSession, data_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    """Calendar days of the given years, by default of every year of the staged trips."""
    if years is not None:
        return dimensions.dim_date_for_years(spark, list(years))
    return dimensions.dim_date(staged_trips(spark, data_dir).select("year"))


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location dimension from the zone lookup."""
    return dimensions.dim_location(zones(spark, data_dir))


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact joined to date, time, payment and both location roles."""
    return analytics.star_join(
        fact(spark, data_dir), dimensions.dim_time(spark), dimensions.dim_payment(spark), locations(spark, data_dir)
    )


def write_star(spark: SparkSession, staged: DataFrame, zone_lookup: DataFrame, root: str) -> dict[str, str]:
    """Write the fact (replacing only its months) and the four dimensions (whole) under ``root``.

    ``staged`` is the stored staging table; the fact is projected from it. The date dimension
    covers the years in the written fact, read from its partition folders. Returns table name
    to path.
    """
    paths = {name: f"{root}/{name}" for name in STAR_TABLES}
    # Staging is stored by month, so each scan split already holds one month: the projected
    # fact is written split by split, with no shuffle.
    sinks.write_partitioned(dimensions.fact_trips(staged), paths["fact_trips"], rebalance=False)
    written = sinks.read_back(spark, paths["fact_trips"], settings.FACT_SCHEMA)
    dims = {
        "dim_date": dimensions.dim_date(written.select("year")),
        "dim_time": dimensions.dim_time(spark),
        "dim_location": dimensions.dim_location(zone_lookup),
        "dim_payment": dimensions.dim_payment(spark),
    }
    # The four snapshots are independent small jobs; Spark runs jobs submitted from several
    # threads side by side.
    with ThreadPoolExecutor(max_workers=len(dims)) as pool:
        for done in [pool.submit(sinks.write_snapshot, df, paths[name]) for name, df in dims.items()]:
            done.result()
    return paths


def build_star(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage the raw trips, then write the star; returns the fact read back.

    Staging is written first and the fact is projected from the stored staging, so the fact
    write is a scan and a projection with no shuffle.
    """
    root = root or new_run_root(spark, "build_star")
    staging_path = f"{root}/staging"
    sinks.write_partitioned(staged_by_month(spark, data_dir), staging_path, rebalance=False)
    staged = sinks.read_back(spark, staging_path, settings.STAGING_SCHEMA)
    paths = write_star(spark, staged, zones(spark, data_dir), root)
    return sinks.read_back(spark, paths["fact_trips"], settings.FACT_SCHEMA)


def register_star(spark: SparkSession, data_dir: str, root: str | None = None, database: str | None = None) -> DataFrame:
    """Build the star, then register its five tables by name; returns rows and partitions seen."""
    root = root or new_run_root(spark, "register_star")
    build_star(spark, data_dir, root)
    tables = {name: f"{root}/{name}" for name in STAR_TABLES}
    return catalog.register_tables(spark, tables, partitioned={"fact_trips": settings.FACT_SCHEMA}, database=database)


def write_partitioned(
    spark: SparkSession, data_dir: str, root: str | None = None, months: Iterable[tuple[int, int]] | None = None
) -> DataFrame:
    """Write staged trips of ``months`` (all by default) partitioned by year and month.

    Only months present in the new rows are replaced. Requested months that received no rows
    keep their old rows and are reported as a warning. Returns the target read back.
    """
    root = root or new_run_root(spark, "write_partitioned")
    path = f"{root}/staging"
    if months is None:
        staged = staged_by_month(spark, data_dir)
    else:
        # A staged trip's pickup month is its file's month, so choosing raw rows by their stored
        # source period selects the same trips and lets the scan skip the other months.
        generations = raw_generations(spark, data_dir)
        require_columns(generations)
        chosen = [raw.where(month_filter(months)) for raw in generations.values()]
        staged = cleaning.stage_by_month(combine_generations(chosen))
    empty = sinks.write_partitioned(staged, path, requested=months, rebalance=False)
    if empty:
        log.warning("requested months received no rows and keep their old rows: %s", empty)
    return sinks.read_back(spark, path, settings.STAGING_SCHEMA)


def write_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace a table whole with the location dimension; returns it read back."""
    root = root or new_run_root(spark, "write_snapshot")
    path = f"{root}/dim_location"
    sinks.write_snapshot(dim_location(spark, data_dir), path)
    return spark.read.parquet(path)


def write_if_absent(spark: SparkSession, data_dir: str, root: str | None = None, partitioned: bool = True) -> DataFrame:
    """Write staged trips only if the target holds no table; returns the target read back."""
    root = root or new_run_root(spark, "write_if_absent")
    path = f"{root}/staging"
    sinks.write_if_absent(spark, staged_by_month(spark, data_dir), path, settings.PERIOD if partitioned else ())
    return sinks.read_back(spark, path, settings.STAGING_SCHEMA)


def scan_partitioned(spark: SparkSession, data_dir: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Rows of the curated fact in the chosen year (and month); the whole table by default."""
    df = curated(spark, data_dir)
    if year is not None:
        df = df.where(F.col("year") == year)
    if month is not None:
        df = df.where(F.col("month") == month)
    return df


# Reference SQL (DuckDB) for the star jobs; see ``staging.STAGED_TRIPS_SQL``.

FACT_TRIPS_SQL = f"""
SELECT trip_id, CAST(dayofyear(tpep_pickup_datetime) AS INTEGER) AS pickup_date_id,
  pickup_hour * 100 + pickup_dayofweek * 10 AS pickup_time_id, PULocationID AS pickup_location_id,
  DOLocationID AS dropoff_location_id, payment_type AS payment_type_id, VendorID AS vendor_id, passenger_count,
  trip_distance, RatecodeID, revenue, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount, tip_rate,
  fare_per_mile, fare_per_minute, trip_duration_minutes, avg_speed_mph, year, month
FROM ({STAGED_TRIPS_SQL})
"""

# One zone row per integer key; the smallest LocationID text wins a shared key.
LOCATION_ROLES_SQL = """
SELECT location_key, borough, zone FROM (
  SELECT TRY_CAST(LocationID AS INTEGER) AS location_key, Borough AS borough, Zone AS zone,
    row_number() OVER (PARTITION BY TRY_CAST(LocationID AS INTEGER) ORDER BY LocationID) AS rn
  FROM zone_lookup WHERE TRY_CAST(LocationID AS INTEGER) IS NOT NULL
) WHERE rn = 1
"""

DIM_LOCATION_SQL = "SELECT TRY_CAST(LocationID AS INTEGER) AS location_key, Borough AS borough, Zone AS zone FROM zone_lookup"

DIM_DATE_SQL = f"""
SELECT d AS full_date, CAST(dayofyear(d) AS INTEGER) AS date_key, CAST(year(d) AS INTEGER) AS year,
  CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
  CAST(day(d) AS INTEGER) AS day, strftime(d, '%A') AS day_name, CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
  CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS weekend
FROM (
  SELECT CAST(unnest(generate_series(make_date(y, 1, 1), make_date(y, 12, 31), INTERVAL 1 DAY)) AS DATE) AS d
  FROM (SELECT DISTINCT year AS y FROM ({STAGED_TRIPS_SQL}))
)
"""

STAR_JOIN_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}), loc AS ({LOCATION_ROLES_SQL}),
dated AS (
  SELECT *, CASE WHEN pickup_date_id BETWEEN 1 AND dayofyear(make_date(year, 12, 31))
    THEN CAST(make_date(year, 1, 1) + (pickup_date_id - 1) AS DATE) END AS full_date
  FROM f
)
SELECT trip_id, year, month, full_date, strftime(full_date, '%A') AS day_name,
  CASE WHEN pickup_time_id % 10 = 0 AND (pickup_time_id // 10) % 10 BETWEEN 1 AND 7 AND pickup_time_id // 100 BETWEEN 0 AND 23
    THEN {PART_OF_DAY_SQL_EXPR.format(h="(pickup_time_id // 100)")} END AS part_of_day,
  CASE payment_type_id WHEN 0 THEN 'Flex Fare' WHEN 1 THEN 'Credit' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
    WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided' END AS payment_type,
  CASE WHEN payment_type_id BETWEEN 0 AND 6 THEN CASE WHEN payment_type_id = 2 THEN 1 ELSE 0 END END AS is_cash,
  pu.borough AS pickup_borough, pu.zone AS pickup_zone, dr.borough AS dropoff_borough, dr.zone AS dropoff_zone,
  revenue, total_amount
FROM dated LEFT JOIN loc pu ON dated.pickup_location_id = pu.location_key
LEFT JOIN loc dr ON dated.dropoff_location_id = dr.location_key
"""

SCAN_PARTITIONED_SQL = "SELECT * FROM curated_trips"

# Rows seen through each registered name, and the fact's visible (year, month) partitions.
REGISTER_STAR_SQL = f"""
WITH f AS ({FACT_TRIPS_SQL}), d AS ({DIM_DATE_SQL})
SELECT 'fact_trips' AS table_name, count(*) AS row_count, CAST(count(DISTINCT (year, month)) AS INTEGER) AS partitions FROM f
UNION ALL SELECT 'dim_date', count(*), 0 FROM d
UNION ALL SELECT 'dim_time', 168, 0
UNION ALL SELECT 'dim_location', count(*), 0 FROM zone_lookup
UNION ALL SELECT 'dim_payment', 7, 0
"""
