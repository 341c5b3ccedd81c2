"""Raw-to-staging jobs and their intermediate views.

``stage_trips`` is the job: all delivered months of both raw generations in one pass, written
partitioned by pickup year and month. The other functions expose each cleaning step over the
same inputs, so a data team can inspect what a step keeps, drops or derives.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmart import settings
from tripmart.functions import code_label, date_key as date_key_of, part_of_day as part_of_day_of, time_key as time_key_of
from tripmart.functions import calendar_parts, trip_duration_minutes
from tripmart.operators import analytics, cleaning
from tripmart.plans.common import raw_common, staged_by_month, staged_trips, zones
from tripmart.sources import raw as raw_source
from tripmart.sources.raw import combine_generations
from tripmart.sources.raw_area import read_raw_area
from tripmart.sources.sinks import COMPRESSION, read_back, write_partitioned
from tripmart.sources.storage import ensure_checkpoint_dir, new_run_root
from tripmart.sources.tables import CURRENT_RAW, read_table

P = settings.PICKUP
D = settings.DROPOFF


def scan_file_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw generations as one table with the common column types, every row kept."""
    return raw_common(spark, data_dir)


def scan_raw_periods(spark: SparkSession, data_dir: str, months: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Current-generation raw rows of the chosen source months (all by default), unchanged."""
    current = read_table(spark, data_dir, CURRENT_RAW)
    return raw_source.scan_raw_periods(current, months).select(*settings.RAW_COLUMNS)


def scan_csv_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with every column as text, exactly as stored."""
    return zones(spark, data_dir)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows with zone-less timestamps and NaN turned into null."""
    return cleaning.coerce_timestamps(raw_common(spark, data_dir))


def drop_null_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerced raw rows that have both timestamps."""
    return cleaning.drop_null_timestamps(coerce_timestamps(spark, data_dir))


def filter_valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows passing the eight validity rules, with their duration."""
    return cleaning.filter_valid_trips(drop_null_timestamps(spark, data_dir))


def filter_source_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rows whose pickup month is their file's month, with year and month."""
    return cleaning.filter_source_period(filter_valid_trips(spark, data_dir))


def _deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_by_key(filter_source_period(spark, data_dir))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One surviving row per trip_id after filtering."""
    return _deduplicated(spark, data_dir)


def project_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, enriched trips projected to the 29 staging columns."""
    return cleaning.project_staging(cleaning.enrich(_deduplicated(spark, data_dir)))


def trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration in minutes for each distinct (pickup, dropoff) pair."""
    pairs = drop_null_timestamps(spark, data_dir).select(P, D).distinct()
    return pairs.withColumn("trip_duration_minutes", trip_duration_minutes(F.col(P), F.col(D)))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts of each distinct pickup time."""
    stamps = drop_null_timestamps(spark, data_dir).select(P).distinct()
    parts = calendar_parts(F.col(P))
    return stamps.select(P, *[parts[k].alias(k) for k in ("year", "month", "pickup_hour", "pickup_dayofweek", "pickup_weekend")])


def hash_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip key of each distinct combination of the seven identifying values."""
    combos = drop_null_timestamps(spark, data_dir).select(*settings.TRIP_KEY_COLUMNS).distinct()
    return cleaning.with_trip_id(combos)


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for each distinct (payment_type, RatecodeID) pair."""
    pairs = raw_common(spark, data_dir).select("payment_type", "RatecodeID").distinct()
    return pairs.select(
        "payment_type",
        "RatecodeID",
        code_label(F.col("payment_type"), settings.PAYMENT_TYPES).alias("payment_type_name"),
        code_label(F.col("RatecodeID"), settings.RATE_CODES).alias("rate_code_name"),
    )


def fare_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip rate, fare per mile and fare per minute of each deduplicated trip, in double."""
    enriched = cleaning.enrich(_deduplicated(spark, data_dir))
    return enriched.select("trip_id", "tip_rate", "fare_per_mile", "fare_per_minute")


def average_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miles per hour of each deduplicated trip, in double."""
    return cleaning.enrich(_deduplicated(spark, data_dir)).select("trip_id", "avg_speed_mph")


def trip_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare plus extra plus tip of each deduplicated trip, in double."""
    return cleaning.enrich(_deduplicated(spark, data_dir)).select("trip_id", "revenue")


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-of-year key of each distinct pickup date of the staged trips."""
    dates = staged_trips(spark, data_dir).select(F.to_date(P).alias("pickup_date")).distinct()
    return dates.select("pickup_date", F.year("pickup_date").alias("year"), date_key_of(F.col("pickup_date")).alias("pickup_date_id"))


def time_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time key of each distinct (pickup_hour, pickup_dayofweek) of the staged trips."""
    pairs = staged_trips(spark, data_dir).select("pickup_hour", "pickup_dayofweek").distinct()
    return pairs.withColumn("pickup_time_id", time_key_of(F.col("pickup_hour"), F.col("pickup_dayofweek")))


def part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Part of the day of each distinct pickup hour of the staged trips."""
    hours = staged_trips(spark, data_dir).select("pickup_hour").distinct()
    return hours.withColumn("part_of_day", part_of_day_of(F.col("pickup_hour")))


def sequence_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gapless 1..N number for each staged trip, stable across reruns.

    Numbering reads the trip keys twice (bucket counts, then numbers), so the keys are
    checkpointed once in the shared folder rather than staged twice from the raw tables.
    """
    ensure_checkpoint_dir(spark)
    keys = staged_trips(spark, data_dir).select("trip_id").checkpoint(eager=True)
    return cleaning.sequence_key(keys)


def rejection_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows per source month and first reason they were dropped, or kept."""
    return cleaning.rejection_counts(raw_common(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine: raw rows staging drops, with their reason, written by source month."""
    root = root or new_run_root(spark, "rejected_rows")
    path, tagged = f"{root}/rejected", f"{root}/tagged"
    rows = cleaning.tagged_rows(raw_common(spark, data_dir))
    rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(tagged)
    stored = spark.read.schema(rows.schema).parquet(tagged)
    cleaning.repeated_trips(stored).write.mode("overwrite").parquet(f"{root}/repeated")
    rejected = cleaning.rejected_rows(stored, spark.read.schema("trip long").parquet(f"{root}/repeated"))
    write_partitioned(rejected, path, settings.SOURCE_PERIOD)
    return read_back(spark, path, StructType([*settings.RAW_SCHEMA.fields, StructField("reason", StringType())]))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows whose pickup month differs from their file month, grouped by both."""
    return analytics.late_arrivals(drop_null_timestamps(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated deliveries per month among rows that pass the filters."""
    return analytics.duplicate_report(cleaning.with_trip_id(filter_source_period(spark, data_dir)))


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows and estimated distinct trips per source month, before deduplication."""
    keyed = cleaning.with_trip_id(drop_null_timestamps(spark, data_dir))
    return analytics.approx_distinct_trips(keyed)


def stage_trips(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage all delivered months of both raw generations in one pass and write them.

    Staging is written partitioned by pickup year and month, replacing only the months present
    in the output; a rerun on the same input leaves it unchanged. Returns staging read back.
    """
    root = root or new_run_root(spark, "stage_trips")
    path = f"{root}/staging"
    write_partitioned(staged_by_month(spark, data_dir), path, rebalance=False)
    return read_back(spark, path, settings.STAGING_SCHEMA)


def stage_raw_files(
    spark: SparkSession, area: str, root: str | None = None, months: Iterable[tuple[int, int]] | None = None
) -> DataFrame:
    """Stage the monthly files of the raw area ``area``, whose folders alone tell the month.

    Staging is written like that of ``stage_trips``; months without files add nothing.
    """
    path = f"{root or new_run_root(spark, 'stage_raw_files')}/staging"
    delivered = [files.rows for files in read_raw_area(spark, area, months)]
    if delivered:
        write_partitioned(cleaning.stage_by_month(combine_generations(delivered)), path, rebalance=False)
    return read_back(spark, path, settings.STAGING_SCHEMA)


# Reference SQL (DuckDB, tables registered as views under their names) stating what the jobs
# above return. Tests compare each job with its SQL.

_DOUBLE_COLUMNS = [f.name for f in settings.RAW_SCHEMA.fields if f.dataType.simpleString() == "double"]
_WALL_CLOCK = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?'"


def _is_nan_sql(col: str) -> str:
    """NaN test by text form: DuckDB's isnan misses some stored NaN payloads."""
    return f"lower(CAST({col} AS VARCHAR)) IN ('nan', '-nan')"


def _legacy_timestamp_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {_WALL_CLOCK}) THEN TRY_CAST({col} AS TIMESTAMP) END AS {col}"


def _legacy_whole_sql(col: str) -> str:
    return f"CASE WHEN NOT {_is_nan_sql(col)} AND {col} = trunc({col}) THEN TRY_CAST({col} AS BIGINT) END AS {col}"


_LEGACY_SELECT = ", ".join(
    _legacy_timestamp_sql(c)
    if c in settings.TIMESTAMP_COLUMNS
    else _legacy_whole_sql(c)
    if c in ("passenger_count", "RatecodeID")
    else "CAST(NULL AS DOUBLE) AS Airport_fee"
    if c == "Airport_fee"
    else c
    for c in settings.RAW_COLUMNS
)

# Both raw generations as one table with common types (scan_file_list).
RAW_COMMON_SQL = f"""
SELECT {", ".join(settings.RAW_COLUMNS)} FROM trip_records
UNION ALL
SELECT {_LEGACY_SELECT} FROM legacy_trip_records
"""

# Raw rows with NaN turned into null (coerce_timestamps).
COERCED_SQL = f"""
SELECT {", ".join(f"CASE WHEN {_is_nan_sql(c)} THEN NULL ELSE {c} END AS {c}" if c in _DOUBLE_COLUMNS else c for c in settings.RAW_COLUMNS)}
FROM ({RAW_COMMON_SQL})
"""

DURATION_SQL_EXPR = (
    "(epoch_us(date_trunc('second', tpep_dropoff_datetime)) - epoch_us(date_trunc('second', tpep_pickup_datetime)))"
    " / 60000000.0"
)

# Coerced rows with both timestamps (drop_null_timestamps).
WITH_TIMESTAMPS_SQL = f"""
SELECT * FROM ({COERCED_SQL}) WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
"""

VALIDITY_SQL_EXPR = """
tpep_pickup_datetime < tpep_dropoff_datetime AND passenger_count BETWEEN 1 AND 6 AND trip_distance > 0
AND fare_amount > 0 AND total_amount > 0 AND trip_duration_minutes BETWEEN 1 AND 120
AND PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265
"""

# Rows passing the eight rules, with their duration (filter_valid_trips).
VALID_TRIPS_SQL = f"""
SELECT * FROM (SELECT *, {DURATION_SQL_EXPR} AS trip_duration_minutes FROM ({WITH_TIMESTAMPS_SQL}))
WHERE {VALIDITY_SQL_EXPR}
"""

# Valid rows whose pickup month is their file's month (filter_source_period).
IN_PERIOD_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month
  FROM ({VALID_TRIPS_SQL})
) WHERE year = source_year AND month = source_month
"""

TRIP_KEY_SQL_EXPR = (
    "sha256(concat_ws('||', "
    + ", ".join(f"coalesce(CAST({c} AS VARCHAR), 'NULL')" for c in settings.TRIP_KEY_COLUMNS)
    + "))"
)

SURVIVOR_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in settings.SURVIVOR_ORDER)

# One surviving row per trip key (dedup_by_key).
DEDUPLICATED_SQL = f"""
SELECT trip_id, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID,
       PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, total_amount,
       year, month
FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY {SURVIVOR_ORDER_SQL}) AS rn
  FROM (SELECT *, {TRIP_KEY_SQL_EXPR} AS trip_id FROM ({IN_PERIOD_SQL}))
) WHERE rn = 1
"""


def _label_sql(col: str, labels: dict[int, str]) -> str:
    cases = " ".join(f"WHEN {col} = {code} THEN '{label}'" for code, label in labels.items())
    return f"CASE {cases} ELSE '{settings.UNKNOWN_LABEL}' END"


def _ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN {den} = 0 THEN NULL ELSE {num} / {den} END"


# Deduplicated trips with every derived column, in double.
ENRICHED_SQL = f"""
SELECT *,
  {_ratio_sql("tip_amount", "fare_amount")} AS tip_rate,
  {_ratio_sql("fare_amount", "trip_distance")} AS fare_per_mile,
  {_ratio_sql("fare_amount", "trip_duration_minutes")} AS fare_per_minute,
  {_ratio_sql("trip_distance", "(trip_duration_minutes / 60.0)")} AS avg_speed_mph,
  fare_amount + extra + tip_amount AS revenue,
  {_label_sql("payment_type", settings.PAYMENT_TYPES)} AS payment_type_name,
  {_label_sql("RatecodeID", settings.RATE_CODES)} AS rate_code_name,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
  CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS pickup_weekend
FROM (SELECT *, {DURATION_SQL_EXPR} AS trip_duration_minutes FROM ({DEDUPLICATED_SQL}))
"""

_SQL_TYPES = {"int": "INTEGER", "float": "FLOAT", "string": "VARCHAR", "timestamp_ntz": "TIMESTAMP"}

# The 29 staging columns (stage_trips, project_staging).
STAGED_TRIPS_SQL = f"""
SELECT {", ".join(f"{'TRY_CAST' if f.dataType.simpleString() == 'int' else 'CAST'}({f.name} AS {_SQL_TYPES[f.dataType.simpleString()]}) AS {f.name}" for f in settings.STAGING_SCHEMA.fields)}
FROM ({ENRICHED_SQL})
"""

TRIP_DURATION_SQL = f"""
SELECT DISTINCT tpep_pickup_datetime, tpep_dropoff_datetime, {DURATION_SQL_EXPR} AS trip_duration_minutes
FROM ({WITH_TIMESTAMPS_SQL})
"""

CALENDAR_FEATURES_SQL = f"""
SELECT DISTINCT tpep_pickup_datetime,
  CAST(year(tpep_pickup_datetime) AS INTEGER) AS year, CAST(month(tpep_pickup_datetime) AS INTEGER) AS month,
  CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
  CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
  CASE WHEN dayofweek(tpep_pickup_datetime) IN (0, 6) THEN 1 ELSE 0 END AS pickup_weekend
FROM ({WITH_TIMESTAMPS_SQL})
"""

HASH_KEY_SQL = f"""
SELECT *, {TRIP_KEY_SQL_EXPR} AS trip_id
FROM (SELECT DISTINCT {", ".join(settings.TRIP_KEY_COLUMNS)} FROM ({WITH_TIMESTAMPS_SQL}))
"""

DECODE_CODES_SQL = f"""
SELECT payment_type, RatecodeID,
  {_label_sql("payment_type", settings.PAYMENT_TYPES)} AS payment_type_name,
  {_label_sql("RatecodeID", settings.RATE_CODES)} AS rate_code_name
FROM (SELECT DISTINCT payment_type, RatecodeID FROM ({RAW_COMMON_SQL}))
"""

FARE_RATIOS_SQL = f"SELECT trip_id, tip_rate, fare_per_mile, fare_per_minute FROM ({ENRICHED_SQL})"
AVERAGE_SPEED_SQL = f"SELECT trip_id, avg_speed_mph FROM ({ENRICHED_SQL})"
TRIP_REVENUE_SQL = f"SELECT trip_id, revenue FROM ({ENRICHED_SQL})"

DATE_KEY_SQL = f"""
SELECT pickup_date, CAST(year(pickup_date) AS INTEGER) AS year, CAST(dayofyear(pickup_date) AS INTEGER) AS pickup_date_id
FROM (SELECT DISTINCT CAST(tpep_pickup_datetime AS DATE) AS pickup_date FROM ({STAGED_TRIPS_SQL}))
"""

TIME_KEY_SQL = f"""
SELECT pickup_hour, pickup_dayofweek, pickup_hour * 100 + pickup_dayofweek * 10 AS pickup_time_id
FROM (SELECT DISTINCT pickup_hour, pickup_dayofweek FROM ({STAGED_TRIPS_SQL}))
"""

PART_OF_DAY_SQL_EXPR = (
    "CASE WHEN {h} BETWEEN 0 AND 11 THEN 'Morning' WHEN {h} BETWEEN 12 AND 16 THEN 'Afternoon' "
    "WHEN {h} BETWEEN 17 AND 21 THEN 'Evening' WHEN {h} BETWEEN 22 AND 23 THEN 'Night' END"
)

PART_OF_DAY_SQL = f"""
SELECT pickup_hour, {PART_OF_DAY_SQL_EXPR.format(h="pickup_hour")} AS part_of_day
FROM (SELECT DISTINCT pickup_hour FROM ({STAGED_TRIPS_SQL}))
"""

LATE_ARRIVALS_SQL = f"""
SELECT source_year, source_month, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
  CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month, count(*) AS rows,
  min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup
FROM ({WITH_TIMESTAMPS_SQL})
WHERE year(tpep_pickup_datetime) <> source_year OR month(tpep_pickup_datetime) <> source_month
GROUP BY ALL
"""

_REASON_SQL_EXPR = """
CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'null_timestamp'
  WHEN NOT coalesce(tpep_pickup_datetime < tpep_dropoff_datetime, false) THEN 'time_order'
  WHEN NOT coalesce(passenger_count BETWEEN 1 AND 6, false) THEN 'passengers'
  WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance'
  WHEN NOT coalesce(fare_amount > 0, false) THEN 'fare'
  WHEN NOT coalesce(total_amount > 0, false) THEN 'total'
  WHEN NOT coalesce(trip_duration_minutes BETWEEN 1 AND 120, false) THEN 'duration'
  WHEN NOT coalesce(PULocationID BETWEEN 1 AND 265, false) THEN 'pickup_zone'
  WHEN NOT coalesce(DOLocationID BETWEEN 1 AND 265, false) THEN 'dropoff_zone'
  WHEN NOT (year(tpep_pickup_datetime) = source_year AND month(tpep_pickup_datetime) = source_month) THEN 'other_month'
END
"""

REJECTION_COUNTS_SQL = f"""
WITH tagged AS (
  SELECT *, {_REASON_SQL_EXPR} AS reason, {TRIP_KEY_SQL_EXPR} AS trip_id
  FROM (SELECT *, {DURATION_SQL_EXPR} AS trip_duration_minutes FROM ({COERCED_SQL}))
)
SELECT source_year, source_month, reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY ALL
UNION ALL
SELECT source_year, source_month, 'kept', count(DISTINCT trip_id) FROM tagged WHERE reason IS NULL GROUP BY ALL
UNION ALL
SELECT * FROM (
  SELECT source_year, source_month, 'duplicate' AS reason, count(*) - count(DISTINCT trip_id) AS rows
  FROM tagged WHERE reason IS NULL GROUP BY ALL
) WHERE rows > 0
"""

DUPLICATE_REPORT_SQL = f"""
WITH v AS (SELECT *, {TRIP_KEY_SQL_EXPR} AS trip_id FROM ({IN_PERIOD_SQL})),
k AS (SELECT year, month, trip_id, count(*) AS copies FROM v GROUP BY ALL),
d AS (SELECT year, month, count(*) AS distinct_rows FROM (SELECT DISTINCT year, month, {", ".join(settings.RAW_COLUMNS)} FROM v) GROUP BY ALL)
SELECT k.year, k.month, CAST(sum(copies) AS BIGINT) AS valid_rows, count(*) AS trips,
  CAST(sum(copies) - count(*) AS BIGINT) AS removed, CAST(sum(copies) - any_value(d.distinct_rows) AS BIGINT) AS exact_repeats,
  count(*) FILTER (WHERE copies > 1) AS keys_with_copies
FROM k JOIN d ON k.year = d.year AND k.month = d.month GROUP BY k.year, k.month
"""

SCAN_RAW_PERIODS_SQL = f"SELECT {", ".join(settings.RAW_COLUMNS)} FROM trip_records"

SCAN_CSV_LOOKUP_SQL = "SELECT LocationID, Borough, Zone, service_zone FROM zone_lookup"

_TIE_BREAK_SQL = ", ".join(f"{c} ASC NULLS FIRST" for c in settings.RAW_COLUMNS if c not in settings.SURVIVOR_ORDER)

# Raw rows staging drops with their first reason; among interchangeable valid copies the one
# first by the remaining raw columns survives.
_AS_DELIVERED = ", ".join(f"delivered.{c} AS {c}" for c in settings.RAW_COLUMNS)

# The rules look at coerced values; the rows are returned as delivered.
REJECTED_ROWS_SQL = f"""
WITH tagged AS (
  SELECT *, {_REASON_SQL_EXPR} AS reason, {TRIP_KEY_SQL_EXPR} AS trip_id
  FROM (SELECT *, {DURATION_SQL_EXPR} AS trip_duration_minutes FROM (
    SELECT {", ".join(f"CASE WHEN {_is_nan_sql(c)} THEN NULL ELSE {c} END AS {c}" if c in _DOUBLE_COLUMNS else c for c in settings.RAW_COLUMNS)},
      r AS delivered
    FROM ({RAW_COMMON_SQL}) r
  ))
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY {SURVIVOR_ORDER_SQL}, {_TIE_BREAK_SQL}) AS rn FROM tagged WHERE reason IS NULL
)
SELECT {_AS_DELIVERED}, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT {_AS_DELIVERED}, 'duplicate' FROM ranked WHERE rn > 1
"""

SEQUENCE_KEY_SQL = f"""
SELECT trip_id, row_number() OVER (ORDER BY trip_id) AS trip_seq FROM ({STAGED_TRIPS_SQL})
"""
