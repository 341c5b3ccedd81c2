"""Cleaning raw trips into staged trips.

The steps run in a fixed order because the order changes results: timestamps are coerced,
rows without both are dropped, the validity rules and the source-period rule filter, and only
then are copies of a trip reduced to one survivor, so an invalid copy never displaces a valid
one. Everything is lazy DataFrame code; the only shuffle is the one that brings copies together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType

from tripmart import settings
from tripmart.functions import (
    average_speed,
    calendar_parts,
    code_label,
    fare_ratios,
    nan_to_null,
    trip_duration_minutes,
    trip_key,
    trip_revenue,
)
from tripmart.operators.joins import sized_broadcast

P = settings.PICKUP
D = settings.DROPOFF

# Trip hashes that may be broadcast (16 MB); more are joined by a shuffle.
REPEATED_TRIPS_LIMIT = 2_000_000


def coerce_timestamps(raw: DataFrame) -> DataFrame:
    """Common-schema raw rows with NaN turned into null in every floating-point column.

    Timestamps are already zone-less wall-clock values once a generation has been converted to
    the common schema; unparseable text is null there.
    """
    cols = []
    for field in raw.schema.fields:
        col = F.col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            col = nan_to_null(col).alias(field.name)
        cols.append(col)
    return raw.select(*cols)


def drop_null_timestamps(df: DataFrame) -> DataFrame:
    """Rows that have both a pickup and a dropoff time."""
    return df.where(F.col(P).isNotNull() & F.col(D).isNotNull())


def with_trip_duration(df: DataFrame) -> DataFrame:
    """Adds ``trip_duration_minutes`` from the whole seconds of pickup and dropoff."""
    return df.withColumn("trip_duration_minutes", trip_duration_minutes(F.col(P), F.col(D)))


def validity_rules() -> list[tuple[str, Column]]:
    """The eight validity rules, in the order rejections are attributed to them.

    Ranges are inclusive. A rule whose operand is null evaluates to false.
    """
    lo_p, hi_p = settings.PASSENGERS_RANGE
    lo_d, hi_d = settings.DURATION_MINUTES_RANGE
    lo_z, hi_z = settings.ZONE_RANGE
    rules = [
        ("time_order", F.col(P) < F.col(D)),
        ("passengers", F.col("passenger_count").between(lo_p, hi_p)),
        ("distance", F.col("trip_distance") > 0),
        ("fare", F.col("fare_amount") > 0),
        ("total", F.col("total_amount") > 0),
        ("duration", F.col("trip_duration_minutes").between(lo_d, hi_d)),
        ("pickup_zone", F.col("PULocationID").between(lo_z, hi_z)),
        ("dropoff_zone", F.col("DOLocationID").between(lo_z, hi_z)),
    ]
    return [(name, F.coalesce(rule, F.lit(False))) for name, rule in rules]


def all_rules_hold() -> Column:
    cond = None
    for _, rule in validity_rules():
        cond = rule if cond is None else (cond & rule)
    return cond


def filter_valid_trips(df: DataFrame) -> DataFrame:
    """Rows with a duration that pass all eight validity rules."""
    if "trip_duration_minutes" not in df.columns:
        df = with_trip_duration(df)
    return df.where(all_rules_hold())


def with_pickup_period(df: DataFrame) -> DataFrame:
    """Adds ``year`` and ``month`` of the pickup wall clock."""
    return df.withColumn("year", F.year(P)).withColumn("month", F.month(P))


def in_source_period() -> Column:
    return (F.col("year") == F.col("source_year")) & (F.col("month") == F.col("source_month"))


def filter_source_period(df: DataFrame) -> DataFrame:
    """Rows whose pickup falls in the month of the file they arrived in; strays are dropped."""
    return with_pickup_period(df).where(in_source_period())


def with_trip_id(df: DataFrame) -> DataFrame:
    """Adds ``trip_id``, the null-safe SHA-256 key of the seven identifying values."""
    return df.withColumn("trip_id", trip_key([F.col(c) for c in settings.TRIP_KEY_COLUMNS]))


def survivor_order(columns: Sequence[str] = settings.SURVIVOR_ORDER) -> list[Column]:
    return [F.col(c).desc_nulls_last() for c in columns]


# Columns kept by deduplication: the key, the 15 raw columns staging reads (in raw order), and
# the pickup period.
DEDUP_COLUMNS = ["trip_id", *[c for c in settings.RAW_COLUMNS if c in settings.STAGING_INPUT_COLUMNS], "year", "month"]

# What all copies of a trip share, coarsest first: rows in this order lie by month and pickup time.
COPY_KEY = [*settings.PERIOD, P, D, *[c for c in settings.TRIP_KEY_COLUMNS if c not in (P, D)]]


def dedup_by_key(valid: DataFrame, order: Sequence[str] = settings.SURVIVOR_ORDER) -> DataFrame:
    """One row per trip: the highest copy by ``order`` (each descending, nulls last).

    Copies are told by the seven values that ``trip_id`` is made of. The id itself is added to the
    survivors alone, as its 64 characters would be half of what is shuffled and sorted. A
    ``row_number() = 1`` filter lets Spark limit each key before the rows that follow are read.
    Output columns: trip_id, the 15 raw columns staging reads, year and month.
    """
    rows = valid.select(*[c for c in DEDUP_COLUMNS if c != "trip_id"])
    copies = Window.partitionBy(*COPY_KEY).orderBy(*survivor_order(order))
    survivors = rows.withColumn("copy_rank", F.row_number().over(copies)).where(F.col("copy_rank") == 1)
    return with_trip_id(survivors).select(*DEDUP_COLUMNS)


def side_by_side(valid: DataFrame) -> DataFrame:
    """Valid rows arranged so that one shuffle serves both deduplication and a write by month.

    Every task gets a stretch of pickup times: all copies of its trips, and few months to write.
    The stretches are sampled to be even, so a large month is spread over many tasks.
    """
    return valid.select(*[c for c in DEDUP_COLUMNS if c != "trip_id"]).repartitionByRange(*COPY_KEY)


def enrich(trips: DataFrame) -> DataFrame:
    """Adds calendar parts, ratios, speed, revenue and code labels to deduplicated trips."""
    if "trip_duration_minutes" not in trips.columns:
        trips = with_trip_duration(trips)
    minutes = F.col("trip_duration_minutes")
    derived: dict[str, Column] = {}
    parts = calendar_parts(F.col(P))
    derived.update({k: v for k, v in parts.items() if k not in ("year", "month")})
    derived.update(fare_ratios(F.col("fare_amount"), F.col("tip_amount"), F.col("trip_distance"), minutes))
    derived["avg_speed_mph"] = average_speed(F.col("trip_distance"), minutes)
    derived["revenue"] = trip_revenue(F.col("fare_amount"), F.col("extra"), F.col("tip_amount"))
    derived["payment_type_name"] = code_label(F.col("payment_type"), settings.PAYMENT_TYPES)
    derived["rate_code_name"] = code_label(F.col("RatecodeID"), settings.RATE_CODES)
    return trips.withColumns(derived)


def project_staging(enriched: DataFrame) -> DataFrame:
    """The 29 staging columns in order, narrowed to their stored types.

    Values are computed in double and then cast, so each float is the nearest to its double.
    Integers convert exactly; a code outside the int range becomes null instead of failing the
    job.
    """
    cols = []
    for f in settings.STAGING_SCHEMA.fields:
        col = F.col(f.name)
        narrowed = col.try_cast(f.dataType) if isinstance(f.dataType, IntegerType) else col.cast(f.dataType)
        cols.append(narrowed.alias(f.name))
    return enriched.select(*cols)


def valid_in_period(raw_common: DataFrame) -> DataFrame:
    """Common-schema raw rows that survive coercion, both filters and the period rule."""
    return filter_source_period(filter_valid_trips(drop_null_timestamps(coerce_timestamps(raw_common))))


def stage(raw_common: DataFrame) -> DataFrame:
    """Staged trips from common-schema raw rows: one row per trip_id, 29 columns."""
    return project_staging(enrich(dedup_by_key(valid_in_period(raw_common))))


def staged_from_valid(valid: DataFrame) -> DataFrame:
    """Staged trips from rows of ``valid_in_period``, to be written by month without another shuffle."""
    return project_staging(enrich(dedup_by_key(side_by_side(valid))))


def stage_by_month(raw_common: DataFrame) -> DataFrame:
    """The rows of ``stage``, to be written by month without another shuffle."""
    return staged_from_valid(valid_in_period(raw_common))


REJECTION_REASONS = [
    "null_timestamp",
    "time_order",
    "passengers",
    "distance",
    "fare",
    "total",
    "duration",
    "pickup_zone",
    "dropoff_zone",
    "other_month",
    "duplicate",
    "kept",
]


def first_failed_rule() -> Column:
    """The first reason before deduplication that drops a row, or null when none applies."""
    expr = F.when(F.col(P).isNull() | F.col(D).isNull(), F.lit("null_timestamp"))
    for name, rule in validity_rules():
        expr = expr.when(~rule, F.lit(name))
    return expr.when(~in_source_period(), F.lit("other_month"))


def with_filter_reason(raw_common: DataFrame) -> DataFrame:
    """Coerced raw rows with ``reason``: the first rule that drops the row, null if it passes.

    Adds ``trip_duration_minutes``, ``year`` and ``month`` for the later steps.
    """
    df = with_pickup_period(with_trip_duration(coerce_timestamps(raw_common)))
    return df.withColumn("reason", first_failed_rule())


def rejection_counts(raw_common: DataFrame) -> DataFrame:
    """Rows per (source_year, source_month, reason), from one read of the raw rows.

    Every copy of a trip shares its source month (the key holds the pickup time and the period
    rule ties that to the file's month), so per month ``kept`` is the number of distinct valid
    trip keys and ``duplicate`` the remaining valid rows. Rows are counted per month, reason
    and, if valid, key, then summed; both steps combine inside each task first.
    """
    tagged = with_trip_id(with_filter_reason(raw_common))
    valid = F.col("reason").isNull()
    per_key = tagged.groupBy("source_year", "source_month", "reason", F.when(valid, F.col("trip_id")).alias("key")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    months = per_key.groupBy("source_year", "source_month", "reason").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("keys"))
    parts = F.when(
        valid,
        F.array(
            F.struct(F.lit("kept").alias("reason"), F.col("keys").alias("rows")),
            F.struct(F.lit("duplicate").alias("reason"), (F.col("rows") - F.col("keys")).alias("rows")),
        ),
    ).otherwise(F.array(F.struct(F.col("reason"), F.col("rows"))))
    counted = months.select("source_year", "source_month", F.explode(parts).alias("part")).where("part.rows > 0")
    return counted.select(
        F.col("source_year").cast("int"), F.col("source_month").cast("int"), "part.reason", F.col("part.rows").cast("bigint").alias("rows")
    )


def tagged_rows(raw_common: DataFrame) -> DataFrame:
    """Every raw row, unchanged in ``raw``, with ``row_id`` and what decides whether staging keeps it.

    ``reason`` is null for rows that pass the rules; the survivor order's columns then choose between
    the copies of a trip, told by the raw values that its key is made of. Store the result before splitting it: ``row_id`` is fixed only then.
    """
    whole = raw_common.withColumn("raw", F.struct(*settings.RAW_COLUMNS))
    return with_filter_reason(whole).select("raw", "reason", *settings.SURVIVOR_ORDER, F.monotonically_increasing_id().alias("row_id"))


def _trip_hash() -> Column:
    return F.xxhash64(*[F.col(f"raw.{c}") for c in settings.TRIP_KEY_COLUMNS]).alias("trip")


def repeated_trips(tagged: DataFrame) -> DataFrame:
    """Hashes of the trips with several valid rows in stored ``tagged_rows``; few others may be among them."""
    counted = tagged.where(F.col("reason").isNull()).groupBy(_trip_hash()).agg(F.count(F.lit(1)).alias("n"))
    return counted.where(F.col("n") > 1).select("trip")


def rejected_rows(tagged: DataFrame, repeated: DataFrame | None = None) -> DataFrame:
    """Raw rows staging drops, with the first reason, from stored ``tagged_rows``.

    ``repeated`` are its ``repeated_trips``; pass them stored, as they are counted before they are joined.

    Rows failing a rule carry that rule's name; valid copies that lose to their survivor are
    ``duplicate``. Only repeated trips are ranked, so that whole rows of all others stay where they
    are. The survivor's row number is limited inside each task before the shuffle, and
    row ids are unique, so neither step gathers a hot key's rows in one task.
    """
    dropped = tagged.where(F.col("reason").isNotNull()).select("raw.*", "reason")
    valid = tagged.where(F.col("reason").isNull()).withColumn("trip", _trip_hash())
    valid = valid.join(sized_broadcast(repeated_trips(tagged) if repeated is None else repeated, REPEATED_TRIPS_LIMIT), "trip", "left_semi")
    ties = [F.col(f"raw.{c}").asc_nulls_first() for c in settings.RAW_COLUMNS]
    trip = [F.col(f"raw.{c}") for c in settings.TRIP_KEY_COLUMNS]
    ranked = valid.withColumn("copy", F.row_number().over(Window.partitionBy(*trip).orderBy(*survivor_order(), *ties, "row_id")))
    survivors = ranked.where(F.col("copy") == 1).select("row_id")
    copies = valid.join(survivors, "row_id", "left_anti")
    return dropped.unionByName(copies.select("raw.*", F.lit("duplicate").alias("reason")))


def sequence_key(staged: DataFrame, key: str = "trip_id", bucket_chars: int = 4) -> DataFrame:
    """Gapless ``trip_seq`` from 1 to N, numbering trips in ascending ``key`` order.

    Trips are split into buckets by the first ``bucket_chars`` hex characters of the key (a
    SHA-256, so buckets are even). Per-bucket counts are small (at most 16^bucket_chars rows);
    their running totals give each bucket an offset, broadcast back to the trips, and
    ``row_number`` within the bucket completes the number. No window runs over all trips.
    """
    prefix = F.substring(F.col(key), 1, bucket_chars)
    bucketed = staged.select(key).withColumn("bucket", prefix)
    counts = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    # Running totals over at most 16^bucket_chars bucket counts.
    offsets = counts.select(
        "bucket",
        (F.sum("n").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    ).fillna(0, subset=["offset"])
    numbered = bucketed.withColumn("rn", F.row_number().over(Window.partitionBy("bucket").orderBy(key)))
    return numbered.join(F.broadcast(offsets), "bucket").select(
        key, (F.col("offset") + F.col("rn")).cast("bigint").alias("trip_seq")
    )
