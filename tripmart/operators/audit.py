"""Audit of the curated fact: foreign keys against the dimensions, and key rules.

Foreign keys are checked null-safely: a null key is an orphan unless the dimension also holds
a null key. Each check counts distinct orphan keys per month. The combined audit scans the
fact once: the five keys are unpivoted into (check, key) rows, reduced with ``distinct`` (which
combines on the map side) and anti-joined in one broadcast join to the union of all dimension
keys, which is small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.operators.fingerprints import key_hashes
from tripmart.operators.joins import sized_broadcast

# The foreign keys of the fact: (check name, fact column, dimension, dimension key column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("fk_payment", "payment_type_id", "dim_payment", "payment_key"),
    ("fk_pickup_location", "pickup_location_id", "dim_location", "location_key"),
    ("fk_dropoff_location", "dropoff_location_id", "dim_location", "location_key"),
    ("fk_time", "pickup_time_id", "dim_time", "time_key"),
    ("fk_date", "pickup_date_id", "dim_date", "date_key"),
]

AUDIT_CHECKS = [
    "fk_payment",
    "fk_pickup_location",
    "fk_dropoff_location",
    "fk_time",
    "fk_date",
    "key_unique",
    "key_not_null",
    "min_rows",
    "cross_month_duplicates",
]


def orphan_keys(
    fact: DataFrame,
    fk: str,
    dim: DataFrame,
    pk: str,
    match_on: Sequence[str] = (),
    period: Sequence[str] = settings.PERIOD,
) -> DataFrame:
    """Distinct ``fk`` values per period with no equal ``pk`` in ``dim`` (null-safe).

    ``match_on`` names extra columns both sides must share (the date key needs the year).
    Returns (period..., orphan_key).
    """
    keys = fact.select(*period, F.col(fk).alias("orphan_key"), *[F.col(c).alias(f"_m_{c}") for c in match_on]).distinct()
    dkeys = dim.select(F.col(pk).alias("_pk"), *[F.col(c).alias(f"_d_{c}") for c in match_on]).distinct()
    cond = keys["orphan_key"].eqNullSafe(dkeys["_pk"])
    for c in match_on:
        cond = cond & keys[f"_m_{c}"].eqNullSafe(dkeys[f"_d_{c}"])
    orphans = keys.join(sized_broadcast(dkeys), cond, "left_anti")
    return orphans.select(*period, "orphan_key")


def dimension_keys(dim_payment: DataFrame, dim_location: DataFrame, dim_time: DataFrame, dim_date: DataFrame) -> DataFrame:
    """All dimension keys as (check_name, key, key_year); key_year is set only for dates."""
    by_dim = {"dim_payment": dim_payment, "dim_location": dim_location, "dim_time": dim_time}
    parts = []
    for check, _, dim_name, pk in FOREIGN_KEYS:
        if dim_name == "dim_date":
            parts.append(
                dim_date.select(F.lit(check).alias("check_name"), F.col(pk).try_cast("int").alias("key"), F.col("year").cast("int").alias("key_year"))
            )
        else:
            parts.append(
                by_dim[dim_name].select(
                    F.lit(check).alias("check_name"), F.col(pk).try_cast("int").alias("key"), F.lit(None).cast("int").alias("key_year")
                )
            )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


def fact_key_rows(fact: DataFrame) -> DataFrame:
    """Distinct (year, month, check_name, column_name, key, key_year) over the five fact keys."""
    structs = []
    for check, col, dim_name, _ in FOREIGN_KEYS:
        structs.append(
            F.struct(
                F.lit(check).alias("check_name"),
                F.lit(col).alias("column_name"),
                F.col(col).try_cast("int").alias("key"),
                (F.col("year") if dim_name == "dim_date" else F.lit(None)).cast("int").alias("key_year"),
            )
        )
    return fact.select("year", "month", F.inline(F.array(*structs))).distinct()


def foreign_key_orphans(fact: DataFrame, dim_keys: DataFrame) -> DataFrame:
    """All orphan keys of all five checks: (year, month, check_name, column_name, orphan_key)."""
    keys = fact_key_rows(fact)
    d = dim_keys.select(
        F.col("check_name").alias("_check"), F.col("key").alias("_key"), F.col("key_year").alias("_key_year")
    )
    cond = (
        (keys["check_name"] == d["_check"]) & keys["key"].eqNullSafe(d["_key"]) & keys["key_year"].eqNullSafe(d["_key_year"])
    )
    orphans = keys.join(sized_broadcast(d), cond, "left_anti")
    return orphans.select("year", "month", "check_name", "column_name", F.col("key").alias("orphan_key"))


def repeated_keys(fact: DataFrame, key: str = "trip_id") -> DataFrame:
    """Non-null keys occurring in more than one row of a month: (year, month, trip_id, copies)."""
    counted = fact.where(F.col(key).isNotNull()).groupBy("year", "month", key).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") > 1)


def key_not_null(fact: DataFrame, key: str = "trip_id") -> DataFrame:
    """Per month present in the fact: rows, rows with a null key, and whether there are none."""
    per_month = fact.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(key).isNull()).alias("null_keys")
    )
    return per_month.withColumn("passed", F.col("null_keys") == 0)


def cross_month_duplicates(fact: DataFrame, key: str = "trip_id") -> DataFrame:
    """Non-null keys found in two or more months of one year: (year, trip_id, months, rows)."""
    per_month = fact.where(F.col(key).isNotNull()).groupBy("year", "month", key).agg(F.count(F.lit(1)).alias("n"))
    per_year = per_month.groupBy("year", key).agg(
        F.count(F.lit(1)).cast("int").alias("months"), F.sum("n").cast("bigint").alias("rows")
    )
    return per_year.where(F.col("months") >= 2)


def curated_min_rows(spine: DataFrame, fact: DataFrame, min_rows: int = settings.CURATED_MIN_ROWS) -> DataFrame:
    """Per expected month and any other month in the fact: rows (0 if absent) against ``min_rows``."""
    counts = fact.groupBy("year", "month").agg(F.count(F.lit(1)).alias("rows"))
    months = spine.select("year", "month").unionByName(counts.select("year", "month")).distinct()
    joined = months.join(counts, ["year", "month"], "left")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("bigint")
    return joined.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        rows.alias("rows"),
        F.lit(min_rows).cast("bigint").alias("threshold"),
        (rows >= min_rows).alias("passed"),
    )


def curated_audit(
    spine: DataFrame,
    fact: DataFrame,
    dim_payment: DataFrame,
    dim_location: DataFrame,
    dim_time: DataFrame,
    dim_date: DataFrame,
    min_rows: int = settings.CURATED_MIN_ROWS,
) -> DataFrame:
    """Every audit check for every month (expected months plus those in the fact).

    Report rows (year, month, check_name, column_name, observed, threshold, passed). No
    failure skips another check or month. One read of the fact gives the measures of all foreign
    keys and one those of all key rules, reduced to a row per month; a single projection emits
    all nine checks.
    """
    orphans = foreign_key_orphans(fact, dimension_keys(dim_payment, dim_location, dim_time, dim_date))
    fk_counts = orphans.groupBy("year", "month").agg(
        *[F.count_if(F.col("check_name") == check).alias(check) for check, _, _, _ in FOREIGN_KEYS]
    )
    # One read serves all key rules: rows per key and month, then a key's months (12 at most).
    keys = fact.select("year", "month", *key_hashes("trip_id"))
    per_key = keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("n"))
    per_trip = per_key.groupBy("year", "no_key", "hash_a", "hash_b").agg(F.collect_list(F.struct("month", "n")).alias("months"))
    spread = per_trip.select("year", "no_key", F.size("months").alias("in_months"), F.posexplode("months").alias("place", "m"))
    has_key = ~F.col("no_key")
    measured = spread.groupBy("year", F.col("m.month").alias("month")).agg(
        F.sum("m.n").alias("rows"),
        F.sum(F.when(~has_key, F.col("m.n"))).alias("null_keys"),
        F.count_if(has_key & (F.col("m.n") > 1)).alias("repeated"),
        F.count_if(has_key & (F.col("in_months") > 1) & (F.col("place") == 0)).alias("first_of_several"),
    )
    base = spine.select("year", "month").join(measured, ["year", "month"], "full").join(fk_counts, ["year", "month"], "left")
    base = base.withColumn("cross", F.sum("first_of_several").over(Window.partitionBy("year")))
    measures: list[tuple[str, str | None, Column]] = [(check, col, F.col(check)) for check, col, _, _ in FOREIGN_KEYS]
    measures += [
        ("key_unique", "trip_id", F.col("repeated")),
        ("key_not_null", "trip_id", F.col("null_keys")),
        ("min_rows", None, F.col("rows")),
        ("cross_month_duplicates", "trip_id", F.col("cross")),
    ]
    structs = []
    for check, column, measure in measures:
        observed = F.coalesce(measure, F.lit(0)).cast("double")
        threshold = F.lit(float(min_rows) if check == "min_rows" else 0.0)
        passed = observed >= threshold if check == "min_rows" else observed <= threshold
        structs.append(
            F.struct(
                F.lit(check).alias("check_name"),
                F.lit(column).cast("string").alias("column_name"),
                observed.alias("observed"),
                threshold.alias("threshold"),
                passed.alias("passed"),
            )
        )
    return base.select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), F.inline(F.array(*structs)))


class AuditFailed(RuntimeError):
    """Raised after a full audit report when any check failed; ``failures`` lists them."""

    def __init__(self, failures: list[tuple[int, int, str, float]]):
        self.failures = failures
        detail = ", ".join(f"{y:04d}-{m:02d} {c}={o:g}" for y, m, c, o in failures)
        super().__init__(f"curated audit failed {len(failures)} check(s): {detail}")


def enforce_audit(report: DataFrame) -> None:
    """Raise one ``AuditFailed`` carrying every failed check of a complete report.

    The report has one row per month and check, so the failed rows are few.
    """
    failed = (
        report.where(~F.col("passed")).select("year", "month", "check_name", "observed").orderBy("year", "month", "check_name").collect()
    )
    if failed:
        raise AuditFailed([(r.year, r.month, r.check_name, r.observed) for r in failed])
