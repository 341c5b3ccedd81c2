"""The raw quality gate: per-month checks of delivered trip files before staging.

All row-level checks of all months come from one scan and one aggregate: rows, null counts
per required column and negative durations are conditional counts grouped by the file period.
Schema checks need no data at all: each generation's stored schema is turned into constant
columns that the same aggregate carries along. Presence comes from a listing of the raw
storage area. Every check yields report rows of the same shape, so the gate is a grouping
of the union.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.operators.cleaning import coerce_timestamps
from tripmart.sources.raw import to_common_schema

# Object keys of finished data files in the raw area: raw/YYYY/MM/NAME.parquet or
# raw/source_year=YYYY/source_month=M/NAME.parquet, where NAME does not begin with '_' or '.'.
DATA_FILE_DATED = r"^raw/(\d{4})/(0[1-9]|1[0-2])/[^/_.][^/]*\.parquet$"
DATA_FILE_PARTITIONED = r"^raw/source_year=(\d{4})/source_month=([1-9]|1[0-2])/[^/_.][^/]*\.parquet$"


def parse_month(text: str) -> tuple[int, int]:
    """``YYYY-MM`` as (year, month)."""
    year, month = text.split("-")
    return int(year), int(month)


def month_spine(spark: SparkSession, first: str, last: str) -> DataFrame:
    """One row per calendar month from ``first`` to ``last`` (``YYYY-MM``), inclusive."""
    fy, fm = parse_month(first)
    ly, lm = parse_month(last)
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.make_date(F.lit(fy), F.lit(fm), F.lit(1)), F.make_date(F.lit(ly), F.lit(lm), F.lit(1)), F.expr("INTERVAL 1 MONTH"))
        ).alias("d")
    )
    return days.select(F.year("d").alias("year"), F.month("d").alias("month"))


def data_file_months(listing: DataFrame, path_col: str = "path", carried: Sequence[str] = ()) -> DataFrame:
    """(year, month, ``carried``...) of every finished raw data file in a storage listing, one row per file."""
    path = F.col(path_col)
    dated_y = F.regexp_extract(path, DATA_FILE_DATED, 1)
    dated_m = F.regexp_extract(path, DATA_FILE_DATED, 2)
    part_y = F.regexp_extract(path, DATA_FILE_PARTITIONED, 1)
    part_m = F.regexp_extract(path, DATA_FILE_PARTITIONED, 2)
    year = F.when(path.rlike(DATA_FILE_DATED), dated_y).when(path.rlike(DATA_FILE_PARTITIONED), part_y)
    month = F.when(path.rlike(DATA_FILE_DATED), dated_m).when(path.rlike(DATA_FILE_PARTITIONED), part_m)
    return listing.select(year.cast("int").alias("year"), month.cast("int").alias("month"), *carried).where(F.col("year").isNotNull())


def _report(df: DataFrame, entries: Sequence[tuple[str, Column | None, Column, float, str]]) -> DataFrame:
    """Report rows from a per-month DataFrame.

    Each entry is (check_name, column_name, observed, threshold, comparison) where comparison
    is ``>=`` or ``<=``; rows with null observed are left out.
    """
    structs = []
    for check, column, observed, threshold, comparison in entries:
        obs = observed.cast("double")
        thr = F.lit(float(threshold))
        passed = obs >= thr if comparison == ">=" else obs <= thr
        structs.append(
            F.struct(
                F.lit(check).alias("check_name"),
                (column if column is not None else F.lit(None).cast("string")).alias("column_name"),
                obs.alias("observed"),
                thr.alias("threshold"),
                passed.alias("passed"),
            )
        )
    rows = df.select(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"), F.inline(F.array(*structs)))
    return rows.where(F.col("observed").isNotNull())


def data_file_counts(listing: DataFrame) -> DataFrame:
    """Finished data files per (year, month) of a storage listing."""
    return data_file_months(listing).groupBy("year", "month").agg(F.count(F.lit(1)).alias("files"))


def source_present_entries() -> list:
    return [("source_present", None, F.coalesce(F.col("files"), F.lit(0)), 1, ">=")]


def check_source_present(spine: DataFrame, listing: DataFrame) -> DataFrame:
    """Per month of the spine: the number of finished data files; passes with at least one."""
    return _report(spine.join(data_file_counts(listing), ["year", "month"], "left"), source_present_entries())


def _schema_flags(raw: DataFrame) -> dict[str, Column]:
    """Constant columns describing a generation's stored schema."""
    flags = {}
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    for c in settings.REQUIRED_COLUMNS:
        flags[f"has__{c}"] = F.lit(1 if c in types else 0)
    for c, accepted in settings.ASSERTED_TYPES.items():
        value = None if c not in types else (1 if types[c] in accepted else 0)
        flags[f"type__{c}"] = F.lit(value).cast("int")
    return flags


def raw_month_profile(generations: Mapping[str, DataFrame]) -> DataFrame:
    """One row per (year, month) with raw rows: counts for every row-level check.

    One pass over all generations: rows, nulls per required column (NaN and unparseable
    timestamps count as null, a missing column is all null), null pickups and dropoffs,
    dropoffs before pickups, plus the schema flags of the generations holding the month.
    """
    unioned = None
    for raw in generations.values():
        common = coerce_timestamps(to_common_schema(raw)).select(
            *settings.REQUIRED_COLUMNS, *settings.SOURCE_PERIOD
        )
        flagged = common.withColumns(_schema_flags(raw))
        unioned = flagged if unioned is None else unioned.unionByName(flagged)
    p, d = F.col(settings.PICKUP), F.col(settings.DROPOFF)
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.count_if(p.isNotNull() & d.isNotNull() & (d < p)).alias("negative"),
    ]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null__{c}") for c in settings.REQUIRED_COLUMNS]
    aggs += [F.min(f"has__{c}").alias(f"has__{c}") for c in settings.REQUIRED_COLUMNS]
    aggs += [F.min(f"type__{c}").alias(f"type__{c}") for c in settings.ASSERTED_TYPES]
    return unioned.groupBy(F.col("source_year").alias("year"), F.col("source_month").alias("month")).agg(*aggs)


def _rows() -> Column:
    return F.coalesce(F.col("rows"), F.lit(0))


def _nulls(column: str) -> Column:
    return F.coalesce(F.col(f"null__{column}"), F.lit(0))


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


# Entry builders: each returns (check_name, column_name, observed, threshold, comparison) for a
# DataFrame holding spine months left-joined to the month profile. Schema checks observe null
# for months without rows, which drops their rows.


def required_columns_entries() -> list:
    return [("required_columns", F.lit(c), F.col(f"has__{c}"), 1, ">=") for c in settings.REQUIRED_COLUMNS]


def column_types_entries() -> list:
    return [("column_types", F.lit(c), F.col(f"type__{c}"), 1, ">=") for c in settings.ASSERTED_TYPES]


def min_rows_entries(min_rows: int) -> list:
    return [("min_rows", None, _rows(), min_rows, ">=")]


def not_null_entries() -> list:
    return [("not_null", F.lit(c), _nulls(c), 0, "<=") for c in settings.TIMESTAMP_COLUMNS]


def negative_duration_entries(max_share: float) -> list:
    return [("negative_duration", None, _share(F.coalesce(F.col("negative"), F.lit(0)), _rows()), max_share, "<=")]


def column_null_rate_entries(max_share: float) -> list:
    return [("column_null_rate", F.lit(c), _share(_nulls(c), _rows()), max_share, "<=") for c in settings.REQUIRED_COLUMNS]


def total_null_rate_entries(max_share: float) -> list:
    nulls = None
    for c in settings.REQUIRED_COLUMNS:
        nulls = _nulls(c) if nulls is None else nulls + _nulls(c)
    cells = _rows() * F.lit(len(settings.REQUIRED_COLUMNS))
    return [("total_null_rate", None, _share(nulls, cells), max_share, "<=")]


def _months(spine: DataFrame, profile: DataFrame) -> DataFrame:
    return spine.join(profile, ["year", "month"], "left")


def check_required_columns(spine: DataFrame, profile: DataFrame) -> DataFrame:
    """Per month with rows and required column: 1 when the month's data has the column."""
    return _report(_months(spine, profile), required_columns_entries())


def check_column_types(spine: DataFrame, profile: DataFrame) -> DataFrame:
    """Per month with rows and asserted column present: 1 when its stored type is accepted."""
    return _report(_months(spine, profile), column_types_entries())


def check_min_rows(spine: DataFrame, profile: DataFrame, min_rows: int = settings.GATE_MIN_ROWS) -> DataFrame:
    """Per month: raw rows, passing with at least ``min_rows``."""
    return _report(_months(spine, profile), min_rows_entries(min_rows))


def check_not_null(spine: DataFrame, profile: DataFrame) -> DataFrame:
    """Per month and timestamp column: rows null after conversion; passes with none."""
    return _report(_months(spine, profile), not_null_entries())


def check_negative_duration(
    spine: DataFrame, profile: DataFrame, max_share: float = settings.GATE_MAX_NEGATIVE_DURATION_SHARE
) -> DataFrame:
    """Per month: share of rows whose dropoff precedes the pickup, against ``max_share``."""
    return _report(_months(spine, profile), negative_duration_entries(max_share))


def check_column_null_rate(
    spine: DataFrame, profile: DataFrame, max_share: float = settings.GATE_MAX_COLUMN_NULL_SHARE
) -> DataFrame:
    """Per month and required column: null share, against ``max_share``."""
    return _report(_months(spine, profile), column_null_rate_entries(max_share))


def check_total_null_rate(
    spine: DataFrame, profile: DataFrame, max_share: float = settings.GATE_MAX_TOTAL_NULL_SHARE
) -> DataFrame:
    """Per month: null cells of the required columns over rows times their number."""
    return _report(_months(spine, profile), total_null_rate_entries(max_share))


def raw_quality_report(
    spine: DataFrame,
    generations: Mapping[str, DataFrame],
    listing: DataFrame,
    min_rows: int = settings.GATE_MIN_ROWS,
    max_col_null_pct: float = settings.GATE_MAX_COLUMN_NULL_SHARE,
    max_total_null_pct: float = settings.GATE_MAX_TOTAL_NULL_SHARE,
    max_neg_duration_pct: float = settings.GATE_MAX_NEGATIVE_DURATION_SHARE,
) -> DataFrame:
    """The full gate report for the spine's months: every check's rows from one data scan.

    The month profile (one aggregate over all raw generations) and the file counts (one
    aggregate over the listing) are joined to the spine once, and a single projection emits
    every check's rows, so the raw data is read once per generation.
    """
    months = _months(spine, raw_month_profile(generations)).join(data_file_counts(listing), ["year", "month"], "left")
    entries = (
        source_present_entries()
        + required_columns_entries()
        + column_types_entries()
        + min_rows_entries(min_rows)
        + not_null_entries()
        + negative_duration_entries(max_neg_duration_pct)
        + column_null_rate_entries(max_col_null_pct)
        + total_null_rate_entries(max_total_null_pct)
    )
    return _report(months, entries)


def _check_rank(check: Column, order: Sequence[str]) -> Column:
    expr = None
    for i, name in enumerate(order):
        expr = F.when(check == name, F.lit(i)) if expr is None else expr.when(check == name, F.lit(i))
    return expr.otherwise(F.lit(len(order)))


def quality_gate(spine: DataFrame, report: DataFrame, order: Sequence[str] = settings.GATE_CHECK_ORDER) -> DataFrame:
    """Per spine month: whether every check passed, the first failing check, and how many failed."""
    failing = report.where(~F.col("passed"))
    per_month = failing.groupBy("year", "month").agg(
        F.min_by("check_name", _check_rank(F.col("check_name"), order)).alias("first_failed_check"),
        F.count_distinct("check_name").cast("int").alias("failed_checks"),
    )
    return spine.join(per_month, ["year", "month"], "left").select(
        "year",
        "month",
        F.col("first_failed_check").isNull().alias("passed"),
        "first_failed_check",
        F.coalesce(F.col("failed_checks"), F.lit(0)).alias("failed_checks"),
    )


class GateFailed(RuntimeError):
    """Raised after the gate when months failed; ``failures`` maps (year, month) to the first check."""

    def __init__(self, failures: dict[tuple[int, int], str]):
        self.failures = failures
        detail = ", ".join(f"{y:04d}-{m:02d}: {c}" for (y, m), c in sorted(failures.items()))
        super().__init__(f"raw quality gate failed for {len(failures)} month(s): {detail}")


def enforce_gate(gate: DataFrame) -> None:
    """Raise one ``GateFailed`` naming every failed month; the gate has one row per month."""
    failed = gate.where(~F.col("passed")).select("year", "month", "first_failed_check").collect()
    if failed:
        raise GateFailed({(r.year, r.month): r.first_failed_check for r in failed})
