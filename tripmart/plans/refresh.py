"""Refresh a range of months end to end.

In order: land absent raw months, gate every requested month (a month landed by this run
counts as present), store the gate report, stage and write only the months that passed, rebuild and
write the star, audit the written fact, and report each month. Every step writes or checkpoints what
the next step reads, so a rerun after a stop at any point repeats idempotent writes: landed months are
found present, staging and fact months are replaced whole, dimensions are rewritten whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.operators import audit, cleaning, raw_checks
from tripmart.plans.common import raw_generations, raw_listing, zones
from tripmart.plans.quality import CHECK_RANK_SQL, LAND_RAW_MONTHS_SQL, RAW_QUALITY_REPORT_SQL
from tripmart.plans.star import FACT_TRIPS_SQL, write_star
from tripmart.sources import landing, sinks
from tripmart.sources.gate_log import GateLog
from tripmart.sources.raw import combine_generations, month_filter, require_columns
from tripmart.sources.storage import ensure_checkpoint_dir, new_run_root

REPORT_SCHEMA = "year int, month int, check_name string, column_name string, observed double, threshold double, passed boolean"
REFRESH_RANGE = ("2024-01", "2024-12")
# Audit checks that decide whether a refreshed month's fact is sound.
MONTH_AUDIT_CHECKS = [
    "fk_payment",
    "fk_pickup_location",
    "fk_dropoff_location",
    "fk_time",
    "fk_date",
    "key_unique",
    "key_not_null",
]


def refresh_periods(
    spark: SparkSession,
    data_dir: str,
    first: str = REFRESH_RANGE[0],
    last: str = REFRESH_RANGE[1],
    root: str | None = None,
    min_rows: int = settings.GATE_MIN_ROWS,
    max_col_null_pct: float = settings.GATE_MAX_COLUMN_NULL_SHARE,
    max_total_null_pct: float = settings.GATE_MAX_TOTAL_NULL_SHARE,
    max_neg_duration_pct: float = settings.GATE_MAX_NEGATIVE_DURATION_SHARE,
    earlier_reports: DataFrame | None = None,
) -> DataFrame:
    """Run the whole refresh for ``first``..``last`` under ``root``; one row per requested month.

    Columns: year, month, land_status, gate_passed, first_failed_check, staged_rows,
    audit_passed (null when the month staged nothing). The audit has run when the job returns. A
    month that passed the gate but has no valid row keeps its stored rows and reports 0. The gate
    report is kept in the log of ``root``; ``earlier_reports`` are runs logged elsewhere, after
    which this one is numbered.
    """
    ensure_checkpoint_dir(spark)
    root = root or new_run_root(spark, "refresh_periods")
    landing_root = f"{root}/raw"
    generations = raw_generations(spark, data_dir)
    listing = raw_listing(spark, data_dir)

    log = GateLog(spark, f"{root}/gate_log", earlier_reports)
    run_id = log.start(first, last)

    status = landing.land_raw_months(spark, generations, listing, landing_root, first, last)

    spine = raw_checks.month_spine(spark, first, last)
    report = raw_checks.raw_quality_report(
        spine, generations, listing, min_rows, max_col_null_pct, max_total_null_pct, max_neg_duration_pct
    )
    report = _with_landed_months(report, status).checkpoint(eager=True)
    log.add(run_id, report)
    gate = raw_checks.quality_gate(spine, report).checkpoint(eager=True)
    # One row per requested month at most.
    passing = [(r.year, r.month) for r in gate.where("passed").select("year", "month").collect()]
    staged_counts, audit_report = rebuild_months(spark, data_dir, generations, spine, passing, root)
    month_audit = (
        audit_report.where(F.col("check_name").isin(MONTH_AUDIT_CHECKS)).groupBy("year", "month").agg(F.bool_and("passed").alias("audit_passed"))
    )

    joined = (
        spine.join(status.select("year", "month", F.col("status").alias("land_status")), ["year", "month"], "left")
        .join(gate.select("year", "month", F.col("passed").alias("gate_passed"), "first_failed_check"), ["year", "month"], "left")
        .join(staged_counts, ["year", "month"], "left")
        .join(month_audit, ["year", "month"], "left")
    )
    staged_rows = F.when(F.col("gate_passed"), F.coalesce(F.col("staged"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    outcome = joined.select(
        F.col("year").cast("int"),
        F.col("month").cast("int"),
        "land_status",
        "gate_passed",
        "first_failed_check",
        staged_rows.alias("staged_rows"),
        F.when(staged_rows > 0, F.col("audit_passed")).alias("audit_passed"),
    ).checkpoint(eager=True)
    log.finish(run_id)
    return outcome


def _with_landed_months(report: DataFrame, status: DataFrame) -> DataFrame:
    """``report`` with every month that this run landed counted as present by one file."""
    landed = status.where("status = 'landed'").select("year", "month", F.lit(True).alias("landed"))
    joined = report.join(landed, ["year", "month"], "left")
    now_present = F.col("landed").isNotNull() & (F.col("check_name") == "source_present")
    return joined.select(
        *["year", "month", "check_name", "column_name"],
        F.when(now_present, F.lit(1.0)).otherwise(F.col("observed")).alias("observed"),
        "threshold",
        (now_present | F.col("passed")).alias("passed"),
    )


def rebuild_months(
    spark: SparkSession, data_dir: str, generations: Mapping[str, DataFrame], spine: DataFrame, months: list[tuple[int, int]], root: str
) -> tuple[DataFrame, DataFrame]:
    """Stage ``months`` anew, write them to staging and the star under ``root``, and audit them there.

    Returns the staged trips per month (year, month, staged) and the audit report. Other months are
    neither read nor written, and a month without a valid row keeps its stored rows.
    """
    staged_months: list[tuple[int, int]] = []
    staging_path = f"{root}/staging"
    if months:
        require_columns(generations)
        chosen = [raw.where(month_filter(months)) for raw in generations.values()]
        staged = cleaning.stage_by_month(combine_generations(chosen))
        empty = sinks.write_partitioned(staged, staging_path, requested=months, rebalance=False)
        staged_months = [m for m in months if m not in empty]
    if not staged_months:
        counts = spark.createDataFrame([], "year int, month int, staged bigint")
        return counts, spark.createDataFrame([], REPORT_SCHEMA)
    written = month_filter(staged_months, "year", "month")
    now_staged = sinks.read_back(spark, staging_path, settings.STAGING_SCHEMA).where(written)
    paths = write_star(spark, now_staged, zones(spark, data_dir), root)
    fact = sinks.read_back(spark, paths["fact_trips"], settings.FACT_SCHEMA).where(written)
    dims = [spark.read.parquet(paths[name]) for name in ("dim_payment", "dim_location", "dim_time", "dim_date")]
    report = audit.curated_audit(spine, fact, *dims, min_rows=0)
    return now_staged.groupBy("year", "month").agg(F.count(F.lit(1)).alias("staged")), report


# Reference SQL (DuckDB) for the default refresh of 2024: a month landed by the run counts as
# present for the gate; staged rows and the audit cover the months that passed.
REFRESH_PERIODS_SQL = f"""
WITH land AS (SELECT * FROM ({LAND_RAW_MONTHS_SQL}) WHERE year = 2024),
report AS (
  SELECT year, month, check_name, passed FROM ({RAW_QUALITY_REPORT_SQL}) WHERE year = 2024 AND check_name <> 'source_present'
  UNION ALL SELECT year, month, 'source_present', status IN ('present', 'landed') FROM land
),
gate AS (
  SELECT year, month, bool_and(passed) AS gate_passed,
    arg_min(check_name, {CHECK_RANK_SQL}) FILTER (WHERE NOT passed) AS first_failed_check
  FROM report GROUP BY year, month
),
fact AS (SELECT * FROM ({FACT_TRIPS_SQL}) WHERE (year, month) IN (SELECT (year, month) FROM gate WHERE gate_passed)),
zones AS (SELECT TRY_CAST(LocationID AS INTEGER) AS k FROM zone_lookup),
bad AS (
  SELECT year, month, count(*) FILTER (WHERE
    payment_type_id IS NULL OR payment_type_id NOT BETWEEN 0 AND 6
    OR pickup_location_id IS NULL OR pickup_location_id NOT IN (SELECT k FROM zones WHERE k IS NOT NULL)
    OR dropoff_location_id IS NULL OR dropoff_location_id NOT IN (SELECT k FROM zones WHERE k IS NOT NULL)
    OR pickup_time_id IS NULL OR pickup_date_id IS NULL OR trip_id IS NULL) AS problems,
    count(*) AS staged, count(*) - count(DISTINCT trip_id) AS repeats
  FROM fact GROUP BY year, month
)
SELECT l.year, l.month, l.status AS land_status, g.gate_passed, g.first_failed_check,
  CAST(CASE WHEN g.gate_passed THEN coalesce(b.staged, 0) ELSE 0 END AS BIGINT) AS staged_rows,
  CASE WHEN g.gate_passed AND coalesce(b.staged, 0) > 0 THEN b.problems = 0 AND b.repeats = 0 END AS audit_passed
FROM land l JOIN gate g USING (year, month) LEFT JOIN bad b USING (year, month)
"""
