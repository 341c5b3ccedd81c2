"""Jobs that build on what earlier refresh runs logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import settings
from tripmart.operators import gate_history as history
from tripmart.operators import raw_checks
from tripmart.operators.audit import enforce_audit
from tripmart.plans.common import gate_reports, raw_generations, raw_listing
from tripmart.plans.quality import LAND_RAW_MONTHS_SQL, RAW_QUALITY_GATE_SQL, RAW_QUALITY_REPORT_SQL, RAW_RANGE
from tripmart.plans.refresh import REFRESH_RANGE, rebuild_months, refresh_periods
from tripmart.plans.staging import STAGED_TRIPS_SQL
from tripmart.sources.gate_log import GateLog
from tripmart.sources.raw import month_filter
from tripmart.sources.storage import ensure_checkpoint_dir, new_run_root


def refresh_changed_months(
    spark: SparkSession,
    data_dir: str,
    first: str = RAW_RANGE[0],
    last: str = RAW_RANGE[1],
    root: str | None = None,
    min_rows: int = settings.GATE_MIN_ROWS,
    max_col_null_pct: float = settings.GATE_MAX_COLUMN_NULL_SHARE,
    max_total_null_pct: float = settings.GATE_MAX_TOTAL_NULL_SHARE,
    max_neg_duration_pct: float = settings.GATE_MAX_NEGATIVE_DURATION_SHARE,
    enforce: bool = False,
) -> DataFrame:
    """Refresh only the months of ``first``..``last`` whose raw files are newer than their last gate report.

    The listing of the raw area is compared with the logged gate reports. Changed months are gated;
    those that pass are staged, written to staging and the star under ``root``, and audited there.
    The files of all other months are not touched, and only the raw rows of changed months are read.
    One row per requested month: ``latest_file``, ``last_run``, ``changed``, ``gate_passed`` and
    ``staged_rows`` (both null if unchanged). The gate report is kept in the log of ``root`` and the
    audit report in ``audit_report`` there; with ``enforce`` a failed audit check then raises ``AuditFailed``.
    """
    ensure_checkpoint_dir(spark)
    root = root or new_run_root(spark, "refresh_changed_months")
    reports = gate_reports(spark, data_dir)
    spine = raw_checks.month_spine(spark, first, last)
    months = history.changed_months(spine, raw_listing(spark, data_dir), reports).checkpoint(eager=True)
    # One row per requested month at most.
    changed = [(r.year, r.month) for r in months.where("changed").select("year", "month").collect()]
    log = GateLog(spark, f"{root}/gate_log", reports)
    run_id = log.start(first, last)

    generations = {name: raw.where(month_filter(changed)) for name, raw in raw_generations(spark, data_dir).items()}
    due = months.where("changed").select("year", "month")
    report = raw_checks.raw_quality_report(
        due, generations, raw_listing(spark, data_dir), min_rows, max_col_null_pct, max_total_null_pct, max_neg_duration_pct
    ).checkpoint(eager=True)
    log.add(run_id, report)
    gate = raw_checks.quality_gate(due, report).checkpoint(eager=True)
    passing = [(r.year, r.month) for r in gate.where("passed").select("year", "month").collect()]
    staged, audit_report = rebuild_months(spark, data_dir, generations, due, passing, root)
    audit_report.coalesce(1).write.mode("overwrite").parquet(f"{root}/audit_report")

    joined = months.join(gate.select("year", "month", F.col("passed").alias("gate_passed")), ["year", "month"], "left")
    rows = F.when(F.col("changed"), F.coalesce("staged", F.lit(0)).cast("bigint"))
    outcome = joined.join(staged, ["year", "month"], "left").select(
        F.col("year").cast("int"), F.col("month").cast("int"), "latest_file", "last_run", "changed", "gate_passed", rows.alias("staged_rows")
    )
    outcome = outcome.checkpoint(eager=True)
    log.finish(run_id)
    if enforce:
        enforce_audit(spark.read.schema(audit_report.schema).parquet(f"{root}/audit_report"))
    return outcome


def gate_history(
    spark: SparkSession, data_dir: str, first: str = REFRESH_RANGE[0], last: str = REFRESH_RANGE[1], root: str | None = None, **limits: float
) -> DataFrame:
    """Refresh ``first``..``last``, then show every run's gate results beside those of the run before.

    Earlier runs are those of the ``gate_reports`` table and of the log of ``root``; the new run is
    numbered after them. A run that was stopped and is repeated counts once. ``limits`` are those of
    ``refresh_periods``. One row per run, month, check and column.
    """
    root = root or new_run_root(spark, "gate_history")
    earlier = gate_reports(spark, data_dir)
    refresh_periods(spark, data_dir, first, last, root, earlier_reports=earlier, **limits)
    reports = GateLog(spark, f"{root}/gate_log", earlier).reports()
    return history.with_previous_run(history.one_result_per_run(reports))


# Reference SQL (DuckDB) for the default month ranges.

_FILE_MONTHS_SQL = " UNION ALL ".join(
    f"SELECT CAST(regexp_extract(path, '{pattern}', 1) AS INTEGER) AS year, CAST(regexp_extract(path, '{pattern}', 2) AS INTEGER) AS month, "
    f"modification_time FROM raw_objects WHERE regexp_matches(path, '{pattern}')"
    for pattern in (raw_checks.DATA_FILE_DATED, raw_checks.DATA_FILE_PARTITIONED)
)

REFRESH_CHANGED_MONTHS_SQL = f"""
WITH gate AS ({RAW_QUALITY_GATE_SQL}),
files AS (SELECT year, month, max(modification_time) AS latest_file FROM ({_FILE_MONTHS_SQL}) GROUP BY ALL),
runs AS (SELECT year, month, max(logged_at) AS last_run FROM gate_reports GROUP BY ALL),
months AS (
  SELECT year, month, latest_file, last_run, latest_file IS NOT NULL AND (last_run IS NULL OR latest_file > last_run) AS changed
  FROM gate LEFT JOIN files USING (year, month) LEFT JOIN runs USING (year, month)
),
staged AS (SELECT year, month, count(*) AS n FROM ({STAGED_TRIPS_SQL}) GROUP BY ALL)
SELECT m.year, m.month, latest_file, last_run, changed, CASE WHEN changed THEN g.passed END AS gate_passed,
  CASE WHEN changed THEN CASE WHEN g.passed THEN coalesce(s.n, 0) ELSE 0 END END AS staged_rows
FROM months m JOIN gate g USING (year, month) LEFT JOIN staged s USING (year, month)
"""

_HIGHEST_FIRST = "CASE WHEN NOT isnan({c}) THEN {c} END DESC NULLS LAST"

GATE_HISTORY_SQL = f"""
WITH new_run AS (
  SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM gate_reports) AS run_id, TIMESTAMP '2100-01-01' AS logged_at, r.year, r.month, check_name,
    column_name, CASE WHEN check_name = 'source_present' AND status = 'landed' THEN 1 ELSE observed END AS observed, threshold,
    passed OR (check_name = 'source_present' AND status = 'landed') AS passed
  FROM ({RAW_QUALITY_REPORT_SQL}) r JOIN ({LAND_RAW_MONTHS_SQL}) l USING (year, month) WHERE r.year = 2024
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, year, month, check_name, column_name ORDER BY logged_at DESC,
    {_HIGHEST_FIRST.format(c="observed")}, {_HIGHEST_FIRST.format(c="threshold")}, passed DESC NULLS LAST) AS copy
  FROM (SELECT run_id, logged_at, year, month, check_name, column_name, observed, threshold, passed FROM gate_reports UNION ALL SELECT * FROM new_run)
)
SELECT run_id, year, month, check_name, column_name, observed, threshold, passed, lag(run_id) OVER earlier AS previous_run_id,
  lag(observed) OVER earlier AS previous_observed, lag(passed) OVER earlier AS previous_passed
FROM ranked WHERE copy = 1 WINDOW earlier AS (PARTITION BY year, month, check_name, column_name ORDER BY run_id)
"""
