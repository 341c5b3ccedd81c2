"""Comparing gate reports over runs, and months with their last report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import nan_to_null
from tripmart.operators.raw_checks import data_file_months

RESULT_KEY = ["year", "month", "check_name", "column_name"]


def one_result_per_run(reports: DataFrame) -> DataFrame:
    """One row per run and check: a resumed run's latest result.

    Among results logged at the same time the highest observed value counts, then the highest
    threshold, then one that passed; nulls and NaN come last. A null column name is a value.
    """
    order = [
        F.desc("logged_at"),
        *[nan_to_null(F.col(c)).desc_nulls_last() for c in ("observed", "threshold")],
        F.col("passed").desc_nulls_last(),
    ]
    latest = F.row_number().over(Window.partitionBy("run_id", *RESULT_KEY).orderBy(*order))
    return reports.withColumn("copy", latest).where(F.col("copy") == 1).drop("copy")


def with_previous_run(results: DataFrame) -> DataFrame:
    """``results`` (one row per run and check) beside each check's result in the nearest earlier run that has it."""
    runs = Window.partitionBy(*RESULT_KEY).orderBy("run_id")
    previous = {f"previous_{c}": F.lag(c).over(runs) for c in ("run_id", "observed", "passed")}
    return results.select("run_id", *RESULT_KEY, "observed", "threshold", "passed", *[c.alias(name) for name, c in previous.items()])


def changed_months(spine: DataFrame, listing: DataFrame, reports: DataFrame) -> DataFrame:
    """Per spine month its latest data file, its last gate result, and whether the file is newer.

    A month with data files but no result counts as changed, one without files never does.
    """
    files = data_file_months(listing, carried=["modification_time"]).groupBy("year", "month")
    latest = files.agg(F.max("modification_time").cast("timestamp_ntz").alias("latest_file"))
    checked = reports.groupBy("year", "month").agg(F.max("logged_at").cast("timestamp_ntz").alias("last_run"))
    newer = F.col("last_run").isNull() | (F.col("latest_file") > F.col("last_run"))
    joined = spine.join(latest, ["year", "month"], "left").join(checked, ["year", "month"], "left")
    return joined.withColumn("changed", F.col("latest_file").isNotNull() & newer)
