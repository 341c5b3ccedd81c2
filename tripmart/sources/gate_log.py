"""The stored gate reports of refresh runs, one folder per run.

A run claims its number before it works and marks itself finished at its end. A run that stopped
in between leaves its claim open; the next run over the same months takes it over and replaces
what was stored, so each run is stored once. Two runs must not use one log at the same time.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.sources.storage import file_names, mark, path_exists

REPORT_COLUMNS = ["year", "month", "check_name", "column_name", "observed", "threshold", "passed"]
LOG_SCHEMA = (
    "run_id bigint, logged_at timestamp_ntz, year int, month int, check_name string, column_name string, "
    "observed double, threshold double, passed boolean"
)


class GateLog:
    """The log at ``path``. ``earlier`` holds reports kept elsewhere, which are read but never changed."""

    def __init__(self, spark: SparkSession, path: str, earlier: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.claims = f"{path}_runs"
        self.earlier = earlier

    def reports(self) -> DataFrame:
        """Every stored result: ``run_id``, ``logged_at`` and the columns of a gate report."""
        own = self.spark.createDataFrame([], LOG_SCHEMA)
        columns = own.columns
        if path_exists(self.spark, self.path):
            own = self.spark.read.schema(LOG_SCHEMA).parquet(self.path).select(*columns)
        return own if self.earlier is None else self.earlier.select(*columns).unionByName(own)

    def start(self, first: str, last: str) -> int:
        """The number of a run over ``first``..``last``: that of a stopped run over them, or the next one."""
        names = file_names(self.spark, self.claims)
        claimed = {int(m[1]): m[2] for m in (re.fullmatch(r"(\d+)_(.+)\.started", name) for name in names) if m}
        stopped = [run for run, months in claimed.items() if months == f"{first}_{last}" and f"{run}.finished" not in names]
        if stopped:
            return max(stopped)
        highest = self.reports().agg(F.max("run_id")).first()[0] or 0
        run_id = max([highest, *claimed]) + 1
        mark(self.spark, f"{self.claims}/{run_id}_{first}_{last}.started")
        return run_id

    def add(self, run_id: int, report: DataFrame) -> None:
        """Store ``report`` as that of run ``run_id``, in place of an earlier attempt's."""
        logged = report.select(F.localtimestamp().alias("logged_at"), *REPORT_COLUMNS, F.lit(run_id).cast("bigint").alias("run_id"))
        # At most 28 results a month.
        writer = logged.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("run_id").parquet(self.path)

    def finish(self, run_id: int) -> None:
        mark(self.spark, f"{self.claims}/{run_id}.finished")
