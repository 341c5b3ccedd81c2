"""Staging as a stream: raw files are picked up as they arrive and merged into staging.

Both raw generations are read as file streams, each with its own stored schema, converted to
the common schema and unioned. The valid rows of every micro-batch are kept as a part of their own
in a log, at full (double) precision. Merging chooses the survivors of the touched months from
all rows the log holds of them and replaces those months of staging and (optionally) of the hourly
counts. A run of the stream merges once, after its last batch, so a month is rewritten once however
many batches brought rows for it. Nothing in the log is ever replaced, a batch replayed after a
failure adds only copies, and the stream checkpoint resumes from the last committed batch. The final
staging equals a batch run over all rows, whatever the arrival order or batch split.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType, TimestampNTZType

from tripmart import settings
from tripmart.operators import cleaning
from tripmart.plans.staging import STAGED_TRIPS_SQL
from tripmart.sources import sinks
from tripmart.sources.raw import month_filter, to_common_schema
from tripmart.sources.storage import ensure_checkpoint_dir, file_names, is_directory, mark, new_run_root, remove_path
from tripmart.sources.tables import RAW_GENERATIONS, read_table, table_path

HOURLY_SCHEMA = StructType(
    [
        StructField("window_start", TimestampNTZType()),
        StructField("window_end", TimestampNTZType()),
        StructField("trips", LongType()),
        StructField("revenue", DoubleType()),
    ]
)

# What the log keeps of a valid row; its trip key is made of these values.
LOGGED_SCHEMA = StructType(
    [
        *[f for f in settings.RAW_SCHEMA.fields if f.name in settings.STAGING_INPUT_COLUMNS],
        *[StructField(name, IntegerType()) for name in settings.PERIOD],
    ]
)

# Raw files each source takes per micro-batch.
FILES_PER_BATCH = 64


def raw_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """One raw generation as a file stream in the common schema.

    The stream uses the generation's stored schema (file streams need one up front). A table
    stored as a single file is watched through its folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    stored = read_table(spark, data_dir, name).schema
    reader = spark.readStream.schema(stored).option("maxFilesPerTrigger", files_per_batch)
    if is_directory(spark, path):
        stream = reader.parquet(path)
    else:
        stream = reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(path.rsplit("/", 1)[0])
    return to_common_schema(stream)


def hourly_counts(staged: DataFrame) -> DataFrame:
    """Staged trips and revenue per one-hour pickup window, with the window's year and month."""
    p = F.col(settings.PICKUP)
    start = F.make_timestamp_ntz(F.year(p), F.month(p), F.dayofmonth(p), F.hour(p), F.lit(0), F.lit(0))
    return (
        staged.select(start.alias("window_start"), "revenue", "year", "month")
        .groupBy("year", "month", "window_start")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum(F.col("revenue").cast("double")).alias("revenue"))
        .withColumn("window_end", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")))
    )


class MergeIntoStaging:
    """foreachBatch handler merging a micro-batch of raw rows into the staged tables.

    ``keep`` adds the valid rows of a batch to the log at ``state_path`` and leaves a mark below
    ``work_path``; ``merge`` replaces the months of all marked parts and then removes the marks.
    Replacing a month first deletes its old files, but every row it is made of stays in the log, so
    a merge repeated after a stop completes it. Calling the handler does both.
    """

    def __init__(self, state_path: str, staging_path: str, hourly_path: str | None = None, work_path: str | None = None):
        self.state_path = state_path
        self.staging_path = staging_path
        self.hourly_path = hourly_path
        self.work_path = work_path or f"{state_path}_merge"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.keep(batch, batch_id)
        self.merge(batch.sparkSession)

    def keep(self, batch: DataFrame, batch_id: int) -> None:
        """Add the valid rows of ``batch`` to the log, unless a stopped run did so without merging them."""
        spark = batch.sparkSession
        # The id in the stream's checkpoint: another stream's batch of the same number is no replay.
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "direct"
        part = next((p for p in self._waiting(spark) if p.startswith(f"{stream}-{batch_id}.")), None)
        if part is None:
            part = f"{stream}-{batch_id}.{uuid.uuid4().hex[:12]}"
            rows = cleaning.valid_in_period(batch).select(*LOGGED_SCHEMA.fieldNames())
            rows.write.option("compression", sinks.COMPRESSION).parquet(f"{self.state_path}/{part}")
            mark(spark, f"{self.work_path}/{part}")
        mark(spark, f"{self.state_path}/{part}.complete")

    def merge(self, spark: SparkSession) -> None:
        """Bring the months of all parts that wait for it up to date."""
        waiting = self._waiting(spark)
        if not waiting:
            return
        arrived = spark.read.schema(LOGGED_SCHEMA).parquet(*[f"{self.state_path}/{part}" for part in waiting])
        # At most one row per month of pickups in these parts.
        months = [(r.year, r.month) for r in arrived.select(*settings.PERIOD).distinct().collect()]
        if months:
            touched = month_filter(months, *settings.PERIOD)
            sinks.write_partitioned(cleaning.staged_from_valid(self._logged(spark).where(touched)), self.staging_path, rebalance=False)
            if self.hourly_path:
                staged = sinks.read_back(spark, self.staging_path, settings.STAGING_SCHEMA).where(touched)
                sinks.write_partitioned(hourly_counts(staged), self.hourly_path)
        for part in waiting:
            remove_path(spark, f"{self.work_path}/{part}")

    def _waiting(self, spark: SparkSession) -> list[str]:
        return sorted(name for name in file_names(spark, self.work_path) if not name.startswith("."))

    def _logged(self, spark: SparkSession) -> DataFrame:
        names = file_names(spark, self.state_path)
        parts = [f"{self.state_path}/{name}" for name in sorted(names) if f"{name}.complete" in names]
        rows = spark.read.schema(LOGGED_SCHEMA).parquet(*parts)
        if any(name.startswith("year=") for name in names):
            # Survivors that earlier versions kept by month instead of a log.
            older = spark.read.option("basePath", self.state_path).parquet(f"{self.state_path}/year=*")
            rows = rows.unionByName(older.select(*rows.columns))
        return rows


def run_staging_stream(
    spark: SparkSession, data_dir: str, root: str, with_hourly: bool = False, files_per_batch: int = FILES_PER_BATCH
) -> dict[str, str]:
    """Stream every raw file available now into staging under ``root`` and stop.

    Returns the table paths. Rerunning with the same ``root`` resumes from the stream
    checkpoint and processes only files not yet committed.
    """
    ensure_checkpoint_dir(spark)
    paths = {
        "state": f"{root}/staging_state",
        "staging": f"{root}/staging",
        "hourly": f"{root}/hourly_trips",
        "checkpoint": f"{root}/_stream_checkpoint",
    }
    stream = None
    for name in RAW_GENERATIONS:
        part = raw_stream(spark, data_dir, name, files_per_batch)
        stream = part if stream is None else stream.unionByName(part)
    handler = MergeIntoStaging(paths["state"], paths["staging"], paths["hourly"] if with_hourly else None, f"{root}/_merge")
    query = (
        stream.writeStream.foreachBatch(handler.keep)
        .option("checkpointLocation", paths["checkpoint"])
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    handler.merge(spark)
    return paths


def stage_trips_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stage raw trips continuously; returns staging read back once all files are in."""
    root = root or new_run_root(spark, "stage_trips_stream")
    paths = run_staging_stream(spark, data_dir, root)
    return sinks.read_back(spark, paths["staging"], settings.STAGING_SCHEMA)


def hourly_trips_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Staged trips and revenue per pickup hour, maintained as raw files stream in."""
    root = root or new_run_root(spark, "hourly_trips_stream")
    paths = run_staging_stream(spark, data_dir, root, with_hourly=True)
    hourly = sinks.read_back(spark, paths["hourly"], HOURLY_SCHEMA)
    return hourly.select(
        F.col("window_start").cast("timestamp_ntz"),
        F.col("window_end").cast("timestamp_ntz"),
        F.col("trips").cast("bigint"),
        F.col("revenue").cast("double"),
    )


# Reference SQL (DuckDB): the streamed hourly counts equal these counts over staged trips.
HOURLY_TRIPS_SQL = f"""
SELECT date_trunc('hour', tpep_pickup_datetime) AS window_start,
  date_trunc('hour', tpep_pickup_datetime) + INTERVAL 1 HOUR AS window_end,
  count(*) AS trips, sum(CAST(revenue AS DOUBLE)) AS revenue
FROM ({STAGED_TRIPS_SQL}) GROUP BY ALL
"""
