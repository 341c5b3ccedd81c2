"""Writing tables so that reruns are safe.

- ``write_partitioned`` replaces only the (year, month) partitions present in the new rows
  (dynamic partition overwrite, set on the write itself so the session's mode does not matter).
- ``write_snapshot`` replaces an unpartitioned table whole.
- ``write_if_absent`` writes only when the target holds no table yet.

Spark's commit protocol retries a lost executor's task and shows only committed files. Replacing
partitions is not atomic, though: a job that stops between removing the old files of a partition
and moving the new ones in leaves it incomplete until the write is repeated. Callers therefore keep
what a replacement was computed from until it is complete.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tripmart import settings
from tripmart.sources.storage import holds_table, path_exists

# Half of a stored trip is its key of hex digits, which Spark's default codec cannot shorten.
COMPRESSION = "zstd"


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = settings.PERIOD,
    requested: Iterable[tuple[int, int]] | None = None,
    rebalance: bool = True,
) -> list[tuple[int, int]]:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    With ``rebalance`` a REBALANCE hint on the partition columns lets adaptive execution cut
    rows into evenly sized output files per partition, splitting a large month over many tasks
    instead of one. When ``requested`` (year, month) periods are given, their row counts are
    observed during the same write, and those that received no rows are returned (their old
    rows, if any, remain).
    """
    requested = sorted(set(requested or []))
    obs = None
    if requested:
        year_col, month_col = partition_by[0], partition_by[1]
        obs = Observation("written_per_month")
        metrics = [
            F.count_if((F.col(year_col) == y) & (F.col(month_col) == m)).alias(f"m_{y}_{m}") for y, m in requested
        ]
        df = df.observe(obs, *metrics)
    if rebalance:
        df = df.hint("rebalance", *partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", COMPRESSION)
        .partitionBy(*partition_by)
        .parquet(path)
    )
    if obs is None:
        return []
    counts = obs.get
    return [(y, m) for y, m in requested if counts.get(f"m_{y}_{m}", 0) == 0]


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` as a whole."""
    df.write.mode("overwrite").parquet(path)


def write_if_absent(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` only when ``path`` holds no table; returns whether it wrote.

    The rows are appended, so the write removes nothing already in the folder except Spark's
    own ``_temporary`` staging folder, which its commit protocol uses and clears.
    """
    if holds_table(spark, path):
        return False
    writer = df.write.mode("append").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return True


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written table with its columns in the order of ``schema``.

    A table that received no rows may have no files, or not even a folder; it reads as empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    optional = StructType([StructField(f.name, f.dataType) for f in schema.fields])
    return spark.read.schema(optional).parquet(path).select(*schema.fieldNames())
