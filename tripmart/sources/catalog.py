"""Registering the curated star in the session catalog.

Each table becomes an external Parquet table over its stored location, so dropping or
re-registering never touches the data. The partitioned fact needs its partitions recovered
from the folder layout, or it would read as empty; registering again picks up months written
since.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


OWNER = "tripmart.table"


class NameTaken(ValueError):
    """A name to register belongs to a table that this library did not register."""


def _free_name(spark: SparkSession, name: str) -> None:
    """Drop an earlier registration of ours under ``name``; refuse to touch any other table."""
    if not spark.catalog.tableExists(name):
        return
    kept = {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    if spark.catalog.getTable(name).tableType != "EXTERNAL" or OWNER not in kept:
        raise NameTaken(f"{name} is another table; choose another database or drop it first")
    spark.sql(f"DROP TABLE {name}")


def register_tables(
    spark: SparkSession,
    tables: Mapping[str, str],
    partitioned: Mapping[str, StructType] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register ``tables`` (name to path); returns (table_name, row_count, partitions).

    ``partitioned`` gives the schema of each table stored by year and month, so one without rows
    registers too. ``row_count`` is read through the registered name. ``partitions`` counts the
    distinct (year, month) pairs visible in each partitioned table, 0 for the others. A name
    held by a table that was not registered here raises ``NameTaken`` before anything changes.
    """
    partitioned = partitioned or {}
    prefix = f"{database}." if database else ""
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in tables:
        _free_name(spark, f"{prefix}{name}")
    reports = []
    for name, path in tables.items():
        qualified = f"{prefix}{name}"
        schema = partitioned.get(name) or spark.read.parquet(path).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        layout = "PARTITIONED BY (year, month)" if name in partitioned else ""
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {qualified} ({columns}) USING parquet {layout} LOCATION '{location}' TBLPROPERTIES ('{OWNER}' = 'true')")
        if name in partitioned:
            spark.catalog.recoverPartitions(qualified)
        months = F.count_distinct("year", "month").cast("int") if name in partitioned else F.lit(0)
        report = spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count"), months.alias("partitions"))
        reports.append(report.select(F.lit(name).alias("table_name"), "row_count", "partitions"))
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def ensure_partitioned_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Register an empty table partitioned by year and month under ``name``, unless it is ours already.

    A name held by a table that was not registered here raises ``NameTaken``.
    """
    if spark.catalog.tableExists(name):
        if OWNER not in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
            raise NameTaken(f"{name} is another table; choose another name")
        return
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (year, month) LOCATION '{location}' TBLPROPERTIES ('{OWNER}' = 'true')"
    )
