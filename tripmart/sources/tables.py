"""Where a folder of trip tables keeps each table.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``. The raw trip
records arrive in two schema generations that are kept as separate datasets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CURRENT_RAW = "trip_records"
LEGACY_RAW = "legacy_trip_records"
RAW_GENERATIONS = (CURRENT_RAW, LEGACY_RAW)
ZONE_LOOKUP = "zone_lookup"
RAW_LISTING = "raw_objects"
CURATED_FACT = "curated_trips"
GATE_REPORTS = "gate_reports"


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in the folder ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with the schema stored in its files."""
    return spark.read.parquet(table_path(data_dir, name))
