"""Reading the raw area, where only a file's folder tells which month it was delivered for.

Files may differ in schema, even within a month. Each file's own footer is read first; the files
that share a schema are then read by one scan.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart import settings
from tripmart.sources.storage import data_files

#: Month folders of both layouts, as a file-system pattern and as an expression for the period.
LAYOUTS = [
    ("[0-9][0-9][0-9][0-9]/[0-9][0-9]", r"/raw/(\d{4})/(0[1-9]|1[0-2])/"),
    ("source_year=[0-9]*/source_month=[0-9]*", r"/raw/source_year=(\d{4})/source_month=([1-9]|1[0-2])/"),
]
#: Footers read at the same time.
FOOTERS_AT_ONCE = 16


class RawFiles(NamedTuple):
    """Files with one schema: their rows with ``source_year`` and ``source_month``, and what sets the schema apart."""

    rows: DataFrame
    paths: list[str]
    missing_columns: str
    retyped_columns: str


def schema_differences(schema: StructType, expected: StructType = settings.RAW_SCHEMA) -> tuple[str, str]:
    """The columns staging needs that ``schema`` lacks, and those of another type, each joined by commas."""
    stored = {f.name: f.dataType for f in schema.fields}
    needed = sorted(settings.STAGING_INPUT_COLUMNS)
    missing = [c for c in needed if c not in stored]
    return ",".join(missing), ",".join(c for c in needed if c in stored and stored[c] != expected[c].dataType)


def read_raw_area(spark: SparkSession, area: str, months: Iterable[tuple[int, int]] | None = None) -> list[RawFiles]:
    """The raw rows below ``area``/raw, one table per stored schema.

    Files lie directly in a month's folder and end in ``.parquet``; names that begin with "_" or "."
    and files without content are unfinished and left out. Only the folders of ``months`` (all by
    default) are listed and read.
    """
    wanted = None if months is None else set(months)
    paths = []
    for pattern, period in LAYOUTS:
        for path in data_files(spark, f"{area.rstrip('/')}/raw/{pattern}/*.parquet"):
            month = re.search(period, path)
            if month and (wanted is None or (int(month[1]), int(month[2])) in wanted):
                paths.append(path)
    with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
        schemas = list(pool.map(lambda path: spark.read.parquet(path).schema, paths))
    groups: dict[str, tuple[StructType, list[str]]] = {}
    for path, schema in zip(paths, schemas, strict=True):
        groups.setdefault(schema.json(), (schema, []))[1].append(path)
    return [RawFiles(_with_period(spark, schema, group), group, *schema_differences(schema)) for schema, group in groups.values()]


def _with_period(spark: SparkSession, schema: StructType, paths: list[str]) -> DataFrame:
    file = F.col("_metadata.file_path")
    part = lambda k: F.coalesce(*[F.nullif(F.regexp_extract(file, period, k), F.lit("")) for _, period in LAYOUTS]).cast("int")
    rows = spark.read.schema(schema).parquet(*paths)
    stored = [c for c in rows.columns if c not in settings.SOURCE_PERIOD]
    return rows.select(*stored, part(1).alias("source_year"), part(2).alias("source_month"))
