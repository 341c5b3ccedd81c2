"""Reading the zone lookup.

The lookup is delivered as a CSV file with a header, or kept as Parquet. Either way every
column is read as text exactly as stored (no trimming, case change or type inference); the
location dimension decides how to turn the id into an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ZONE_COLUMNS = ["LocationID", "Borough", "Zone", "service_zone"]


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """The zone lookup at ``path`` (``.csv`` or Parquet) with every column as text, found by its name in the header."""
    if path.lower().endswith(".csv"):
        stored = (
            spark.read.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    else:
        stored = spark.read.parquet(path)
    return stored.select(*[(F.col(c).cast("string") if c in stored.columns else F.lit(None).cast("string")).alias(c) for c in ZONE_COLUMNS])
