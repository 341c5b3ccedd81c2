"""Cutting lineage with written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.sources.storage import new_run_root


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder below the shared checkpoint folder, and read back.

    Later steps then read files that every executor sees, so a lost executor costs no
    recomputation and row order or task-made ids cannot change between two uses.
    """
    spark = df.sparkSession
    path = new_run_root(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
