"""Telling whether two sets of rows are the same without comparing them row by row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT = ["rows", "sum_a", "sum_b"]


def fingerprints(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys`` its number of rows and two sums of row hashes.

    The order of rows does not matter, while every repeat counts. Sums are combined inside each
    task first. Null and NaN are values like others; all columns but ``keys`` are hashed by name.
    """
    columns = sorted(c for c in rows.columns if c not in keys)
    # Spark's hash passes over nulls, so where they stand is hashed as well.
    nulls = F.concat(*[F.isnull(c).cast("int").cast("string") for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(salt), nulls, *columns).cast("decimal(20,0)")).cast("decimal(38,0)") for salt in (1, 2)]
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *[s.alias(name) for s, name in zip(sums, FINGERPRINT[1:], strict=True)])


def key_hashes(key: str) -> list[Column]:
    """128 bits of hash (``hash_a``, ``hash_b``) that tell the values of ``key`` apart, and ``no_key`` for null.

    Grouping by them shuffles a quarter of what a key of 64 hex digits takes.
    """
    return [F.isnull(key).alias("no_key"), *[F.xxhash64(F.lit(salt), key).alias(name) for salt, name in ((1, "hash_a"), (2, "hash_b"))]]
