"""Inputs shared by the jobs: raw generations, staged trips, the fact and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import cleaning, dimensions
from tripmart.sources import raw as raw_source
from tripmart.sources.lookup import read_zone_lookup
from tripmart.sources.tables import CURATED_FACT, GATE_REPORTS, RAW_LISTING, ZONE_LOOKUP, read_table, table_path


def raw_generations(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The raw trip generations of ``data_dir`` as stored."""
    return raw_source.read_generations(spark, data_dir)


def raw_common(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw rows converted to the common schema (``scan_file_list``)."""
    return raw_source.combine_generations(raw_generations(spark, data_dir).values())


def _required_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    generations = raw_generations(spark, data_dir)
    raw_source.require_columns(generations)
    return raw_source.combine_generations(generations.values())


def staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips computed from the raw tables, without writing."""
    return cleaning.stage(_required_raw(spark, data_dir))


def staged_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of ``staged_trips``, ready to be written by month without another shuffle."""
    return cleaning.stage_by_month(_required_raw(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip fact computed from the raw tables, without writing."""
    return dimensions.fact_trips(staged_trips(spark, data_dir))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup with every column as text."""
    return read_zone_lookup(spark, table_path(data_dir, ZONE_LOOKUP))


def locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One zone row per location key, for naming pickup and dropoff zones."""
    return dimensions.location_roles(zones(spark, data_dir))


def curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CURATED_FACT)


def raw_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_LISTING)


def gate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged gate reports of earlier refresh runs."""
    return read_table(spark, data_dir, GATE_REPORTS)
