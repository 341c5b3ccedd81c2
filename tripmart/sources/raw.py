"""Scans of raw trip records.

Raw files arrive in schema generations that disagree on types (text timestamps, floating-point
codes). Each generation is read with its own stored schema, converted to the common raw schema
column by column, and only then combined with ``unionByName``. Reading them together with
``mergeSchema`` would fail on bigint against double, and forcing one schema on all files would
misread the older ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart import settings
from tripmart.functions import wall_clock_timestamp, whole_number
from tripmart.sources.tables import RAW_GENERATIONS, read_table


class MissingRawColumns(ValueError):
    """A raw generation lacks columns a job needs; ``missing`` maps generation to names."""

    def __init__(self, missing: dict[str, list[str]]):
        self.missing = missing
        detail = "; ".join(f"{gen}: {', '.join(cols)}" for gen, cols in missing.items())
        super().__init__(f"raw data lacks required columns ({detail})")


def _convert(name: str, schema: StructType) -> Column:
    target = settings.RAW_SCHEMA[name].dataType
    if name not in schema.fieldNames():
        return F.lit(None).cast(target).alias(name)
    stored = schema[name].dataType
    col = F.col(name)
    if name in settings.TIMESTAMP_COLUMNS:
        out = wall_clock_timestamp(col, stored)
    elif target.simpleString() == "bigint":
        out = whole_number(col, stored)
    elif stored == target:
        out = col
    else:
        out = col.try_cast(target)
    return out.alias(name)


def to_common_schema(raw: DataFrame) -> DataFrame:
    """Convert one raw generation, as stored, to the 21 columns of the common raw schema.

    Text timestamps of the form ``yyyy-MM-dd HH:mm:ss[.f]`` become that wall-clock time and any
    other text becomes null; whole-number doubles become bigint exactly; a column the
    generation lacks is null. Every other value, NaN included, is kept.
    """
    schema = raw.schema
    converted = [_convert(name, schema) for name in settings.RAW_COLUMNS]
    parsed_text = any(
        name in schema.fieldNames() and schema[name].dataType.simpleString() == "string"
        for name in settings.TIMESTAMP_COLUMNS
    )
    if not parsed_text:
        return raw.select(*converted)
    # Later row rules reference each timestamp many times, and Catalyst would inline the text
    # parse (a regular expression and a cast) into every reference. Producing the two parsed
    # timestamps through a one-element generator evaluates the parse once per row: filters
    # above a generator's output are not pushed into it. Other columns stay plain, so unused
    # ones are still pruned from the scan.
    stamps = [c for name, c in zip(settings.RAW_COLUMNS, converted) if name in settings.TIMESTAMP_COLUMNS]
    others = [c for name, c in zip(settings.RAW_COLUMNS, converted) if name not in settings.TIMESTAMP_COLUMNS]
    return raw.select(*others, F.inline(F.array(F.struct(*stamps)))).select(*settings.RAW_COLUMNS)


def combine_generations(generations: Iterable[DataFrame]) -> DataFrame:
    """Union raw generations after converting each to the common schema."""
    out = None
    for raw in generations:
        common = to_common_schema(raw)
        out = common if out is None else out.unionByName(common)
    if out is None:
        raise ValueError("no raw generation given")
    return out


def read_generations(spark: SparkSession, data_dir: str, names: Sequence[str] = RAW_GENERATIONS) -> dict[str, DataFrame]:
    """Each raw generation of a table folder as stored, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def scan_file_list(spark: SparkSession, data_dir: str, names: Sequence[str] = RAW_GENERATIONS) -> DataFrame:
    """All raw rows of every generation as one table with the common column types."""
    return combine_generations(read_generations(spark, data_dir, names).values())


def require_columns(generations: dict[str, DataFrame], columns: Sequence[str] = settings.STAGING_INPUT_COLUMNS) -> None:
    """Fail, naming them, when a generation lacks any of ``columns``."""
    missing = {}
    for name, raw in generations.items():
        absent = [c for c in columns if c not in raw.columns]
        if absent:
            missing[name] = absent
    if missing:
        raise MissingRawColumns(missing)


def month_filter(months: Iterable[tuple[int, int]], year_col: str = "source_year", month_col: str = "source_month") -> Column:
    """A predicate keeping rows of the given (year, month) periods.

    Written as a disjunction of equalities so Parquet can skip row groups and a partitioned
    layout can prune folders.
    """
    cond = None
    for year, month in sorted(set(months)):
        one = (F.col(year_col) == F.lit(year)) & (F.col(month_col) == F.lit(month))
        cond = one if cond is None else (cond | one)
    return cond if cond is not None else F.lit(False)


def scan_raw_periods(raw: DataFrame, months: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Rows of a raw generation whose file period is one of ``months`` (all when None)."""
    if months is None:
        return raw
    return raw.where(month_filter(months))
