"""Order-insensitive comparison of a Spark DataFrame with a DuckDB query result."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("trip_records", "legacy_trip_records", "zone_lookup", "raw_objects", "curated_trips", "gate_reports")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _canon(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.{digits}g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__), v if v is not None else 0) for v in row)


def canonical(rows, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_canon(v, digits) for v in r) for r in rows), key=_sort_key)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    """Spark rows equal the SQL's rows as multisets; floats agree to ``digits`` significant digits."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = canonical(actual, digits), canonical(expected, digits)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference: {x} != {y}"
