"""Hand-built raw trip rows for tests.

All rows are made up for the tests. ``golden`` is one valid January 2024 trip; ``raw_frame``
builds a current-generation raw table from it with per-row changes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tripmart import settings

GOLDEN = {
    "VendorID": 1,
    "tpep_pickup_datetime": dt.datetime(2024, 1, 15, 9, 30, 0),
    "tpep_dropoff_datetime": dt.datetime(2024, 1, 15, 9, 45, 0),
    "passenger_count": 2,
    "trip_distance": 3.0,
    "RatecodeID": 1,
    "store_and_fwd_flag": "N",
    "PULocationID": 100,
    "DOLocationID": 200,
    "payment_type": 1,
    "fare_amount": 15.0,
    "extra": 1.0,
    "mta_tax": 0.5,
    "tip_amount": 3.0,
    "tolls_amount": 0.0,
    "improvement_surcharge": 1.0,
    "total_amount": 19.5,
    "congestion_surcharge": 0.0,
    "Airport_fee": 0.0,
    "source_year": 2024,
    "source_month": 1,
}

GOLDEN_KEY = "9a4a4818ec300707154fd1e6aaf9d9f8b40285c08db5dbd9efac4128376601c4"
NULL_RATE_KEY = "ab53804f7f5f79b20db431763bfe6266b1cf7b41e06b9fb33052d4fc20feb221"


def row(**changes) -> dict:
    out = dict(GOLDEN)
    out.update(changes)
    return out


def raw_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A current-generation raw table (the common raw schema) holding ``rows``."""
    names = settings.RAW_COLUMNS
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], settings.RAW_SCHEMA)


def minutes_later(ts: dt.datetime, minutes: float) -> dt.datetime:
    return ts + dt.timedelta(minutes=minutes)
