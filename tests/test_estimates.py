"""Approximate queries are within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripmart.operators import cleaning
from tripmart.plans import analysis, staging, star
from tripmart.plans.common import fact, raw_common


def test_distinct_trip_estimate_within_five_percent(spark, sf_medium):
    got = {(r.source_year, r.source_month): r for r in staging.approx_distinct_trips(spark, sf_medium).collect()}
    keyed = cleaning.with_trip_id(cleaning.drop_null_timestamps(cleaning.coerce_timestamps(raw_common(spark, sf_medium))))
    exact = keyed.groupBy("source_year", "source_month").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("trip_id").alias("d"))
    rows = exact.collect()
    assert len(rows) == len(got)
    for r in rows:
        est = got[(r.source_year, r.source_month)]
        assert est.raw_rows == r.n
        assert abs(est.approx_trips - r.d) <= 0.05 * r.d


def test_fare_quantiles_are_group_values_within_one_percent_rank(spark, sf_medium):
    got = {r.payment_type_id: r for r in analysis.fare_quantiles_by_payment(spark, sf_medium).collect()}
    f = fact(spark, sf_medium)
    values: dict = {}
    for r in f.select("payment_type_id", F.col("fare_per_mile").cast("double").alias("v")).collect():
        values.setdefault(r.payment_type_id, [])
        if r.v is not None:
            values[r.payment_type_id].append(r.v)
    assert set(got) == set(values)
    for code, vals in values.items():
        vals.sort()
        row = got[code]
        if not vals:
            assert row.p50 is None and row.p90 is None and row.p99 is None
            continue
        n = len(vals)
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in vals
            lo = vals[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = vals[min(n - 1, math.ceil((q + 0.01) * n) - 1)]
            assert lo <= value <= hi


def test_scan_raw_periods_equals_a_plain_filter(spark, sf_small):
    months = [(2024, 1), (2024, 5), (2030, 1)]
    got = sorted(map(tuple, staging.scan_raw_periods(spark, sf_small, months).collect()), key=str)
    raw = spark.read.parquet(f"{sf_small}/trip_records.parquet")
    want = [tuple(r) for r in raw.collect() if (r.source_year, r.source_month) in months]
    assert got == sorted(want, key=str)


def test_reading_months_one_at_a_time_equals_the_whole_fact(spark, sf_small):
    whole = sorted(map(tuple, star.scan_partitioned(spark, sf_small).collect()), key=str)
    parts = []
    for r in star.scan_partitioned(spark, sf_small).select("year", "month").distinct().collect():
        parts.extend(map(tuple, star.scan_partitioned(spark, sf_small, r.year, r.month).collect()))
    assert whole == sorted(parts, key=str)
    assert star.scan_partitioned(spark, sf_small, 1999).count() == 0
