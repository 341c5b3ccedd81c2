"""Curated audit: planted faults are reported, null keys included."""

from __future__ import annotations

import pytest

from tripmart.operators import audit, dimensions, raw_checks

FACT_COLUMNS = "trip_id string, pickup_date_id int, pickup_time_id int, pickup_location_id int, dropoff_location_id int, payment_type_id int, year int, month int"


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT_COLUMNS)


def good(trip, month=1, **changes):
    base = {"trip_id": trip, "pickup_date_id": 15, "pickup_time_id": 920, "pickup_location_id": 1,
            "dropoff_location_id": 2, "payment_type_id": 1, "year": 2022, "month": month}
    base.update(changes)
    return tuple(base[c.split()[0]] for c in FACT_COLUMNS.split(", "))


def zones(spark):
    return spark.createDataFrame([(str(i), "B", f"Zone {i}", "Z") for i in range(1, 266)], "LocationID string, Borough string, Zone string, service_zone string")


def test_orphan_payment_codes_count_distinct_and_null(spark):
    f = fact(spark, [good("a", payment_type_id=9), good("b", payment_type_id=9), good("c", payment_type_id=9), good("d", payment_type_id=None), good("e")])
    orphans = audit.orphan_keys(f, "payment_type_id", dimensions.dim_payment(spark), "payment_key").collect()
    assert sorted((r.orphan_key is None, r.orphan_key) for r in orphans) == [(False, 9), (True, None)]


def test_null_key_matches_a_null_dimension_key(spark):
    f = fact(spark, [good("a", pickup_location_id=None)])
    dim = spark.createDataFrame([(None, "B", "Z")], "location_key int, borough string, zone string")
    assert audit.orphan_keys(f, "pickup_location_id", dim, "location_key").count() == 0


def test_date_keys_are_checked_within_their_year(spark):
    f = fact(spark, [good("a", pickup_date_id=366), good("b", pickup_date_id=0), good("c", pickup_date_id=365)])
    dim = dimensions.dim_date(f.select("year"))
    got = sorted(r.orphan_key for r in audit.orphan_keys(f, "pickup_date_id", dim, "date_key", match_on=["year"]).collect())
    assert got == [0, 366]


def test_weekday_zero_time_key_is_an_orphan(spark):
    f = fact(spark, [good("a", pickup_time_id=900)])
    assert [r.orphan_key for r in audit.orphan_keys(f, "pickup_time_id", dimensions.dim_time(spark), "time_key").collect()] == [900]


def test_full_audit_reports_every_planted_fault(spark):
    rows = [good("a"), good("a"), good("b", month=1), good("b", month=2), good(None, month=2), good("c", payment_type_id=9)]
    f = fact(spark, rows)
    spine = raw_checks.month_spine(spark, "2022-01", "2022-03")
    dims = (dimensions.dim_payment(spark), dimensions.dim_location(zones(spark)), dimensions.dim_time(spark), dimensions.dim_date(f.select("year")))
    report = audit.curated_audit(spine, f, *dims, min_rows=2)
    got = {(r.month, r.check_name): (r.observed, r.passed) for r in report.collect()}
    assert got[(1, "key_unique")] == (1, False)
    assert got[(2, "key_not_null")] == (1, False)
    assert got[(1, "cross_month_duplicates")] == (1, False)
    assert got[(1, "fk_payment")] == (1, False)
    assert got[(3, "min_rows")] == (0, False)
    assert got[(1, "min_rows")] == (4, True)
    assert len(got) == 3 * len(audit.AUDIT_CHECKS)
    with pytest.raises(audit.AuditFailed):
        audit.enforce_audit(report)


def test_cross_month_only_when_two_months(spark):
    f = fact(spark, [good("x", month=1), good("x", month=1), good("y", month=1), good("y", month=3)])
    rows = audit.cross_month_duplicates(f).collect()
    assert [(r.trip_id, r.months, r.rows) for r in rows] == [("y", 2, 2)]
    assert [r.trip_id for r in audit.repeated_keys(f).collect()] == ["x"]
