"""The zone lookup reads as text, from CSV or Parquet, exactly as stored."""

from __future__ import annotations

from tripmart.operators import dimensions
from tripmart.sources.lookup import read_zone_lookup
from tripmart.sources.tables import read_table


def test_csv_lookup_keeps_blanks_case_and_nulls(spark, scratch):
    path = f"{scratch}/zones.csv"
    # Made-up zones for the test.
    with open(path, "w") as out:
        out.write("LocationID,Borough,Zone,service_zone\n")
        out.write('1,EASTPORT,"Harbor Point  ",Core\n')
        out.write("2,Westfield,,Boro\n")
        out.write("x,Westfield,Bad Id,Boro\n")
    rows = sorted(map(tuple, read_zone_lookup(spark, path).collect()), key=str)
    assert ("1", "EASTPORT", "Harbor Point  ", "Core") in rows
    assert ("2", "Westfield", None, "Boro") in rows
    keys = sorted(r.location_key is None for r in dimensions.dim_location(read_zone_lookup(spark, path)).collect())
    assert keys == [False, False, True]


def test_parquet_lookup_matches_stored_rows(spark, sf_small):
    stored = sorted(map(tuple, read_table(spark, sf_small, "zone_lookup").collect()), key=str)
    read = sorted(map(tuple, read_zone_lookup(spark, f"{sf_small}/zone_lookup.parquet").collect()), key=str)
    assert stored == read
