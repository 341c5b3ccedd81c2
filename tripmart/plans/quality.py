"""Quality jobs: the raw gate, the curated audit, landing and the end-to-end refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tripmart import settings
from tripmart.operators import audit, dimensions, raw_checks
from tripmart.plans.common import curated, raw_generations, raw_listing, zones
from tripmart.plans.staging import COERCED_SQL
from tripmart.sources import landing
from tripmart.sources.storage import ensure_checkpoint_dir, new_run_root

RAW_RANGE = ("2023-01", "2024-12")
CURATED_RANGE = ("2022-01", "2022-12")


def _gate_inputs(spark: SparkSession, data_dir: str, first: str, last: str):
    return raw_checks.month_spine(spark, first, last), raw_generations(spark, data_dir)


def check_source_present(spark: SparkSession, data_dir: str, first: str = RAW_RANGE[0], last: str = RAW_RANGE[1]) -> DataFrame:
    """Finished data files per expected month in the raw storage listing."""
    spine = raw_checks.month_spine(spark, first, last)
    return raw_checks.check_source_present(spine, raw_listing(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str, first: str = RAW_RANGE[0], last: str = RAW_RANGE[1]) -> DataFrame:
    """Whether each month's raw data has the seven required columns."""
    spine, gens = _gate_inputs(spark, data_dir, first, last)
    return raw_checks.check_required_columns(spine, raw_checks.raw_month_profile(gens))


def check_column_types(spark: SparkSession, data_dir: str, first: str = RAW_RANGE[0], last: str = RAW_RANGE[1]) -> DataFrame:
    """Whether each asserted raw column has its expected stored type, per month."""
    spine, gens = _gate_inputs(spark, data_dir, first, last)
    return raw_checks.check_column_types(spine, raw_checks.raw_month_profile(gens))


def check_min_rows(
    spark: SparkSession, data_dir: str, first: str = RAW_RANGE[0], last: str = RAW_RANGE[1], min_rows: int = settings.GATE_MIN_ROWS
) -> DataFrame:
    """Raw rows per month against a minimum."""
    spine, gens = _gate_inputs(spark, data_dir, first, last)
    return raw_checks.check_min_rows(spine, raw_checks.raw_month_profile(gens), min_rows)


def check_not_null(spark: SparkSession, data_dir: str, first: str = RAW_RANGE[0], last: str = RAW_RANGE[1]) -> DataFrame:
    """Null pickup and dropoff times per month after conversion."""
    spine, gens = _gate_inputs(spark, data_dir, first, last)
    return raw_checks.check_not_null(spine, raw_checks.raw_month_profile(gens))


def check_negative_duration(
    spark: SparkSession,
    data_dir: str,
    first: str = RAW_RANGE[0],
    last: str = RAW_RANGE[1],
    max_neg_duration_pct: float = settings.GATE_MAX_NEGATIVE_DURATION_SHARE,
) -> DataFrame:
    """Share of rows with dropoff before pickup per month against a limit."""
    spine, gens = _gate_inputs(spark, data_dir, first, last)
    return raw_checks.check_negative_duration(spine, raw_checks.raw_month_profile(gens), max_neg_duration_pct)


def check_column_null_rate(
    spark: SparkSession,
    data_dir: str,
    first: str = RAW_RANGE[0],
    last: str = RAW_RANGE[1],
    max_col_null_pct: float = settings.GATE_MAX_COLUMN_NULL_SHARE,
) -> DataFrame:
    """Null share of each required column per month against a limit."""
    spine, gens = _gate_inputs(spark, data_dir, first, last)
    return raw_checks.check_column_null_rate(spine, raw_checks.raw_month_profile(gens), max_col_null_pct)


def check_total_null_rate(
    spark: SparkSession,
    data_dir: str,
    first: str = RAW_RANGE[0],
    last: str = RAW_RANGE[1],
    max_total_null_pct: float = settings.GATE_MAX_TOTAL_NULL_SHARE,
) -> DataFrame:
    """Share of null cells over the required columns per month against a limit."""
    spine, gens = _gate_inputs(spark, data_dir, first, last)
    return raw_checks.check_total_null_rate(spine, raw_checks.raw_month_profile(gens), max_total_null_pct)


def raw_quality_report(
    spark: SparkSession,
    data_dir: str,
    first: str = RAW_RANGE[0],
    last: str = RAW_RANGE[1],
    min_rows: int = settings.GATE_MIN_ROWS,
    max_col_null_pct: float = settings.GATE_MAX_COLUMN_NULL_SHARE,
    max_total_null_pct: float = settings.GATE_MAX_TOTAL_NULL_SHARE,
    max_neg_duration_pct: float = settings.GATE_MAX_NEGATIVE_DURATION_SHARE,
) -> DataFrame:
    """Every gate check for every month of the range, from one scan of the raw data."""
    spine, gens = _gate_inputs(spark, data_dir, first, last)
    return raw_checks.raw_quality_report(
        spine, gens, raw_listing(spark, data_dir), min_rows, max_col_null_pct, max_total_null_pct, max_neg_duration_pct
    )


def raw_quality_gate(
    spark: SparkSession,
    data_dir: str,
    first: str = RAW_RANGE[0],
    last: str = RAW_RANGE[1],
    min_rows: int = settings.GATE_MIN_ROWS,
    max_col_null_pct: float = settings.GATE_MAX_COLUMN_NULL_SHARE,
    max_total_null_pct: float = settings.GATE_MAX_TOTAL_NULL_SHARE,
    max_neg_duration_pct: float = settings.GATE_MAX_NEGATIVE_DURATION_SHARE,
    enforce: bool = False,
) -> DataFrame:
    """Per month: pass or the first failing check, decided from the complete report.

    The report is materialised (checkpointed) before the decision. With ``enforce`` the job
    then raises one ``GateFailed`` naming every failed month.
    """
    ensure_checkpoint_dir(spark)
    spine = raw_checks.month_spine(spark, first, last)
    report = raw_quality_report(
        spark, data_dir, first, last, min_rows, max_col_null_pct, max_total_null_pct, max_neg_duration_pct
    ).checkpoint(eager=True)
    gate = raw_checks.quality_gate(spine, report)
    if enforce:
        raw_checks.enforce_gate(gate)
    return gate


def _curated_dims(spark: SparkSession, data_dir: str, fact: DataFrame):
    return (
        dimensions.dim_payment(spark),
        dimensions.dim_location(zones(spark, data_dir)),
        dimensions.dim_time(spark),
        dimensions.dim_date(fact.select("year")),
    )


def fk_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment codes of the curated fact missing from the payment dimension, per month."""
    return audit.orphan_keys(curated(spark, data_dir), "payment_type_id", dimensions.dim_payment(spark), "payment_key")


def fk_pickup_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup zones of the curated fact missing from the location dimension, per month."""
    dim = dimensions.dim_location(zones(spark, data_dir))
    return audit.orphan_keys(curated(spark, data_dir), "pickup_location_id", dim, "location_key")


def fk_dropoff_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropoff zones of the curated fact missing from the location dimension, per month."""
    dim = dimensions.dim_location(zones(spark, data_dir))
    return audit.orphan_keys(curated(spark, data_dir), "dropoff_location_id", dim, "location_key")


def fk_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time keys of the curated fact missing from the 168-row time dimension, per month."""
    return audit.orphan_keys(curated(spark, data_dir), "pickup_time_id", dimensions.dim_time(spark), "time_key")


def fk_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date keys of the curated fact with no day in the same year's date dimension, per month."""
    fact = curated(spark, data_dir)
    dim = dimensions.dim_date(fact.select("year"))
    return audit.orphan_keys(fact, "pickup_date_id", dim, "date_key", match_on=["year"])


def check_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys occurring more than once within a month of the curated fact."""
    return audit.repeated_keys(curated(spark, data_dir))


def check_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and rows without a trip key per month of the curated fact."""
    return audit.key_not_null(curated(spark, data_dir))


def check_curated_min_rows(
    spark: SparkSession,
    data_dir: str,
    first: str = CURATED_RANGE[0],
    last: str = CURATED_RANGE[1],
    min_rows: int = settings.CURATED_MIN_ROWS,
) -> DataFrame:
    """Rows per expected (and any other present) month of the curated fact against a minimum."""
    spine = raw_checks.month_spine(spark, first, last)
    return audit.curated_min_rows(spine, curated(spark, data_dir), min_rows)


def check_cross_month_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip keys of the curated fact found in more than one month of a year."""
    return audit.cross_month_duplicates(curated(spark, data_dir))


def curated_audit(
    spark: SparkSession,
    data_dir: str,
    first: str = CURATED_RANGE[0],
    last: str = CURATED_RANGE[1],
    min_rows: int = settings.CURATED_MIN_ROWS,
    enforce: bool = False,
) -> DataFrame:
    """Every audit check for every month of the curated fact.

    The report is complete before any decision; with ``enforce`` the job then raises one
    ``AuditFailed`` carrying every failed check.
    """
    spine = raw_checks.month_spine(spark, first, last)
    fact = curated(spark, data_dir)
    report = audit.curated_audit(spine, fact, *_curated_dims(spark, data_dir, fact), min_rows=min_rows)
    if enforce:
        ensure_checkpoint_dir(spark)
        report = report.checkpoint(eager=True)
        audit.enforce_audit(report)
    return report


def land_raw_months(
    spark: SparkSession, data_dir: str, first: str = RAW_RANGE[0], last: str = RAW_RANGE[1], root: str | None = None
) -> DataFrame:
    """Land each requested month absent from the raw area; report present, landed or missing."""
    root = root or new_run_root(spark, "land_raw_months")
    return landing.land_raw_months(spark, raw_generations(spark, data_dir), raw_listing(spark, data_dir), f"{root}/raw", first, last)



# Reference SQL (DuckDB) for the checks, over the tables registered under their names.

_RAW_SPINE_SQL = """
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS d)
"""

_CURATED_SPINE_SQL = """
SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2022-12-01', INTERVAL 1 MONTH)) AS d)
"""

_REQUIRED_SQL = ", ".join(f"'{c}'" for c in settings.REQUIRED_COLUMNS)


def _fk_sql(fk: str, dim_keys_sql: str) -> str:
    return f"""
SELECT DISTINCT year, month, {fk} AS orphan_key FROM curated_trips f
WHERE NOT EXISTS (SELECT 1 FROM ({dim_keys_sql}) d WHERE d.k IS NOT DISTINCT FROM f.{fk})
"""


FK_PAYMENT_SQL = _fk_sql("payment_type_id", "SELECT unnest(range(0, 7)) AS k")
FK_PICKUP_LOCATION_SQL = _fk_sql("pickup_location_id", "SELECT TRY_CAST(LocationID AS INTEGER) AS k FROM zone_lookup")
FK_DROPOFF_LOCATION_SQL = _fk_sql("dropoff_location_id", "SELECT TRY_CAST(LocationID AS INTEGER) AS k FROM zone_lookup")
FK_TIME_SQL = _fk_sql(
    "pickup_time_id", "SELECT h * 100 + w * 10 AS k FROM range(0, 24) t(h), range(1, 8) u(w)"
)

FK_DATE_SQL = """
SELECT DISTINCT year, month, pickup_date_id AS orphan_key FROM curated_trips f
WHERE pickup_date_id IS NULL OR pickup_date_id < 1 OR pickup_date_id > dayofyear(make_date(year, 12, 31))
"""

CHECK_KEY_UNIQUE_SQL = """
SELECT year, month, trip_id, count(*) AS copies FROM curated_trips WHERE trip_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
"""

CHECK_KEY_NOT_NULL_SQL = """
SELECT year, month, count(*) AS rows, count(*) FILTER (WHERE trip_id IS NULL) AS null_keys,
  count(*) FILTER (WHERE trip_id IS NULL) = 0 AS passed
FROM curated_trips GROUP BY ALL
"""

CHECK_CURATED_MIN_ROWS_SQL = f"""
WITH c AS (SELECT year, month, count(*) AS n FROM curated_trips GROUP BY ALL),
m AS (SELECT year, month FROM ({_CURATED_SPINE_SQL}) UNION SELECT year, month FROM c)
SELECT m.year, m.month, CAST(coalesce(n, 0) AS BIGINT) AS rows, CAST({settings.CURATED_MIN_ROWS} AS BIGINT) AS threshold,
  coalesce(n, 0) >= {settings.CURATED_MIN_ROWS} AS passed
FROM m LEFT JOIN c USING (year, month)
"""

CHECK_CROSS_MONTH_DUPLICATES_SQL = """
SELECT year, trip_id, CAST(count(DISTINCT month) AS INTEGER) AS months, count(*) AS rows
FROM curated_trips WHERE trip_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT month) >= 2
"""

_PROFILE_SQL = f"""
WITH raw AS ({COERCED_SQL}),
p AS (
  SELECT source_year AS year, source_month AS month, count(*) AS rows,
    count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime) AS negative,
    {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS null_{c}" for c in settings.REQUIRED_COLUMNS)}
  FROM raw GROUP BY ALL
)
SELECT s.year, s.month, coalesce(rows, 0) AS rows, coalesce(negative, 0) AS negative,
  {", ".join(f"coalesce(null_{c}, 0) AS null_{c}" for c in settings.REQUIRED_COLUMNS)}
FROM ({_RAW_SPINE_SQL}) s LEFT JOIN p USING (year, month)
"""


def _report_sql(body: str) -> str:
    return f"""
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, check_name, CAST(column_name AS VARCHAR) AS column_name,
  CAST(observed AS DOUBLE) AS observed, CAST(threshold AS DOUBLE) AS threshold, passed
FROM ({body})
"""


CHECK_MIN_ROWS_SQL = _report_sql(
    f"SELECT year, month, 'min_rows' AS check_name, NULL AS column_name, rows AS observed, {settings.GATE_MIN_ROWS} AS threshold, "
    f"rows >= {settings.GATE_MIN_ROWS} AS passed FROM ({_PROFILE_SQL})"
)

CHECK_NOT_NULL_SQL = _report_sql(
    " UNION ALL ".join(
        f"SELECT year, month, 'not_null' AS check_name, '{c}' AS column_name, null_{c} AS observed, 0 AS threshold, "
        f"null_{c} <= 0 AS passed FROM ({_PROFILE_SQL})"
        for c in settings.TIMESTAMP_COLUMNS
    )
)

CHECK_NEGATIVE_DURATION_SQL = _report_sql(
    f"SELECT year, month, 'negative_duration' AS check_name, NULL AS column_name, "
    f"CASE WHEN rows > 0 THEN negative / rows ELSE 0 END AS observed, {settings.GATE_MAX_NEGATIVE_DURATION_SHARE} AS threshold, "
    f"CASE WHEN rows > 0 THEN negative / rows ELSE 0 END <= {settings.GATE_MAX_NEGATIVE_DURATION_SHARE} AS passed FROM ({_PROFILE_SQL})"
)

CHECK_COLUMN_NULL_RATE_SQL = _report_sql(
    " UNION ALL ".join(
        f"SELECT year, month, 'column_null_rate' AS check_name, '{c}' AS column_name, "
        f"CASE WHEN rows > 0 THEN null_{c} / rows ELSE 0 END AS observed, {settings.GATE_MAX_COLUMN_NULL_SHARE} AS threshold, "
        f"CASE WHEN rows > 0 THEN null_{c} / rows ELSE 0 END <= {settings.GATE_MAX_COLUMN_NULL_SHARE} AS passed FROM ({_PROFILE_SQL})"
        for c in settings.REQUIRED_COLUMNS
    )
)

_NULL_CELLS = " + ".join(f"null_{c}" for c in settings.REQUIRED_COLUMNS)
CHECK_TOTAL_NULL_RATE_SQL = _report_sql(
    f"SELECT year, month, 'total_null_rate' AS check_name, NULL AS column_name, "
    f"CASE WHEN rows > 0 THEN ({_NULL_CELLS}) / (rows * 7) ELSE 0 END AS observed, {settings.GATE_MAX_TOTAL_NULL_SHARE} AS threshold, "
    f"CASE WHEN rows > 0 THEN ({_NULL_CELLS}) / (rows * 7) ELSE 0 END <= {settings.GATE_MAX_TOTAL_NULL_SHARE} AS passed "
    f"FROM ({_PROFILE_SQL})"
)

CHECK_SOURCE_PRESENT_SQL = _report_sql(
    f"""
SELECT s.year, s.month, 'source_present' AS check_name, NULL AS column_name, coalesce(n, 0) AS observed, 1 AS threshold,
  coalesce(n, 0) >= 1 AS passed
FROM ({_RAW_SPINE_SQL}) s LEFT JOIN (
  SELECT year, month, count(*) AS n FROM (
    SELECT CAST(coalesce(regexp_extract(path, '{raw_checks.DATA_FILE_DATED}', 1), '') AS VARCHAR) AS y1,
      regexp_extract(path, '{raw_checks.DATA_FILE_DATED}', 2) AS m1,
      regexp_extract(path, '{raw_checks.DATA_FILE_PARTITIONED}', 1) AS y2,
      regexp_extract(path, '{raw_checks.DATA_FILE_PARTITIONED}', 2) AS m2,
      CAST(CASE WHEN y1 <> '' THEN y1 ELSE y2 END AS INTEGER) AS year,
      CAST(CASE WHEN y1 <> '' THEN m1 ELSE m2 END AS INTEGER) AS month
    FROM raw_objects WHERE regexp_matches(path, '{raw_checks.DATA_FILE_DATED}') OR regexp_matches(path, '{raw_checks.DATA_FILE_PARTITIONED}')
  ) GROUP BY ALL
) f USING (year, month)
"""
)

_GENERATION_MONTHS_SQL = f"""
SELECT DISTINCT 'trip_records' AS t, source_year AS year, source_month AS month FROM trip_records
UNION ALL
SELECT DISTINCT 'legacy_trip_records' AS t, source_year AS year, source_month AS month FROM legacy_trip_records
"""

_STORED_COLUMNS_SQL = """
SELECT table_name AS t, column_name, data_type FROM information_schema.columns
WHERE table_name IN ('trip_records', 'legacy_trip_records')
"""

CHECK_REQUIRED_COLUMNS_SQL = _report_sql(
    f"""
SELECT m.year, m.month, 'required_columns' AS check_name, r.column_name,
  min(CASE WHEN c.column_name IS NULL THEN 0 ELSE 1 END) AS observed, 1 AS threshold,
  min(CASE WHEN c.column_name IS NULL THEN 0 ELSE 1 END) >= 1 AS passed
FROM ({_GENERATION_MONTHS_SQL}) m
JOIN ({_RAW_SPINE_SQL}) s ON s.year = m.year AND s.month = m.month
CROSS JOIN (SELECT unnest([{_REQUIRED_SQL}]) AS column_name) r
LEFT JOIN ({_STORED_COLUMNS_SQL}) c ON c.t = m.t AND c.column_name = r.column_name
GROUP BY m.year, m.month, r.column_name
"""
)

# Accepted stored types (DuckDB names) of the asserted raw columns.
_ACCEPTED_TYPES_SQL = """
SELECT * FROM (VALUES
  ('tpep_pickup_datetime', 'TIMESTAMP'), ('tpep_dropoff_datetime', 'TIMESTAMP'),
  ('passenger_count', 'BIGINT'), ('passenger_count', 'DOUBLE'), ('trip_distance', 'DOUBLE'),
  ('fare_amount', 'DOUBLE'), ('total_amount', 'DOUBLE'), ('PULocationID', 'INTEGER'), ('DOLocationID', 'INTEGER')
) AS a(column_name, data_type)
"""

CHECK_COLUMN_TYPES_SQL = _report_sql(
    f"""
SELECT m.year, m.month, 'column_types' AS check_name, c.column_name,
  min(CASE WHEN EXISTS (SELECT 1 FROM ({_ACCEPTED_TYPES_SQL}) a WHERE a.column_name = c.column_name AND a.data_type = c.data_type)
    THEN 1 ELSE 0 END) AS observed, 1 AS threshold,
  min(CASE WHEN EXISTS (SELECT 1 FROM ({_ACCEPTED_TYPES_SQL}) a WHERE a.column_name = c.column_name AND a.data_type = c.data_type)
    THEN 1 ELSE 0 END) >= 1 AS passed
FROM ({_GENERATION_MONTHS_SQL}) m
JOIN ({_RAW_SPINE_SQL}) s ON s.year = m.year AND s.month = m.month
JOIN ({_STORED_COLUMNS_SQL}) c ON c.t = m.t
WHERE c.column_name IN (SELECT DISTINCT column_name FROM ({_ACCEPTED_TYPES_SQL}))
GROUP BY m.year, m.month, c.column_name
"""
)

RAW_QUALITY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT * FROM ({sql})"
    for sql in (
        CHECK_SOURCE_PRESENT_SQL,
        CHECK_REQUIRED_COLUMNS_SQL,
        CHECK_COLUMN_TYPES_SQL,
        CHECK_MIN_ROWS_SQL,
        CHECK_NOT_NULL_SQL,
        CHECK_NEGATIVE_DURATION_SQL,
        CHECK_COLUMN_NULL_RATE_SQL,
        CHECK_TOTAL_NULL_RATE_SQL,
    )
)

# Position of each raw check in the gate order.
CHECK_RANK_SQL = "CASE check_name " + " ".join(
    f"WHEN '{name}' THEN {i}" for i, name in enumerate(settings.GATE_CHECK_ORDER)
) + " END"

RAW_QUALITY_GATE_SQL = f"""
SELECT year, month, bool_and(passed) AS passed,
  arg_min(check_name, {CHECK_RANK_SQL}) FILTER (WHERE NOT passed) AS first_failed_check,
  CAST(count(DISTINCT check_name) FILTER (WHERE NOT passed) AS INTEGER) AS failed_checks
FROM ({RAW_QUALITY_REPORT_SQL}) GROUP BY year, month
"""

_FK_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT year, month, '{check}' AS check_name, '{col}' AS column_name, count(*) AS n FROM ({sql}) GROUP BY year, month"
    for check, col, sql in (
        ("fk_payment", "payment_type_id", FK_PAYMENT_SQL),
        ("fk_pickup_location", "pickup_location_id", FK_PICKUP_LOCATION_SQL),
        ("fk_dropoff_location", "dropoff_location_id", FK_DROPOFF_LOCATION_SQL),
        ("fk_time", "pickup_time_id", FK_TIME_SQL),
        ("fk_date", "pickup_date_id", FK_DATE_SQL),
    )
)

CURATED_AUDIT_SQL = f"""
WITH months AS (SELECT year, month FROM ({_CURATED_SPINE_SQL}) UNION SELECT DISTINCT year, month FROM curated_trips),
checks AS (
  SELECT * FROM (VALUES ('fk_payment', 'payment_type_id'), ('fk_pickup_location', 'pickup_location_id'),
    ('fk_dropoff_location', 'dropoff_location_id'), ('fk_time', 'pickup_time_id'), ('fk_date', 'pickup_date_id'),
    ('key_unique', 'trip_id'), ('key_not_null', 'trip_id'), ('min_rows', NULL), ('cross_month_duplicates', 'trip_id')
  ) AS c(check_name, column_name)
),
measures AS (
  SELECT year, month, check_name, n FROM ({_FK_COUNTS_SQL})
  UNION ALL SELECT year, month, 'key_unique', count(*) FROM ({CHECK_KEY_UNIQUE_SQL}) GROUP BY year, month
  UNION ALL SELECT year, month, 'key_not_null', count(*) FILTER (WHERE trip_id IS NULL) FROM curated_trips GROUP BY year, month
  UNION ALL SELECT year, month, 'min_rows', count(*) FROM curated_trips GROUP BY year, month
  UNION ALL SELECT m.year, m.month, 'cross_month_duplicates', x.n FROM months m
    JOIN (SELECT year, count(*) AS n FROM ({CHECK_CROSS_MONTH_DUPLICATES_SQL}) GROUP BY year) x ON x.year = m.year
)
SELECT CAST(m.year AS INTEGER) AS year, CAST(m.month AS INTEGER) AS month, c.check_name, c.column_name,
  CAST(coalesce(x.n, 0) AS DOUBLE) AS observed,
  CAST(CASE WHEN c.check_name = 'min_rows' THEN {settings.CURATED_MIN_ROWS} ELSE 0 END AS DOUBLE) AS threshold,
  CASE WHEN c.check_name = 'min_rows' THEN coalesce(x.n, 0) >= {settings.CURATED_MIN_ROWS} ELSE coalesce(x.n, 0) <= 0 END AS passed
FROM months m CROSS JOIN checks c
LEFT JOIN measures x ON x.year = m.year AND x.month = m.month AND x.check_name = c.check_name
"""

# A first landing run: months in the listing are present, others with delivered rows land.
LAND_RAW_MONTHS_SQL = f"""
WITH delivered AS (
  SELECT source_year AS year, source_month AS month, count(*) AS n
  FROM (SELECT source_year, source_month FROM trip_records UNION ALL SELECT source_year, source_month FROM legacy_trip_records)
  GROUP BY ALL
),
present AS (SELECT DISTINCT year, month FROM ({CHECK_SOURCE_PRESENT_SQL}) WHERE passed)
SELECT s.year, s.month, CAST(coalesce(d.n, 0) AS BIGINT) AS delivered_rows,
  CASE WHEN p.year IS NOT NULL THEN 'present' WHEN coalesce(d.n, 0) > 0 THEN 'landed' ELSE 'missing' END AS status
FROM ({_RAW_SPINE_SQL}) s LEFT JOIN delivered d USING (year, month) LEFT JOIN present p USING (year, month)
"""
