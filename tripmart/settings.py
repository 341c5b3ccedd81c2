"""Trip-specific settings: schemas, code dictionaries, validity rules and thresholds.

Everything that describes the taxi-trip domain lives here so that the operators stay generic:
they take column names, rules and limits as arguments.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Payment type codes and their labels, as published with the trip records.
PAYMENT_TYPES: dict[int, str] = {
    0: "Flex Fare",
    1: "Credit",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}

# Rate code ids and their labels, as published with the trip records.
RATE_CODES: dict[int, str] = {
    1: "Standard",
    2: "JFK",
    3: "Newark",
    4: "Nassau/Westchester",
    5: "Negotiated",
    6: "Group ride",
    99: "Null/Unknown",
}

# Label for a code that is null or outside its dictionary.
UNKNOWN_LABEL = "Unknown"

# The payment code that counts as cash in dim_payment, and the one that counts as card.
CASH_PAYMENT_CODE = 2
CREDIT_PAYMENT_CODE = 1

# Parts of the day by pickup hour: (first hour, last hour, label). Midnight is Morning.
PARTS_OF_DAY: list[tuple[int, int, str]] = [
    (0, 11, "Morning"),
    (12, 16, "Afternoon"),
    (17, 21, "Evening"),
    (22, 23, "Night"),
]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
TIMESTAMP_COLUMNS = [PICKUP, DROPOFF]

# The seven values that identify a trip, in the order they are hashed.
TRIP_KEY_COLUMNS = [
    "VendorID",
    PICKUP,
    DROPOFF,
    "PULocationID",
    "DOLocationID",
    "RatecodeID",
    "payment_type",
]
TRIP_KEY_SEPARATOR = "||"
TRIP_KEY_NULL_TEXT = "NULL"

# When several valid copies share a trip key, the survivor is the highest by these columns,
# compared in order, each highest first with nulls last.
SURVIVOR_ORDER = [
    "total_amount",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
]

# Common raw schema both file generations are converted to (column order of the raw files).
RAW_SCHEMA = StructType(
    [
        StructField("VendorID", IntegerType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", DoubleType()),
        StructField("RatecodeID", LongType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", DoubleType()),
        StructField("extra", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("tolls_amount", DoubleType()),
        StructField("improvement_surcharge", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("congestion_surcharge", DoubleType()),
        StructField("Airport_fee", DoubleType()),
        StructField("source_year", IntegerType()),
        StructField("source_month", IntegerType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
SOURCE_PERIOD = ["source_year", "source_month"]
PERIOD = ["year", "month"]

# The raw columns staging reads; a file generation lacking one cannot be staged.
STAGING_INPUT_COLUMNS = [
    "VendorID",
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]

# Columns the raw quality gate requires, in report order.
REQUIRED_COLUMNS = [
    PICKUP,
    DROPOFF,
    "trip_distance",
    "fare_amount",
    "total_amount",
    "PULocationID",
    "DOLocationID",
]

# Stored types the gate accepts per asserted column (Spark simple type names).
ASSERTED_TYPES: dict[str, tuple[str, ...]] = {
    PICKUP: ("timestamp_ntz",),
    DROPOFF: ("timestamp_ntz",),
    "passenger_count": ("bigint", "double"),
    "trip_distance": ("double",),
    "fare_amount": ("double",),
    "total_amount": ("double",),
    "PULocationID": ("int",),
    "DOLocationID": ("int",),
}

# Validity limits, inclusive.
PASSENGERS_RANGE = (1, 6)
DURATION_MINUTES_RANGE = (1, 120)
ZONE_RANGE = (1, 265)

# Default thresholds of the raw quality gate (fractions; a value equal to its limit passes).
GATE_MIN_ROWS = 10_000
GATE_MAX_COLUMN_NULL_SHARE = 0.05
GATE_MAX_TOTAL_NULL_SHARE = 0.05
GATE_MAX_NEGATIVE_DURATION_SHARE = 0.01

# Raw checks in the order the gate applies them.
GATE_CHECK_ORDER = [
    "source_present",
    "required_columns",
    "column_types",
    "min_rows",
    "not_null",
    "negative_duration",
    "column_null_rate",
    "total_null_rate",
]

# Minimum rows a curated fact month should hold.
CURATED_MIN_ROWS = 100_000

STAGING_SCHEMA = StructType(
    [
        StructField("trip_id", StringType()),
        StructField("VendorID", IntegerType()),
        StructField(PICKUP, TimestampNTZType()),
        StructField(DROPOFF, TimestampNTZType()),
        StructField("pickup_hour", IntegerType()),
        StructField("pickup_dayofweek", IntegerType()),
        StructField("pickup_weekend", IntegerType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", FloatType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("RatecodeID", IntegerType()),
        StructField("rate_code_name", StringType()),
        StructField("payment_type", IntegerType()),
        StructField("payment_type_name", StringType()),
        StructField("fare_amount", FloatType()),
        StructField("extra", FloatType()),
        StructField("mta_tax", FloatType()),
        StructField("tip_amount", FloatType()),
        StructField("tolls_amount", FloatType()),
        StructField("total_amount", FloatType()),
        StructField("tip_rate", FloatType()),
        StructField("fare_per_mile", FloatType()),
        StructField("fare_per_minute", FloatType()),
        StructField("trip_duration_minutes", FloatType()),
        StructField("avg_speed_mph", FloatType()),
        StructField("revenue", FloatType()),
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
    ]
)

# Fact columns: (output name, staging column it is copied from).
FACT_COLUMNS: list[tuple[str, str]] = [
    ("trip_id", "trip_id"),
    ("pickup_date_id", "pickup_date_id"),
    ("pickup_time_id", "pickup_time_id"),
    ("pickup_location_id", "PULocationID"),
    ("dropoff_location_id", "DOLocationID"),
    ("payment_type_id", "payment_type"),
    ("vendor_id", "VendorID"),
    ("passenger_count", "passenger_count"),
    ("trip_distance", "trip_distance"),
    ("RatecodeID", "RatecodeID"),
    ("revenue", "revenue"),
    ("fare_amount", "fare_amount"),
    ("extra", "extra"),
    ("mta_tax", "mta_tax"),
    ("tip_amount", "tip_amount"),
    ("tolls_amount", "tolls_amount"),
    ("total_amount", "total_amount"),
    ("tip_rate", "tip_rate"),
    ("fare_per_mile", "fare_per_mile"),
    ("fare_per_minute", "fare_per_minute"),
    ("trip_duration_minutes", "trip_duration_minutes"),
    ("avg_speed_mph", "avg_speed_mph"),
    ("year", "year"),
    ("month", "month"),
]

_STAGED_TYPES = {f.name: f.dataType for f in STAGING_SCHEMA.fields}
FACT_SCHEMA = StructType([StructField(name, _STAGED_TYPES.get(source, IntegerType())) for name, source in FACT_COLUMNS])

DIM_DATE_SCHEMA = StructType(
    [
        StructField("full_date", DateType()),
        StructField("date_key", IntegerType()),
        StructField("year", IntegerType()),
        StructField("quarter", IntegerType()),
        StructField("month", IntegerType()),
        StructField("month_name", StringType()),
        StructField("day", IntegerType()),
        StructField("day_name", StringType()),
        StructField("day_of_week", IntegerType()),
        StructField("weekend", IntegerType()),
    ]
)

# Check report rows, shared by the raw gate and the curated audit.
REPORT_SCHEMA = StructType(
    [
        StructField("year", IntegerType()),
        StructField("month", IntegerType()),
        StructField("check_name", StringType()),
        StructField("column_name", StringType()),
        StructField("observed", DoubleType()),
        StructField("threshold", DoubleType()),
        StructField("passed", BooleanType()),
    ]
)

# Largest dimension this library broadcasts to a join without falling back to a shuffle join:
# about 15 MB for a key and two names of typical zone length.
BROADCAST_ROW_LIMIT = 250_000
