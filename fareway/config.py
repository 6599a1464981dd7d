"""Names, thresholds and calendar bounds that the trip models are defined by.

Every job takes these as parameters; the values here are the defaults.
"""

from __future__ import annotations

# Logical table names as they appear in the load log.
RAW_TABLE = "raw.yellow_taxi_trips"
STAGING_TABLE = "staging.stg_yellow_taxi_trips"
FACT_TABLE = "marts.fct_trips"

# Landing layout of monthly trip files: landing/yellow_taxi/year=YYYY/month=MM/yellow_tripdata_YYYY-MM.parquet
LANDING_BUCKET = "landing"
WAREHOUSE_BUCKET = "warehouse"
LANDING_ROOT = "landing/yellow_taxi/"
TRIP_FILE_PREFIX = "yellow_tripdata_"

# Staging keeps pickups at or after this wall-clock time.
STAGING_FLOOR = "2009-01-01 00:00:00"
# The cleaned trips start at this wall-clock time.
FACT_FLOOR = "2024-01-01 00:00:00"
# Plausible-value bounds: 0 < fare <= 500, 0 < distance <= 100, tip >= 0.
MAX_FARE = 500.0
MAX_DISTANCE = 100.0

# Calendar dimension range, both ends included.
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2025-05-01"

# First and last month the trip source publishes.
FIRST_PUBLISHED = "2009-01"
LAST_PUBLISHED = "2025-04"

# The 20 delivered columns of a trip row, in table order, with Spark SQL types.
TRIP_COLUMNS = [
    ("vendor_id", "bigint"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("ratecode_id", "bigint"),
    ("store_and_fwd_flag", "string"),
    ("pu_location_id", "bigint"),
    ("do_location_id", "bigint"),
    ("payment_type", "bigint"),
    ("fare_amount", "double"),
    ("extra", "double"),
    ("mta_tax", "double"),
    ("tip_amount", "double"),
    ("tolls_amount", "double"),
    ("improvement_surcharge", "double"),
    ("total_amount", "double"),
    ("congestion_surcharge", "double"),
    ("airport_fee", "double"),
    ("source_file", "string"),
]
TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]

# Columns of the fact table, in order.
FACT_COLUMNS = [
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("pickup_date", "date"),
    ("pickup_hour", "bigint"),
    ("passenger_count", "bigint"),
    ("trip_distance", "double"),
    ("fare_amount", "double"),
    ("tip_amount", "double"),
    ("tip_pct", "double"),
    ("trip_duration_minutes", "bigint"),
    ("fare_per_mile", "double"),
    ("payment_type", "bigint"),
]
FACT_COLUMN_NAMES = [name for name, _ in FACT_COLUMNS]

# Columns of the load log.
LOG_COLUMNS = [
    ("entry_id", "bigint"),
    ("load_id", "bigint"),
    ("committed_at", "timestamp_ntz"),
    ("table_name", "string"),
    ("operation", "string"),
    ("action", "string"),
    ("file_path", "string"),
    ("record_count", "bigint"),
    ("file_size", "bigint"),
]
LOG_COLUMN_NAMES = [name for name, _ in LOG_COLUMNS]


def ddl(columns: list[tuple[str, str]]) -> str:
    """A DDL schema string such as ``a bigint, b string`` for ``spark.read.schema``."""
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)
