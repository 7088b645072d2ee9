"""Declared layouts of the raw (Bronze) inputs and the constants the job uses.

The plant delivers four tables: the inspection log and three masters. Every
column may be NULL.  The Silver log keeps the raw columns but parses the event
time and moves it to the end.
"""

from __future__ import annotations

from pyspark.sql import types as T

INSPECTION_LOGS = "inspection_logs"
VEHICLES = "vehicles"
STATIONS = "stations"
DEFECTS = "defects"
RAW_TABLES = (INSPECTION_LOGS, VEHICLES, STATIONS, DEFECTS)

INSPECTION_LOG_SCHEMA = T.StructType(
    [
        T.StructField("inspection_id", T.LongType()),
        T.StructField("vin", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("defect_id", T.StringType()),
        T.StructField("inspection_duration_seconds", T.LongType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("remarks", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# What the scanner logs as a vehicle number when it could not read one.
FAILED_SCAN = "NOREAD"

VEHICLE_SCHEMA = T.StructType(
    [
        T.StructField("vin", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("trim", T.StringType()),
        T.StructField("color", T.StringType()),
    ]
)

STATION_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("inspection_type", T.StringType()),
    ]
)

DEFECT_SCHEMA = T.StructType(
    [
        T.StructField("defect_id", T.StringType()),
        T.StructField("defect_description", T.StringType()),
        T.StructField("severity_level", T.StringType()),
    ]
)

RAW_SCHEMAS = {
    INSPECTION_LOGS: INSPECTION_LOG_SCHEMA,
    VEHICLES: VEHICLE_SCHEMA,
    STATIONS: STATION_SCHEMA,
    DEFECTS: DEFECT_SCHEMA,
}

# Silver log: raw columns in raw order, with the parsed event time moved last.
SILVER_COLUMNS = (
    "inspection_id",
    "vin",
    "station_id",
    "defect_id",
    "inspection_duration_seconds",
    "remarks",
    "source_file",
    "landed_at",
    "timestamp",
)

FACT_COLUMNS = (
    "inspection_id",
    "vin",
    "station_id",
    "defect_id",
    "date_key",
    "shift_number",
    "inspection_duration_seconds",
    "is_defective_flag",
)

# Defect-code sentinels: a pass, and a code with no master row.
NO_DEFECT = "NONE"
UNKNOWN_CODE = "UNKNOWN"

# Accepted event-time layouts, tried in this order (ISO first, then day-first).
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"
SLASH_FORMAT = "dd/MM/yyyy HH:mm:ss"
TIMESTAMP_FORMATS = (ISO_FORMAT, SLASH_FORMAT)

# Shift start hours: shift 1 from 06:00, shift 2 from 14:00, shift 3 from 22:00.
SHIFT_STARTS = (6, 14, 22)

# Context under which rule results are published.
DQ_CONTEXT = "InspectionLogsDQ"

# The nine Gold tables, in the order they are written.
GOLD_DIMENSIONS = ("dim_vehicle", "dim_station", "dim_defect", "dim_date")
GOLD_FACT = "fact_inspections"
GOLD_MARTS = (
    "agg_daily_defects_by_model",
    "agg_station_bottlenecks",
    "agg_quality_by_color",
    "agg_shift_performance",
)
GOLD_TABLES = GOLD_DIMENSIONS + (GOLD_FACT,) + GOLD_MARTS
