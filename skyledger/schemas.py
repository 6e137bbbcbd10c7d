"""Declared schemas of every table, passed to each read so empty tables still resolve."""

from __future__ import annotations

from pyspark.sql import types as T

from skyledger.config import VARIABLES


def _doubles(names):
    return [T.StructField(n, T.DoubleType()) for n in names]


LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("batch_day", T.DateType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("start_s", T.LongType()),
        T.StructField("end_s", T.LongType()),
        T.StructField("interval_s", T.LongType()),
    ]
    + [T.StructField(v, T.ArrayType(T.DoubleType())) for v in VARIABLES]
)

WEATHER_RAW = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.TimestampType()),
    ]
    + _doubles(VARIABLES)
    + [T.StructField("batch_day", T.DateType())]
)

_CLEANED_VARIABLES = [
    T.StructField(v, T.IntegerType() if v == "weather_code" else T.DoubleType())
    for v in VARIABLES
]

WEATHER_CLEANED = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("transformed_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.TimestampType()),
    ]
    + _CLEANED_VARIABLES
    + [
        T.StructField("feels_hotter", T.BooleanType()),
        T.StructField("heat_category", T.StringType()),
        T.StructField("rain_category", T.StringType()),
        T.StructField("wind_category", T.StringType()),
        T.StructField("is_extreme_weather", T.BooleanType()),
        T.StructField("batch_day", T.DateType()),
        T.StructField("day", T.DateType()),
    ]
)

DAILY_MEASURES = [
    "avg_temperature",
    "min_temperature",
    "max_temperature",
    "avg_apparent_temperature",
    "avg_humidity",
    "total_precipitation",
    "max_precipitation",
    "avg_wind_speed",
    "max_wind_gusts",
    "avg_cloud_cover",
    "max_uv_index",
    "avg_visibility",
]
DAILY_CATEGORIES = ["dominant_heat_category", "dominant_rain_category", "dominant_wind_category"]
DAILY_COUNTS = ["extreme_weather_hours", "feels_hotter_hours", "hours_of_data"]

WEATHER_DAILY = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("day", T.DateType())]
    + _doubles(DAILY_MEASURES)
    + [T.StructField(c, T.StringType()) for c in DAILY_CATEGORIES]
    + [T.StructField(c, T.LongType()) for c in DAILY_COUNTS]
    + [T.StructField("loaded_at", T.TimestampType())]
)

RUN_AUDIT = T.StructType(
    [
        T.StructField("run_at", T.TimestampType()),
        T.StructField("stage", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("rows_checked", T.LongType()),
        T.StructField("issues_found", T.LongType()),
        T.StructField("details", T.StringType()),
        T.StructField("batch_day", T.DateType()),
    ]
)

BACKFILL_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("today", T.DateType()),
        T.StructField("start_day", T.DateType()),
        T.StructField("end_day", T.DateType()),
        T.StructField("last_days", T.IntegerType()),
        T.StructField("force", T.BooleanType()),
        T.StructField("skip_bronze", T.BooleanType()),
    ]
)

PAYLOAD_REJECTS = T.StructType(
    [PAYLOADS["payload_id"], PAYLOADS["location_id"], PAYLOADS["batch_day"]]
    + [T.StructField("reason", T.StringType()), T.StructField("expected_steps", T.LongType())]
)

WEATHER_QUARANTINE = T.StructType(list(WEATHER_RAW.fields) + [T.StructField("reason", T.StringType())])

CURRENT_OBSERVATIONS = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("batch_day", T.DateType()),
    ]
    + _doubles(VARIABLES)
    + [T.StructField("versions", T.LongType()), T.StructField("obs_day", T.DateType())]
)

SERVICE_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("call_id", T.LongType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("endpoint", T.StringType()),
        T.StructField("batch_day", T.DateType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

SERVICE_CALLS = T.StructType(
    [
        T.StructField("call_id", T.LongType()),
        T.StructField("location_id", T.LongType()),
        T.StructField("payload_id", T.LongType()),
        T.StructField("decoded", T.BooleanType()),
        T.StructField("batch_day", T.DateType()),
    ]
)

STATION_GAPS = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("reported_at", T.TimestampType()),
        T.StructField("batch_day", T.DateType()),
    ]
)

BACKFILL_OUTCOMES = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("day", T.DateType()),
        T.StructField("mode", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("raw_rows", T.LongType()),
    ]
)

# Each reading may stem from another delivery; ``day`` is the reporting day of ``date``.
CONSOLIDATED_READINGS = T.StructType(
    [
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("city", T.StringType()),
        T.StructField("date", T.TimestampType()),
    ]
    + _doubles(VARIABLES)
    + [
        T.StructField("batch_day", T.DateType()),
        T.StructField("deliveries", T.LongType()),
        T.StructField("carried_over", T.ArrayType(T.StringType())),
        T.StructField("day", T.DateType()),
    ]
)

TABLES = {
    "locations": LOCATIONS,
    "payloads": PAYLOADS,
    "weather_raw": WEATHER_RAW,
    "weather_cleaned": WEATHER_CLEANED,
    "weather_daily": WEATHER_DAILY,
    "run_audit": RUN_AUDIT,
    "backfill_requests": BACKFILL_REQUESTS,
    "payload_rejects": PAYLOAD_REJECTS,
    "weather_accepted": WEATHER_RAW,
    "weather_quarantine": WEATHER_QUARANTINE,
    "current_observations": CURRENT_OBSERVATIONS,
    "service_responses": SERVICE_RESPONSES,
    "service_calls": SERVICE_CALLS,
    "station_gaps": STATION_GAPS,
    "backfill_outcomes": BACKFILL_OUTCOMES,
    "consolidated_readings": CONSOLIDATED_READINGS,
}

# Tables every lake starts with; the others are created by the jobs that own them.
SOURCE_TABLES = ["locations", "payloads", "weather_raw", "weather_cleaned", "weather_daily", "run_audit",
                 "backfill_requests"]

# How each layer is partitioned on disk inside a lake.
PARTITIONS = {
    "locations": [],
    "payloads": ["batch_day"],
    "weather_raw": ["batch_day"],
    "weather_cleaned": ["batch_day", "day"],
    "weather_daily": ["day"],
    "run_audit": ["batch_day"],
    "backfill_requests": [],
    "payload_rejects": ["batch_day"],
    "station_gaps": ["batch_day"],
    "weather_accepted": ["batch_day"],
    "weather_quarantine": ["batch_day"],
    "current_observations": ["obs_day"],
    "service_responses": [],
    "service_calls": ["batch_day"],
    "backfill_outcomes": ["request_id"],
    "consolidated_readings": ["day"],
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
