"""Declared schemas of every stored and landed table.

Every read goes through one of these, so a file with drifting types fails
loudly at the scan instead of producing silently different results later.
"""

from __future__ import annotations

from pyspark.sql import types as T

MEASURE = T.DecimalType(5, 2)
COORD = T.DecimalType(8, 5)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


LOCATIONS = _schema(
    ("location_id", T.LongType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("latitude", COORD),
    ("longitude", COORD),
    ("timezone", T.StringType()),
    ("line_no", T.LongType()),
)

WEATHER_CODES = _schema(
    ("weather_code_id", T.LongType()),
    ("description", T.StringType()),
    ("icon", T.StringType()),
    ("severity_level", T.ShortType()),
    ("category", T.StringType()),
    ("color_hex", T.StringType()),
    ("line_no", T.LongType()),
)

CARGO_TYPES = _schema(
    ("cargo_type_id", T.LongType()),
    ("cargo_name", T.StringType()),
    ("temp_min_f", MEASURE),
    ("temp_max_f", MEASURE),
    ("humidity_min_pct", MEASURE),
    ("humidity_max_pct", MEASURE),
    ("regulatory_body", T.StringType()),
    ("line_no", T.LongType()),
)

WAREHOUSES = _schema(
    ("warehouse_id", T.LongType()),
    ("warehouse_name", T.StringType()),
    ("street_address", T.StringType()),
    ("location_id", T.LongType()),
    ("line_no", T.LongType()),
)

WAREHOUSE_CARGO = _schema(
    ("warehouse_id", T.LongType()),
    ("cargo_type_id", T.LongType()),
)

WAREHOUSE_CHANGES = _schema(
    ("warehouse_id", T.LongType()),
    ("warehouse_name", T.StringType()),
    ("street_address", T.StringType()),
    ("line_no", T.LongType()),
)

FORECAST_RESPONSES = _schema(
    ("seq", T.LongType()),
    ("location_id", T.LongType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timezone", T.StringType()),
    ("fetched_at", T.TimestampType()),
    ("landed_at", T.TimestampType()),
    ("start_s", T.LongType()),
    ("end_s", T.LongType()),
    ("interval_s", T.IntegerType()),
    ("weather_code", T.ArrayType(T.DoubleType())),
    ("temperature_2m_max", T.ArrayType(T.DoubleType())),
    ("temperature_2m_min", T.ArrayType(T.DoubleType())),
    ("precipitation_probability_mean", T.ArrayType(T.DoubleType())),
    ("relative_humidity_2m_mean", T.ArrayType(T.DoubleType())),
)

DAILY_FORECASTS = _schema(
    ("forecast_id", T.LongType()),
    ("location_id", T.LongType()),
    ("weather_code_id", T.LongType()),
    ("forecast_date", T.DateType()),
    ("temp_max_f", MEASURE),
    ("temp_min_f", MEASURE),
    ("humidity_avg_pct", MEASURE),
    ("precipitation_prob_pct", MEASURE),
)

RISK_ASSESSMENTS = _schema(
    ("risk_id", T.LongType()),
    ("warehouse_id", T.LongType()),
    ("cargo_type_id", T.LongType()),
    ("forecast_id", T.LongType()),
    ("forecast_date", T.DateType()),
    ("location_id", T.LongType()),
    ("temp_risk", T.StringType()),
    ("humidity_risk", T.StringType()),
    ("precip_risk", T.StringType()),
    ("risk_level", T.StringType()),
    ("recommended_action", T.StringType()),
)

# Seed tables carry line_no; the stored (merged) form drops it.
SEED_KEYS = {
    "locations": "location_id",
    "weather_codes": "weather_code_id",
    "cargo_types": "cargo_type_id",
    "warehouses": "warehouse_id",
}

# History tables, stored by date, with the id that each new row gets.
FACT_IDS = {"daily_forecasts": "forecast_id", "risk_assessments": "risk_id"}

# Stored tables laid out by forecast_date.
BY_DATE = {*FACT_IDS, "latest_graded"}

TABLES: dict[str, T.StructType] = {
    "locations": LOCATIONS,
    "weather_codes": WEATHER_CODES,
    "cargo_types": CARGO_TYPES,
    "warehouses": WAREHOUSES,
    "warehouse_cargo": WAREHOUSE_CARGO,
    "warehouse_changes": WAREHOUSE_CHANGES,
    "forecast_responses": FORECAST_RESPONSES,
    "daily_forecasts": DAILY_FORECASTS,
    "risk_assessments": RISK_ASSESSMENTS,
}

# Columns a landed response must carry for the expansion to work.
RESPONSE_LAYOUT = [
    "seq",
    "location_id",
    "timezone",
    "start_s",
    "end_s",
    "interval_s",
    "weather_code",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_probability_mean",
    "relative_humidity_2m_mean",
]


def without(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name not in names])
