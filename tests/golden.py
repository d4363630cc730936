"""A small made-up scenario for end-to-end tests: one site, four warehouses,
three cargo types, eight warehouse-cargo pairs and eight forecast days.

All names, places, limits and values are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from frostline.sources import schemas

D = Decimal

# Day n is 2025-06-0n; the columns are code, max temperature, humidity and precipitation.
DAYS = [
    (0, 60.00, 50.00, 0.00),
    (1, 60.01, 40.00, 39.99),
    (2, 70.01, 50.00, 40.00),
    (3, 80.01, 60.01, 60.00),
    (61, 60.00, 85.01, 79.99),
    (95, 110.01, 50.00, 80.00),
    (45, 70.00, 70.00, 100.00),
    (56, 20.00, 10.00, 10.00),
]

# Per day the level of ferns, candles and tapes, which two, three and three warehouses store:
#   1 all at or below their limits   2 ferns 0.01 F above         3 ferns 10.01 F above
#   4 ferns 20.01 F above, candles 10.01 % above                  5 ferns 15.01, candles 35.01, tapes 0.01 % above
#   6 all more than 20 F above       7 ferns 10 F, candles 20 % above   8 all below
# Expected per day: (very high, high, moderate, low) counts over the eight pairs, and the precipitation band.
EXPECTED_COUNTS = [
    (0, 0, 0, 8), (0, 0, 2, 6), (0, 2, 0, 6), (2, 3, 0, 3),
    (3, 2, 3, 0), (8, 0, 0, 0), (0, 3, 2, 3), (0, 0, 0, 8),
]
EXPECTED_PRECIP = ["Low", "Low", "Moderate", "High", "High", "Very High", "Very High", "Low"]

# The code of day 8 is missing.
CODES = [0, 1, 2, 3, 45, 61, 95]

CARGO = [
    # id, name, min temp, max temp, min humidity, max humidity, body
    (1, "Test ferns", D("40.00"), D("60.00"), D("20.00"), D("70.00"), "Board A"),
    (2, "Test candles", D("30.00"), D("75.00"), D("10.00"), D("50.00"), "Board B"),
    (3, "Test tapes", D("50.00"), D("90.00"), D("5.00"), D("85.00"), "Board A"),
]

PAIRS = [(1, 1), (1, 2), (2, 2), (2, 3), (3, 1), (3, 2), (3, 3), (4, 3)]

START = int(dt.datetime(2025, 6, 1, 4, 0, tzinfo=dt.timezone.utc).timestamp())  # local midnight, New York


def response(seq: int, first_day: int, days: list[tuple], fetched: dt.datetime) -> tuple:
    codes, tmax, tmin, precip, hum = [], [], [], [], []
    for code, t, h, p in days:
        codes.append(float(code))
        tmax.append(t)
        tmin.append(t - 10)
        precip.append(p)
        hum.append(h)
    start = START + (first_day - 1) * 86400
    return (seq, 1, "Testville", "TS", 40.0, -74.0, "America/New_York", fetched, fetched,
            start, start + 7 * 86400, 86400, codes, tmax, tmin, precip, hum)


def write_scenario(spark: SparkSession, folder: str, first_day: int, revise_day2: float | None = None) -> None:
    """Seeds, empty history and one landed seven-day response starting at ``first_day``."""
    days = list(DAYS[first_day - 1: first_day + 6])
    if revise_day2 is not None and first_day <= 2:
        code, _, h, p = days[2 - first_day]
        days[2 - first_day] = (code, revise_day2, h, p)
    fetched = dt.datetime(2025, 6, first_day, 6, 0)
    tables = {
        "locations": [(1, "Testville", "TS", D("40.00000"), D("-74.00000"), "America/New_York", 1)],
        "weather_codes": [(c, f"Test weather {c}", None, None, None, None, i + 1) for i, c in enumerate(CODES)],
        "cargo_types": [(*row, i + 1) for i, row in enumerate(CARGO)],
        "warehouses": [(w, f"Test depot {w}", f"{w} Test Road", 1, w) for w in range(1, 5)],
        "warehouse_cargo": PAIRS,
        "warehouse_changes": [],
        "forecast_responses": [response(first_day, first_day, days, fetched)],
        "daily_forecasts": [],
        "risk_assessments": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
