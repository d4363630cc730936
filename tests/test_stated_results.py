"""Checks, views and audits over a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from frostline.operators import audits, dashboard, ingest, quality, views
from frostline.sources import schemas

D = Decimal
LANDED = (
    "seq long, step int, location_id long, forecast_date date, weather_code_id long, temp_max_f decimal(5,2), "
    "temp_min_f decimal(5,2), humidity_avg_pct decimal(5,2), precipitation_prob_pct decimal(5,2)"
)


def day(n: int) -> dt.date:
    return dt.date(2025, 6, n)


def report(df) -> dict[tuple, int]:
    return {(r.check_id, r.table_name, r.subject, r.severity): r.violations for r in df.collect()}


@pytest.fixture(scope="module")
def landed(spark):
    """Two responses of seven steps: one at and beyond the plausible limits, one with gaps and a repeated date."""
    first = [(60, 50, 100), (60, 50, "100.01"), (130, -30, "-0.01"), ("130.01", 50, 0), (131, "-30.01", 50), (60, 50, 50), (60, 50, 50)]
    rows = [(1, i, 1, day(i + 1), 3, *(D(v) for v in values), D(10)) for i, values in enumerate(first)]
    second = [(1, 3, D(50)), (2, None, D(50)), (3, 3, None), (3, 3, None), (4, 3, D(50)), (5, 3, D(50)), (6, 3, D(50))]
    rows += [(2, i, 2, day(n), code, D(60), low, D(50), D(10)) for i, (n, code, low) in enumerate(second)]
    return spark.createDataFrame(rows, LANDED)


def test_forecast_checks_count_what_lies_outside(landed):
    table = quality.RESPONSES
    nulls = report(quality.check_nulls(landed))
    assert nulls == {("V2", table, c, "critical"): {"weather_code_id": 1, "temp_min_f": 2}.get(c, 0) for c in quality.TYPED_FORECAST_COLUMNS}
    assert report(quality.check_duplicate_dates(landed)) == {("V3", table, "forecast_date", "critical"): 1}
    assert report(quality.check_temperature_range(landed)) == {("V4", table, "temperature", "warning"): 2}
    assert report(quality.check_humidity_range(landed)) == {("V5", table, "humidity", "warning"): 2}
    assert report(quality.check_horizon(landed)) == {("V7", table, "days", "warning"): 1}
    assert report(quality.recheck_temperature_range(landed)) == {("V11", quality.BATCH, "temperature", "warning"): 2}


def test_silent_sites_and_required_fields(spark, landed):
    sites = spark.createDataFrame([(1,), (2,), (3,), (3,), (None,)], "location_id long")  # site 3 on two lines
    assert report(quality.check_response_present(landed, sites)) == {("V1", quality.RESPONSES, "location_id", "critical"): 1}
    tables = {
        "warehouses": spark.createDataFrame([(1, None), (None, None), (2, "")], "warehouse_id long, warehouse_name string"),
        quality.BATCH: landed,
    }
    assert {k[1:3]: n for k, n in report(quality.check_required_fields(tables)).items()} == {
        ("warehouses", "warehouse_id"): 1, ("warehouses", "warehouse_name"): 2, (quality.BATCH, "forecast_date"): 0,
        (quality.BATCH, "weather_code_id"): 1, (quality.BATCH, "temp_max_f"): 0, (quality.BATCH, "humidity_avg_pct"): 0,
    }


def test_places_resolve_to_the_lowest_exact_match(spark):
    named = spark.createDataFrame([("Oak", "AA"), ("Oak", "AA"), ("oak", "AA"), ("Elm", None)], "city string, state string")
    sites = spark.createDataFrame([(9, "Oak", "AA"), (4, "Oak", "AA"), (1, "Oak", "BB"), (2, "Elm", "AA")], "location_id long, city string, state string")
    found = {(r.city, r.state): (r.location_id, r.matches) for r in ingest.resolve_places(named, sites).collect()}
    assert found["Oak", "AA"] == (4, 2) and found["oak", "AA"] == (None, 0)


@pytest.fixture(scope="module")
def graded(spark):
    """Depots 1 and 2 share a name; one label of day 2 is stored twice."""
    rows = [(1, 1, 1, 1, "High"), (2, 1, 2, 1, "Low"), (3, 2, 1, 1, "Very High"), (4, 3, 1, 1, "Unknown"), (5, 1, 1, 2, "High"), (6, 1, 1, 2, "High"), (7, 1, 1, 4, "Very High")]
    full = [(i, w, c, 10 + n, day(n), 1, level, level, "Low", level, f"do {level}") for i, w, c, n, level in rows]
    return spark.createDataFrame(full, schemas.TABLES["risk_assessments"])


def test_reporting_views(spark, graded):
    depots = spark.createDataFrame([(1, "Twin", "1 Road"), (2, "Twin", "2 Road"), (3, "Solo", None)], "warehouse_id long, warehouse_name string, street_address string")
    summary = {(r.forecast_date, r.warehouse_name): tuple(r)[2:] for r in views.warehouse_summary(graded, depots).collect()}
    assert summary == {
        # cargo types; very high, high, moderate, low; top score; last label of the alphabet, worst label
        (day(1), "Twin"): (2, 1, 1, 0, 1, 4, "Very High", "Very High"), (day(1), "Solo"): (1, 0, 0, 0, 0, 0, "Unknown", "Unknown"),
        (day(2), "Twin"): (1, 0, 2, 0, 0, 3, "High", "High"), (day(4), "Twin"): (1, 1, 0, 0, 0, 4, "Very High", "Very High"),
    }
    days = [(10 + n, 1, code, day(n), D(60 + n), None, D(50), None) for n, code in [(1, 3), (2, 77), (3, 3), (4, None)]]
    codes = spark.createDataFrame([(3, "Test sleet", None, None, None, None)], schemas.without(schemas.TABLES["weather_codes"], "line_no"))
    daily = views.daily_forecast(spark.createDataFrame(days, schemas.TABLES["daily_forecasts"]), codes)
    cargo = spark.createDataFrame([(1, "Test ferns", "Board A", D(55), D(70))], "cargo_type_id long, cargo_name string, regulatory_body string, temp_max_f decimal(5,2), humidity_max_pct decimal(5,2)")
    view = views.risk_assessments(graded, depots, cargo, daily)
    assert sorted((r.risk_id, r.street_address, r.cargo_temp_threshold, r.actual_temp, r.risk_level, r.weather_icon) for r in view.collect()) == [
        (1, "1 Road", D(55), D(61), "High", None), (3, "2 Road", D(55), D(61), "Very High", None), (4, None, D(55), D(61), "Unknown", None),
        (5, "1 Road", D(55), D(62), "High", "🌡️"), (6, "1 Road", D(55), D(62), "High", "🌡️"),
    ]
    options = {(r.option, r.sort_order): r.value for r in dashboard.filter_options(view).collect()}
    assert options == {
        ("forecast_date", 1): "2025-06-01", ("forecast_date", 2): "2025-06-02", ("warehouse_name", 1): "Solo",
        ("warehouse_name", 2): "Twin", ("cargo_name", 1): "Test ferns", ("regulatory_body", 1): "Board A",
    }


def test_streaks_weeks_and_coverage(spark, graded):
    streaks = {(r.warehouse_id, r.streak_start): (r.streak_end, r.days, r.worst_risk_level) for r in audits.pair_risk_streaks(graded).collect()}
    assert streaks == {(1, day(1)): (day(2), 2, "High"), (1, day(4)): (day(4), 1, "Very High"), (2, day(1)): (day(1), 1, "Very High")}
    weeks = {r.week_start: (r.days, r.assessments, r.elevated_share) for r in audits.site_weekly_rollup(graded).collect()}
    assert weeks == {dt.date(2025, 5, 26): (1, 4, 0.5), day(2): (2, 3, 1.0)}  # 1 June 2025 is a Sunday

    forecasts = spark.createDataFrame([(10 + n, 1, 3, day(n), D(60 + n), None, D(50), None) for n in (1, 2, 4, 5)], schemas.TABLES["daily_forecasts"])
    pairs = spark.createDataFrame([(1, 1, 1), (2, 1, 1)], "warehouse_id long, cargo_type_id long, location_id long")
    (row,) = audits.site_forecast_coverage(forecasts, graded, pairs).collect()
    assert tuple(row) == (1, 5, 4, 3, 1, 0.8, 0.25)  # only day 1 has grades of both pairs
    limits = spark.createDataFrame([(1, D(62), None)], "cargo_type_id long, temp_max_f decimal(5,2), humidity_max_pct decimal(5,2)")
    room = {r.forecast_date: tuple(r)[2:] for r in audits.threshold_headroom(forecasts, pairs, limits).collect()}
    assert room == {day(n): (1, D(2 - n), None) for n in (1, 2, 4, 5)}
