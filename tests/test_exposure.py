"""Site fan-out, cold exposure, revised levels, lead error, repairs and code placeholders.

All rows are made up for the tests, with results worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from frostline.operators import audits, scoring, seeds, views
from frostline.plans import loads
from frostline.plans.model import Model
from frostline.sources.tables import TableStore

D = Decimal
PAIRS = "warehouse_id long, cargo_type_id long, location_id long"
CARGO = "cargo_type_id long, temp_min_f decimal(5,2), temp_max_f decimal(5,2), humidity_max_pct decimal(5,2)"
FORECASTS = (
    "forecast_id long, location_id long, weather_code_id long, forecast_date date, temp_max_f decimal(5,2), "
    "temp_min_f decimal(5,2), humidity_avg_pct decimal(5,2), precipitation_prob_pct decimal(5,2)"
)
LANDED = (
    "seq long, step int, location_id long, forecast_date date, weather_code_id long, temp_max_f decimal(5,2), "
    "temp_min_f decimal(5,2), humidity_avg_pct decimal(5,2), precipitation_prob_pct decimal(5,2)"
)


def day(n: int) -> dt.date:
    return dt.date(2025, 6, n)


def landed(seq: int, step: int, on: int, temp: str | None, humidity: str | None = "50", rain: str | None = "10") -> tuple:
    value = lambda v: None if v is None else D(v)
    return seq, step, 1, day(on), 0, value(temp), D("10"), value(humidity), value(rain)


def test_every_day_meets_every_pair_of_its_site_once(spark):
    hub = [(w, c, 1) for w in range(1300) for c in (1, 2)]  # more pairs than one join key takes
    pairs = spark.createDataFrame([*hub, (9001, 1, 2), (9002, 1, None)], PAIRS)
    days = spark.createDataFrame([(1, day(1)), (1, day(2)), (2, day(1)), (3, day(1))], "location_id long, forecast_date date")
    got = Counter(tuple(r) for r in scoring.with_site_pairs(days, pairs).select(
        "location_id", "forecast_date", "warehouse_id", "cargo_type_id").collect())
    assert got == Counter([(1, day(d), w, c) for d in (1, 2) for w, c, _ in hub] + [(2, day(1), 9001, 1)])


def test_cold_is_graded_by_the_shortfall_below_the_cargo_minimum(spark):
    minima = ["40.00", "39.99", "30.00", "29.99", "20.00", "19.99", None]
    forecasts = spark.createDataFrame(
        [(i, 1, 0, day(i + 1), D("50"), m and D(m), D("50"), D("0")) for i, m in enumerate(minima)], FORECASTS)
    cargo = spark.createDataFrame([(1, D("40.00"), D("60"), D("60")), (2, None, D("60"), D("60"))], CARGO)
    pairs = spark.createDataFrame([(7, 1, 1), (7, 2, 1)], PAIRS)
    rows = scoring.cold_exposure(forecasts, pairs, cargo).orderBy("forecast_id").collect()
    assert [(r.shortfall_f, r.cold_risk) for r in rows if r.cargo_type_id == 1] == [
        (D("0.00"), "Low"), (D("0.01"), "Moderate"), (D("10.00"), "Moderate"), (D("10.01"), "High"),
        (D("20.00"), "High"), (D("20.01"), "Very High"), (None, "Unknown")]
    assert {(r.shortfall_f, r.cold_risk) for r in rows if r.cargo_type_id == 2} == {(None, "Unknown")}


def test_levels_that_the_latest_forecast_changes(spark):
    stored = spark.createDataFrame(
        [(i, 1, 0, day(i), D("50"), D("10"), D("50"), D("0")) for i in (1, 2, 3, 4)], FORECASTS)
    rows = spark.createDataFrame([
        landed(5, 0, 1, "50"), landed(6, 0, 1, "75"),        # warmer at last: Low to High
        landed(6, 1, 2, "90"), landed(7, 0, 2, "55"),        # only the last landing counts: no change
        landed(7, 1, 3, None, None), landed(7, 2, 3, "99"),  # first step of the response, without values: Unknown
    ], LANDED)
    cargo = spark.createDataFrame([(1, D("0"), D("60"), D("60"))], CARGO)
    pairs = spark.createDataFrame([(7, 1, 1)], PAIRS)
    got = audits.revised_risk_levels(stored, rows, pairs, cargo).orderBy("forecast_id").collect()
    assert [(r.forecast_id, r.latest_seq, r.stored_risk_level, r.latest_risk_level, r.score_change) for r in got] == [
        (1, 6, "Low", "High", 2), (3, 7, "Low", "Unknown", -1)]


def test_early_forecasts_against_the_same_day_forecast(spark):
    rows = spark.createDataFrame([
        landed(1, 0, 1, "50"), landed(1, 1, 2, "60", None), landed(1, 2, 3, "70"),
        landed(2, 0, 1, "51"), landed(2, 1, 2, "99"),         # landed again: the first landing counts
        landed(3, 0, 2, "64", "40", "30"), landed(3, 1, 3, "71"),
        landed(4, 0, 3, "68", "52"),
    ], LANDED)
    got = {r.lead_days: tuple(r)[2:] for r in audits.forecast_lead_error(rows).collect()}
    assert got == {1: (2, 3.5, 2.0, 10.0, 1), 2: (1, 2.0, 2.0, 0.0, 0)}


def test_weather_of_known_unknown_and_missing_codes(spark):
    codes = spark.createDataFrame(
        [(1, "Test drizzle", None, None, None, None)],
        "weather_code_id long, description string, icon string, severity_level smallint, category string, color_hex string")
    forecasts = spark.createDataFrame(
        [(i, 1, code, day(i), D("50"), D("10"), D("50"), D("0")) for i, code in ((1, 1), (2, 77), (3, None))], FORECASTS)
    got = views.daily_forecast(forecasts, codes).orderBy("forecast_id").collect()
    assert [(r.forecast_id, r.weather_description, r.weather_category, r.weather_severity) for r in got] == [
        (1, "Test drizzle", None, None), (2, "WMO code 77 — description pending review", seeds.PLACEHOLDER_CATEGORY, 2)]


def test_repair_completes_partly_graded_days_once(spark, data_dir):
    m = Model(spark, f"{data_dir}/sf0.001")
    store = TableStore.fresh(spark, source=m.root)
    current = m.warehouses_now, m.cargo_now, m.tables.warehouse_cargo
    missing = audits.partial_day_audit(m.forecasts, m.assessments, m.pairs).agg({"missing_pairs": "sum"}).first()[0]
    added = loads.repair_partial_days(store, *current)
    assert added.count() == missing > 0
    assert added.agg({"risk_id": "min"}).first()[0] > m.assessments.agg({"risk_id": "max"}).first()[0]
    after = audits.partial_day_audit(m.forecasts, store.read("risk_assessments"), m.pairs)
    assert after.where("missing_pairs > 0").count() == 0
    assert loads.repair_partial_days(store, *current).count() == 0


def test_refreshed_reports_replace_the_last_ones(spark):
    store = TableStore.fresh(spark)
    schema = "forecast_date date, n int"
    full = spark.createDataFrame([(day(2), 1), (day(2), 1), (day(1), 3)], schema)
    empty = spark.createDataFrame([], schema)
    report = lambda found: sorted(tuple(r) for r in found.collect())
    assert report(loads.refresh_reports(store, {"a": full, "b": empty})) == [("a", 3, day(1), day(2)), ("b", 0, None, None)]
    assert report(loads.refresh_reports(store, {"a": full.limit(0), "b": full})) == [("a", 0, None, None), ("b", 3, day(1), day(2))]
    assert store.read("a", full.schema).count() == 0 and store.read("b", full.schema).count() == 3
