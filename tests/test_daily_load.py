"""End-to-end daily load over the made-up eight-day scenario, run three times."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from frostline.plans import loads
from frostline.sources.tables import Tables, TableStore

from .golden import EXPECTED_COUNTS, EXPECTED_PRECIP, write_scenario


@pytest.fixture(scope="module")
def base():
    return tempfile.mkdtemp(prefix="frostline-golden-")


@pytest.fixture(scope="module")
def runs(spark, base):
    write_scenario(spark, f"{base}/run1", first_day=1)
    write_scenario(spark, f"{base}/run2", first_day=2, revise_day2=90.0)
    store = TableStore(spark, f"{base}/store", source=f"{base}/run1")
    first = loads.run_daily_load(store, Tables(spark, f"{base}/run1"))
    second = loads.run_daily_load(store, Tables(spark, f"{base}/run2"))
    third = loads.run_daily_load(store, Tables(spark, f"{base}/run2"))
    return store, first, second, third


def test_reference_sql_agrees_on_the_loaded_path(runs, base):
    from frostline.plans.sql import reference_sql

    from .compare import duckdb_for

    first = runs[1]
    row = duckdb_for(f"{base}/run1").execute(reference_sql()["daily_load_run"]).fetchone()
    assert row == (first.run_status, first.critical_findings, first.warnings, first.new_forecasts,
                   first.new_assessments)


def test_run_counts(runs):
    _, first, second, third = runs
    assert (first.run_status, first.new_forecasts, first.new_assessments) == ("loaded", 7, 56)
    assert (second.run_status, second.new_forecasts, second.new_assessments) == ("loaded", 1, 8)
    assert (third.run_status, third.new_forecasts, third.new_assessments) == ("loaded", 0, 0)
    assert first.critical_findings == 0


def test_level_counts_per_day(runs):
    store = runs[0]
    got = {
        r["forecast_date"]: (r["vh"], r["h"], r["m"], r["l"])
        for r in store.read("risk_assessments")
        .groupBy("forecast_date")
        .agg(*[F.count_if(F.col("risk_level") == lvl).alias(a)
               for lvl, a in [("Very High", "vh"), ("High", "h"), ("Moderate", "m"), ("Low", "l")]])
        .collect()
    }
    expected = {dt.date(2025, 6, i + 1): c for i, c in enumerate(EXPECTED_COUNTS)}
    assert got == expected


def test_precipitation_band_per_day(runs):
    store = runs[0]
    got = {r["forecast_date"]: r["precip_risk"]
           for r in store.read("risk_assessments").select("forecast_date", "precip_risk").distinct().collect()}
    assert got == {dt.date(2025, 6, i + 1): p for i, p in enumerate(EXPECTED_PRECIP)}


def test_stored_day_is_never_revised(runs):
    store = runs[0]
    day2 = store.read("daily_forecasts").where(F.col("forecast_date") == dt.date(2025, 6, 2)).collect()
    assert len(day2) == 1 and float(day2[0]["temp_max_f"]) == 60.01


def test_ids_are_unique_and_placeholder_added(runs):
    store = runs[0]
    forecasts = store.read("daily_forecasts")
    assessments = store.read("risk_assessments")
    assert forecasts.select("forecast_id").distinct().count() == forecasts.count() == 8
    assert assessments.select("risk_id").distinct().count() == assessments.count() == 64
    codes = {r["weather_code_id"]: r for r in store.read("weather_codes").collect()}
    assert codes[56]["description"] == "WMO code 56 — description pending review"
    assert codes[56]["severity_level"] == 2 and codes[56]["category"] == "Other"


def test_critical_finding_halts_without_writing(spark):
    base = tempfile.mkdtemp(prefix="frostline-halt-")
    write_scenario(spark, f"{base}/src", first_day=1)
    # Make the bridge name a cargo type that does not exist: an orphan is critical.
    bad = f"{base}/bad"
    for name in ["locations", "weather_codes", "cargo_types", "warehouses", "forecast_responses",
                 "daily_forecasts", "risk_assessments"]:
        spark.read.parquet(f"{base}/src/{name}.parquet").write.parquet(f"{bad}/{name}.parquet")
    spark.createDataFrame([(1, 1), (1, 77)], "warehouse_id bigint, cargo_type_id bigint") \
        .write.parquet(f"{bad}/warehouse_cargo.parquet")
    store = TableStore(spark, f"{base}/store", source=bad)
    summary = loads.run_daily_load(store, Tables(spark, bad))
    assert summary.run_status == "halted" and summary.critical_findings >= 1
    assert (summary.new_forecasts, summary.new_assessments) == (0, 0)
    assert store.read("daily_forecasts").count() == 0
