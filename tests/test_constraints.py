"""The audit of stored tables on made-up rows that break each kind of rule."""

from __future__ import annotations

import datetime as dt

from frostline.operators import quality
from frostline.sources import schemas

DAY = dt.date(2025, 6, 1)


def test_every_broken_rule_is_counted(spark):
    grade = lambda risk_id, *ids, level="Low": (risk_id, *ids, DAY, 1, "Low", "Low", "Low", level, "x")
    rows = {
        "locations": [(1, "a" * 101, "b", None, None, "UTC"), (1, "c", "d", None, None, "UTC")],
        "weather_codes": [(0, None, "i" * 11, None, None, "#1234567")],
        "cargo_types": [(1, "x", None, None, None, None, None), (None, "y", None, None, None, None, None)],
        "warehouses": [(1, "w", "s", 1), (2, "w", "s", 9), (3, "w", "s", None)],
        "warehouse_cargo": [(1, 1), (1, 1), (1, 1), (1, None), (7, 1)],
        "daily_forecasts": [(1, 1, 0, DAY, None, None, None, None), (2, 1, 5, DAY, None, None, None, None)],
        "risk_assessments": [grade(1, 1, 1, 1), grade(1, 2, 77, 1), grade(2, 8, 1, 3), grade(None, 8, 1, None, level="z" * 21)],
    }
    stored = lambda name: schemas.without(schemas.TABLES[name], "line_no")
    report = quality.table_constraint_audit({name: spark.createDataFrame(r, stored(name)) for name, r in rows.items()})
    found = {(r["table_name"], r["subject"]): r["violations"] for r in report.collect()}
    assert {rule: n for rule, n in found.items() if n} == {
        ("locations", "pk:location_id"): 1,
        ("locations", "length:city"): 1,
        ("weather_codes", "not_null:description"): 1,
        ("weather_codes", "length:icon"): 1,
        ("weather_codes", "length:color_hex"): 1,
        ("cargo_types", "pk:cargo_type_id"): 1,
        ("warehouses", "fk:location_id"): 1,
        ("warehouse_cargo", "pk:warehouse_id, cargo_type_id"): 3,
        ("warehouse_cargo", "fk:warehouse_id"): 1,
        ("daily_forecasts", "unique:location_id, forecast_date"): 1,
        ("daily_forecasts", "fk:weather_code_id"): 1,
        ("risk_assessments", "pk:risk_id"): 2,
        ("risk_assessments", "fk:warehouse_id"): 2,
        ("risk_assessments", "fk:cargo_type_id"): 1,
        ("risk_assessments", "fk:forecast_id"): 1,
        ("risk_assessments", "length:risk_level"): 1,
    }
    assert len(found) == 32
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LogicalRDD [risk_id") == 1  # the largest table is read once for all of its rules
