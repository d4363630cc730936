"""Boundary cases of merges, checks and dashboard figures, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from frostline.operators import dashboard, quality, seeds

WH = "warehouse_id bigint, warehouse_name string, street_address string, location_id bigint, line_no bigint"
CHG = "warehouse_id bigint, warehouse_name string, street_address string, line_no bigint"


def test_merge_last_line_wins_and_supplied_null_overwrites(spark):
    target = seeds.current_warehouses(spark.createDataFrame(
        [(1, "Depot A", "1 Old Rd", 10, 1), (1, "Depot A", "1 New Rd", 10, 2), (2, "Depot B", "2 Rd", 20, 3)], WH))
    changes = spark.createDataFrame(
        [(1, "Depot A2", "9 Rd", 1), (1, "Depot A3", None, 2), (3, "Depot C", "3 Rd", 3)], CHG)
    merged = {r["warehouse_id"]: r for r in seeds.merge_dimension(
        target, changes, "warehouse_id", ["warehouse_name", "street_address"]).collect()}
    assert (merged[1]["warehouse_name"], merged[1]["street_address"], merged[1]["location_id"]) == ("Depot A3", None, 10)
    assert (merged[2]["warehouse_name"], merged[2]["street_address"]) == ("Depot B", "2 Rd")
    assert (merged[3]["warehouse_name"], merged[3]["location_id"]) == ("Depot C", None)


def test_empty_updates_change_nothing(spark):
    target = seeds.current_warehouses(spark.createDataFrame([(1, "Depot A", "1 Rd", 10, 1)], WH))
    merged = seeds.merge_dimension(target, spark.createDataFrame([], CHG), "warehouse_id",
                                   ["warehouse_name", "street_address"])
    assert [tuple(r) for r in merged.collect()] == [(1, "Depot A", "1 Rd", 10)]


def test_missing_column_is_critical_and_extra_is_a_warning(spark):
    cols = [c for c in quality.schemas.RESPONSE_LAYOUT if c != "end_s"] + ["note"]
    got = {r["subject"]: (r["severity"], r["violations"]) for r in quality.check_columns(spark, cols).collect()}
    assert got == {"missing": ("critical", 1), "extra": ("warning", 1)}


def test_orphans_count_distinct_ids(spark):
    bridge = spark.createDataFrame([(99, 1), (99, 2), (1, 77), (None, 1)], "warehouse_id bigint, cargo_type_id bigint")
    wh = spark.createDataFrame([(1,)], "warehouse_id bigint")
    cargo = spark.createDataFrame([(1,), (2,)], "cargo_type_id bigint")
    got = {r["subject"]: r["violations"] for r in quality.check_orphans(bridge, wh, cargo).collect()}
    assert got == {"warehouse_id": 1, "cargo_type_id": 1}


def test_empty_bridge_warns(spark):
    tables = {
        "warehouses": spark.createDataFrame([(1,)], "warehouse_id bigint"),
        "cargo_types": spark.createDataFrame([(1,)], "cargo_type_id bigint"),
        "warehouse_cargo": spark.createDataFrame([], "warehouse_id bigint, cargo_type_id bigint"),
    }
    got = {r["table_name"]: (r["severity"], r["violations"]) for r in quality.check_min_rows(tables).collect()}
    assert got["warehouse_cargo"] == ("warning", 1) and got["warehouses"] == ("warning", 0)


def test_three_copies_of_a_key_are_two_violations(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,)], "warehouse_id bigint")
    got = quality.key_report(df, "warehouses", ["warehouse_id"], "V9").first()["violations"]
    assert got == 3


VIEW = ("risk_id bigint, location_id bigint, forecast_date date, warehouse_name string, cargo_name string, "
        "regulatory_body string, risk_level string, temp_risk string, humidity_risk string, precip_risk string, "
        "actual_precip_prob decimal(5,2), recommended_action string")
KPIS = ("location_id bigint, forecast_date date, temp_max_f decimal(5,2), humidity_avg_pct decimal(5,2), "
        "precipitation_prob_pct decimal(5,2), weather_icon string, weather_description string")


def test_one_elevated_row_of_eight_rounds_to_twelve(spark):
    day = dt.date(2025, 6, 1)
    rows = [(i, 1, day, "W", "C", "B", "High" if i == 0 else "Low", "Low", "Low", "Low", Decimal("1"), "Act") for i in range(8)]
    view = spark.createDataFrame(rows, VIEW)
    kpis = spark.createDataFrame([(1, day, Decimal("46.45"), Decimal("50.50"), Decimal("10.50"), None, "Test")], KPIS)
    got = dashboard.headline_kpis(view, kpis).first()
    assert got["elevated_pct"] == 12 and got["worst_risk_level"] == "High" and got["total_assessments"] == 8
    assert (got["temp_max_f"], got["humidity_pct"], got["precip_pct"]) == (Decimal("46.4"), Decimal("50"), Decimal("10"))
    three = [(i, 1, day, "W", "C", "B", "High" if i < 3 else "Low", "Low", "Low", "Low", Decimal("1"), "Act") for i in range(8)]
    assert dashboard.headline_kpis(spark.createDataFrame(three, VIEW), kpis).first()["elevated_pct"] == 38


def test_modal_precipitation_ties_go_to_the_first_label(spark):
    day = dt.date(2025, 6, 1)
    rows = [(i, 1, day, "W", "C", "B", "Low", "Low", "Low", p, Decimal("1"), "Act")
            for i, p in enumerate(["High", "High", "Low", "Low"])]
    got = dashboard.precipitation_by_day(spark.createDataFrame(rows, VIEW)).first()
    assert got["precip_risk"] == "High"


def test_day_without_rows_shows_low_and_zero(spark):
    day = dt.date(2025, 6, 1)
    view = spark.createDataFrame([], VIEW)
    kpis = spark.createDataFrame([(1, day, Decimal("46.45"), Decimal("50.50"), Decimal("10.50"), None, "Test")], KPIS)
    got = dashboard.weather_strip(view, kpis).first()
    assert (got["day_risk_level"], got["assessments"]) == ("Low", 0)
    assert dashboard.risk_matrix(view).count() == 0
    assert dashboard.latest_day(view).count() == 0
    assert dashboard.action_list(view).count() == 0
    assert dashboard.headline_kpis(view, kpis).where(F.col("worst_risk_level") == "N/A").count() == 1


def test_wide_matrix_handles_names_with_dots(spark):
    long = spark.createDataFrame([("W1", "Serum v1.2", "High", 3), ("W2", "Greens", "Low", 1)],
                                 "warehouse_name string, cargo_name string, risk_level string, risk_score int")
    wide = {r["warehouse_name"]: r.asDict() for r in dashboard.risk_matrix_wide(long, ["Serum v1.2", "Greens"]).collect()}
    assert wide["W1"]["Serum v1.2"] == 3 and wide["W1"]["Greens"] == 0 and wide["W2"]["Greens"] == 1


def test_negative_page_is_rejected(spark):
    import pytest

    with pytest.raises(ValueError):
        dashboard.assessment_detail(spark.createDataFrame([], VIEW), page=-1)
