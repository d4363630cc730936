"""The three dashboard refreshes over a few made-up assessments with stated results."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest

from frostline.plans import reporting
from frostline.sources import schemas
from frostline.sources.tables import TableStore

from .golden import write_scenario

FIRST, SECOND, THIRD = (dt.date(2025, 6, day) for day in (1, 2, 3))
FORECASTS = [
    # id, site, code, date, max, min, humidity, precipitation
    (1, 1, 0, FIRST, Decimal(60), None, Decimal(50), Decimal(30)),
    (2, 1, 1, SECOND, Decimal("75.01"), None, Decimal(40), Decimal(85)),
    (3, 1, 2, THIRD, Decimal(50), None, Decimal(40), Decimal(0)),
]
ASSESSMENTS = [
    # id, depot, cargo, forecast, date, site, then temperature, humidity, precipitation and overall level
    (1, 1, 1, 1, FIRST, 1, "Low", "Low", "Low", "Low", "none"),
    (2, 1, 2, 1, FIRST, 1, "Moderate", "Low", "Low", "Moderate", "watch"),
    (3, 1, 1, 2, SECOND, 1, "High", "Low", "Very High", "High", "move"),
    (4, 2, 2, 2, SECOND, 1, "Low", "Low", "Very High", "Low", "none"),
]


@pytest.fixture(scope="module")
def root(spark):
    folder = f"{TableStore.fresh(spark).root}/source"
    write_scenario(spark, folder, first_day=1)
    for name, rows in {"daily_forecasts": FORECASTS, "risk_assessments": ASSESSMENTS}.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def datasets(page) -> dict[str, list[dict]]:
    found = {}
    for row in page.collect():
        found.setdefault(row["dataset"], []).append(json.loads(row["row"]))
    return found


def values(rows: list[dict], *columns: str) -> list[tuple]:
    return sorted(tuple(r.get(c) for c in columns) for r in rows)


def test_executive_page(spark, root):
    page = datasets(reporting.executive_page(spark, root, date_end="2025-06-02"))
    assert values(page["headline_kpis"], "today", "temp_max_f", "worst_risk_level", "elevated_pct", "total_assessments") == [
        ("2025-06-02", 75.0, "High", 50, 4)
    ]
    assert values(page["risk_split"], "severity_rank", "risk_level", "assessments", "share") == [
        (1, "Very High", 0, 0.0), (2, "High", 1, 0.5), (3, "Moderate", 0, 0.0), (4, "Low", 1, 0.5), (5, "Unknown", 0, 0.0)
    ]
    assert values(page["weather_strip"], "forecast_date", "day_risk_level", "assessments") == [
        ("2025-06-01", "Moderate", 2), ("2025-06-02", "High", 2)
    ]
    assert [r for r in values(page["risk_timeline"], "forecast_date", "risk_level", "assessments") if r[2]] == [
        ("2025-06-01", "Low", 1), ("2025-06-01", "Moderate", 1), ("2025-06-02", "High", 1), ("2025-06-02", "Low", 1)
    ]


def test_executive_page_on_a_day_without_assessments(spark, root):
    page = datasets(reporting.executive_page(spark, root))
    assert values(page["headline_kpis"], "today", "worst_risk_level", "elevated_pct", "total_assessments") == [("2025-06-03", "N/A", 0, 4)]
    assert "risk_split" not in page


def test_warehouse_page(spark, root):
    page = datasets(reporting.warehouse_page(spark, root))
    assert values(page["risk_matrix"], "warehouse_name", "cargo_name", "risk_level", "risk_score") == [
        ("Test depot 1", "Test candles", "", 0), ("Test depot 1", "Test ferns", "High", 3),
        ("Test depot 2", "Test candles", "Low", 1), ("Test depot 2", "Test ferns", "", 0),
    ]
    assert [r for r in values(page["warehouse_risk_counts"], "warehouse_name", "risk_level", "assessments") if r[2]] == [
        ("Test depot 1", "High", 1), ("Test depot 2", "Low", 1)
    ]
    assert values(page["threshold_proximity"], "cargo_name", "actual_temp", "cargo_temp_threshold") == [
        ("Test candles", 75.01, 75.0), ("Test ferns", 75.01, 60.0)
    ]
    assert values(page["action_list"], "position", "risk_id", "recommended_action") == [(1, 3, "move")]


def test_warehouse_page_without_matching_rows_counts_every_day(spark, root):
    page = datasets(reporting.warehouse_page(spark, root, levels=["no such level"]))
    assert set(page) == {"warehouse_risk_counts"}
    assert sum(r["assessments"] for r in page["warehouse_risk_counts"]) == 4


def test_cargo_page(spark, root):
    page = datasets(reporting.cargo_page(spark, root))
    assert values(page["cargo_risk_history"], "forecast_date", "cargo_name", "max_risk_score") == [
        ("2025-06-01", "Test candles", 2), ("2025-06-01", "Test ferns", 1),
        ("2025-06-02", "Test candles", 1), ("2025-06-02", "Test ferns", 3),
    ]
    assert values(page["risk_drivers"], "cargo_name", "driver", "assessments") == [("Test ferns", "Temp Risk", 1)]
    assert values(page["precipitation_by_day"], "forecast_date", "mean_precip_prob", "precip_risk") == [
        ("2025-06-01", 30.0, "Low"), ("2025-06-02", 85.0, "Very High")
    ]
    assert values(page["exposure_points"], "cargo_name", "actual_temp", "risk_score") == [
        ("Test candles", 75.01, 1), ("Test ferns", 75.01, 3)
    ]
    assert values(page["assessment_detail"], "position", "risk_id") == [(1, 3), (2, 2), (3, 1), (4, 4)]
