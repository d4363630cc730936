"""Reporting datasets join the assessments without sorting them, whatever the size of the other side."""

from __future__ import annotations

import pytest

from frostline.operators import dashboard, views
from frostline.plans import reporting
from frostline.plans.model import Model

DATASETS = [
    "precipitation_by_day",
    "cargo_risk_history",
    "headline_kpis",
    "latest_day",
    "risk_drivers",
    "vw_risk_assessments",
    "warehouse_risk_counts",
    "weather_strip",
    "vw_warehouse_summary",
    "threshold_proximity",
]


@pytest.mark.parametrize("dataset", DATASETS)
def test_assessments_are_not_sorted_to_be_joined(spark, data_dir, dataset):
    large = spark.newSession()
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no side were small
    rows = getattr(reporting, dataset)(large, f"{data_dir}/sf0.001")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "SortMergeJoin" in line]
    assert not [line for line in joins if "forecast_id" in line or "warehouse_id" in line]


def shuffled(spark, data_dir, dataset) -> list[tuple[str, str]]:
    """Each shuffle of a dataset's plan with the step that fills it."""
    plan = getattr(reporting, dataset)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString().splitlines()
    return [(line, below) for line, below in zip(plan, plan[1:]) if "Exchange hashpartitioning" in line]


@pytest.mark.parametrize("dataset", ["vw_risk_assessments", "filter_assessments", "cargo_page"])
def test_grades_are_shuffled_as_scores(spark, data_dir, dataset):
    assert [below for line, below in shuffled(spark, data_dir, dataset) if "(forecast_id" in line and "AS _risk_level" in below]


def test_the_summary_shuffles_assessments_without_warehouse_names(spark, data_dir):
    by_date = [line for line, _ in shuffled(spark, data_dir, "vw_warehouse_summary") if "(forecast_date" in line]
    assert by_date and not [line for line in by_date if "warehouse_name" in line]


def test_labels_outlast_being_shortened(spark):
    odd = [("Low", "low", None, ""), ("Very High", "Made up", "Unknown", "High ")]  # labels made up for this test
    rows = spark.createDataFrame(odd, ", ".join(f"{c} string" for c in views.GRADES))
    short = views.with_short_grades(rows)
    assert [r.temp_risk for r in short.collect()] == [None, None]
    assert [tuple(r) for r in views.with_full_grades(short).select(*views.GRADES).collect()] == odd


def test_the_detail_table_is_sorted_with_scores_for_labels(spark, data_dir, monkeypatch):
    sorted_rows = []
    numbered = dashboard.number_rows
    monkeypatch.setattr(dashboard, "number_rows", lambda rows, order: sorted_rows.append(rows) or numbered(rows, order))
    reporting.assessment_detail(spark, f"{data_dir}/sf0.001")
    assert {r.risk_level for r in sorted_rows[0].select("risk_level").distinct().collect()} == {None}


@pytest.mark.parametrize("page", [0, 2])
def test_a_page_of_the_detail_table_joins_only_the_assessments_up_to_its_end(spark, data_dir, page):
    root = f"{data_dir}/sf0.001"
    detail = reporting.cargo_datasets(Model(spark, root), page=page)["assessment_detail"]
    assert "Join LeftSemi" in detail._jdf.queryExecution().optimizedPlan().toString()
    every = reporting.assessment_detail(spark, root).where(f"position between {15 * page + 1} and {15 * page + 15}")
    assert detail.orderBy("position").collect() == every.orderBy("position").collect()
