"""Write jobs and filtered dashboards checked against brute-force answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F
from frostline.operators import dashboard, ingest, seeds
from frostline.plans import grading, loads, reporting
from frostline.plans.model import Model
from frostline.sources.tables import Tables, TableStore
from frostline.streaming import feed as stream

VALUES = ["location_id", "weather_code_id", "forecast_date", "temp_max_f", "temp_min_f",
          "humidity_avg_pct", "precipitation_prob_pct"]


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def rows(df, cols):
    return Counter(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_forecast_append_adds_unseen_days_with_fresh_ids(spark, small):
    t = Tables(spark, small)
    store = TableStore.fresh(spark, source=small)
    batch = store.replace("forecast_batch", ingest.forecast_batch(t.forecast_responses))
    written, inserted, skipped = loads.append_forecasts(store, batch)
    stored = t.daily_forecasts
    expected = batch.join(stored.select("location_id", "forecast_date"), ["location_id", "forecast_date"], "left_anti")
    assert rows(written, VALUES) == rows(expected, VALUES)
    top = stored.agg(F.max("forecast_id")).first()[0]
    ids = [r[0] for r in written.select("forecast_id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert inserted + skipped == batch.count()
    again, inserted_again, _ = loads.append_forecasts(store, batch)
    assert inserted_again == 0 and again.count() == 0


def test_assessment_append_grades_only_unassessed_days(spark, small):
    t = Tables(spark, small)
    appended = loads.assessment_append(spark, small)
    regrade = grading.build_assessments(spark, small)
    pending = grading.unassessed_forecasts(spark, small).select("forecast_id")
    cols = ["forecast_id", "warehouse_id", "cargo_type_id", "risk_level", "temp_risk", "humidity_risk",
            "precip_risk", "recommended_action"]
    assert rows(appended, cols) == rows(regrade.join(pending, "forecast_id", "left_semi"), cols)
    top = t.risk_assessments.agg(F.max("risk_id")).first()[0]
    ids = [r[0] for r in appended.select("risk_id").collect()]
    assert len(set(ids)) == len(ids) and min(ids) > top


def test_seed_refresh_writes_nothing_when_the_gate_fails(spark, small):
    gate = [r for r in reporting_gate(spark, small) if r["severity"] == "critical" and r["violations"] > 0]
    written = {r["table_name"]: r["rows_written"] for r in loads.seed_refresh(spark, small).collect()}
    assert set(written) == {"locations", "weather_codes", "cargo_types", "warehouses", "warehouse_cargo"}
    if gate:
        assert set(written.values()) == {0}


def reporting_gate(spark, root):
    from frostline.plans import checks

    return checks.source_quality_gate(spark, root).collect()


def brute_filter(view_rows, date_start=None, date_end=None, levels=None, warehouses=None, cargo=None, bodies=None):
    out = []
    for r in view_rows:
        if date_start and r["forecast_date"] < date_start:
            continue
        if date_end and r["forecast_date"] > date_end:
            continue
        if levels and r["risk_level"] not in levels:
            continue
        if warehouses and r["warehouse_name"] not in warehouses:
            continue
        if cargo and r["cargo_name"] not in cargo:
            continue
        if bodies and r["regulatory_body"] not in bodies:
            continue
        out.append(r)
    return out


@pytest.fixture(scope="module")
def view(spark, small):
    m = Model(spark, small)
    return m, m.risk_view.collect()


def test_filters_match_exactly(spark, view):
    m, all_rows = view
    names = sorted({r["warehouse_name"] for r in all_rows if r["warehouse_name"]})[:3]
    bodies = sorted({r["regulatory_body"] for r in all_rows if r["regulatory_body"]})[:2]
    params = dict(date_start=dt.date(2026, 2, 1), date_end=dt.date(2026, 3, 10),
                  levels=["High", "Very High"], warehouses=names, bodies=bodies)
    got = dashboard.filter_assessments(m.risk_view, **params).select("risk_id").collect()
    assert sorted(r[0] for r in got) == sorted(r["risk_id"] for r in brute_filter(all_rows, **params))
    # Text matches exactly: a padded body is a different value.
    padded = dashboard.filter_assessments(m.risk_view, bodies=[" " + bodies[0]]).count()
    assert padded == len(brute_filter(all_rows, bodies=[" " + bodies[0]]))


def test_empty_filter_lists_mean_no_filter(spark, view):
    m, all_rows = view
    assert dashboard.filter_assessments(m.risk_view, levels=[], warehouses=None).count() == len(all_rows)


def test_headline_with_level_filter(spark, view):
    m, all_rows = view
    out = {r["location_id"]: r for r in dashboard.headline_kpis(m.risk_view, m.kpis, levels=["Low"]).collect()}
    today = max(r["forecast_date"] for r in m.kpis.select("forecast_date").collect())
    for site, r in out.items():
        lows = [x for x in all_rows if x["location_id"] == site and x["risk_level"] == "Low"]
        assert r["total_assessments"] == len(lows)
        at_today = [x for x in lows if x["forecast_date"] == today]
        assert r["worst_risk_level"] == ("Low" if at_today else "N/A")
        assert r["elevated_pct"] == 0


def test_warehouse_counts_fall_back_to_every_date(spark, view):
    m, _ = view
    nobody = dashboard.warehouse_risk_counts(m.risk_view, m.summary, warehouses=["no such depot"])
    assert nobody.count() == 0
    every = dashboard.warehouse_risk_counts(m.risk_view, m.summary, levels=["no such level"])
    assert every.count() == 4 * m.summary.count()


def test_stream_appends_the_same_days_as_the_batch_append(spark, small):
    streamed = stream.forecast_feed_stream(spark, small)
    batch = loads.forecast_append(spark, small)
    assert rows(streamed, VALUES) == rows(batch, VALUES)


def test_code_lookup_keeps_supplied_nulls_and_spaces(spark, small):
    t = Tables(spark, small)
    lookup = seeds.code_lookup(t.weather_codes, t.daily_forecasts.select("weather_code_id"))
    assert lookup.select("weather_code_id").distinct().count() == lookup.count()
    seeded = {r["weather_code_id"] for r in t.weather_codes.collect()}
    placeholders = lookup.where(~F.col("weather_code_id").isin(list(seeded))).collect()
    assert all(r["description"].startswith("WMO code ") for r in placeholders)


def test_wide_matrix_matches_long_form(spark, view):
    m, _ = view
    long = dashboard.risk_matrix(m.risk_view)
    names = sorted({r["cargo_name"] for r in long.select("cargo_name").distinct().collect()})
    wide = {r["warehouse_name"]: r for r in dashboard.risk_matrix_wide(long, names).collect()}
    for r in long.collect():
        assert wide[r["warehouse_name"]][r["cargo_name"]] == r["risk_score"]


def test_partitioning_changes_nothing(spark, small):
    def bag(n):
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        try:
            summary = reporting.vw_warehouse_summary(spark, small)
            graded = grading.build_assessments(spark, small)
            return Counter(map(tuple, summary.collect())), Counter(map(tuple, graded.collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)

    assert bag(3) == bag(17)


def test_level_counts_never_exceed_the_total(spark, view):
    m, _ = view
    over = m.kpis.where(
        F.col("very_high_count") + F.col("high_count") + F.col("moderate_count") + F.col("low_count")
        > F.col("total_assessments")
    )
    assert over.count() == 0
    unknown = m.assessments.where(F.col("risk_level") == "Unknown").groupBy("forecast_id").count()
    joined = m.kpis.join(m.daily.select("location_id", "forecast_date", "forecast_id"),
                         ["location_id", "forecast_date"]).join(unknown, "forecast_id", "left")
    mismatched = joined.where(
        F.col("very_high_count") + F.col("high_count") + F.col("moderate_count") + F.col("low_count")
        + F.coalesce(F.col("count"), F.lit(0)) != F.col("total_assessments")
    )
    assert mismatched.count() == 0
