"""The stored history: merging appends, the day index, and what a second load reads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from frostline.operators import loading
from frostline.plans import loads
from frostline.plans.compaction import compact_history
from frostline.sources import schemas
from frostline.sources.day_index import last_id, stored_days
from frostline.sources.tables import TableStore

JUNE = [dt.date(2025, 6, day) for day in range(1, 11)]


def forecasts(spark, days, site=1, first=1):
    rows = [(first + i, site, 0, day, None, None, None, None) for i, day in enumerate(days)]
    return spark.createDataFrame(rows, schemas.DAILY_FORECASTS)


def held(store) -> list:
    return sorted((r["forecast_id"], r["location_id"], r["forecast_date"]) for r in store.read("daily_forecasts").collect())


@pytest.fixture
def store(spark):
    """Ten appends of one day each."""
    store = TableStore.fresh(spark)
    for i, day in enumerate(JUNE):
        store.append("daily_forecasts", forecasts(spark, [day], first=i + 1))
    return store


def test_merge_keeps_every_row_and_later_appends(spark, store):
    before = held(store)
    reader = store.read("daily_forecasts")
    seen = store.parts("daily_forecasts")
    store.append("daily_forecasts", forecasts(spark, JUNE[:1], site=2, first=50))  # ends while the merge runs
    store.replace("daily_forecasts", store.read("daily_forecasts", parts=seen), seen)
    assert held(store) == sorted([*before, (50, 2, JUNE[0])])
    assert len(store.parts("daily_forecasts")) == 2
    assert reader.count() == 10  # a reader of the old parts goes on
    store.merge("daily_forecasts")
    store.append("daily_forecasts", forecasts(spark, JUNE[1:2], site=2, first=60))
    assert len(held(store)) == 12


def test_second_merge_changes_nothing(spark, store):
    report = [tuple(r) for r in compact_history(store).orderBy("forecast_date").collect()]
    assert report == [("daily_forecasts", day, 1, 1, i, i) for i, day in enumerate(JUNE, 1)]
    parts = store.parts("daily_forecasts")
    assert len(parts) == 1
    compact_history(store)
    assert store.parts("daily_forecasts") == parts


def test_stopped_merge_leaves_the_old_version(spark, store):
    before, parts = held(store), store.parts("daily_forecasts")
    fails = store.read("daily_forecasts").withColumn("temp_max_f", F.raise_error(F.lit("stopped")).cast("decimal(5,2)"))
    with pytest.raises(Exception, match="stopped"):
        store.replace("daily_forecasts", fails, parts)
    assert store.parts("daily_forecasts") == parts and held(store) == before


def test_index_takes_in_appends_that_lack_one(spark, store):
    assert last_id(store, "daily_forecasts") == 10
    store.append("daily_forecasts", forecasts(spark, JUNE[:2], site=3, first=70))
    assert last_id(store, "daily_forecasts") == 71
    store.merge("daily_forecasts")
    days = stored_days(store, "daily_forecasts")
    assert days.count() == 12 and days.where("location_id = 3").agg(F.sum("rows")).first()[0] == 2
    assert last_id(TableStore.fresh(spark), "daily_forecasts") == 0


def test_only_files_of_the_batch_dates_are_read(spark, store):
    batch = store.replace(loads.BATCH, forecasts(spark, JUNE[3:5]))
    new = loading.new_forecast_days(batch, store.read("daily_forecasts"))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(forecast_date" in plan
    assert new.count() == 0


def test_grading_again_reads_no_assessments(spark, store, monkeypatch):
    cargo = spark.createDataFrame([(1, "Test ferns", None, 60, None, 70, "x")], "cargo_type_id long, cargo_name string, temp_min_f int, temp_max_f int, humidity_min_pct int, humidity_max_pct int, regulatory_body string")
    depots = spark.createDataFrame([(1, "Test depot", None, 1)], "warehouse_id long, warehouse_name string, street_address string, location_id long")
    bridge = spark.createDataFrame([(1, 1), (1, 1)], schemas.WAREHOUSE_CARGO)
    assert loads.append_assessments(store, depots, cargo, bridge).count() == 10
    store.append("daily_forecasts", forecasts(spark, [dt.date(2025, 7, 1)], first=80))
    read, seen = TableStore.read, []
    monkeypatch.setattr(TableStore, "read", lambda self, name, *args, **kw: seen.append(name) or read(self, name, *args, **kw))
    graded = loads.append_assessments(store, depots, cargo, bridge)
    assert [(r["forecast_id"], r["risk_level"]) for r in graded.collect()] == [(80, "Unknown")]
    # Once for the rows just written, once for their index.
    assert seen.count("risk_assessments") == 2
