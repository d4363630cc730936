"""The outlook and the alert stream on a few made-up forecasts of one site."""

from __future__ import annotations

import datetime as dt

import pytest

from frostline.operators import ingest, outlook, seeds
from frostline.sources import schemas
from frostline.sources.tables import Tables, TableStore
from frostline.streaming import alerts

from .golden import response, write_scenario

WEEK = [(0, 50.0, 40.0, 0.0)] * 7


def changed(**days) -> list[tuple]:
    """The calm week with other maximum temperatures, by position."""
    return [(0, days.get(f"day{i}", 50.0), 40.0, 0.0) for i in range(7)]


@pytest.fixture(scope="module")
def source(spark):
    root = f"{TableStore.fresh(spark).root}/source"
    write_scenario(spark, root, first_day=1)
    return Tables(spark, root)


def dimensions(source):
    warehouses, cargo = seeds.current_warehouses(source.warehouses), seeds.current_cargo(source.cargo_types)
    return seeds.valid_pairs(source.warehouse_cargo, warehouses, cargo), cargo


def landed(spark, rows):
    return spark.createDataFrame(rows, schemas.FORECAST_RESPONSES)


def test_chance_is_the_share_of_errors_above_the_margin(spark, source):
    fetched = lambda day: dt.datetime(2025, 6, day, 6)
    responses = landed(spark, [
        # Day 2 is forecast at 50 F and turns out at 58; day 3 at 50 and 50; day 4 at 50 and 61.
        response(1, 1, changed(), fetched(1)),
        response(2, 2, changed(day0=58.0), fetched(2)),
        response(3, 3, changed(day0=50.0, day1=53.0), fetched(3)),
        response(4, 4, changed(day0=61.0, day1=52.0), fetched(4)),
    ])
    rows = ingest.forecast_rows(responses)
    found = {(r["forecast_date"].day, r["cargo_type_id"]): (r["lead_days"], r["temp_chance"], r["humidity_chance"])
             for r in outlook.exceedance_outlook(rows, responses, *dimensions(source)).collect()}
    # One day ahead the errors were 8, 0 and 8 F: ferns at 52 F of 60 need more than 8.
    assert found[5, 1] == (1, 0.0, 0.0)
    # Two days ahead 0 and 11 F: ferns at 50 F need more than 10.
    assert found[6, 1] == (2, 0.5, 0.0)
    assert found[6, 2] == (2, 0.0, 0.0) and found[8, 1] == (4, None, None)
    assert len(found) == 6 * 3


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_each_change_alerts_once_whatever_the_batches(spark, source, files_per_batch):
    late = dt.datetime(2025, 6, 1, 9)
    rows = [
        response(1, 1, changed(day1=61.0), late),                                # ferns go to Moderate
        response(2, 1, changed(day1=99.0), dt.datetime(2025, 6, 1, 6)),         # fetched earlier: outdated
        response(3, 1, changed(day1=61.5), dt.datetime(2025, 6, 1, 12)),        # still Moderate
        response(4, 1, changed(day1=float("nan")), dt.datetime(2025, 6, 1, 15)),  # humidity alone: Low
    ]
    store = TableStore.fresh(spark)
    feed = alerts.AlertFeed(store, *dimensions(source))
    for i, row in enumerate(rows):
        landed(spark, [row, row]).coalesce(1).write.parquet(f"{store.root}/landing/part-{i}")
    alerts.start(feed, f"{store.root}/landing/*", f"{store.root}/checkpoint", files_per_batch).awaitTermination()
    second = dt.date(2025, 6, 2)
    expected = [(seq, w, 1, second, 1, *change) for seq, change in [(1, ("Low", "Moderate", 1)), (4, ("Moderate", "Low", -1))] for w in (1, 3)]
    assert sorted(tuple(r) for r in feed.alerts().collect()) == expected
    # A micro-batch that is replayed writes nothing again.
    feed.process(landed(spark, rows if files_per_batch is None else rows[:1]), 0)
    assert feed.alerts().count() == 4
