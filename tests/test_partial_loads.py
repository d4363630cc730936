"""Loads that go on without what cannot be loaded, on the made-up scenario."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from frostline.operators import seeds
from frostline.plans import feed, loads, partial_loads
from frostline.sources import schemas
from frostline.sources.tables import Tables, TableStore, shared_work_dir

from .golden import CARGO, DAYS, PAIRS, response, write_scenario


@pytest.fixture(scope="module")
def source(spark):
    root = f"{TableStore.fresh(spark).root}/source"
    write_scenario(spark, root, first_day=1)
    return Tables(spark, root)


def landed(spark, *responses):
    return spark.createDataFrame(list(responses), schemas.FORECAST_RESPONSES)


def elsewhere(row: tuple, seq: int, city, state) -> tuple:
    """The response under another number and place; the site id it carries is wrong on purpose."""
    return (seq, 99, city, state, *row[4:])


def test_unknown_place_fails_alone(spark, source):
    week = response(1, 1, DAYS[:7], dt.datetime(2025, 6, 1, 6))
    responses = landed(spark, elsewhere(week, 1, "Testville", "TS"), elsewhere(week, 1, "Testville", "TS"),
                       elsewhere(week, 2, "Nowhere", "TS"), elsewhere(week, 3, "Testville", None))
    store = TableStore(spark, f"{source.root}-by-place", source=source.root)
    dims = (source.locations.drop("line_no"), seeds.current_warehouses(source.warehouses), seeds.current_cargo(source.cargo_types), source.warehouse_cargo)

    def run():
        return sorted((tuple(r) for r in partial_loads.load_places(store, responses, *dims).collect()), key=str)

    failed = [("Nowhere", "TS", None, "failed", 1, 0, 0, 0), ("Testville", None, None, "failed", 1, 0, 0, 0)]
    assert run() == [failed[0], ("Testville", "TS", 1, "loaded", 1, 7, 0, 56), failed[1]]
    assert {r["location_id"] for r in store.read("daily_forecasts").collect()} == {1}
    assert run()[1:2] == [("Testville", "TS", 1, "loaded", 1, 0, 7, 0)]
    counts = [tuple(r) for r in loads.job_counts(store).where("measure = 'inserted'").orderBy("value").collect()]
    assert counts == [("forecast_append", "inserted", 0), ("forecast_append", "inserted", 7)]
    assert store.read(partial_loads.UNPLACED, schemas.FORECAST_RESPONSES).count() == 2


def test_rejected_rows_are_set_aside_and_the_rest_loads(spark, source):
    root = f"{source.root}-dirty"
    days = [list(day) for day in DAYS[:7]]
    days[1][1] = float("nan")  # the second day has no temperature; a later response brings it
    first = response(1, 1, days, dt.datetime(2025, 6, 1, 6))
    second = response(2, 1, DAYS[:7], dt.datetime(2025, 6, 2, 6))
    short = (3, *second[1:12], [1.0], *second[13:])
    tables = {
        "forecast_responses": [first, second, short],
        "cargo_types": [(*row, i) for i, row in enumerate(CARGO[:2], 1)] + [(*CARGO[2][:3], None, *CARGO[2][4:], 3)],
        "warehouses": [(1, "Test depot", "a", 1, 1), (1, "Test depot", "b", 1, 2), (1, None, "c", 1, 3), (2, None, "d", 1, 4), (3, "Other depot", "e", 1, 5)],
        "warehouse_cargo": [*PAIRS, PAIRS[0], (1, None), (9, 1)],
    }
    for name in schemas.TABLES:
        rows = spark.createDataFrame(tables[name], schemas.TABLES[name]) if name in tables else source[name]
        rows.write.parquet(f"{root}/{name}.parquet")
    store = TableStore(spark, f"{root}-store", source=root)
    loaded = {r["forecast_date"].day: (r["seq"], r["temp_max_f"], r["new_assessments"]) for r in partial_loads.load_sound_rows(store, Tables(spark, root)).collect()}
    # Ferns and candles in warehouses 1 and 3: four sound pairs.
    assert loaded == {i + 1: (2 if i == 1 else 1, Decimal(f"{DAYS[i][1]:.2f}"), 4) for i in range(7)}

    def aside(name, *columns):
        rows = spark.read.parquet(f"{store.root}/quarantined_{name}/versions/*/rows")
        return sorted((tuple(r) for r in rows.select(*columns, "failed_check").collect()), key=str)

    assert aside("forecasts", "seq", "step") == [(1, 1, "V2")]
    assert aside("warehouses", "line_no") == [(1, "V9"), (3, "V8"), (4, "V8")]
    assert aside("cargo_types", "line_no") == [(3, "V8")]
    assert aside("warehouse_cargo", "warehouse_id", "cargo_type_id") == sorted(
        [(1, None, "V8"), (9, 1, "V10"), *((w, c, "V10") for w, c in PAIRS if w in (2, 4) or c == 3)], key=str)
    assert store.read("warehouses").count() == 2
    assert partial_loads.load_sound_rows(store, Tables(spark, root)).count() == 0


def test_dropped_rows_are_reported(spark, source):
    store = TableStore.fresh(spark)
    shared_work_dir(spark)
    kept = feed.dedupe_keep_first(spark, source.root, store)
    report = [tuple(r) for r in loads.job_counts(store).collect()]
    assert kept.count() == 7 and report == [("dedupe_keep_first", "dropped", 0)]
