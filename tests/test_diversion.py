"""The search for the nearest site at low risk, on made-up sites and against all distances."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest

from frostline.operators import diversion

D, DAY = Decimal, dt.date(2025, 7, 1)
FORECASTS = "location_id long, forecast_date date, temp_max_f decimal(5,2), humidity_avg_pct decimal(5,2)"
PAIRS = "warehouse_id long, cargo_type_id long, location_id long"
CARGO = "cargo_type_id long, temp_max_f decimal(5,2), humidity_max_pct decimal(5,2)"
PLACES = "location_id long, latitude decimal(8,5), longitude decimal(8,5)"
HOT, MILD, WARM = D("90"), D("40"), D("55")


def kilometres(a: tuple, b: tuple) -> float:
    (lat, lon), (other_lat, other_lon) = ([math.radians(float(v)) for v in p] for p in (a, b))
    part = math.sin((lat - other_lat) / 2) ** 2 + math.cos(lat) * math.cos(other_lat) * math.sin((lon - other_lon) / 2) ** 2
    return 2 * 6371.0088 * math.asin(min(1.0, math.sqrt(part)))


def found(spark, temps: dict, places: dict, pairs: list) -> dict:
    forecasts = spark.createDataFrame([(i, DAY, t, t and D("50")) for i, t in temps.items()], FORECASTS)
    cargo = spark.createDataFrame([(1, D("50"), D("60")), (2, D("50"), D("60"))], CARGO)
    sites = spark.createDataFrame([(i, *p) for i, p in places.items()], PLACES)
    rows = diversion.diversion_sites(forecasts, spark.createDataFrame(pairs, PAIRS), cargo, sites).collect()
    assert len({(r.location_id, r.cargo_type_id) for r in rows}) == len(rows)
    return {(r.location_id, r.cargo_type_id): (r.warehouses, r.divert_location_id, r.distance_km) for r in rows}


def test_the_nearest_mild_site_with_the_same_cargo_is_chosen(spark):
    temps = {1: HOT, 2: MILD, 3: MILD, 4: WARM, 5: None, 6: HOT, 7: MILD, 8: HOT}
    places = {
        1: (D(0), D("179.5")), 2: (D(0), D("-179.5")), 3: (D(0), D("178.5")),  # both a degree away, one across the date line
        4: (D(0), D("179.4")), 5: (D(0), D("179.6")), 6: (None, D(3)), 7: (D("89.9"), D(10)), 8: (D("89.9"), D("-170")),
    }
    pairs = [(i * 10, 1, i) for i in temps] + [(11, 1, 1), (12, 2, 1)]
    got = found(spark, temps, places, pairs)
    assert set(got) == {(1, 1), (1, 2), (6, 1), (8, 1)}
    assert got[1, 1] == (2, 2, pytest.approx(math.radians(1) * 6371.0088))
    assert got[1, 2] == (1, None, None) and got[6, 1] == (1, None, None)
    assert got[8, 1] == (1, 7, pytest.approx(math.radians(0.2) * 6371.0088))  # over the pole


def test_the_search_equals_a_comparison_with_every_site(spark):
    draw = random.Random(3)
    spot = lambda spread: (D(f"{draw.gauss(45, spread):.5f}").max(D(-90)).min(D(90)), D(f"{draw.uniform(-180, 180) if spread > 9 else draw.gauss(9, spread):.5f}"))
    places = {i: spot(draw.choice([0.01, 1, 30])) for i in range(400)}
    places |= {400 + i: places[i] for i in range(40)}  # several sites at one place
    temps = {i: HOT if float(p[1]) > 8.9 else draw.choice([MILD, WARM]) for i, p in places.items()}
    got = found(spark, temps, places, [(i, 1, i) for i in places])
    mild = [i for i, t in temps.items() if t == MILD]
    for i in (i for i, t in temps.items() if t == HOT):
        distance, best = min((round(kilometres(places[i], places[j]), 6), j) for j in mild)
        assert got[i, 1][1] == best and got[i, 1][2] == pytest.approx(distance, abs=1e-5)


def test_sites_are_dealt_by_cargo_and_day_only_once(spark):
    """Dealing them again for each step of the search took over ten times the room on disk."""
    large = spark.newSession()
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if no side were small
    rows = diversion.diversion_sites(*[large.createDataFrame([], s) for s in (FORECASTS, PAIRS, CARGO, PLACES)])
    plan = rows._jdf.queryExecution().executedPlan().toString().splitlines()
    assert len([line for line in plan if "Exchange hashpartitioning" in line and "forecast_date" in line]) == 1
