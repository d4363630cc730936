"""Seed files, table creation, SQL over the views and site stamping, on rows built here."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from frostline.operators import seeds
from frostline.plans.model import Model, query_view
from frostline.sources import files
from frostline.sources.tables import TableStore


def write_text(path, text):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_seed_csv_types_by_name_and_keeps_line_order(spark):
    folder = tempfile.mkdtemp(prefix="frostline-seeds-")
    # Made-up seed rows; the second line for warehouse 1 supersedes the first.
    write_text(f"{folder}/warehouses.csv",
               "warehouse_id,warehouse_name,street_address,location_id\n"
               "1,Test depot,1 Old Road,7\n2,Other depot,2 Road,7\n1,Test depot,1 New Road,7\n")
    write_text(f"{folder}/cargo_types.csv",
               "cargo_type_id,cargo_name,temp_min_f,temp_max_f,humidity_min_pct,humidity_max_pct,regulatory_body\n"
               "1,Test serum,35.6,46.4,30,60,FDA\n2,Bad row,abc,40,,70,USDA\n")
    write_text(f"{folder}/warehouse_cargo.csv", "warehouse_id,cargo_type_id\n1,1\n1,1\n2,2\n")
    write_text(f"{folder}/weather_codes.csv", "weather_code_id,description\n0,Clear\n61,Light rain\n")
    tables = files.read_seed_csv(spark, folder)
    current = {r["warehouse_id"]: r["street_address"] for r in seeds.current_warehouses(tables["warehouses"]).collect()}
    assert current == {1: "1 New Road", 2: "2 Road"}
    cargo = {r["cargo_type_id"]: r for r in tables["cargo_types"].collect()}
    assert cargo[2]["temp_min_f"] is None and float(cargo[1]["temp_max_f"]) == 46.4
    codes = tables["weather_codes"].collect()
    assert {r["weather_code_id"] for r in codes} == {0, 61} and all(r["icon"] is None for r in codes)
    assert seeds.distinct_pairs(tables["warehouse_cargo"]).count() == 2


def test_lines_of_several_seed_files_follow_the_file_names(spark):
    folder = tempfile.mkdtemp(prefix="frostline-seeds-")
    # Made-up seed rows; the first file is the larger one in one table and the smaller one in the other.
    many = "".join(f"{i},Test depot,{i} Long Road\n" for i in range(100, 400))
    for name, sizes in {"warehouses": (many, ""), "warehouse_changes": ("", many)}.items():
        os.mkdir(f"{folder}/{name}.csv")
        for part, more in enumerate(sizes):
            write_text(f"{folder}/{name}.csv/part-{part}.csv", f"warehouse_id,warehouse_name,street_address\n1,Test depot,{part} Road\n{more}1,Test depot,{part} New Road\n")
    for table in files.read_seed_csv(spark, folder, ["warehouses", "warehouse_changes"]).values():
        lines = table.where("warehouse_id = 1").orderBy("line_no").collect()
        assert [r["street_address"] for r in lines] == ["0 Road", "0 New Road", "1 Road", "1 New Road"]
        assert table.selectExpr("min(line_no)", "max(line_no)", "count(distinct line_no)").first()[:] == (1, 304, 304)


def test_missing_seed_file_fails_before_reading(spark):
    folder = tempfile.mkdtemp(prefix="frostline-seeds-")
    write_text(f"{folder}/warehouses.csv", "warehouse_id\n1\n")
    with pytest.raises(FileNotFoundError):
        files.read_seed_csv(spark, folder)


def test_init_tables_creates_only_absent_tables(spark, data_dir):
    store = TableStore.fresh(spark, source=f"{data_dir}/sf0.001")
    assert files.init_tables(store) == []
    empty = TableStore.fresh(spark)
    created = files.init_tables(empty, ["daily_forecasts", "risk_assessments"])
    assert created == ["daily_forecasts", "risk_assessments"]
    assert empty.read("daily_forecasts").count() == 0
    assert files.init_tables(empty, ["daily_forecasts"]) == []


def test_sql_over_registered_views(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    n = query_view(spark, root, "SELECT count(*) AS n FROM vw_risk_assessments WHERE risk_level = :lvl",
                   {"lvl": "High"}).first()["n"]
    assert n == Model(spark, root).risk_view.where(F.col("risk_level") == "High").count()


def test_attach_location_replaces_ids_and_nulls_unmatched(spark):
    rows = spark.createDataFrame([("A", "X", 9), ("B", None, 9), ("C", "Z", 9)], "city string, state string, location_id bigint")
    resolved = spark.createDataFrame([("A", "X", 1, 1), ("C", "Z", None, 0)],
                                     "city string, state string, location_id bigint, matches bigint")
    got = {r["city"]: r["location_id"] for r in files.attach_location(rows, resolved).collect()}
    assert got == {"A": 1, "B": None, "C": None}


def test_json_and_csv_round_trip(spark, data_dir):
    from frostline.operators import ingest
    from frostline.sources.tables import Tables

    t = Tables(spark, f"{data_dir}/sf0.001")
    folder = tempfile.mkdtemp(prefix="frostline-json-")
    t.forecast_responses.write.json(f"{folder}/landed")
    back = files.read_landed_json(spark, f"{folder}/landed")
    assert back.count() == t.forecast_responses.count()
    batch = ingest.forecast_batch(back)
    files.write_forecast_csv(batch, f"{folder}/snapshot")
    assert spark.read.option("header", "true").csv(f"{folder}/snapshot").count() == batch.count()
