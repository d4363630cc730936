"""What interrupted writes leave behind is never read, and the next run completes the load."""

from __future__ import annotations

import logging
from frostline.operators import seeds
from frostline.plans import checks, feed, loads
from frostline.sources.tables import Tables, TableStore, shared_work_dir

UNMARKED = ("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")


def test_rerun_completes_after_unfinished_writes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    source, store = Tables(spark, root), TableStore.fresh(spark, root)
    before = store.read("risk_assessments").count()
    some = store.read("risk_assessments").limit(5)
    some.write.option(*UNMARKED).parquet(f"{store.root}/risk_assessments/writes/write=stopped")
    some.limit(0).select("risk_level", "recommended_action").write.option(*UNMARKED).parquet(f"{store.root}/{loads.ADVICE}/versions/1/rows")
    assert store.read("risk_assessments").count() == before

    dims = seeds.current_warehouses(source.warehouses), seeds.current_cargo(source.cargo_types), source.warehouse_cargo
    graded = loads.append_assessments(store, *dims)
    assert graded.count() > 0
    assert graded.where("recommended_action is null").count() == 0
    assert loads.append_assessments(store, *dims).count() == 0


def test_missing_column_is_seen_in_the_files(spark, data_dir):
    root = f"{shared_work_dir(spark)}/without-humidity"
    for name in ("forecast_responses", "locations", "warehouses", "cargo_types", "warehouse_cargo"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        table.drop("relative_humidity_2m_mean").write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    found = {r["subject"]: r["violations"] for r in checks.check_columns(spark, root).collect()}
    assert found["missing"] == 1
    assert loads.daily_load_run(spark, root).first()["run_status"] == "halted"


def test_jobs_report_their_counts(spark, data_dir, caplog):
    root = f"{data_dir}/sf0.001"
    caplog.set_level(logging.INFO, logger="frostline")
    kept = feed.dedupe_keep_first(spark, root).count()
    dropped = feed.normalize_forecast(spark, root).count() - kept
    assert f"{dropped} dropped" in caplog.text
    inserted = loads.forecast_append(spark, root).count()
    assert f"{inserted} inserted" in caplog.text
    unmatched = feed.resolve_location(spark, root).where("matches = 0").count()
    assert (f"{unmatched} named in the feed" in caplog.text) == (unmatched > 0)
