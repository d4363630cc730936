"""The forecast stream over landed files of the made-up scenario."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from frostline.sources.tables import Tables, TableStore
from frostline.streaming import feed as stream

from .golden import write_scenario


def test_two_landed_files_stream_as_two_batches_and_replay_adds_nothing(spark):
    base = tempfile.mkdtemp(prefix="frostline-stream-")
    write_scenario(spark, f"{base}/run1", first_day=1)
    write_scenario(spark, f"{base}/run2", first_day=2, revise_day2=90.0)
    landing = f"{base}/landing"
    # Land the two days' responses one after the other, as a feed would.
    for i, run in enumerate(["run1", "run2"]):
        spark.read.parquet(f"{base}/{run}/forecast_responses.parquet").coalesce(1) \
            .write.parquet(f"{landing}/part-{i}")
    source = Tables(spark, f"{base}/run1")
    store = TableStore(spark, f"{base}/store", source=f"{base}/run1")
    feed = stream.feed_for_source(store, source)
    stream.start(feed, f"{landing}/*", f"{base}/checkpoint", files_per_batch=1).awaitTermination()
    forecasts = store.read("daily_forecasts")
    assert forecasts.count() == 8
    assert store.read("risk_assessments").count() == 64
    day2 = forecasts.where(F.col("forecast_date") == "2025-06-02").first()
    assert float(day2["temp_max_f"]) == 60.01
    assert feed.reports().select("batch_id").distinct().count() == 2
    # A replay of the same files under a new checkpoint finds everything stored.
    stream.start(feed, f"{landing}/*", f"{base}/checkpoint-again", files_per_batch=1).awaitTermination()
    assert store.read("daily_forecasts").count() == 8
    assert store.read("risk_assessments").count() == 64
