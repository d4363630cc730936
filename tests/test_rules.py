"""Grading rules, typing of landed values and row numbering, on rows built here."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from pyspark.sql import Window
from pyspark.sql import functions as F
from frostline.operators import ingest, scoring
from frostline.operators.ordering import number_rows
from frostline.sources import schemas

D = Decimal


def landed(spark, rows):
    return spark.createDataFrame(rows, schemas.FORECAST_RESPONSES)


def one_response(seq, start, n, tz="America/New_York", values=None, short=False):
    values = values or [float(i) for i in range(n)]
    arr = list(values)
    return (seq, 1, "Testville", "TS", 0.0, 0.0, tz, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1),
            start, start + n * 86400, 86400, arr[:-1] if short else arr, arr, arr, arr, arr)


def test_clock_change_repeats_a_local_date(spark):
    # 2025-11-01 local midnight in New York; clocks go back on 2025-11-02.
    rows = ingest.forecast_rows(landed(spark, [one_response(1, 1761969600, 7)])).orderBy("step").collect()
    dates = [r["forecast_date"] for r in rows]
    assert dates.count(dt.date(2025, 11, 2)) == 2
    kept = ingest.dedupe_keep_first(ingest.forecast_rows(landed(spark, [one_response(1, 1761969600, 7)])))
    assert kept.count() == 6


def test_typing_rounds_half_even_and_nulls_unrepresentable(spark):
    vals = [70.125, 61.9, 1000.0, float("nan"), 52.70000076, -45.5, 134.2]
    row = one_response(1, 1748750400, len(vals), values=vals)
    got = ingest.forecast_rows(landed(spark, [row])).orderBy("step").collect()
    assert [r["temp_max_f"] for r in got] == [D("70.12"), D("61.90"), None, None, D("52.70"), D("-45.50"), D("134.20")]
    assert [r["weather_code_id"] for r in got] == [70, 61, 1000, None, 52, -45, 134]


def test_short_array_rejects_the_response(spark):
    df = landed(spark, [one_response(1, 1748750400, 7, short=True), one_response(2, 1748750400, 7)])
    assert [r["seq"] for r in ingest.rejected_responses(df).collect()] == [1]
    assert {r["seq"] for r in ingest.expand_daily_series(df).collect()} == {2}


def test_exact_copies_count_once_and_first_landing_wins(spark):
    a = one_response(5, 1748750400, 7, values=[10.0] * 7)
    b = one_response(3, 1748750400, 7, values=[20.0] * 7)
    report = ingest.DedupeReport()
    kept = ingest.dedupe_keep_first(ingest.forecast_rows(landed(spark, [a, a, b])), report).collect()
    assert len(kept) == 7 and {r["seq"] for r in kept} == {3}
    assert report.dropped == 7


def test_dedupe_twice_changes_nothing(spark):
    rows = ingest.forecast_rows(landed(spark, [one_response(2, 1748750400, 7), one_response(1, 1748836800, 7)]))
    once = ingest.dedupe_keep_first(rows)
    twice = ingest.dedupe_keep_first(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_number_rows_matches_a_single_window(spark):
    rnd = random.Random(7)
    data = [(i, rnd.randint(0, 4)) for i in rnd.sample(range(100000), 3000)]
    df = spark.createDataFrame(data, "id bigint, score int").repartition(7)
    order = [F.col("score").desc(), F.col("id").asc()]
    ours = {r["id"]: r["position"] for r in number_rows(df, order).collect()}
    brute = {r["id"]: r["p"] for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert ours == brute


def test_number_rows_on_empty_input(spark):
    df = spark.createDataFrame([], "id bigint")
    assert number_rows(df, [F.col("id")]).count() == 0


def test_plan_level_dedupe_reports_dropped_rows_on_request(spark, data_dir):
    from frostline.plans import feed

    report = ingest.DedupeReport()
    kept = ingest.dedupe_keep_first(feed.normalize_forecast(spark, f"{data_dir}/sf0.001"), report).count()
    rows = feed.normalize_forecast(spark, f"{data_dir}/sf0.001").count()
    assert report.dropped == rows - kept


def test_partition_count_without_a_setting_is_the_default_of_spark(spark):
    plain = spark.newSession()
    plain.conf.unset("spark.sql.shuffle.partitions")
    assert scoring.shuffle_partitions(plain) == 200
    assert scoring.shuffle_partitions(spark) == 8
