"""Grading forecast days against cargo limits.

The output of a grading run is one row per forecast day and warehouse-cargo
pair of that day's site, so it fans out by the number of pairs at a site.
A hub site can hold a large share of all pairs; the site join therefore
spreads a site over as many join keys as its number of pairs calls for, so no
single task produces a hub's whole output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions import risk

# Warehouse-cargo pairs of a site that share one join key.
PAIRS_PER_KEY = 1000


def shuffle_partitions(spark) -> int:
    """The shuffle partition count, set or Spark's own, or the default parallelism when it is not a number."""
    setting = spark.conf.get("spark.sql.shuffle.partitions")  # a default given here would have to be a number
    return int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread the small input of a fan-out step over ``spark.sql.shuffle.partitions`` tasks.

    A grading step emits many rows per input row, so its input is moved once
    (cheap: it is the small side) to make sure the output is produced by many
    tasks whatever the input's file layout.  The count is explicit, so adaptive
    execution keeps it instead of coalescing the small input into one task.
    """
    n = shuffle_partitions(df.sparkSession)
    return df.repartition(n, *keys) if keys else df.repartition(n)


def action_texts(stored_assessments: DataFrame) -> DataFrame:
    """Advice text per risk level: the text stored with that level, else the default.

    Only the five known labels are kept, so the result has at most five rows:
    a proven bound that makes it safe to broadcast into the grading join
    (a shuffle on the label would put every graded row into five tasks).
    The stored texts come from a distinct over two columns (a hash aggregate,
    combined map-side to a few rows per task); only those few rows reach the
    string ``min``, which Spark runs as a sort-based aggregate.
    """
    stored = (
        stored_assessments.where(F.col("risk_level").isin(risk.LEVELS))
        .select("risk_level", "recommended_action")
        .distinct()
        .groupBy("risk_level")
        .agg(F.min("recommended_action").alias("stored_action"))
    )
    levels = stored_assessments.sparkSession.createDataFrame([(level,) for level in risk.LEVELS], "risk_level string")
    return levels.join(stored, "risk_level", "left").select(
        "risk_level", F.coalesce("stored_action", F.lit(risk.NO_ADVICE)).alias("recommended_action")
    )


def grade_columns(actual_temp: str, cargo_temp: str, actual_humidity: str, cargo_humidity: str) -> list:
    temp = risk.grade_exceedance(actual_temp, cargo_temp)
    hum = risk.grade_exceedance(actual_humidity, cargo_humidity)
    return [
        temp.alias("temp_risk"),
        hum.alias("humidity_risk"),
        risk.overall(temp, hum).alias("risk_level"),
    ]


def classify_exceedance(forecasts: DataFrame, cargo_now: DataFrame, buckets: int | None = None) -> DataFrame:
    """Grade every forecast day against every cargo type's temperature and humidity maxima.

    Cargo types are a small fixed dimension.  Each forecast day meets every cargo
    type exactly once through an equi-join on a bucket key: forecast days are
    hashed into ``buckets`` and the cargo rows are repeated once per bucket, so
    the grid is built by a hash join spread over many tasks, never a nested loop.
    The bucket count follows the shuffle partitions, so even a sort-merge join
    (should the cargo side outgrow a broadcast) keeps every task busy.
    """
    buckets = buckets or shuffle_partitions(forecasts.sparkSession)
    days = spread(forecasts.select(
        "forecast_id",
        "temp_max_f",
        "humidity_avg_pct",
        F.pmod(F.xxhash64("forecast_id"), F.lit(buckets)).alias("_b"),
    ))
    limits = cargo_now.select(
        "cargo_type_id",
        F.col("temp_max_f").alias("_cargo_temp"),
        F.col("humidity_max_pct").alias("_cargo_hum"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))).alias("_b"),
    )
    graded = days.join(limits, "_b").select(
        "forecast_id",
        "cargo_type_id",
        *grade_columns("temp_max_f", "_cargo_temp", "humidity_avg_pct", "_cargo_hum"),
    )
    return graded.withColumn("risk_score", risk.score("risk_level"))


def classify_precipitation(forecasts: DataFrame) -> DataFrame:
    """Band each forecast day's precipitation probability (inclusive bounds)."""
    return forecasts.select(
        "forecast_id",
        "precipitation_prob_pct",
        risk.grade_precipitation("precipitation_prob_pct").alias("precip_risk"),
    )


def with_site_pairs(days: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each row of ``days`` once per warehouse-cargo pair of its site.

    A site gets one join key per ``PAIRS_PER_KEY`` of its pairs, and its days are
    repeated once per key.  A small site keeps one key and copies nothing.
    """
    site_pairs = pairs.select("warehouse_id", "cargo_type_id", "location_id")
    keys = site_pairs.groupBy("location_id").agg(
        F.ceil(F.count(F.lit(1)) / PAIRS_PER_KEY).cast("int").alias("_keys")
    )
    key = F.pmod(F.xxhash64("warehouse_id", "cargo_type_id"), F.col("_keys")).cast("int")
    dealt = site_pairs.join(keys, "location_id").withColumn("_key", key).drop("_keys")
    repeated = (
        spread(days)
        .join(keys, "location_id")
        .withColumn("_key", F.explode(F.sequence(F.lit(0), F.col("_keys") - 1)))
        .drop("_keys")
    )
    return repeated.join(dealt, ["location_id", "_key"]).drop("_key")


def build_assessments(
    forecasts: DataFrame,
    pairs: DataFrame,
    cargo_now: DataFrame,
    actions: DataFrame,
) -> DataFrame:
    """Grade forecast days for every valid warehouse-cargo pair of their site.

    ``pairs`` are valid pairs with the warehouse's site (``seeds.valid_pairs``).
    Temperature uses the day's maximum against the cargo's maximum; humidity the
    day's mean against the cargo's maximum humidity; precipitation is banded on
    its own and never enters ``risk_level``.
    """
    days = forecasts.select(
        "forecast_id",
        "location_id",
        "forecast_date",
        "temp_max_f",
        "humidity_avg_pct",
        "precipitation_prob_pct",
    )
    limits = cargo_now.select(
        "cargo_type_id",
        F.col("temp_max_f").alias("_cargo_temp"),
        F.col("humidity_max_pct").alias("_cargo_hum"),
    )
    graded = (
        with_site_pairs(days, pairs)
        .join(limits, "cargo_type_id")
        .select(
            "forecast_id",
            "warehouse_id",
            "cargo_type_id",
            "location_id",
            "forecast_date",
            *grade_columns("temp_max_f", "_cargo_temp", "humidity_avg_pct", "_cargo_hum"),
            risk.grade_precipitation("precipitation_prob_pct").alias("precip_risk"),
        )
    )
    # ``actions`` holds at most one row per known label (see ``action_texts``).
    return graded.join(F.broadcast(actions), "risk_level", "left").select(
        "forecast_id",
        "warehouse_id",
        "cargo_type_id",
        "location_id",
        "forecast_date",
        "temp_risk",
        "humidity_risk",
        "precip_risk",
        "risk_level",
        "recommended_action",
    )


def cold_exposure(forecasts: DataFrame, pairs: DataFrame, cargo_now: DataFrame) -> DataFrame:
    """How far each day's minimum falls below the minimum of every cargo stored at the site.

    Graded in the same steps as heat.  ``shortfall_f`` is 0 at or above the limit;
    without a forecast minimum or a limit it is null and the grade Unknown.
    """
    limits = cargo_now.select("cargo_type_id", F.col("temp_min_f").alias("cargo_temp_min_f"))
    below = F.col("cargo_temp_min_f") - F.col("temp_min_f")
    shortfall = F.when(below > 0, below).when(below.isNotNull(), F.lit(0))
    days = forecasts.select("forecast_id", "location_id", "forecast_date", "temp_min_f")
    return with_site_pairs(days, pairs).join(limits, "cargo_type_id").select(
        "forecast_id",
        "warehouse_id",
        "cargo_type_id",
        "location_id",
        "forecast_date",
        "temp_min_f",
        "cargo_temp_min_f",
        shortfall.cast("decimal(6,2)").alias("shortfall_f"),
        risk.grade_exceedance("cargo_temp_min_f", "temp_min_f").alias("cold_risk"),
    )
