"""Telling sound rows from those that a critical check rejects, so that the rest can be loaded.

Each function returns the rows with ``failed_check``: the id of the check that a row
fails, null for a sound one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.operators import ingest

#: What a seed line must carry to be of use.
REQUIRED = {
    "warehouses": ["warehouse_name"],
    "cargo_types": ["cargo_name", "temp_max_f", "humidity_max_pct"],
}


def judge_forecasts(rows: DataFrame) -> DataFrame:
    """V2: a value is missing; V3: an earlier step of the same response has the date already."""
    missing = F.greatest(*[F.col(c).isNull() for c in ["forecast_date", *ingest.FORECAST_COLUMNS]])
    # At most the few steps of one response share a window.
    first = F.min("step").over(Window.partitionBy("seq", "forecast_date"))
    return rows.withColumn("failed_check", F.when(missing, "V2").when(F.col("step") > first, "V3"))


def judge_seed(seed: DataFrame, name: str, key: str) -> DataFrame:
    """V8: a required field is missing; V9: a later sound line has the same id."""
    missing = F.greatest(F.lit(False), *[F.col(c).isNull() for c in [key, *REQUIRED[name]]])
    winning = seed.where(~missing).groupBy(F.col(key).alias("_key")).agg(F.max("line_no").alias("_line"))
    judged = seed.join(winning, F.col(key) == F.col("_key"), "left")
    return judged.withColumn("failed_check", F.when(missing, "V8").when(F.col("line_no") < F.col("_line"), "V9")).drop("_key", "_line")


def judge_pairs(bridge: DataFrame, warehouses: DataFrame, cargo_types: DataFrame) -> DataFrame:
    """V8: an id is missing; V10: an id has no sound seed line."""
    known_warehouse = warehouses.select(F.col("warehouse_id").alias("_warehouse")).distinct()
    known_cargo = cargo_types.select(F.col("cargo_type_id").alias("_cargo")).distinct()
    judged = bridge.join(known_warehouse, F.col("warehouse_id") == F.col("_warehouse"), "left").join(
        known_cargo, F.col("cargo_type_id") == F.col("_cargo"), "left"
    )
    missing = F.col("warehouse_id").isNull() | F.col("cargo_type_id").isNull()
    orphan = F.col("_warehouse").isNull() | F.col("_cargo").isNull()
    return judged.withColumn("failed_check", F.when(missing, "V8").when(orphan, "V10")).drop("_warehouse", "_cargo")
