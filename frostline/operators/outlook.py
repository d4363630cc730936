"""The chance that a coming day exceeds a cargo's limits, from how far past forecasts missed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.operators import audits

#: Each chance with the forecast value it is about and the limit of the cargo.
CHANCES = {"temp_chance": ("temp_max_f", "temp_max_f"), "humidity_chance": ("humidity_avg_pct", "humidity_max_pct")}


def coming_days(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """The days ahead in each site's most recently fetched response."""
    fetched = responses.select("seq", "fetched_at").distinct().join(rows.select("seq", "location_id").distinct(), "seq")
    newest = fetched.groupBy("location_id").agg(F.max(F.struct("fetched_at", "seq")).alias("_newest")).select("_newest.seq")
    ahead = audits.with_lead_days(rows).join(newest, "seq", "left_semi").where("lead_days > 0")
    values = [value for value, _ in CHANCES.values()]
    return ahead.groupBy(*audits.DAY, "lead_days").agg(F.min(F.struct("step", *values)).alias("_f")).select(
        *audits.DAY, "lead_days", *[F.col(f"_f.{c}").alias(f"_{c}") for c in values]
    )


def share_above(errors: DataFrame, margins: DataFrame) -> DataFrame:
    """For each margin (``lead_days, margin``), the share of that lead's errors (``lead_days, error``) above it.

    Errors and margins are decimals of two places, so a lead has a bounded number of
    distinct values however many days and sites there are; only their counts are sorted.
    """
    points = errors.where("error IS NOT NULL").select("lead_days", F.col("error").alias("margin"), F.lit(1).alias("n"))
    wanted = margins.where("margin IS NOT NULL").select("lead_days", "margin").distinct().withColumn("n", F.lit(0))
    counted = points.unionByName(wanted).groupBy("lead_days", "margin").agg(F.sum("n").alias("n"))
    lead = Window.partitionBy("lead_days")
    above = F.sum("n").over(lead.orderBy(F.desc("margin")).rowsBetween(Window.unboundedPreceding, -1))
    return counted.select("lead_days", "margin", F.try_divide(F.coalesce(above, F.lit(0)), F.sum("n").over(lead)).alias("share"))


def exceedance_outlook(rows: DataFrame, responses: DataFrame, pairs: DataFrame, cargo_now: DataFrame) -> DataFrame:
    """Per site, coming day and cargo stored there, the chance of exceeding either maximum.

    A chance is the share of past errors with the same lead, over all sites, that would
    lift the forecast above the limit.  Without a forecast value, limit or error it is null.
    """
    past = audits.early_and_same_day(rows, [value for value, _ in CHANCES.values()])
    limits = cargo_now.select("cargo_type_id", *[F.col(limit).alias(f"_limit_{name}") for name, (_, limit) in CHANCES.items()])
    stored = pairs.select("location_id", "cargo_type_id").distinct()
    out = coming_days(rows, responses).join(stored, "location_id").join(limits, "cargo_type_id")
    for name, (value, _) in CHANCES.items():
        margin = (F.col(f"_limit_{name}") - F.col(f"_{value}")).cast("decimal(6,2)")
        out = out.withColumn("margin", margin)
        errors = past.select("lead_days", (F.col(f"_same.{value}") - F.col(f"_early.{value}")).cast("decimal(6,2)").alias("error"))
        out = out.join(share_above(errors, out), ["lead_days", "margin"], "left").withColumnRenamed("share", name).drop("margin")
    return out.select(*audits.DAY, "cargo_type_id", "lead_days", *CHANCES)
