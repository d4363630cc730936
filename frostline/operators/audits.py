"""Audits of the stored history against the landed feed and the current seeds.

The append-only load never revises a stored day and never backfills a new
pair; these jobs measure what that leaves behind.  Each is a few grouped
aggregates and equi-joins at the (site, date) grain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions import risk
from frostline.operators import scoring

VALUES = ["weather_code_id", "temp_max_f", "temp_min_f", "humidity_avg_pct", "precipitation_prob_pct"]
DAY = ["location_id", "forecast_date"]


def first_step_per_response(rows: DataFrame) -> DataFrame:
    """Per (site, date, response): the values of the response's earliest step on that date."""
    return (
        rows.groupBy(*DAY, "seq")
        .agg(F.min(F.struct("step", *VALUES)).alias("_v"))
        .select(*DAY, "seq", *[F.col(f"_v.{c}").alias(c) for c in VALUES])
    )


def _diff(new: Column, old: Column) -> Column:
    return (new - old).cast("decimal(6,2)")


def _differs(a: Column, b: Column) -> Column:
    return F.when(a.isNotNull() & b.isNotNull(), a != b)


def forecast_revision_drift(rows: DataFrame) -> DataFrame:
    """How a site's forecast for a day moved between the first and last response carrying it."""
    per_seq = first_step_per_response(rows)
    agg = per_seq.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("responses"),
        F.min(F.struct("seq", *VALUES)).alias("_first"),
        F.max(F.struct("seq", *VALUES)).alias("_last"),
    )
    f, l = "_first.", "_last."
    return agg.where(F.col("responses") >= 2).select(
        *DAY,
        F.col("responses").cast("long").alias("responses"),
        F.col(f + "seq").alias("first_seq"),
        F.col(l + "seq").alias("last_seq"),
        _diff(F.col(l + "temp_max_f"), F.col(f + "temp_max_f")).alias("temp_max_change"),
        _diff(F.col(l + "temp_min_f"), F.col(f + "temp_min_f")).alias("temp_min_change"),
        _diff(F.col(l + "humidity_avg_pct"), F.col(f + "humidity_avg_pct")).alias("humidity_change"),
        _diff(F.col(l + "precipitation_prob_pct"), F.col(f + "precipitation_prob_pct")).alias("precip_change"),
        _differs(F.col(l + "weather_code_id"), F.col(f + "weather_code_id")).alias("code_changed"),
    )


def latest_values(rows: DataFrame) -> DataFrame:
    """Per site and date the values that landed last, as ``_new_seq``, ``_new_temp_max_f`` and so on."""
    return (
        first_step_per_response(rows)
        .groupBy(*DAY)
        .agg(F.max(F.struct("seq", *VALUES)).alias("_l"))
        .select(*DAY, *[F.col(f"_l.{c}").alias(f"_new_{c}") for c in ["seq", *VALUES]])
    )


def stored_forecast_staleness(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Each stored day beside the most recently landed value for it, which the load never applies."""
    temp = _diff(F.col("_new_temp_max_f"), F.col("temp_max_f"))
    hum = _diff(F.col("_new_humidity_avg_pct"), F.col("humidity_avg_pct"))
    return stored.join(latest_values(rows), DAY).select(
        "forecast_id",
        *DAY,
        F.col("_new_seq").alias("latest_seq"),
        temp.alias("temp_max_diff"),
        hum.alias("humidity_diff"),
        _diff(F.col("_new_precipitation_prob_pct"), F.col("precipitation_prob_pct")).alias("precip_diff"),
        _differs(F.col("_new_weather_code_id"), F.col("weather_code_id")).alias("code_differs"),
        F.coalesce((temp != 0) | (hum != 0), F.lit(False)).alias("grade_may_change"),
    )


LABELS = ["temp_risk", "humidity_risk", "precip_risk", "risk_level"]


def stale_grades(stored: DataFrame, regrade: DataFrame) -> DataFrame:
    """Stored assessments whose labels differ from a regrade under the current limits."""
    key = ["forecast_id", "warehouse_id", "cargo_type_id"]
    now = regrade.select(*key, *[F.col(c).alias(f"_now_{c}") for c in LABELS])
    changed = sum((~F.col(c).eqNullSafe(F.col(f"_now_{c}"))).cast("int") for c in LABELS)
    return (
        stored.join(now, key)
        .withColumn("changed_labels", changed.cast("int"))
        .where(F.col("changed_labels") > 0)
        .select(
            "risk_id",
            *key,
            "forecast_date",
            F.col("risk_level").alias("stored_risk_level"),
            F.col("_now_risk_level").alias("current_risk_level"),
            "changed_labels",
        )
    )


def late_arrivals(responses: DataFrame, rows: DataFrame, hours: int = 24) -> DataFrame:
    """Responses that landed more than ``hours`` after their fetch, and the site days they still add."""
    late = (
        responses.select("seq", "location_id", "fetched_at", "landed_at")
        .distinct()
        .withColumn("_delay", (F.unix_micros("landed_at") - F.unix_micros("fetched_at")) / 3.6e9)
        .where(F.col("_delay") > hours)
        .select("seq", "location_id", "fetched_at", "landed_at", F.col("_delay").cast("double").alias("delay_hours"))
    )
    days = rows.select("seq", *DAY).distinct()
    first = days.groupBy(*DAY).agg(F.min("seq").alias("_first"))
    per_seq = (
        days.join(first, DAY)
        .groupBy("seq")
        .agg(F.count(F.lit(1)).alias("days"), F.count_if(F.col("seq") == F.col("_first")).alias("new_days"))
    )
    return late.join(per_seq, "seq", "left").select(
        "seq",
        "location_id",
        "fetched_at",
        "landed_at",
        "delay_hours",
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        F.coalesce("new_days", F.lit(0)).cast("long").alias("new_days"),
    )


def forecast_gaps(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """Days missing inside each site's stored span, and whether the landed feed carries them."""
    spans = stored.groupBy("location_id").agg(F.min("forecast_date").alias("_lo"), F.max("forecast_date").alias("_hi"))
    calendar = spans.select("location_id", F.explode(F.sequence("_lo", "_hi")).alias("forecast_date"))
    missing = calendar.join(stored.select(*DAY), DAY, "left_anti")
    landed = rows.select(*DAY).distinct().withColumn("_landed", F.lit(True))
    return missing.join(landed, DAY, "left").select(
        "location_id",
        F.col("forecast_date").alias("missing_date"),
        F.coalesce("_landed", F.lit(False)).alias("backfillable"),
    )


SITE_LEVELS = {
    "very_high_count": risk.VERY_HIGH,
    "high_count": risk.HIGH,
    "moderate_count": risk.MODERATE,
    "low_count": risk.LOW,
    "unknown_count": risk.UNKNOWN,
}


def site_day_exposure(assessments: DataFrame) -> DataFrame:
    """Per site and day: grades at each level, warehouses graded and the worst level.

    Two-step aggregation (per warehouse, then per day) gives the distinct
    warehouse count without a distinct-aggregate rewrite; a hub site's day is
    combined map-side before it is shuffled.
    """
    per_wh = assessments.groupBy(*DAY, "warehouse_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[risk.level_count(lvl).alias(c) for c, lvl in SITE_LEVELS.items()],
        F.max(risk.score("risk_level")).alias("_max"),
    )
    return per_wh.groupBy(*DAY).agg(
        F.sum("_n").cast("long").alias("assessments"),
        *[F.sum(c).cast("long").alias(c) for c in SITE_LEVELS],
        F.count(F.lit(1)).cast("long").alias("warehouses"),
        F.max("_max").alias("max_risk_score"),
    ).withColumn("worst_risk_level", risk.label("max_risk_score"))


def partial_day_audit(forecasts: DataFrame, assessments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Assessed site days whose graded pairs differ from the pairs the current bridge expects."""
    pair_key = ["warehouse_id", "cargo_type_id"]
    assessed = (
        assessments.join(forecasts.select(*DAY).distinct(), DAY, "left_semi")
        .groupBy(*DAY, *pair_key)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    days = assessed.select(*DAY).distinct()
    expected = scoring.with_site_pairs(days, pairs).select(*DAY, *pair_key).withColumn("_expected", F.lit(True))
    both = assessed.join(expected, [*DAY, *pair_key], "full_outer")
    per_day = both.groupBy(*DAY).agg(
        F.count_if(F.col("_rows").isNotNull()).alias("assessed_pairs"),
        F.count_if(F.col("_expected").isNotNull()).alias("expected_pairs"),
        F.count_if(F.col("_rows").isNull()).alias("missing_pairs"),
        F.count_if(F.col("_expected").isNull()).alias("extra_pairs"),
        F.coalesce(F.sum(F.col("_rows") - 1), F.lit(0)).alias("repeated_rows"),
    )
    return per_day.where((F.col("missing_pairs") > 0) | (F.col("extra_pairs") > 0)).select(
        *DAY, *[F.col(c).cast("long").alias(c) for c in
                ["assessed_pairs", "expected_pairs", "missing_pairs", "extra_pairs", "repeated_rows"]]
    )


def pair_risk_streaks(assessments: DataFrame) -> DataFrame:
    """Runs of consecutive days at High or worse per warehouse-cargo pair.

    Elevated days are first reduced to one row per pair and date (repeated
    rows count once), then numbered within the pair; consecutive dates share
    ``date - number`` as their run key (gaps and islands).  The window holds
    one pair's elevated days, bounded by the calendar, never a whole site.
    """
    pair = ["warehouse_id", "cargo_type_id"]
    days = (
        assessments.where(F.col("risk_level").isin(risk.ELEVATED))
        .groupBy(*pair, "forecast_date")
        .agg(F.max(risk.score("risk_level")).alias("_score"), F.min("location_id").alias("_site"))
    )
    ordered = Window.partitionBy(*pair).orderBy("forecast_date")
    runs = days.withColumn("_run", F.date_sub("forecast_date", F.row_number().over(ordered)))
    return runs.groupBy(*pair, "_run").agg(
        F.min("_site").alias("location_id"),
        F.min("forecast_date").alias("streak_start"),
        F.max("forecast_date").alias("streak_end"),
        F.count(F.lit(1)).cast("long").alias("days"),
        F.max("_score").alias("_worst"),
    ).select(
        *pair, "location_id", "streak_start", "streak_end", "days",
        risk.label("_worst").alias("worst_risk_level"),
    )


def site_weekly_rollup(assessments: DataFrame) -> DataFrame:
    """Per site and week (starting Monday): assessments per level and the share elevated."""
    week = F.date_trunc("week", F.col("forecast_date")).cast("date")
    per_week = assessments.groupBy("location_id", week.alias("week_start")).agg(
        F.count(F.lit(1)).cast("long").alias("assessments"),
        *[risk.level_count(lvl).alias(c) for c, lvl in SITE_LEVELS.items()],
        F.count_distinct("forecast_date").cast("long").alias("days"),
    )
    elevated = F.col("very_high_count") + F.col("high_count")
    return per_week.select(
        "location_id", "week_start", "days", "assessments", *SITE_LEVELS,
        (elevated / F.col("assessments")).cast("double").alias("elevated_share"),
    )


def threshold_headroom(forecasts: DataFrame, pairs: DataFrame, cargo_now: DataFrame) -> DataFrame:
    """Per cargo type and day: the tightest margin to its limits across the sites that store it.

    Headroom is the cargo's maximum minus the day's forecast (negative when the
    limit is exceeded).  Pairs are first reduced to distinct (site, cargo
    type), so a site fans out by at most the number of cargo types; the
    per-(cargo, day) minimum is a hash aggregate combined map-side.
    """
    site_cargo = pairs.select("location_id", "cargo_type_id").distinct()
    limits = cargo_now.select(
        "cargo_type_id", F.col("temp_max_f").alias("_tmax"), F.col("humidity_max_pct").alias("_hmax")
    )
    days = scoring.spread(forecasts.select("location_id", "forecast_date", "temp_max_f", "humidity_avg_pct"))
    margins = days.join(site_cargo, "location_id").join(limits, "cargo_type_id").select(
        "cargo_type_id",
        "forecast_date",
        "location_id",
        (F.col("_tmax") - F.col("temp_max_f")).alias("_temp"),
        (F.col("_hmax") - F.col("humidity_avg_pct")).alias("_hum"),
    )
    return margins.groupBy("cargo_type_id", "forecast_date").agg(
        F.count(F.lit(1)).cast("long").alias("sites"),
        F.min("_temp").cast("decimal(6,2)").alias("min_temp_headroom"),
        F.min("_hum").cast("decimal(6,2)").alias("min_humidity_headroom"),
    )


def site_forecast_coverage(forecasts: DataFrame, assessments: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per site: how much of its stored span has a forecast, and how many stored days are fully graded.

    A day is fully graded when its assessments cover every pair the current
    bridge expects at the site (the partial-day audit's missing pairs are 0).
    """
    stored = forecasts.select(*DAY).distinct()
    spans = stored.groupBy("location_id").agg(
        F.min("forecast_date").alias("_lo"), F.max("forecast_date").alias("_hi"),
        F.count(F.lit(1)).alias("stored_days"),
    )
    assessed = assessments.select(*DAY).distinct().join(stored, DAY, "left_semi")
    incomplete = partial_day_audit(forecasts, assessments, pairs).where(F.col("missing_pairs") > 0)
    per_site = assessed.join(incomplete.select(*DAY).withColumn("_gap", F.lit(True)), DAY, "left").groupBy(
        "location_id"
    ).agg(
        F.count(F.lit(1)).alias("assessed_days"),
        F.count_if(F.col("_gap").isNull()).alias("complete_days"),
    )
    span_days = F.datediff("_hi", "_lo") + 1
    return spans.join(per_site, "location_id", "left").select(
        "location_id",
        span_days.cast("long").alias("span_days"),
        F.col("stored_days").cast("long").alias("stored_days"),
        F.coalesce("assessed_days", F.lit(0)).cast("long").alias("assessed_days"),
        F.coalesce("complete_days", F.lit(0)).cast("long").alias("complete_days"),
        (F.col("stored_days") / span_days).cast("double").alias("forecast_coverage"),
        (F.coalesce("complete_days", F.lit(0)) / F.col("stored_days")).cast("double").alias("grade_coverage"),
    )


def revised_risk_levels(stored: DataFrame, rows: DataFrame, pairs: DataFrame, cargo_now: DataFrame) -> DataFrame:
    """Pairs whose level changes when a stored day is graded by its latest landed values.

    A positive ``score_change`` is an alert that the stored forecast misses.  A
    latest measure that is null grades Unknown; the stored one does not replace it.
    """
    measures = ["temp_max_f", "humidity_avg_pct"]
    latest = latest_values(rows).select(*DAY, "_new_seq", *[f"_new_{c}" for c in measures])
    days = stored.select("forecast_id", *DAY, *measures).join(latest, DAY)
    limits = cargo_now.select(
        "cargo_type_id", F.col("temp_max_f").alias("_tmax"), F.col("humidity_max_pct").alias("_hmax")
    )

    def level(prefix: str) -> Column:
        return risk.overall(
            risk.grade_exceedance(f"{prefix}temp_max_f", "_tmax"),
            risk.grade_exceedance(f"{prefix}humidity_avg_pct", "_hmax"),
        )

    return (
        scoring.with_site_pairs(days, pairs)
        .join(limits, "cargo_type_id")
        .select(
            "forecast_id",
            "warehouse_id",
            "cargo_type_id",
            *DAY,
            F.col("_new_seq").alias("latest_seq"),
            level("").alias("stored_risk_level"),
            level("_new_").alias("latest_risk_level"),
        )
        .where("stored_risk_level != latest_risk_level")
        .withColumn("score_change", risk.score("latest_risk_level") - risk.score("stored_risk_level"))
    )


def with_lead_days(rows: DataFrame) -> DataFrame:
    """Forecast rows with ``lead_days``: how far ahead of its response's first day each lies."""
    # A window holds the steps of one response.
    fetched = F.min(F.when(F.col("step") == 0, F.col("forecast_date"))).over(Window.partitionBy("seq"))
    return rows.withColumn("lead_days", F.datediff("forecast_date", fetched))


def early_and_same_day(rows: DataFrame, measures: list[str]) -> DataFrame:
    """``_early`` and ``_same``: each day's forecast of every lead beside the one made on the day itself.

    Of several responses with the same lead for a day, the first to land counts.
    """
    first = with_lead_days(rows).groupBy(*DAY, "lead_days").agg(F.min(F.struct("seq", "step", *measures)).alias("_early"))
    same_day = F.max(F.when(F.col("lead_days") == 0, F.col("_early"))).over(Window.partitionBy(*DAY))
    return first.withColumn("_same", same_day).where("lead_days > 0 AND _same IS NOT NULL")


def forecast_lead_error(rows: DataFrame) -> DataFrame:
    """Per site and days ahead, how far early forecasts miss the forecast made on the day itself."""
    measures = {
        "temp_max_error": "temp_max_f", "humidity_error": "humidity_avg_pct", "precip_error": "precipitation_prob_pct",
    }
    return early_and_same_day(rows, list(measures.values())).groupBy("location_id", "lead_days").agg(
        F.count(F.lit(1)).alias("days"),
        *[F.avg(F.abs(F.col(f"_early.{c}") - F.col(f"_same.{c}")).cast("double")).alias(n) for n, c in measures.items()],
        F.count_if(F.col("_early.temp_max_f") < F.col("_same.temp_max_f")).alias("too_cool_days"),
    )
