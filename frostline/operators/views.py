"""The four reporting views, as functions from tables to DataFrames.

Each view is a lazy plan: callers filter it further and Catalyst pushes those
filters and column choices down to the scans.  Aggregations run before joins
wherever the grain allows, so the large fact table is combined map-side
before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions import risk
from frostline.operators import seeds

MEASURES = ["temp_max_f", "temp_min_f", "humidity_avg_pct", "precipitation_prob_pct"]


def daily_forecast(forecasts: DataFrame, codes: DataFrame) -> DataFrame:
    """Each forecast day with its weather description, icon, category, severity and colour.

    ``codes`` are the current seed codes.  A code that they lack shows the
    placeholder values of the stored lookup, filled in here so that the history
    is read once; days without a code drop out.
    """
    weather = {
        c: F.when(F.col("_code").isNull(), value).otherwise(F.col(c)) for c, value in seeds.placeholder_values().items()
    }
    known = codes.withColumnRenamed("weather_code_id", "_code")
    coded = forecasts.where(F.col("weather_code_id").isNotNull())
    return coded.join(known, F.col("weather_code_id") == F.col("_code"), "left").select(
        "forecast_id",
        "location_id",
        "forecast_date",
        *MEASURES,
        weather["description"].alias("weather_description"),
        weather["icon"].alias("weather_icon"),
        weather["category"].alias("weather_category"),
        weather["severity_level"].alias("weather_severity"),
        weather["color_hex"].alias("color_hex"),
    )


RISK_VIEW_COLUMNS = [
    "risk_id",
    "location_id",
    "forecast_date",
    "warehouse_name",
    "street_address",
    "cargo_name",
    "regulatory_body",
    "cargo_temp_threshold",
    "cargo_humidity_threshold",
    "actual_temp",
    "actual_humidity",
    "actual_precip_prob",
    "temp_risk",
    "humidity_risk",
    "precip_risk",
    "risk_level",
    "recommended_action",
    "weather_description",
    "weather_icon",
    "weather_category",
]


GRADES = ["temp_risk", "humidity_risk", "precip_risk", "risk_level"]


def with_short_grades(assessments: DataFrame) -> DataFrame:
    """Known labels as their scores, which take far less room in a shuffle; any other text stays as it is."""
    known = {c: F.col(c).isin(risk.LEVELS) for c in GRADES}
    scores = {f"_{c}": F.when(known[c], risk.score(c)).cast("byte") for c in GRADES}
    return assessments.withColumns(scores | {c: F.when(~known[c], F.col(c)) for c in GRADES})


def with_full_grades(shortened: DataFrame) -> DataFrame:
    """The labels again, from ``with_short_grades``."""
    return shortened.withColumns({c: F.coalesce(c, risk.label(f"_{c}")) for c in GRADES})


def risk_assessments(
    assessments: DataFrame,
    warehouses_now: DataFrame,
    cargo_now: DataFrame,
    daily: DataFrame,
) -> DataFrame:
    """Each stored assessment with warehouse, cargo, current limits, forecast actuals and weather.

    ``daily`` is the daily forecast view.  Limits are the cargo's current ones,
    even where a label was graded under older limits.  Repeated assessments stay.
    Days and warehouses are hashed, as they have one row per id: sorting the
    assessments for each join would hold far more in a task.
    """
    wh = warehouses_now.select("warehouse_id", "warehouse_name", "street_address")
    cargo = cargo_now.select(
        "cargo_type_id",
        "cargo_name",
        "regulatory_body",
        F.col("temp_max_f").alias("cargo_temp_threshold"),
        F.col("humidity_max_pct").alias("cargo_humidity_threshold"),
    )
    day = daily.select(
        "forecast_id",
        F.col("temp_max_f").alias("actual_temp"),
        F.col("humidity_avg_pct").alias("actual_humidity"),
        F.col("precipitation_prob_pct").alias("actual_precip_prob"),
        "weather_description",
        "weather_icon",
        "weather_category",
    )
    joined = (
        with_short_grades(assessments)
        .join(day.hint("shuffle_hash"), "forecast_id")
        .join(wh.hint("shuffle_hash"), "warehouse_id")
        .join(cargo, "cargo_type_id")
    )
    return with_full_grades(joined).select(*RISK_VIEW_COLUMNS)


LEVEL_COUNT_COLUMNS = {
    "very_high_count": risk.VERY_HIGH,
    "high_count": risk.HIGH,
    "moderate_count": risk.MODERATE,
    "low_count": risk.LOW,
}


def warehouse_summary(assessments: DataFrame, warehouses_now: DataFrame) -> DataFrame:
    """Per date and warehouse name: cargo types stored, level counts and the worst level.

    Namesakes at different sites merge, as the grain is the name.  Aggregation
    runs in two steps, first per (date, name, cargo type) and then per (date,
    name), so the distinct cargo count needs no expand and every step combines
    map-side; a very common name does not gather its rows in one task.  Until
    the end the lowest id of its warehouses stands for a name, as it is shorter.
    ``worst_risk_level`` is the greatest label in plain text order (so High
    with Low gives Low); ``worst_risk_by_severity`` is the label of the top score.
    The string ``max`` makes Spark aggregate by sorting; one sorted pass over
    the rows still costs less than splitting the string part into a second
    scan and joining it back.
    """
    namesakes = Window.partitionBy("warehouse_name")
    names = warehouses_now.select("warehouse_id", "warehouse_name", F.min("warehouse_id").over(namesakes).alias("_first_id"))
    named = assessments.select("warehouse_id", "cargo_type_id", "forecast_date", "risk_level").join(
        names.select("warehouse_id", "_first_id").hint("shuffle_hash"), "warehouse_id"
    )
    per_cargo = named.groupBy("forecast_date", "_first_id", "cargo_type_id").agg(
        *[risk.level_count(lvl).alias(c) for c, lvl in LEVEL_COUNT_COLUMNS.items()],
        F.max(risk.score("risk_level")).alias("max_risk_score"),
        F.max("risk_level").alias("worst_risk_level"),
    )
    per_name = per_cargo.groupBy("forecast_date", "_first_id").agg(
        F.count(F.lit(1)).alias("cargo_types_stored"),
        *[F.sum(c).cast("long").alias(c) for c in LEVEL_COUNT_COLUMNS],
        F.max("max_risk_score").alias("max_risk_score"),
        F.max("worst_risk_level").alias("worst_risk_level"),
    )
    return per_name.join(names.where("warehouse_id = _first_id").drop("warehouse_id").hint("shuffle_hash"), "_first_id").select(
        "forecast_date",
        "warehouse_name",
        *[c for c in per_name.columns if c not in ("forecast_date", "_first_id")],
        risk.label("max_risk_score").alias("worst_risk_by_severity"),
    )


def executive_kpis(daily: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per site and forecast day: weather and the number of assessments at each level.

    Assessments are first reduced to one row per forecast, then left-joined to
    the daily view, so unassessed days show zeros and the join is forecast-sized.
    """
    per_forecast = assessments.groupBy("forecast_id").agg(
        # risk_id is the table's unique key, so a plain count equals the distinct count
        # and avoids a distinct-aggregate rewrite.
        F.count("risk_id").alias("total_assessments"),
        *[risk.level_count(lvl).alias(c) for c, lvl in LEVEL_COUNT_COLUMNS.items()],
        F.max(risk.score("risk_level")).alias("max_risk_score"),
    )
    counts = ["total_assessments", *LEVEL_COUNT_COLUMNS, "max_risk_score"]
    return daily.join(per_forecast, "forecast_id", "left").select(
        "location_id",
        "forecast_date",
        *MEASURES,
        "weather_description",
        "weather_icon",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int" if c == "max_risk_score" else "long").alias(c) for c in counts],
    )
