"""From landed forecast responses to typed daily forecast rows.

A landed response is one fetched forecast of a site: a time axis (start,
end, step in seconds) plus five parallel value arrays.  The operators here
expand the axis, type the values and keep the first landed row per site and
local date.  All of it is column expressions, ``posexplode`` and one grouped
aggregate; nothing leaves the JVM.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

VALUE_ARRAYS = {
    "weather_code": "weather_code",
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precip_prob": "precipitation_probability_mean",
    "humidity": "relative_humidity_2m_mean",
}

LENGTH_COLUMNS = {
    "code_len": "weather_code",
    "temp_max_len": "temperature_2m_max",
    "temp_min_len": "temperature_2m_min",
    "precip_len": "precipitation_probability_mean",
    "humidity_len": "relative_humidity_2m_mean",
}

FORECAST_COLUMNS = ["weather_code_id", "temp_max_f", "temp_min_f", "humidity_avg_pct", "precipitation_prob_pct"]


def distinct_responses(responses: DataFrame) -> DataFrame:
    """One row per ``seq``: rows with the same seq are exact copies of one response.

    A whole-row ``distinct`` groups on the row itself, which Spark runs as a hash
    aggregate; keeping one row per seq by key would need ``first`` over the
    array columns and fall back to a sort-based aggregate.
    """
    return responses.distinct()


def step_count(start: str = "start_s", end: str = "end_s", interval: str = "interval_s") -> Column:
    """Number of instants ``start + k * interval`` strictly before ``end``."""
    span = F.col(end) - F.col(start)
    i = F.col(interval).cast("long")
    return F.when(i > 0, F.floor((span + i - 1) / i)).cast("int")


def _accepted(n: Column) -> Column:
    checks = [F.coalesce(F.size(F.col(a)) == n, F.lit(False)) for a in VALUE_ARRAYS.values()]
    out = n.isNotNull()
    for c in checks:
        out = out & c
    return out


def rejected_responses(responses: DataFrame) -> DataFrame:
    """Responses whose value arrays do not all match their time axis, with the lengths found."""
    r = distinct_responses(responses).withColumn("steps", step_count())
    return r.where(~_accepted(F.col("steps"))).select(
        "seq",
        "location_id",
        "steps",
        *[F.size(F.col(a)).cast("int").alias(name) for name, a in LENGTH_COLUMNS.items()],
    )


def utc_instant(epoch_seconds: Column) -> Column:
    """A UTC wall-clock TIMESTAMP_NTZ for epoch seconds, independent of the session zone."""
    return F.timestamp_add("SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def expand_daily_series(responses: DataFrame) -> DataFrame:
    """One row per accepted response and step, stamped with the site's local wall-clock time.

    Steps are fixed-second offsets from ``start_s``; a window that crosses a
    clock change can give two steps on one local date, and both are kept.
    Null and NaN elements pass through unchanged.
    """
    r = distinct_responses(responses).withColumn("_n", step_count())
    r = r.where(_accepted(F.col("_n")))
    exploded = r.select(
        "seq",
        "location_id",
        "timezone",
        "start_s",
        "interval_s",
        *VALUE_ARRAYS.values(),
        F.posexplode("weather_code").alias("step", "_code"),
    )
    instant = F.col("start_s") + F.col("step").cast("long") * F.col("interval_s").cast("long")
    return exploded.select(
        "seq",
        F.col("step").cast("int").alias("step"),
        "location_id",
        F.convert_timezone(F.lit("UTC"), F.col("timezone"), utc_instant(instant)).alias("local_time"),
        F.col("_code").alias("weather_code"),
        *[F.get(F.col(src), F.col("step")).alias(name) for name, src in VALUE_ARRAYS.items() if name != "weather_code"],
    )


def _no_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def to_measure(c: Column) -> Column:
    """Round half-even to hundredths as DECIMAL(5,2); NaN, null and overflow become null."""
    return F.bround(_no_nan(c), 2).try_cast("decimal(5,2)")


def to_code(c: Column) -> Column:
    """Weather code truncated toward zero; NaN, null and overflow become null."""
    return _no_nan(c).try_cast("bigint")


def normalize_forecast(steps: DataFrame) -> DataFrame:
    """Type expanded steps as forecast rows: local date, integer code, rounded measures."""
    return steps.select(
        "seq",
        "step",
        "location_id",
        F.to_date("local_time").alias("forecast_date"),
        to_code(F.col("weather_code")).alias("weather_code_id"),
        to_measure(F.col("temp_max")).alias("temp_max_f"),
        to_measure(F.col("temp_min")).alias("temp_min_f"),
        to_measure(F.col("humidity")).alias("humidity_avg_pct"),
        to_measure(F.col("precip_prob")).alias("precipitation_prob_pct"),
    )


def forecast_rows(responses: DataFrame) -> DataFrame:
    """Expanded and typed rows of every accepted response (before de-duplication)."""
    return normalize_forecast(expand_daily_series(responses))


class DedupeReport:
    """Row counts seen by ``dedupe_keep_first``, filled in when its result is computed.

    Counting rides on the job that uses the result (``DataFrame.observe``), so
    reporting the dropped rows costs no extra pass over the data.
    """

    def __init__(self) -> None:
        tag = uuid.uuid4().hex[:8]
        self.before = Observation(f"dedupe_in_{tag}")
        self.after = Observation(f"dedupe_out_{tag}")

    @property
    def dropped(self) -> int:
        return int(self.before.get["rows"]) - int(self.after.get["rows"])


def dedupe_keep_first(rows: DataFrame, report: DedupeReport | None = None) -> DataFrame:
    """One row per (location_id, forecast_date): the lowest seq, then the lowest step.

    Landing order is ``seq``, not the fetch time, so a late response loses to one
    that landed earlier.  ``min`` over a struct led by (seq, step) is a hash
    aggregate with map-side combine, cheaper than a window over every row.
    """
    keys = ["location_id", "forecast_date"]
    if report is not None:
        rows = rows.observe(report.before, F.count(F.lit(1)).alias("rows"))
    out = (
        rows.groupBy(*keys)
        .agg(F.min(F.struct("seq", "step", *FORECAST_COLUMNS)).alias("_f"))
        .select(
            F.col("_f.seq").alias("seq"),
            F.col("_f.step").alias("step"),
            *keys,
            *[F.col(f"_f.{c}").alias(c) for c in FORECAST_COLUMNS],
        )
    )
    if report is not None:
        out = out.observe(report.after, F.count(F.lit(1)).alias("rows"))
    return out


def forecast_batch(responses: DataFrame, report: DedupeReport | None = None) -> DataFrame:
    """The typed forecast batch: one row per site and local date, first landing wins."""
    kept = dedupe_keep_first(forecast_rows(responses), report)
    return kept.select("location_id", "forecast_date", "seq", *FORECAST_COLUMNS)


def resolve_places(responses: DataFrame, locations_now: DataFrame) -> DataFrame:
    """The stored site id of each (city, state) that the responses name: the lowest that matches exactly.

    ``matches`` counts the candidates; a place without any, or with a null name, has a null id.
    """
    named = responses.select("city", "state").distinct()
    sites = locations_now.select(F.col("city").alias("_city"), F.col("state").alias("_state"), "location_id")
    found = named.join(sites, (F.col("city") == F.col("_city")) & (F.col("state") == F.col("_state")), "left")
    return found.groupBy("city", "state").agg(
        F.min("location_id").alias("location_id"),
        F.count("location_id").cast("long").alias("matches"),
    )


def repeated_dates(rows: DataFrame) -> DataFrame:
    """Steps whose local date already occurs at an earlier step of the same response.

    Grouping by (seq, date) keeps each group to the few steps of one response.
    """
    firsts = rows.groupBy("seq", "forecast_date").agg(F.min("step").alias("first_step"))
    return (
        rows.join(firsts, ["seq", "forecast_date"])
        .where(F.col("step") > F.col("first_step"))
        .select("seq", "step", "location_id", "forecast_date", "first_step")
    )
