"""Datasets behind the three dashboard pages.

Every dataset is a function of the reporting views and the page's filters,
returning one lazy plan.  "Today" is the latest forecast date of the rows in
scope, one date for all sites, found by a global aggregate and used as a
scalar subquery: Spark evaluates it once and filters with the value, so no
join is needed to apply it.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions import risk
from frostline.operators.ordering import number_rows
from frostline.operators.scoring import shuffle_partitions
from frostline.operators.views import LEVEL_COUNT_COLUMNS, with_full_grades, with_short_grades


def _given(values: Sequence | None) -> bool:
    return values is not None and len(values) > 0


def filter_assessments(
    view: DataFrame,
    date_start: date | str | None = None,
    date_end: date | str | None = None,
    levels: Sequence[str] | None = None,
    warehouses: Sequence[str] | None = None,
    cargo: Sequence[str] | None = None,
    bodies: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of the assessment view matching every given filter (missing or empty: no filter).

    Text compares exactly: case, spaces and Unicode form all matter.
    """
    cond: Column = F.lit(True)
    if date_start is not None:
        cond = cond & (F.col("forecast_date") >= F.lit(date_start).cast("date"))
    if date_end is not None:
        cond = cond & (F.col("forecast_date") <= F.lit(date_end).cast("date"))
    for column, values in (
        ("risk_level", levels),
        ("warehouse_name", warehouses),
        ("cargo_name", cargo),
        ("regulatory_body", bodies),
    ):
        if _given(values):
            cond = cond & F.col(column).isin(list(values))
    return view.where(cond)


def filter_dates(df: DataFrame, date_start=None, date_end=None) -> DataFrame:
    return filter_assessments(df, date_start, date_end)


def anchor_day(df: DataFrame) -> Column:
    """The latest forecast_date in ``df`` (null when empty), as a scalar subquery."""
    return df.agg(F.max("forecast_date")).scalar()


def at_day(df: DataFrame, anchor: Column) -> DataFrame:
    """Rows of ``df`` on the anchor day; no rows when there is no anchor."""
    return df.where(F.col("forecast_date") == anchor)


def latest_day(rows: DataFrame) -> DataFrame:
    """The rows of the latest forecast date among them (never the clock date)."""
    return at_day(rows, anchor_day(rows))


def _per_level(df: DataFrame, keys: list[str], counts: dict[str, str]) -> DataFrame:
    """Unpivot count columns into (keys..., risk_level, assessments)."""
    pairs = F.array(*[F.struct(F.lit(lvl).alias("risk_level"), F.col(c).cast("long").alias("assessments"))
                      for c, lvl in counts.items()])
    return df.select(*keys, F.explode(pairs).alias("_l")).select(*keys, "_l.risk_level", "_l.assessments")


# -- executive page --------------------------------------------------------

def level_counts(view: DataFrame, date_start=None, date_end=None, levels=None) -> DataFrame:
    """The filtered rows counted per site, day and level: all that the executive page needs of them."""
    rows = filter_assessments(view, date_start, date_end, levels)
    return rows.groupBy("location_id", "forecast_date", "risk_level").agg(F.count(F.lit(1)).alias("n"))


def headline_kpis(view: DataFrame, kpis: DataFrame, date_start=None, date_end=None, levels=None) -> DataFrame:
    """Per site: today's weather, worst filtered level, share elevated and assessment count.

    Today comes from the executive view within the dates (the level filter does
    not move it).  Figures at today use the site's filtered rows at that date;
    the count spans every filtered date.
    """
    return headline_figures(level_counts(view, date_start, date_end, levels), filter_dates(kpis, date_start, date_end))


def headline_figures(counts: DataFrame, days: DataFrame) -> DataFrame:
    """``headline_kpis`` from ``level_counts`` and the executive view within the dates."""
    anchor = anchor_day(days)
    sites = days.select("location_id").distinct()
    weather = at_day(days, anchor).select(
        "location_id",
        risk.rounded("temp_max_f", 1).alias("temp_max_f"),
        risk.rounded("humidity_avg_pct", 0).alias("humidity_pct"),
        risk.rounded("precipitation_prob_pct", 0).alias("precip_pct"),
        "weather_icon",
        "weather_description",
    )
    today_rows = at_day(counts, anchor).groupBy("location_id").agg(
        F.max(risk.score("risk_level")).alias("_worst"),
        F.sum(F.when(F.col("risk_level").isin(risk.ELEVATED), F.col("n")).otherwise(0)).alias("_elevated"),
        F.sum("n").alias("_n"),
    )
    totals = counts.groupBy("location_id").agg(F.sum("n").alias("total_assessments"))
    return (
        sites.join(weather, "location_id", "left")
        .join(today_rows, "location_id", "left")
        .join(totals, "location_id", "left")
        .select(
            "location_id",
            anchor.alias("today"),
            "temp_max_f",
            "humidity_pct",
            "precip_pct",
            "weather_icon",
            "weather_description",
            F.coalesce(risk.label("_worst"), F.lit("N/A")).alias("worst_risk_level"),
            F.coalesce(F.bround(F.col("_elevated") * 100.0 / F.col("_n"), 0), F.lit(0)).cast("int").alias(
                "elevated_pct"
            ),
            F.coalesce("total_assessments", F.lit(0)).cast("long").alias("total_assessments"),
        )
    )


def risk_timeline(kpis: DataFrame, date_start=None, date_end=None) -> DataFrame:
    """Per site and day within the dates, the count at each level but Unknown."""
    days = filter_dates(kpis, date_start, date_end)
    return _per_level(days, ["location_id", "forecast_date"], LEVEL_COUNT_COLUMNS)


SPLIT_ORDER = [risk.VERY_HIGH, risk.HIGH, risk.MODERATE, risk.LOW, risk.UNKNOWN]


def risk_split(view: DataFrame, kpis: DataFrame, date_start=None, date_end=None, levels=None) -> DataFrame:
    """Per site, today's filtered rows over all five labels, most severe first, with shares."""
    return split_figures(level_counts(view, date_start, date_end, levels), filter_dates(kpis, date_start, date_end))


def split_figures(counts: DataFrame, days: DataFrame) -> DataFrame:
    """``risk_split`` from ``level_counts`` and the executive view within the dates."""
    per_site = at_day(counts, anchor_day(days)).groupBy("location_id").agg(
        F.sum("n").alias("_total"),
        *[F.sum(F.when(F.col("risk_level") == lvl, F.col("n")).otherwise(0)).alias(f"_c{i}") for i, lvl in enumerate(SPLIT_ORDER)],
    )
    entries = F.array(*[
        F.struct(F.lit(lvl).alias("risk_level"), F.lit(i + 1).alias("severity_rank"), F.col(f"_c{i}").alias("n"))
        for i, lvl in enumerate(SPLIT_ORDER)
    ])
    return per_site.select("location_id", "_total", F.explode(entries).alias("_e")).select(
        "location_id",
        F.col("_e.risk_level").alias("risk_level"),
        F.col("_e.severity_rank").cast("int").alias("severity_rank"),
        F.col("_e.n").cast("long").alias("assessments"),
        (F.col("_e.n") / F.col("_total")).cast("double").alias("share"),
    )


def weather_strip(view: DataFrame, kpis: DataFrame, date_start=None, date_end=None, levels=None) -> DataFrame:
    """Per site and day: weather, rounded measures and the worst filtered level (Low when none)."""
    return strip_figures(level_counts(view, date_start, date_end, levels), filter_dates(kpis, date_start, date_end))


def strip_figures(counts: DataFrame, days: DataFrame) -> DataFrame:
    """``weather_strip`` from ``level_counts`` and the executive view within the dates."""
    per_day = counts.groupBy("location_id", "forecast_date").agg(
        F.max(risk.score("risk_level")).alias("_worst"), F.sum("n").alias("assessments")
    )
    return days.join(per_day, ["location_id", "forecast_date"], "left").select(
        "location_id",
        "forecast_date",
        "weather_icon",
        "weather_description",
        risk.rounded("temp_max_f", 1).alias("temp_max_f"),
        risk.rounded("humidity_avg_pct", 0).alias("humidity_pct"),
        risk.rounded("precipitation_prob_pct", 0).alias("precip_pct"),
        F.coalesce(risk.label("_worst"), F.lit(risk.LOW)).alias("day_risk_level"),
        F.coalesce("assessments", F.lit(0)).cast("long").alias("assessments"),
    )


# -- warehouse page --------------------------------------------------------

def risk_matrix(view: DataFrame, warehouses=None, levels=None, buckets: int | None = None) -> DataFrame:
    """Today's warehouse-name by cargo-name grid with each cell's first label and its score.

    The grid is every warehouse name crossed with every cargo name of today's
    rows.  Cargo names come from a small fixed dimension, so they are repeated
    once per hash bucket of the warehouse names and met through an equi-join on
    the bucket; empty cells get an empty label and score 0.
    """
    buckets = buckets or shuffle_partitions(view.sparkSession)
    rows = latest_day(filter_assessments(view, warehouses=warehouses, levels=levels))
    cells = rows.groupBy("warehouse_name", "cargo_name").agg(F.min_by("risk_level", "risk_id").alias("_level"))
    names = rows.select("warehouse_name").distinct().withColumn(
        "_b", F.pmod(F.xxhash64("warehouse_name"), F.lit(buckets))
    )
    cargo = rows.select("cargo_name").distinct().withColumn(
        "_b", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long")))
    )
    grid = names.join(cargo, "_b").drop("_b")
    joined = grid.join(
        cells.withColumnRenamed("warehouse_name", "_w").withColumnRenamed("cargo_name", "_c"),
        F.col("warehouse_name").eqNullSafe(F.col("_w")) & F.col("cargo_name").eqNullSafe(F.col("_c")),
        "left",
    )
    return joined.select(
        "warehouse_name",
        "cargo_name",
        F.coalesce("_level", F.lit("")).alias("risk_level"),
        F.when(F.col("_w").isNull() & F.col("_c").isNull() & F.col("_level").isNull(), F.lit(0))
        .otherwise(risk.score("_level"))
        .cast("int")
        .alias("risk_score"),
    )


def risk_matrix_wide(matrix: DataFrame, cargo_names: Sequence[str]) -> DataFrame:
    """The matrix as one row per warehouse name and one score column per cargo name.

    The cargo names are passed in (they come from the small cargo dimension),
    so the pivot needs no extra job to find them and its width is bounded by
    the caller; the long form from ``risk_matrix`` is the one that scales.
    """
    names = list(cargo_names)
    wide = matrix.groupBy("warehouse_name").pivot("cargo_name", names).agg(F.first("risk_score"))

    def quoted(name: str) -> Column:
        return F.col("`" + name.replace("`", "``") + "`")

    return wide.select("warehouse_name", *[F.coalesce(quoted(n), F.lit(0)).alias(n) for n in names])


def warehouse_risk_counts(view: DataFrame, summary: DataFrame, warehouses=None, levels=None) -> DataFrame:
    """Level counts per warehouse name at today, or at every date when the filters leave no rows.

    Counts come from the warehouse summary and ignore the level filter.
    """
    anchor = anchor_day(filter_assessments(view, warehouses=warehouses, levels=levels))
    chosen = filter_assessments(summary, warehouses=warehouses)
    in_scope = chosen.where(F.col("forecast_date") == F.coalesce(anchor, F.col("forecast_date")))
    return _per_level(in_scope, ["forecast_date", "warehouse_name"], LEVEL_COUNT_COLUMNS)


def threshold_proximity(view: DataFrame, warehouses=None, levels=None) -> DataFrame:
    """Today's distinct (cargo, forecast max temperature, cargo's current safe maximum)."""
    rows = latest_day(filter_assessments(view, warehouses=warehouses, levels=levels))
    return rows.select("cargo_name", "actual_temp", "cargo_temp_threshold").distinct()


def severity_order() -> list[Column]:
    return [risk.score("risk_level").desc(), F.col("risk_id").asc()]


def action_list(view: DataFrame, warehouses=None, levels=None) -> DataFrame:
    """Today's Moderate-or-worse rows with their advice, most severe first, numbered."""
    rows = latest_day(filter_assessments(view, warehouses=warehouses, levels=levels))
    elevated = rows.where(risk.score("risk_level") >= 2).select(
        "risk_id",
        "warehouse_name",
        "cargo_name",
        "risk_level",
        "temp_risk",
        "humidity_risk",
        "precip_risk",
        "recommended_action",
    )
    numbered = number_rows(elevated, severity_order())
    return numbered.select(
        "risk_id",
        "position",
        "warehouse_name",
        "cargo_name",
        "risk_level",
        "temp_risk",
        "humidity_risk",
        "precip_risk",
        "recommended_action",
    )


# -- cargo page ------------------------------------------------------------

def cargo_days(view: DataFrame, cargo=None, bodies=None, levels=None) -> DataFrame:
    """The filtered rows summed up per day, cargo name and precipitation level."""
    rows = filter_assessments(view, cargo=cargo, bodies=bodies, levels=levels)
    return rows.groupBy("forecast_date", "cargo_name", "precip_risk").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(risk.score("risk_level")).alias("max_risk_score"),
        F.sum("actual_precip_prob").alias("precip_prob"),
        F.count("actual_precip_prob").alias("n_precip_prob"),
    )


#: What ``cargo_days`` and the order of ``assessment_detail`` need of the filtered rows.
CARGO_ROW_COLUMNS = ["risk_id", "forecast_date", "cargo_name", "precip_risk", "risk_level", "actual_precip_prob"]


def cargo_risk_history(view: DataFrame, cargo=None, bodies=None, levels=None) -> DataFrame:
    """Highest score per date and cargo name over the filtered rows."""
    return history_figures(cargo_days(view, cargo, bodies, levels))


def history_figures(days: DataFrame) -> DataFrame:
    """``cargo_risk_history`` from ``cargo_days``."""
    return days.groupBy("forecast_date", "cargo_name").agg(F.max("max_risk_score").alias("max_risk_score"))


DRIVERS = {"Temp Risk": "temp_risk", "Humidity Risk": "humidity_risk"}


def risk_drivers(view: DataFrame, cargo=None, bodies=None, levels=None) -> DataFrame:
    """Per cargo name, today's rows elevated by temperature and by humidity (zero counts absent)."""
    rows = latest_day(filter_assessments(view, cargo=cargo, bodies=bodies, levels=levels))
    counts = rows.groupBy("cargo_name").agg(
        *[F.count_if(F.col(c).isin(risk.ELEVATED)).alias(f"_{c}") for c in DRIVERS.values()]
    )
    entries = F.array(*[F.struct(F.lit(d).alias("driver"), F.col(f"_{c}").alias("n")) for d, c in DRIVERS.items()])
    return (
        counts.select("cargo_name", F.explode(entries).alias("_d"))
        .select("cargo_name", F.col("_d.driver").alias("driver"), F.col("_d.n").cast("long").alias("assessments"))
        .where(F.col("assessments") > 0)
    )


def precipitation_by_day(view: DataFrame, cargo=None, bodies=None, levels=None) -> DataFrame:
    """Per date: mean precipitation probability and the most common band (ties: first label)."""
    return precipitation_figures(cargo_days(view, cargo, bodies, levels))


def precipitation_figures(days: DataFrame) -> DataFrame:
    """``precipitation_by_day`` from ``cargo_days``."""
    bands = days.groupBy("forecast_date", "precip_risk").agg(*[F.sum(c).alias(c) for c in ("n", "precip_prob", "n_precip_prob")])
    most_common_first = F.when(F.col("precip_risk").isNotNull(), F.struct(-F.col("n"), "precip_risk"))
    return bands.groupBy("forecast_date").agg(
        F.try_divide(F.sum("precip_prob").cast("double"), F.sum("n_precip_prob")).alias("mean_precip_prob"),
        F.min_by("precip_risk", most_common_first).alias("precip_risk"),
    )


def exposure_points(view: DataFrame, cargo=None, bodies=None, levels=None) -> DataFrame:
    """Today's distinct (cargo, actual temperature, actual humidity, score, label)."""
    rows = latest_day(filter_assessments(view, cargo=cargo, bodies=bodies, levels=levels))
    return rows.select(
        "cargo_name",
        "actual_temp",
        "actual_humidity",
        risk.score("risk_level").alias("risk_score"),
        "risk_level",
    ).distinct()


PAGE_SIZE = 15
#: A page that ends within so many rows is found without numbering all of them.
TOP_ROWS = 10_000

DETAIL_COLUMNS = [
    "risk_id",
    "position",
    "forecast_date",
    "warehouse_name",
    "cargo_name",
    "regulatory_body",
    "actual_temp",
    "actual_humidity",
    "actual_precip_prob",
    "temp_risk",
    "humidity_risk",
    "precip_risk",
    "risk_level",
]


def _numbered_by_severity(rows: DataFrame) -> DataFrame:
    """All rows numbered in ``severity_order``; sorted and checkpointed with scores for labels, which are shorter."""
    order = [F.coalesce("_risk_level", F.lit(0)).desc(), F.col("risk_id").asc()]
    return with_full_grades(number_rows(with_short_grades(rows), order)).select(*DETAIL_COLUMNS)


def assessment_detail(view: DataFrame, cargo=None, bodies=None, levels=None, page: int | None = None) -> DataFrame:
    """Filtered rows, most severe first and numbered; one page of fifteen when ``page`` is given.

    Without a page every row is numbered (a distributed sort, see
    ``number_rows``).  For a page that ends within the first ``TOP_ROWS`` rows
    Spark keeps the best rows of each task and merges them, and only those are
    numbered: one pass over the data and no full sort.  A later page is cut
    from the distributed numbering, so that no task gathers all rows before it.
    """
    if page is not None and page < 0:
        raise ValueError(f"page numbers start at 0, got {page}")
    rows = filter_assessments(view, cargo=cargo, bodies=bodies, levels=levels).select(
        *[c for c in DETAIL_COLUMNS if c != "position"]
    )
    if page is None:
        return _numbered_by_severity(rows)
    first, last = PAGE_SIZE * page + 1, PAGE_SIZE * (page + 1)
    if last > TOP_ROWS:
        return _numbered_by_severity(rows).where(F.col("position").between(first, last))
    top = rows.orderBy(*severity_order()).limit(last)
    # This window sees at most TOP_ROWS rows.
    numbered = top.withColumn("position", F.row_number().over(Window.orderBy(*severity_order())).cast("long"))
    return numbered.where(F.col("position") >= first).select(*DETAIL_COLUMNS)


def ids_to_page(rows: DataFrame, page: int | None) -> DataFrame | None:
    """The ids of the filtered ``rows`` up to the end of a page; None when that takes more than ``TOP_ROWS`` of them."""
    if page is None or not 0 < PAGE_SIZE * (page + 1) <= TOP_ROWS:
        return None
    return rows.orderBy(*severity_order()).limit(PAGE_SIZE * (page + 1)).select("risk_id")


FILTER_OPTIONS = ["forecast_date", "warehouse_name", "cargo_name", "regulatory_body"]


def filter_options(view: DataFrame) -> DataFrame:
    """Each filter's distinct non-null values, numbered in ascending order per option."""
    entries = F.array(*[F.struct(F.lit(o).alias("option"), F.col(o).cast("string").alias("value"))
                        for o in FILTER_OPTIONS])
    values = (
        view.select(F.explode(entries).alias("_o"))
        .select("_o.option", "_o.value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    numbered = number_rows(values, [F.col("option").asc(), F.col("value").asc()], "_pos")
    firsts = numbered.groupBy("option").agg(F.min("_pos").alias("_first"))
    return numbered.join(F.broadcast(firsts), "option").select(
        "option", "value", (F.col("_pos") - F.col("_first") + 1).cast("long").alias("sort_order")
    )
