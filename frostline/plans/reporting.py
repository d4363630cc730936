"""Reporting views and dashboard datasets over a source folder.

Each function takes a session and the folder holding the tables, plus the
dashboard's optional filters, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.operators import dashboard
from frostline.plans.model import Model
from frostline.sources.tables import TableStore


# -- views ------------------------------------------------------------------

def vw_daily_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each stored forecast day with its weather description, icon, category, severity and colour."""
    return Model(spark, root).daily


def vw_risk_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Each stored assessment with warehouse, cargo, current limits, forecast actuals and weather."""
    return Model(spark, root).risk_view


def vw_warehouse_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per date and warehouse name: cargo types stored, level counts and the worst level."""
    return Model(spark, root).summary


def vw_executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Per site and forecast day: weather and assessment counts per level; unassessed days show zeros."""
    return Model(spark, root).kpis


# -- filters ----------------------------------------------------------------

def filter_assessments(spark: SparkSession, root: str, date_start=None, date_end=None, levels=None,
                       warehouses=None, cargo=None, bodies=None) -> DataFrame:
    """Assessment rows for a dashboard, by dates, levels, warehouses, cargo and regulatory bodies."""
    view = Model(spark, root).risk_view
    return dashboard.filter_assessments(view, date_start, date_end, levels, warehouses, cargo, bodies)


def latest_day(spark: SparkSession, root: str, **filters) -> DataFrame:
    """The filtered assessment rows of the latest forecast date ("today")."""
    return dashboard.latest_day(filter_assessments(spark, root, **filters))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    """The values each dashboard filter offers, numbered in ascending order."""
    return dashboard.filter_options(Model(spark, root).risk_view)


# -- executive page -----------------------------------------------------------

def headline_kpis(spark: SparkSession, root: str, date_start=None, date_end=None, levels=None) -> DataFrame:
    """Executive headline per site: today's weather, worst level, share elevated, assessment count."""
    m = Model(spark, root)
    return dashboard.headline_kpis(m.risk_view, m.kpis, date_start, date_end, levels)


def risk_timeline(spark: SparkSession, root: str, date_start=None, date_end=None) -> DataFrame:
    """Daily count of assessments at each level per site, for the stacked timeline."""
    return dashboard.risk_timeline(Model(spark, root).kpis, date_start, date_end)


def risk_split(spark: SparkSession, root: str, date_start=None, date_end=None, levels=None) -> DataFrame:
    """Per site, today's assessments over all five levels with their shares."""
    m = Model(spark, root)
    return dashboard.risk_split(m.risk_view, m.kpis, date_start, date_end, levels)


def weather_strip(spark: SparkSession, root: str, date_start=None, date_end=None, levels=None) -> DataFrame:
    """Per site and day: weather, rounded measures and the worst filtered level."""
    m = Model(spark, root)
    return dashboard.weather_strip(m.risk_view, m.kpis, date_start, date_end, levels)


# -- warehouse page -----------------------------------------------------------

def risk_matrix(spark: SparkSession, root: str, warehouses=None, levels=None) -> DataFrame:
    """Today's warehouse by cargo grid with each cell's level and score."""
    return dashboard.risk_matrix(Model(spark, root).risk_view, warehouses, levels)


def warehouse_risk_counts(spark: SparkSession, root: str, warehouses=None, levels=None) -> DataFrame:
    """Level counts per warehouse name for today, from the warehouse summary."""
    m = Model(spark, root)
    return dashboard.warehouse_risk_counts(m.risk_view, m.summary, warehouses, levels)


def threshold_proximity(spark: SparkSession, root: str, warehouses=None, levels=None) -> DataFrame:
    """Today's forecast maximum beside each cargo's current safe maximum."""
    return dashboard.threshold_proximity(Model(spark, root).risk_view, warehouses, levels)


def action_list(spark: SparkSession, root: str, warehouses=None, levels=None) -> DataFrame:
    """Today's Moderate-or-worse assessments with their actions, most severe first."""
    return dashboard.action_list(Model(spark, root).risk_view, warehouses, levels)


# -- cargo page ---------------------------------------------------------------

def cargo_risk_history(spark: SparkSession, root: str, cargo=None, bodies=None, levels=None) -> DataFrame:
    """Highest risk score per date and cargo name."""
    return dashboard.cargo_risk_history(Model(spark, root).risk_view, cargo, bodies, levels)


def risk_drivers(spark: SparkSession, root: str, cargo=None, bodies=None, levels=None) -> DataFrame:
    """Per cargo name, today's assessments elevated by temperature and by humidity."""
    return dashboard.risk_drivers(Model(spark, root).risk_view, cargo, bodies, levels)


def precipitation_by_day(spark: SparkSession, root: str, cargo=None, bodies=None, levels=None) -> DataFrame:
    """Per date, mean precipitation probability and the most common precipitation level."""
    return dashboard.precipitation_by_day(Model(spark, root).risk_view, cargo, bodies, levels)


def exposure_points(spark: SparkSession, root: str, cargo=None, bodies=None, levels=None) -> DataFrame:
    """Today's distinct cargo exposure points with level and score."""
    return dashboard.exposure_points(Model(spark, root).risk_view, cargo, bodies, levels)


def assessment_detail(spark: SparkSession, root: str, cargo=None, bodies=None, levels=None,
                      page: int | None = None) -> DataFrame:
    """Filtered assessment detail, most severe first; one page of fifteen when asked."""
    return dashboard.assessment_detail(Model(spark, root).risk_view, cargo, bodies, levels, page)


# -- page refreshes -----------------------------------------------------------

def _as_payload(datasets: dict[str, DataFrame]) -> DataFrame:
    """One long DataFrame: (dataset, row as JSON), the shape a page refresh ships to a client."""
    parts = [df.select(F.lit(name).alias("dataset"), F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in datasets.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def executive_datasets(m: Model, date_start=None, date_end=None, levels=None) -> dict[str, DataFrame]:
    """Reads the assessments twice: for the days with their totals, and for the filtered counts."""
    kept = TableStore.fresh(m.spark)
    days = kept.replace("days", dashboard.filter_dates(m.kpis, date_start, date_end))
    counts = kept.replace("level_counts", dashboard.level_counts(m.risk_view, date_start, date_end, levels))
    return {
        "headline_kpis": dashboard.headline_figures(counts, days),
        "risk_timeline": dashboard.risk_timeline(days),
        "risk_split": dashboard.split_figures(counts, days),
        "weather_strip": dashboard.strip_figures(counts, days),
    }


def warehouse_datasets(m: Model, warehouses=None, levels=None) -> dict[str, DataFrame]:
    """Reads the assessments for the latest day among the filtered rows, and then that day's alone."""
    today = dashboard.filter_assessments(m.risk_view, warehouses=warehouses, levels=levels).agg(F.max("forecast_date")).first()[0]
    day = m.at_day(today)
    # Without any filtered row the counts cover every date.
    summary = m.summary if today is None else day.summary
    return {
        "risk_matrix": dashboard.risk_matrix(day.risk_view, warehouses, levels),
        "warehouse_risk_counts": dashboard.warehouse_risk_counts(day.risk_view, summary, warehouses, levels),
        "threshold_proximity": dashboard.threshold_proximity(day.risk_view, warehouses, levels),
        "action_list": dashboard.action_list(day.risk_view, warehouses, levels),
    }


def cargo_datasets(m: Model, cargo=None, bodies=None, levels=None, page: int | None = 0) -> dict[str, DataFrame]:
    """Joins all assessments once, with few columns; then only the latest day's and those up to the page's end.

    A page too late for that, or all pages at once, take the whole view for the detail table.
    """
    kept = TableStore.fresh(m.spark)
    filtered = dashboard.filter_assessments(m.risk_view, cargo=cargo, bodies=bodies, levels=levels)
    rows = kept.replace("cargo_rows", filtered.select(*dashboard.CARGO_ROW_COLUMNS))
    days = kept.replace("cargo_days", dashboard.cargo_days(rows))
    today = m.at_day(days.agg(F.max("forecast_date")).first()[0]).risk_view
    ids = dashboard.ids_to_page(rows, page)
    listed = m.risk_view if ids is None else m.with_ids(ids).risk_view
    return {
        "cargo_risk_history": dashboard.history_figures(days),
        "risk_drivers": dashboard.risk_drivers(today, cargo, bodies, levels),
        "precipitation_by_day": dashboard.precipitation_figures(days),
        "exposure_points": dashboard.exposure_points(today, cargo, bodies, levels),
        "assessment_detail": dashboard.assessment_detail(listed, cargo, bodies, levels, page),
    }


def executive_page(spark: SparkSession, root: str, date_start=None, date_end=None, levels=None) -> DataFrame:
    """Executive dashboard refresh: headline, timeline, today's split and weather strip."""
    return _as_payload(executive_datasets(Model(spark, root), date_start, date_end, levels))


def warehouse_page(spark: SparkSession, root: str, warehouses=None, levels=None) -> DataFrame:
    """Warehouse dashboard refresh: matrix, per-warehouse counts, proximity and action list."""
    return _as_payload(warehouse_datasets(Model(spark, root), warehouses, levels))


def cargo_page(spark: SparkSession, root: str, cargo=None, bodies=None, levels=None, page: int | None = 0) -> DataFrame:
    """Cargo dashboard refresh: history, drivers, precipitation, exposure and one detail page."""
    return _as_payload(cargo_datasets(Model(spark, root), cargo, bodies, levels, page))
