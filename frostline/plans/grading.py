"""Grading jobs and grade audits over a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import audits, diversion, loading, outlook, scoring
from frostline.plans.model import Model


def classify_exceedance(spark: SparkSession, root: str) -> DataFrame:
    """Every stored forecast day graded against every current cargo type's maxima."""
    m = Model(spark, root)
    return scoring.classify_exceedance(m.forecasts, m.cargo_now)


def classify_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Each stored forecast day's precipitation probability banded into a level."""
    return scoring.classify_precipitation(Model(spark, root).forecasts)


def regrade(m: Model) -> DataFrame:
    return scoring.build_assessments(m.forecasts, m.pairs, m.cargo_now, scoring.action_texts(m.assessments))


def build_assessments(spark: SparkSession, root: str) -> DataFrame:
    """Every stored forecast day graded for each valid warehouse-cargo pair of its site."""
    return regrade(Model(spark, root))


def cold_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Every stored day's minimum graded against the minimum of each cargo stored at its site."""
    m = Model(spark, root)
    return scoring.cold_exposure(m.forecasts, m.pairs, m.cargo_now)


def revised_risk_levels(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse-cargo pairs whose level changes under the latest landed forecast."""
    m = Model(spark, root)
    return audits.revised_risk_levels(m.forecasts, m.forecast_rows, m.pairs, m.cargo_now)


def unassessed_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Stored forecast days without any assessment, which a rerun grades."""
    m = Model(spark, root)
    return loading.unassessed_forecasts(m.forecasts, m.assessments).select(
        "forecast_id", "location_id", "forecast_date"
    )


def stale_grades(spark: SparkSession, root: str) -> DataFrame:
    """Stored assessments whose labels differ from a regrade under the current limits."""
    m = Model(spark, root)
    return audits.stale_grades(m.assessments, regrade(m))


def partial_day_audit(spark: SparkSession, root: str) -> DataFrame:
    """Assessed site days whose graded pairs differ from what the current bridge expects."""
    m = Model(spark, root)
    return audits.partial_day_audit(m.forecasts, m.assessments, m.pairs)


def site_day_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Per site and day, stored grades at each level, keyed by site."""
    return audits.site_day_exposure(Model(spark, root).assessments)


def pair_risk_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive days each warehouse-cargo pair spent at High or worse."""
    return audits.pair_risk_streaks(Model(spark, root).assessments)


def site_weekly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per site and week, stored grades per level and the share elevated."""
    return audits.site_weekly_rollup(Model(spark, root).assessments)


def threshold_headroom(spark: SparkSession, root: str) -> DataFrame:
    """Per cargo type and day, the smallest margin between forecast and limit across its sites."""
    m = Model(spark, root)
    return audits.threshold_headroom(m.forecasts, m.pairs, m.cargo_now)


def site_forecast_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per site, the share of its stored span with a forecast and the share of stored days fully graded."""
    m = Model(spark, root)
    return audits.site_forecast_coverage(m.forecasts, m.assessments, m.pairs)


def exceedance_outlook(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each coming day exceeds the limits of each cargo stored at its site."""
    m = Model(spark, root)
    return outlook.exceedance_outlook(m.forecast_rows, m.responses, m.pairs, m.cargo_now)


def diversion_sites(spark: SparkSession, root: str) -> DataFrame:
    """For cargo at Very High at a site, the nearest other site that stores it at Low that day."""
    m = Model(spark, root)
    return diversion.diversion_sites(m.forecasts, m.pairs, m.cargo_now, m.locations_now)
