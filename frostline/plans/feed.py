"""Jobs over the landed forecast feed: expansion, typing and feed audits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import audits, ingest
from frostline.plans.loads import record_counts
from frostline.plans.model import Model
from frostline.sources.tables import TableStore, shared_work_dir

log = logging.getLogger(__name__)


def expand_daily_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per landed response and forecast step, in the site's local time."""
    return ingest.expand_daily_series(Model(spark, root).responses)


def normalize_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each expanded step typed as a forecast row."""
    return Model(spark, root).forecast_rows


def dedupe_keep_first(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """One forecast row per site and date, the first in landing order; reports how many rows were dropped.

    The result is computed once, into a checkpoint; the counts ride on that job.  They are
    logged and go to ``loads.job_counts`` of ``store`` (a fresh one unless given).
    """
    shared_work_dir(spark)
    report = ingest.DedupeReport()
    kept = ingest.dedupe_keep_first(Model(spark, root).forecast_rows, report).checkpoint()
    record_counts(store or TableStore.fresh(spark, root), "dedupe_keep_first", dropped=report.dropped)
    log.info("forecast rows: %d dropped for an earlier one of the same site and date", report.dropped)
    return kept


def resolve_location(spark: SparkSession, root: str) -> DataFrame:
    """The stored site id for each (city, state) named in the landed responses.

    Matching is exact; the lowest matching current site id wins and ``matches``
    counts the candidates.  An unmatched pair has a null id and is logged as a critical finding.
    """
    shared_work_dir(spark)
    m = Model(spark, root)
    resolved = ingest.resolve_places(m.responses, m.locations_now).checkpoint()
    if unmatched := resolved.where("matches = 0").count():
        log.critical("places: %d named in the feed match no stored site", unmatched)
    return resolved


def forecast_revision_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each site's forecast for a day changed between its first and last landed response."""
    return audits.forecast_revision_drift(Model(spark, root).forecast_rows)


def forecast_lead_error(spark: SparkSession, root: str) -> DataFrame:
    """Per site and days ahead, the mean miss of early forecasts against the same-day one."""
    return audits.forecast_lead_error(Model(spark, root).forecast_rows)


def stored_forecast_staleness(spark: SparkSession, root: str) -> DataFrame:
    """Each stored forecast day beside the most recently landed value for it."""
    m = Model(spark, root)
    return audits.stored_forecast_staleness(m.forecasts, m.forecast_rows)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Responses landed more than a day after their fetch and the site days they still add."""
    m = Model(spark, root)
    return audits.late_arrivals(m.responses, m.forecast_rows)


def forecast_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Days missing from each site's stored history and whether the feed could fill them."""
    m = Model(spark, root)
    return audits.forecast_gaps(m.forecasts, m.forecast_rows)
