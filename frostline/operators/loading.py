"""Incremental loading: append-only forecast history and its assessments.

A (site, date) is written once and never revised; a day counts as assessed as
soon as it has any assessment, so a rerun finishes an interrupted load and a
second run over the same input adds nothing.  New surrogate ids are distinct
and lie above every stored one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


DAY = ["location_id", "forecast_date"]


def within_batch_dates(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored rows restricted to the batch's date range, so the history scan is bounded.

    The bounds are scalar subqueries; the filter reaches the Parquet scan and
    skips row groups (or date partitions) outside the batch.
    """
    bounds = batch.agg(F.min("forecast_date").alias("lo"), F.max("forecast_date").alias("hi"))
    lo = bounds.select("lo").scalar()
    hi = bounds.select("hi").scalar()
    return stored.where(F.col("forecast_date").between(lo, hi))


def new_forecast_days(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose (site, date) is not stored yet; stored days keep their values."""
    known = within_batch_dates(stored, batch).select(*DAY)
    return batch.join(known, DAY, "left_anti")


def with_next_ids(rows: DataFrame, last: int, id_column: str) -> DataFrame:
    """Give rows distinct ids above ``last``, in the task that writes them: no count, sort or second pass.

    Ids of one write lie 2 ** 33 apart from task to task, so they leave gaps; a write
    of a thousand tasks uses up a millionth of the range of a long.
    """
    return rows.withColumn(id_column, F.lit(last + 1) + F.monotonically_increasing_id())


def unassessed_forecasts(forecasts: DataFrame, assessed: DataFrame) -> DataFrame:
    """Forecast days with no assessment at all (a partly graded day counts as done).

    Both sides need only site and date; ``assessed`` may be the assessments or an index of their days.
    """
    return forecasts.join(assessed.select(*DAY), DAY, "left_anti")
