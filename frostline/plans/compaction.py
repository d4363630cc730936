"""Merging the small appends of the stored history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.sources import schemas
from frostline.sources.tables import TableStore


def compact_history(store: TableStore) -> DataFrame:
    """Merge the appends of both history tables and report what the merged versions hold, by table and date.

    Output: ``table_name, forecast_date, rows, sites, first_id, last_id``.  Loads and
    readers may go on meanwhile (see ``TableStore.merge``).
    """
    reports = []
    for name, id_column in schemas.FACT_IDS.items():
        per_site = store.merge(name).groupBy("forecast_date", "location_id").agg(
            F.count(F.lit(1)).alias("rows"), F.min(id_column).alias("first_id"), F.max(id_column).alias("last_id")
        )
        reports.append(per_site.groupBy("forecast_date").agg(
            F.sum("rows").alias("rows"), F.count("location_id").alias("sites"), F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
        ).select(F.lit(name).alias("table_name"), "forecast_date", "rows", "sites", "first_id", "last_id"))
    return reduce(DataFrame.unionByName, reports)
