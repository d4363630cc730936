"""A compact index of the stored history: which site and day each part of a table covers, and its highest id.

A load has to know which days are stored and where new ids start.  Both come from
here instead of the history itself: one row per site and day, where the
assessments hold one per warehouse and cargo pair.  Every finished append is
indexed on its own, once, from its own rows.  A load that stopped before it got
there leaves an append without an index, which the next reader adds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frostline.sources import schemas
from frostline.sources.tables import TableStore, path_exists, read_text, write_text

DAYS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("forecast_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("last_id", T.LongType()),
])


def _indexed(store: TableStore, name: str) -> list[tuple[str, int]]:
    """The index folder and the highest id of each part of the table; missing ones are added first."""
    found = []
    for part in store.parts(name):
        home = f"{store.root}/{name}/days/{part.replace('/', '-').replace('=', '-')}"
        if not path_exists(store.spark, f"{home}/current"):
            folder = f"{home}/{uuid.uuid4().hex}"
            top = Observation()
            store.read(name, parts=[part]).groupBy("location_id", "forecast_date").agg(
                F.count(F.lit(1)).alias("rows"), F.max(schemas.FACT_IDS[name]).alias("last_id")
            ).observe(top, F.max("last_id").alias("id")).write.parquet(folder)
            write_text(store.spark, f"{home}/current", f"{folder}\n{top.get['id'] or 0}")
        folder, top = read_text(store.spark, f"{home}/current").split("\n")
        found.append((folder, int(top)))
    return found


def stored_days(store: TableStore, name: str) -> DataFrame:
    """Site, day and number of rows of everything stored; a day that several appends share has several rows."""
    folders = [folder for folder, _ in _indexed(store, name)]
    if not folders:
        return store.spark.createDataFrame([], DAYS)
    return store.spark.read.schema(DAYS).parquet(*folders)


def last_id(store: TableStore, name: str) -> int:
    """The highest id stored so far, 0 for an empty table; reads one number per part."""
    return max((top for _, top in _indexed(store, name)), default=0)
