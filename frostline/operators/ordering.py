"""Numbering rows in a global order without gathering them in one task.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task.  Here the rows are range-partitioned and sorted by Spark, each
row gets its index inside its (ordered) partition, and a tiny table of
per-partition counts turns that into a global position.  The sorted, tagged
rows are checkpointed to the session's shared checkpoint folder first, so the
counts and the positions come from the very same materialised rows even if
tasks are retried or executors lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.sources.tables import shared_work_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def number_rows(df: DataFrame, order: list[Column] | None, name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, 3 ... following ``order``, which must be a total order.

    With ``order`` None the rows are numbered densely in whatever order they
    already sit, which skips the range sort (sampling job and shuffle) when
    only distinct consecutive numbers are needed, as for new surrogate ids.
    """
    shared_work_dir(df.sparkSession)
    ordered = df.orderBy(*order) if order else df
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    row = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted data, so this single-task window is tiny.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + row + 1).cast("long"))
        .drop("_part", "_offset", "_mid")
    )
