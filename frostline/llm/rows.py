"""Telling rows apart by ``doc_id`` and text, so that null and repeated ids do no harm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.storage import stored


def text_hash() -> Column:
    """A hash of ``text`` that is only ever compared between rows of one ``doc_id``; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def _same_row(docs: DataFrame, other: DataFrame) -> tuple[DataFrame, Column]:
    other = other.select(F.col("doc_id").alias("__doc_id"), F.col("text_hash").alias("__text_hash"))
    return other, docs["doc_id"].eqNullSafe(F.col("__doc_id")) & (text_hash() == F.col("__text_hash"))


def chosen_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` (null included) and ``text_hash`` are in ``chosen``."""
    other, same = _same_row(docs, chosen)
    return docs.join(other, same, "left_semi")


def chosen_once(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Like ``chosen_rows``, but of rows with equal ``doc_id`` and text only one stays."""
    chosen = stored(chosen.select("doc_id", "text_hash"), "chosen-rows")
    repeated = chosen.groupBy("doc_id", "text_hash").count().where("count > 1")
    rows = chosen_rows(docs, chosen)
    if repeated.isEmpty():
        return rows
    other, same = _same_row(docs, repeated)
    one_each = chosen_rows(docs, repeated).withColumn("__text", F.coalesce("text", F.lit(""))).dropDuplicates(["doc_id", "__text"])
    return rows.join(other, same, "left_anti").unionByName(one_each.drop("__text"))
