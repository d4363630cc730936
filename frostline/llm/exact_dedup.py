"""Exact deduplication of documents that survives one text making up much of the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.rows import chosen_once
from frostline.llm.storage import stored


def sha256_hex(text: Column) -> Column:
    return F.sha2(F.encode(text, "UTF-8"), 256)


def text_groups(keyed: DataFrame, salts: int) -> DataFrame:
    """One row per distinct (digest, text): the largest doc_id and the number of rows.

    Rows are combined three times, and each time the full text is part of the grouping key, so
    two texts that share a digest never merge: within each input partition, then per salt, then
    over the at most ``salts`` winners of each text.  The salt is the input partition's number, so
    the first combination already leaves one row per text and partition.
    """
    salted = (
        keyed.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "text", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    return salted.groupBy("digest", "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def exact_duplicates(
    docs: DataFrame, salts: int = 16, digest: Callable[[Column], Column] = sha256_hex
) -> DataFrame:
    """Group documents with identical text and keep the one with the largest ``doc_id``.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.
    A null text counts as empty.  A ``doc_id`` on several rows with the same text counts once per
    row and each row is returned.  A null ``doc_id`` is smaller than any other.  An empty table gives
    an empty result; other columns are ignored.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))
    groups = text_groups(keyed, salts)
    winners = stored(groups.select("digest", "keep_id", "group_size"), "exact-groups")
    on = ["digest"]
    if not winners.groupBy("digest").count().where("count > 1").isEmpty():
        # Different texts share a digest: attach the documents by digest and text instead.
        winners, on = groups, ["digest", "text"]
    return keyed.join(winners, on).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def drop_exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """The documents without their exact copies, all columns unchanged; each text stays on one row."""
    kept = exact_duplicates(docs, salts, lambda text: F.xxhash64(text)).where("kept")
    return chosen_once(docs, kept.select("doc_id", F.col("digest").alias("text_hash")))
