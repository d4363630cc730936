"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which ``run`` writes as Parquet and
reads again as the next stage's input.  All but the last keep the columns of ``documents``.
Vocabulary files are read from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import line_dedup, near_dedup, packing, quality_rules, secret_scan
from frostline.llm.queries import read_file, read_table
from frostline.llm.storage import stored


def _vocabulary(name: str) -> bytes:
    return read_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents with ``n_chars``, where they have it, brought in line with their changed texts."""
    if "n_chars" not in columns:
        return docs.select(columns)
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(columns)


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the word statistics or look unlike their language to a tokeniser."""
    return quality_rules.keep_good_documents(docs, _vocabulary("piece_bpe_32k.model"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that three or more documents share in one of them only."""
    return _recounted(line_dedup.drop_shared_lines(docs, counted=False), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by 80 percent of common two-word shingles.

    One changed word breaks two of them, but five of the usual five-word ones, which miss most edited copies.
    """
    return near_dedup.drop_near_duplicates(docs, size=2, percent=80)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in the place of credentials, keys and random strings."""
    return _recounted(secret_scan.redact_secrets(docs), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1024 tokens beside similar ones."""
    return packing.pack_documents(docs, _vocabulary("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality_rules", reject_poor_documents),
    ("line_dedup", drop_shared_lines),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
