"""The corpus jobs over a tables folder, each with production parameters and one row per document."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.llm import (
    byte_bpe,
    collocations,
    exact_dedup,
    fill_in_middle,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    quality_ranking,
    quality_rules,
    secret_scan,
    vector_search,
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_file(path: str) -> bytes:
    """The content of a vocabulary file; only the driver reads it."""
    with open(path, "rb") as file:
        return file.read()


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which identical text stays and how many rows share it."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents")).withColumnRenamed("digest", "text_sha256")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the secrets found by pattern, and all spans with those found by randomness."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s.kind != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(F.encode(secret_scan.describe_spans(known), "UTF-8"), 256).alias("base_sha256"),
        secret_scan.describe_spans(F.col("spans")).alias("spans"),
    )


def shared_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """For each document, its lines, how many of them other documents keep, and the text that is left."""
    cut = line_dedup.drop_shared_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode(text, "UTF-8"), 256).alias("kept_sha256"))


def languages_by_compression(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from four fifths of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, root, "documents")
    found = language_id.identify_languages(docs, language_id.learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode each document with the multilingual byte-level vocabulary and decode it again."""
    ranks = read_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(read_table(spark, root, "documents").select("doc_id", "text"), ranks)
    digests = encoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids"
    )
    return byte_bpe.decode_documents(digests, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics, token measures and verdict of each document."""
    model = read_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return quality_rules.judge_quality(read_table(spark, root, "documents"), model)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for each document, learned from three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, root, "documents")
    ranking = quality_ranking.learn_ranking(docs, read_table(spark, root, "labels").where(~held_out))
    scored = quality_ranking.score_quality(docs, ranking)
    predicted = (F.col("score") >= quality_ranking.CUT).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut and packed into sequences of 1024 tokens beside its lexical neighbours."""
    ranks = read_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    pieces = packing.pack_documents(read_table(spark, root, "documents"), ranks)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For each document, the group of texts that share 80 percent of their two-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), size=2, percent=80)


def phrases_by_language(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.collocations(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector, the five others with the highest inner product."""
    found = vector_search.highest_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def fill_in_middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """A fill-in-the-middle example of each document, and the text restored from it."""
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return fill_in_middle.fill_in_middle(read_table(spark, root, "documents")).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(fill_in_middle.restored_text(F.col("form"), F.col("output"))).alias("restored_sha256"),
    )
