"""Language identification by compression: the language whose dictionary shortens a text most."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Distinct texts per language that a dictionary is made from, and characters taken from each, in so many pieces.
SAMPLE_DOCS = 200
SAMPLE_CHARS = 600
SAMPLE_PIECES = 6
#: Parts of a language that are ranked on their own first.
HASH_GROUPS = 32
#: Bytes compressed at a time, so that a long text is judged by the dictionary and not by itself.
BLOCK = 2048
LEVEL = 3
#: Share by which the best size must undercut the next for a prediction to count as certain.
MIN_MARGIN = 0.02


_OTHER = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """The text in lower case with everything between its words put as one space."""
    return _OTHER.sub(" ", text.lower())


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A raw-content dictionary for each ``lang`` of the labelled documents.

    Learned from a bounded sample: the ``SAMPLE_DOCS`` distinct texts of each language that come first by
    their hash, and up to ``SAMPLE_CHARS`` characters of each, in pieces spread over its whole length.
    Rows without a language or text are left out.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", F.xxhash64("text").alias("text_hash"), "text")
    chosen = known.select("lang", "text_hash", F.pmod("text_hash", F.lit(HASH_GROUPS)).alias("group")).distinct()
    # First within groups of a language, so that a task sees few rows of one that fills the corpus.
    for keys in (["lang", "group"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy("text_hash")
        chosen = chosen.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCS).drop("n")
    size = SAMPLE_CHARS // SAMPLE_PIECES
    starts = [F.floor((F.length("text") - size) * i / (SAMPLE_PIECES - 1)).cast("int") + 1 for i in range(SAMPLE_PIECES)]
    pieces = F.concat_ws(" ", *(F.substring("text", start, size) for start in starts))
    part = F.when(F.length("text") <= SAMPLE_CHARS, F.col("text")).otherwise(pieces)
    # At most SAMPLE_DOCS hashes a language: sent to the texts, which then need no shuffle.
    sample = known.join(F.broadcast(chosen), ["lang", "text_hash"], "left_semi").groupBy("lang", "text_hash").agg(F.min(part).alias("text"))
    rows = sample.orderBy("lang", "text_hash").collect()
    texts: dict[str, list[str]] = {}
    for row in rows:
        texts.setdefault(row["lang"], []).append(letters(row["text"]))
    return {lang: " ".join(parts).encode() for lang, parts in texts.items()}


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``certain`` for each document.

    Texts are reduced to lower-case words and compressed in blocks with every dictionary.  ``score`` is the
    share by which the smallest total undercuts the next (0 to 1); below ``MIN_MARGIN`` the result is
    not ``certain``.  A null text, or one without any letter, is ``und`` with score 0; equal sizes go
    to the language first in the alphabet.  Every row gives a row, repeated ones too.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang = {}
        for lang, content in sorted(dictionaries.items()):
            data = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            data.precompute_compress(level=LEVEL)
            by_lang[lang] = zstandard.ZstdCompressor(dict_data=data, write_content_size=False).compress

        def judge(text: str | None) -> tuple[str, float]:
            if not by_lang or not text or not any(map(str.isalpha, text)):
                return "und", 0.0
            data = letters(text).encode()
            blocks = [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]
            sizes = sorted((sum(len(compress(b)) for b in blocks), lang) for lang, compress in by_lang.items())
            return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0

        for batch in batches:
            judged = [judge(t.as_py()) for t in batch["text"]]
            scores = [s for _, s in judged]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x for x, _ in judged], pa.string()), pa.array(scores, pa.float64()), pa.array([s >= MIN_MARGIN for s in scores], pa.bool_())],
                ["doc_id", "lang_pred", "score", "certain"],
            )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, lang_pred string, score double, certain boolean"
    return docs.select("doc_id", "text").mapInArrow(predict, schema)
