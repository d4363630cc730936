"""Quality rules: word statistics and tokeniser fertility, judged by bands per language.

A public vocabulary with byte fallback tells how ordinary a text is: characters per token, the share
of tokens that are single fallback bytes, and the entropy of its tokens.  Each language's own
documents set the bands outside of which a text is rejected; the fewer there are, the more the bands of its
script count.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.llm.byte_bpe import segments
from frostline.llm.rows import chosen_rows, text_hash
from frostline.llm.storage import stored
from frostline.operators.scoring import shuffle_partitions

#: Base rules: a text needs this many words, and no more than this percentage of them repeated.
MIN_WORDS = 10
MAX_REPEATED = 20
#: Words in a window that counts as repeated.
WINDOW = 5

#: Tokens over which entropy is measured at a time, so that it does not depend on the text's length.
ENTROPY_TOKENS = 128
#: Texts with fewer tokens set no band where there are longer ones.
MIN_TOKENS = 64
#: As many texts of a language as its script's quartiles weigh when the two are averaged.
SCRIPT_WEIGHT = 50
#: A band reaches this many interquartile ranges beyond the quartiles; wider for short texts.
REACH = 3.0
FULL_TOKENS = 512
#: The least reach for each measure, so that texts much alike do not narrow a band to themselves.
MIN_REACH = {"chars_per_token": 0.3, "fallback_share": 0.03, "entropy": 0.3}

WORD_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW`` words that occur at least twice, the first one included."""
    if len(words) <= WINDOW:
        return 0
    codes = single = pd.factorize(np.array(words, dtype=object))[0].astype(np.int64)
    for _ in range(WINDOW - 1):
        codes = pd.factorize(codes[:-1] * (len(words) + 1) + single[len(single) - len(codes) + 1 :])[0].astype(np.int64)
    twice = np.bincount(codes)[codes] > 1
    inside = np.zeros(len(words) + 1, dtype=np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(inside, starts, 1)
    np.add.at(inside, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(inside)))


def word_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of a text."""
    data = text.encode()
    words = data.split()
    spaces = sum(data.count(c) for c in b" \t\n\r\v\f")
    lines = [x for x in data.split(b"\n") if x.strip()]
    symbols = sum(data.count(c) for c in b"#*$%&|<>")
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), repeated_words(words)


@lru_cache(1 << 16)
def _script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def main_script(text: str) -> str:
    """The script of most letters of a text, as Unicode names it; ``LATIN`` when there are none."""
    if text.isascii():
        return "LATIN"
    scripts = Counter()
    for char, n in Counter(text).items():
        if char.isalpha():
            scripts[_script(char)] += n
    return min(scripts, key=lambda s: (-scripts[s], s), default="LATIN")


def token_entropy(ids: np.ndarray) -> float:
    """Mean entropy in bits of the tokens within consecutive windows of ``ENTROPY_TOKENS``."""
    size = min(ENTROPY_TOKENS, len(ids))
    if not size:
        return 0.0
    windows = np.sort(ids[: len(ids) // size * size].reshape(-1, size), axis=1)
    starts = np.ones(windows.shape, dtype=bool)
    starts[:, 1:] = windows[:, 1:] != windows[:, :-1]
    runs = np.diff(np.append(np.flatnonzero(starts), windows.size)).astype(float)
    return float(np.log2(size) - (runs * np.log2(runs)).sum() / windows.size)


def measure(docs: DataFrame, model: bytes) -> DataFrame:
    """Word statistics and token measures of every document, with its language and script."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # a vocabulary file, under 1 MB
    schema = (
        f"doc_id {dict(docs.dtypes)['doc_id']}, lang string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, n_tokens long, chars_per_token double, fallback_share double, entropy double, script string"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        is_byte = np.array([vocabulary.is_byte(i) for i in range(vocabulary.vocab_size())])

        def tokens(text: str) -> tuple[int, float, float, float]:
            parts = [np.array(vocabulary.encode(part), dtype=np.int32) for part in segments(text)]
            ids = np.concatenate(parts) if parts else np.empty(0, np.int32)
            n = max(1, len(ids))
            return len(ids), len(text) / n, float(np.count_nonzero(is_byte[ids])) / n, token_entropy(ids)

        for batch in batches:
            texts = (t.as_py() or "" for t in batch["text"])
            rows = [(*word_statistics(t), *tokens(t), main_script(t)) for t in texts]
            columns = list(zip(*rows, strict=True)) if rows else [()] * 10
            kinds = [pa.int64()] * 6 + [pa.float64()] * 3 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], batch["text_hash"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                [part.split()[0] for part in schema.split(", ")],
            )

    return docs.select("doc_id", "lang", text_hash().alias("text_hash"), "text").mapInArrow(run, schema)


def judge_quality(docs: DataFrame, model: bytes) -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed`` is true for fewer than ``MIN_WORDS`` words or more than ``MAX_REPEATED`` percent
    repeated ones.  ``kept`` is false then, or when a token measure leaves the band of the document's
    ``lang``: characters per token on either side, fallback share above, entropy below.  Bands come
    from quartiles over distinct texts: those of the language averaged with those of the script that most of
    its texts are in, which weigh as much as ``SCRIPT_WEIGHT`` texts.  ``model`` is the content of a
    sentencepiece model with byte fallback.

    A null text counts as empty and fails; documents without a language share one band.  Every row
    gives a row, repeated ones too, and an empty table gives none.
    """
    measured = stored(measure(docs, model), "quality-measures")
    # A copy for as many tasks as there can be, since a few languages hold most documents.
    copies = shuffle_partitions(docs.sparkSession)
    bands = language_bands(measured).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    def outside(name: str, value: Column, low: bool, high: bool) -> Column:
        first, third = F.col(f"quartiles.{name}")[0], F.col(f"quartiles.{name}")[1]
        # Measures of short texts vary more, with the root of their length.
        reach = F.greatest(REACH * (third - first), F.lit(MIN_REACH[name])) * F.sqrt(F.greatest(F.lit(1.0), FULL_TOKENS / F.greatest("n_tokens", F.lit(1))))
        below, above = value < first - reach, value > third + reach
        return below | above if low and high else below if low else above

    unusual = (
        outside("chars_per_token", F.col("chars_per_token"), True, True)
        | outside("fallback_share", F.col("fallback_share"), False, True)
        | outside("entropy", missing_entropy(), False, True)
    )
    return (
        measured.withColumns({"band": F.coalesce("lang", F.lit("")), "copy": F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(copies)).cast("int")})
        .join(bands, ["band", "copy"], "left")
        .withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(unusual, F.lit(False)))
        .select("doc_id", *WORD_COUNTS, "base_failed", "kept", "n_tokens", *MIN_REACH, "text_hash")
    )


def language_bands(measured: DataFrame) -> DataFrame:
    """The ``quartiles`` of each measure that the texts of a language (``band``) are held against."""
    long = F.col("n_tokens") >= MIN_TOKENS
    values = {name: F.col(name) for name in MIN_REACH} | {"entropy": missing_entropy()}

    def quartiles(value: Column) -> Column:
        of = lambda x: F.percentile_approx(x, [0.25, 0.75], 1000)
        return F.coalesce(of(F.when(long, value)), of(value))

    every = F.struct(*(quartiles(value).alias(name) for name, value in values.items())).alias("quartiles")
    # Copies count once: they say nothing about how much the texts of a language vary.
    good = measured.where(~base_failed()).select(F.coalesce("lang", F.lit("")).alias("band"), "script", "text_hash", "n_tokens", *MIN_REACH)
    languages = good.distinct().groupBy("band").agg(F.count(F.when(long, 1)).alias("n"), F.mode("script", True).alias("script"), every)
    scripts = good.drop("band").distinct().groupBy("script").agg(every).withColumnRenamed("quartiles", "of_script")
    share = F.col("n") / (F.col("n") + SCRIPT_WEIGHT)

    def averaged(name: str) -> Column:
        return F.zip_with(f"quartiles.{name}", f"of_script.{name}", lambda own, wide: share * own + (1 - share) * wide).alias(name)

    return languages.join(scripts, "script").select("band", F.struct(*map(averaged, values)).alias("quartiles"))


def missing_entropy() -> Column:
    """What the entropy lacks to that of as many different tokens, which a short text cannot exceed."""
    return F.log2(F.greatest(F.lit(1), F.least("n_tokens", F.lit(ENTROPY_TOKENS)))) - F.col("entropy")


def base_failed():
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def keep_good_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """The documents that pass the quality rules, all columns unchanged."""
    return chosen_rows(docs, judge_quality(docs, model).where("kept"))
