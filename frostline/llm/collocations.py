"""Phrases whose words occur together more often than chance has it, counted inside a parse of the corpus.

The words between two punctuation marks are cut into chunks wherever a window of ``WINDOW`` words hashes to a
trigger, so equal passages give equal chunks wherever they stand.  Each chunk runs to the end of the next
trigger window: neighbours overlap by that window, and a phrase that starts in it counts in the later chunk
only.  The distinct chunks with their frequencies stand for the whole corpus, and what repeats is counted once.

Counting runs over that dictionary twice.  The first pass adds up single words and pairs in hashed buckets; a
phrase can only be frequent where all its pairs fall into full buckets, and only such phrases are spelt out and
counted exactly in the second.  A bucket shared by chance costs work but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.storage import stored

LONGEST = 5
#: Words of a trigger window: what a phrase can reach past its first word.
WINDOW = LONGEST - 1
#: One window in this many is a trigger.
TRIGGER = 16
#: Bytes of text parsed at a time, whatever the size of a batch.
BLOCK = 2**23
#: Buckets of the first pass: a bit each is sent to every task, 128 MB at most.
MAX_BUCKETS = 2**30
#: Rank bands that each language is cut into before its best phrases are merged.
BANDS = 64

CHUNKS = "lang string, chunk string, ends boolean, uses long"


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``BLOCK`` bytes of ``column``; a longer text has a slice of its own."""
    for batch in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        cuts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(sizes // BLOCK)) + 1, [len(batch)]])).astype(int)
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def split_all(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """The non-empty parts of all texts in order, and the position of the text each comes from."""
    parts = pc.split_pattern_regex(texts, pattern)
    source, parts = pc.list_parent_indices(parts).to_numpy(), pc.list_flatten(parts)
    filled = pc.greater(pc.binary_length(parts), 0)
    return parts.filter(filled), source[filled.to_numpy(zero_copy_only=False)]


def hashes(words: pa.Array, seeds: np.ndarray | int = 0) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    coded = words.dictionary_encode()
    return pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()] + seeds


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash from two, in order."""
    both = (first * np.uint64(0x9E3779B97F4A7C15) ^ (second + np.uint64(0x7F4A7C15))) * np.uint64(0xBF58476D1CE4E5B9)
    return both ^ (both >> np.uint64(31))


def chunk_bounds(words: pa.Array, piece: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each chunk, and whether it ends its piece."""
    total = len(words)
    starts = np.flatnonzero(np.diff(piece, prepend=-1))
    ends = np.append(starts[1:], total)
    hashed = window = hashes(words)
    for ahead in range(1, WINDOW):
        window = mixed(window, np.append(hashed[ahead:], np.zeros(min(ahead, total), np.uint64))[:total])
    trigger = window % np.uint64(TRIGGER) == 0
    # A window counts only where it lies within its piece and leaves words before and after it.
    piece_end = np.repeat(ends, ends - starts)
    trigger &= np.arange(total) + WINDOW < piece_end
    trigger[starts] = True
    first = np.flatnonzero(trigger)
    last = np.isin(np.append(first[1:], total), ends)
    return first, np.where(last, piece_end[first], np.append(first[1:], total) + WINDOW), last


def spelt(words: pa.Array, first: np.ndarray, end: np.ndarray) -> pa.Array:
    """The words from ``first`` to ``end`` of each span, joined by spaces."""
    lengths = end - first
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    taken = words.take(pa.array(np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], lengths)))
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), taken), " ")


def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts to chunks, equal ones of a block added up."""
    for batch in blocks(batches, "text"):
        pieces, row = split_all(pc.ascii_lower(batch["text"]), r"[.,;:!?\x0A-\x0D]")
        words, piece = split_all(pieces, r"[\x20\x09]")
        if len(words):
            first, end, last = chunk_bounds(words, piece)
            lang = batch["lang"].take(pa.array(row[piece[first]]))
            chunks = pa.table({"lang": lang, "chunk": spelt(words, first, end), "ends": last})
            counted = chunks.group_by(["lang", "chunk", "ends"]).aggregate([([], "count_all")])
            yield from counted.rename_columns(["lang", "chunk", "ends", "uses"]).combine_chunks().to_batches()


class Chunks:
    """The words of a block of chunks, with what is needed to count the phrases that start in each."""

    def __init__(self, block: pa.RecordBatch):
        self.lang = block["lang"]
        self.words, chunk = split_all(block["chunk"], " ")
        size = np.bincount(chunk, minlength=len(block))
        end = np.cumsum(size)[chunk]
        ends = block["ends"].to_numpy(zero_copy_only=False)
        self.chunk = chunk
        self.uses = block["uses"].to_numpy()[chunk]
        self.left = end - np.arange(len(chunk))
        #: Whether a phrase that starts at the word counts here rather than in the next chunk.
        self.counts = ends[chunk] | (self.left > WINDOW)
        seeds = hashes(self.lang.cast(pa.string()))[chunk]
        self.single = hashes(self.words, seeds)
        self.pair = mixed(self.single, np.append(self.single[1:], np.zeros(min(1, len(chunk)), np.uint64)))


def bucket_counts(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "chunk"):
            c = Chunks(block)
            pairs = c.counts & (c.left > 1)
            bucket = np.concatenate([c.single[c.counts], c.pair[pairs]]) % np.uint64(buckets)
            found, place = np.unique(bucket, return_inverse=True)
            uses = np.bincount(place, np.concatenate([c.uses[c.counts], c.uses[pairs]]), len(found))
            yield pa.RecordBatch.from_pydict({"bucket": found.astype(np.int32), "uses": uses.astype(np.int64)})

    return count


def phrase_counts(full: np.ndarray, buckets: int):
    """Spell out and count the phrases whose words and pairs all lie in full buckets."""

    def is_full(hashed: np.ndarray) -> np.ndarray:
        bucket = hashed % np.uint64(buckets)
        return (full[bucket >> np.uint64(3)] >> (bucket & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "chunk"):
            c = Chunks(block)
            word = c.words.dictionary_encode()
            word, spelling = word.indices.to_numpy().astype(np.int64), word.dictionary
            lang = c.lang.dictionary_encode()
            code = lang.indices.to_numpy().astype(np.int64)[c.chunk]
            pair = is_full(c.pair) & (c.left > 1)
            start = np.flatnonzero(c.counts & is_full(c.single))
            code = code[start]
            for length in range(1, LONGEST + 1):
                if length > 1:
                    going_on = pair[start + length - 2]
                    start, code = start[going_on], code[going_on]
                if not len(start):
                    break
                # Phrases of this length get numbers of their own, from those of the phrase before and the last word.
                _, example, code = np.unique(code * len(spelling) + word[start + length - 1], return_index=True, return_inverse=True)
                uses = np.bincount(code, c.uses[start]).astype(np.int64)
                at = start[example]
                yield pa.RecordBatch.from_pydict({
                    "lang": c.lang.take(pa.array(c.chunk[at])),
                    "phrase": spelt(c.words, at, at + length),
                    "words": np.full(len(at), length, np.int32),
                    "uses": uses,
                })

    return count


def frequent_phrases(dictionary: DataFrame, total: int, at_least: int) -> DataFrame:
    """All phrases of up to ``LONGEST`` words that occur ``at_least`` times in a language: ``lang, phrase, words, uses``."""
    buckets = min(MAX_BUCKETS, max(2**16, 1 << total.bit_length()))
    counted = dictionary.select("lang", "chunk", "ends", "uses").mapInArrow(bucket_counts(buckets), "bucket int, uses long")
    filled = counted.groupBy("bucket").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= at_least)
    # One row per 64 buckets at most: the size of the bit field, whatever the size of the corpus.
    bits = filled.groupBy(F.floor(F.col("bucket") / 64).alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, bucket % 64)")).alias("bits")).toArrow()
    field = np.zeros(buckets // 64, np.int64)
    field[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    full = dictionary.sparkSession.sparkContext.broadcast(field.view(np.uint8))
    count = lambda batches: phrase_counts(full.value, buckets)(batches)
    spelt_out = dictionary.mapInArrow(count, "lang string, phrase string, words int, uses long")
    return spelt_out.groupBy("lang", "phrase", "words").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= at_least)


def collocations(docs: DataFrame, at_least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to five words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``n`` all words of the language, ``l`` and ``r`` the two parts of its weakest cut;
    the score is ``floor(1000 * a * n / (l * r))`` there.  A phrase inside a longer one that occurs as often is
    left out.  Order: score, then ``a``, both descending, then phrase.

    A-Z are lower-cased, phrases end at ``. , ; : ! ?`` and line ends, words at spaces and tabs.  A null ``lang``
    counts as ``und``; null and empty texts hold no words, and an empty table gives an empty result.  Repeated
    rows count as often as they occur; columns other than ``text`` and ``lang`` are ignored.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    dictionary = stored(rows.mapInArrow(parse, CHUNKS).groupBy("lang", "chunk", "ends").agg(F.sum("uses").alias("uses")), "chunks")
    words = F.size(F.split("chunk", " ")) - F.when(F.col("ends"), 0).otherwise(WINDOW)
    totals = stored(dictionary.groupBy("lang").agg(F.sum(words * F.col("uses")).alias("n")), "corpus-words")
    total = totals.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = stored(frequent_phrases(dictionary, total, at_least), "frequent-phrases")

    phrases = frequent.where("words > 1").withColumnRenamed("uses", "a")
    parts = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(parts, start, length), " ")
    part_uses = lambda name, uses: frequent.select("lang", F.col("phrase").alias(name), F.col("uses").alias(uses))
    cuts = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .select("*", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
        .join(part_uses("head", "l"), ["lang", "head"])
        .join(part_uses("tail", "r"), ["lang", "tail"])
        .join(totals, "lang")
        # Whole decimals of 38 digits: the products pass 64 bits.
        .withColumn("score", F.expr("(1000BD * cast(a as decimal(16, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(16, 0)) * cast(r as decimal(16, 0)))"))
    )
    scored = (
        cuts.groupBy("lang", "phrase", "words", "a", "n")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "n", "cut.score")
    )
    inner = (
        phrases.where("words > 2")
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("words") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)))
        .select("lang", part(F.col("start"), F.col("size")).alias("phrase"), "a")
        .distinct()
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    band = F.pmod(F.xxhash64("phrase"), F.lit(BANDS))
    ahead = (
        scored.join(inner, ["lang", "phrase", "a"], "left_anti")
        .withColumn("band", band)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "band").orderBy(*order)))
        .where(F.col("rank") <= best)
    )
    ranked = ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
