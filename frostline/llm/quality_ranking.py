"""A document quality score learned from preferences between pairs (Bradley-Terry)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents and preference pairs that the model is learned from.
SAMPLE_DOCS = 20_000
PAIRS = 200_000
RIDGE = 1e-3
#: The score that marks the threshold between wanted and unwanted documents.
CUT = 0.7

_GROUPS = {"letters": b"abcdefghijklmnopqrstuvwxyz", "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:", "marks": b"!?\"'()-", "signs": b"#$%&*+/<=>@[\\]^_`{|}~"}
FEATURES = ("length", *_GROUPS, "word_length", "distinct", "stutter", "repeated_lines", "compression")


def features(text: str, compress) -> list[float]:
    """How a text looks: its length, kinds of characters, words, repetition and compressibility."""
    data = text.encode()
    words, lines = data.split(), data.split(b"\n")
    size, n = max(1, len(data)), max(1, len(words))
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return [
        np.log1p(len(words)),
        *(counts[list(group)].sum() / size for group in _GROUPS.values()),
        np.log1p(size / n),
        np.log(len(set(words)) + 1) / np.log(n + 1),
        sum(map(eq, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        len(compress(data)) / (size + 20),
    ]


@dataclass
class Ranking:
    """Weights over standardised features and the raw score that ``CUT`` stands for."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        raw = (rows - self.mean) / self.spread @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(raw + np.log(CUT / (1 - CUT)), -30, 30)))


def fit(rows: np.ndarray, good: np.ndarray) -> Ranking:
    """Learn from pairs of a good and a bad document that the good one scores higher.

    The loss is logistic in the difference of the two feature rows.  The threshold is the quantile of
    all scores that leaves out the share of documents marked bad.
    """
    mean, spread = rows.mean(0), rows.std(0) + 1e-9
    scaled, random = (rows - mean) / spread, np.random.default_rng(0)
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    weights = np.zeros(rows.shape[1])
    if not len(better) or not len(worse):
        return Ranking(mean, spread, weights, 0.0)
    pairs = scaled[random.choice(better, PAIRS)] - scaled[random.choice(worse, PAIRS)]
    for _ in range(30):
        wrong = 1 / (1 + np.exp(np.clip(pairs @ weights, -30, 30)))
        gradient = pairs.T @ wrong / PAIRS - RIDGE * weights
        curvature = (pairs * (wrong * (1 - wrong))[:, None]).T @ pairs / PAIRS + RIDGE * np.eye(len(weights))
        weights = weights + np.linalg.solve(curvature, gradient)
    return Ranking(mean, spread, weights, float(np.quantile(scaled @ weights, np.mean(~good))))


def _with_features(docs: DataFrame, name: str, kind: str, convert) -> DataFrame:
    schema = docs.drop("text").withColumn(name, F.lit(None).cast(kind)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            rows = np.array([features(t.as_py() or "", compress) for t in batch["text"]]).reshape(-1, len(FEATURES))
            values = pa.array(convert(rows), pa.list_(pa.float64()) if kind.startswith("array") else pa.float64())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in schema.names[:-1]), values], schema.names)

    return docs.mapInArrow(run, schema)


def learn_ranking(docs: DataFrame, labels: DataFrame) -> Ranking:
    """Learn a ranking from documents whose ``labels.quality`` is 0 or 1.

    The ``SAMPLE_DOCS`` labelled documents that come first by a hash of their id are used.
    """
    sample = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
    rows = _with_features(labelled, "features", "array<double>", lambda rows: list(rows)).orderBy("doc_id").collect()
    table = np.array([r["features"] for r in rows], dtype=float).reshape(-1, len(FEATURES))
    if not len(table):
        return Ranking(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(len(FEATURES)), 0.0)
    return fit(table, np.array([r["quality"] == 1 for r in rows]))


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, wanted from ``CUT`` on) of every document.

    Scores depend on the text alone.  A null text scores like an empty one; every row gives a row.
    Without labels of both kinds to learn from, all scores are ``CUT``.
    """
    return _with_features(docs.select("doc_id", "text"), "score", "double", ranking.score)
