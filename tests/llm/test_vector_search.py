"""Vector search against scoring every pair."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.llm import queries, vector_search

SCHEMA = "vec_id long, embedding array<double>, score string, part string"


def every_pair(rows, every: int, k: int = 5) -> list[tuple]:
    sound = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for place, (query, q) in enumerate(sound):
        if query % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for other, (i, v) in enumerate(sound) if other != place)
            result += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(result)


def searched(spark, rows, every: int) -> list[tuple]:
    table = spark.createDataFrame([(i, v, "x", "y") for i, v in rows], SCHEMA)
    found = vector_search.highest_inner_products(table, F.col("vec_id") % every == 0).collect()
    return sorted((r["query_id"], r["rank"], r["id"], r["score"]) for r in found)


@pytest.fixture(scope="module")
def clustered():
    """Tight groups of vectors, a third of all being one and the same."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 6))
    vectors = centres[draw.integers(0, 12, 600)] + 0.03 * draw.normal(size=(600, 6))
    vectors[::3] = vectors[0]
    return [(i, v.tolist()) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("tile", [2**22, 2**9])
def test_equals_scoring_every_pair(spark, clustered, monkeypatch, tile):
    monkeypatch.setattr(vector_search, "TILE", tile)
    assert searched(spark, clustered, 20) == every_pair(clustered, 20)


def test_far_rings_are_not_visited(clustered):
    vectors = vector_search.whole_numbers(np.array([v for _, v in clustered]))
    pivots = vector_search.Pivots.fit(vectors)
    apart = vector_search.distances(vectors, pivots.centres)
    own = apart.argmin(1)
    annuli = vector_search.Annuli(
        [], [], np.arange(len(pivots.centres)),
        *(np.array([f(apart[own == i, i]) for i in range(len(pivots.centres))]) for f in (np.min, np.max)),
        np.array([(vectors[own == i] ** 2).sum(1).max() for i in range(len(pivots.centres))]),
    )
    scores = vectors @ vectors.T
    floors = np.sort(scores, axis=1)[:, -6]
    visited = annuli.may_hold_better((vectors**2).sum(1), apart, floors)
    assert visited.mean() < 0.5
    for i in range(len(pivots.centres)):
        assert not (scores[:, own == i].max(1) > floors)[~visited[:, i]].any()


def test_odd_vectors(spark):
    rows = [
        (0, [1.0, 2.0]), (0, [1.0, 2.0]), (10, [0.5]), (20, []), (30, None), (40, [None, 1.0]), (50, [float("nan"), 1.0]),
        (60, [float("inf")]), (70, [-0.001, 3000.5]), (None, [9.0, 9.0]), (3, [1.0, 2.0]), (2, [1.0, 2.0]), (80, [4e5, -4e5]),
    ]
    width = [(i, v if v is None else v + [0.0] * (2 - len(v))) for i, v in rows]
    assert searched(spark, rows, 10) == every_pair(width, 10)
    assert searched(spark, [(1, [1.0])], 1) == []
    assert searched(spark, [], 1) == []


def test_query_asks_for_every_fiftieth(spark, clustered, tmp_path):
    spark.createDataFrame([(i, v, "x", "y") for i, v in clustered], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.nearest_vectors(spark, str(tmp_path)).collect()
    assert sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in found) == every_pair(clustered, 50)
