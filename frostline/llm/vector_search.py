"""Exact search for the vectors with the highest inner product, by their distances to a few pivots.

Every vector is keyed by its nearest pivot and its distance to it, which cuts the space into rings around the
pivots.  A query first meets the vectors of its own ring.  From then on its ``k``-th best score bounds how far
away a better vector can lie: by the triangle inequality, all vectors of a ring are at least as far from the
query as its distance to their pivot differs from theirs.  Rings beyond that bound are never read for it.

The work is dealt in tiles of bounded size, at most ``TILE`` numbers of each side, whatever a ring holds.
Pivots come from a bounded sample; they decide how much is read, never what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.storage import stored

PIVOTS = 16
#: Vectors that the pivots and the widths of the rings are taken from.
SAMPLE = 4096
RINGS = 32
#: Numbers in the vectors of one side of a tile: 65,536 vectors of 64 components.
TILE = 2**22
#: Components are held to this size, so that scores fit 64 bits.
LARGEST = 2**27

KEYED = "row long, id long, asks boolean, pivot int, ring int, distance double, norm double, vector array<int>"
ASKED = "row long, id long, vector array<int>, floor long, annulus int, part int, visit array<int>, found array<struct<score: long, id: long>>"
FOUND = "row long, query_id long, id long, score long"


def matrix(vectors: pa.ChunkedArray | pa.ListArray) -> np.ndarray:
    """Vectors as the rows of a matrix, shorter ones filled up with zeros, missing components as NaN."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    row = np.repeat(np.arange(len(lengths)), lengths)
    filled = np.zeros((len(lengths), max(lengths, default=0)))
    filled[row, np.arange(len(row)) - (np.cumsum(lengths) - lengths)[row]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return filled


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (a, b))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(256 * vectors), -LARGEST, LARGEST)


def distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors, pivots = same_width(vectors, pivots)
    squared = (vectors**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squared, 0))


def inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers: in floating point where every sum fits 53 bits."""
    queries, vectors = same_width(queries, vectors)
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if largest < 2**53:
        return queries @ vectors.T
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


@dataclass
class Pivots:
    """Centres of a sample of vectors, and the distances at which rings around them end."""

    centres: np.ndarray
    edges: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray) -> Pivots:
        distinct = np.unique(sample, axis=0)
        centres = distinct[np.linspace(0, len(distinct) - 1, min(PIVOTS, len(distinct))).astype(int)]
        for _ in range(5):
            nearest = distances(distinct, centres).argmin(1)
            centres = np.array([distinct[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        return Pivots(centres, np.quantile(distances(distinct, centres).min(1), np.arange(1, RINGS) / RINGS))

    def key(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["embedding"].is_valid())
            vectors = matrix(batch["embedding"])
            sound = np.isfinite(vectors).all(1)
            batch, vectors = batch.filter(pa.array(sound)), whole_numbers(vectors[sound])
            apart = distances(vectors, self.centres)
            pivot, distance = apart.argmin(1), apart.min(1)
            offsets = np.arange(len(vectors) + 1) * vectors.shape[1]
            columns = {
                "row": batch["row"],
                "id": batch["id"],
                "asks": batch["asks"],
                "pivot": pivot.astype(np.int32),
                "ring": np.searchsorted(self.edges, distance).astype(np.int32),
                "distance": distance,
                "norm": (vectors**2).sum(1),
                "vector": pa.ListArray.from_arrays(offsets.astype(np.int32), vectors.astype(np.int32).ravel()),
            }
            yield pa.RecordBatch.from_pydict(columns)


@dataclass
class Annuli:
    """Neighbouring rings of one pivot joined up to the size of a tile; a fuller ring is dealt to several parts."""

    number: list[int]  # by pivot * RINGS + ring
    parts: list[int]
    pivot: np.ndarray
    near: np.ndarray
    far: np.ndarray
    norm: np.ndarray

    @staticmethod
    def join(keyed: DataFrame, rows_per_tile: int) -> Annuli:
        measures = [F.count("*").alias("rows"), F.min("distance").alias("near"), F.max("distance").alias("far"), F.max("norm").alias("norm")]
        rings = keyed.groupBy("pivot", "ring").agg(*measures).collect()  # at most PIVOTS * RINGS rows
        number, joined = [0] * (PIVOTS * RINGS), []
        for ring in sorted(rings, key=lambda r: (r["pivot"], r["ring"])):
            last = joined[-1] if joined else None
            if last and last[0] == ring["pivot"] and last[1] + ring["rows"] <= rows_per_tile:
                joined[-1] = (last[0], last[1] + ring["rows"], last[2], ring["far"], max(last[4], ring["norm"]))
            else:
                joined.append((ring["pivot"], ring["rows"], ring["near"], ring["far"], ring["norm"]))
            number[ring["pivot"] * RINGS + ring["ring"]] = len(joined) - 1
        pivot, rows, near, far, norm = map(np.array, zip(*joined))
        return Annuli(number, [-(-int(n) // rows_per_tile) for n in rows], pivot, near, far, norm)

    def may_hold_better(self, norms: np.ndarray, apart: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """For each query and annulus, whether a vector in it can reach the query's score so far."""
        to_pivot = apart[:, self.pivot]
        gap = np.maximum(np.maximum(self.near - to_pivot, to_pivot - self.far), 0)
        highest = (norms[:, None] + self.norm - gap**2) / 2
        return highest + 1 + 1e-9 * (norms[:, None] + self.norm) >= floors[:, None]


def best_of(scores: np.ndarray, ids: np.ndarray, floor: float, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores from ``floor`` on; of equal ones the smaller ids."""
    if len(scores) > k:
        floor = max(floor, np.partition(scores, len(scores) - k)[len(scores) - k])
    reached = np.flatnonzero(scores >= floor)
    return reached[np.lexsort((ids[reached], -scores[reached]))[:k]]


def search_own(tile: pa.Table, pivots: Pivots, annuli: Annuli, k: int) -> pa.Table:
    """Each query of a tile against the tile's other vectors, and the annuli that may hold better ones."""
    vectors, ids = matrix(tile["vector"]), tile["id"].to_numpy()
    asking, found, visit = np.flatnonzero(tile["asks"].to_numpy()), [], []
    step = max(1, TILE // len(ids))
    for start in range(0, len(asking), step):
        block = asking[start : start + step]
        scores = inner_products(vectors[block], vectors)
        for own, row in zip(block, scores):
            best = [i for i in best_of(row, ids, -np.inf, k + 1) if i != own][:k]
            found.append([{"score": int(row[i]), "id": int(ids[i])} for i in best])
        floors = np.array([f[-1]["score"] if len(f) == k else -np.inf for f in found[start:]])
        left = annuli.may_hold_better((vectors[block] ** 2).sum(1), distances(vectors[block], pivots.centres), floors)
        visit += [np.flatnonzero(row).tolist() for row in left]
    entry = pa.struct([("score", pa.int64()), ("id", pa.int64())])
    return (
        tile.take(pa.array(asking))
        .select(["row", "id", "vector"])
        .append_column("floor", pa.array([f[-1]["score"] if len(f) == k else None for f in found], pa.int64()))
        .append_column("annulus", tile["annulus"].take(pa.array(asking)))
        .append_column("part", tile["part"].take(pa.array(asking)))
        .append_column("visit", pa.array(visit, pa.list_(pa.int32())))
        .append_column("found", pa.array(found, pa.list_(entry)))
    )


def search_tile(queries: pa.Table, tile: pa.Table, k: int) -> pa.Table:
    """Each query against the vectors of another tile, where they reach its ``k``-th best score so far."""
    positions, best, scored = [], [], []
    if len(queries) and len(tile):
        asked, vectors, ids = matrix(queries["vector"]), matrix(tile["vector"]), tile["id"].to_numpy()
        floors = np.array([-np.inf if f is None else f for f in queries["floor"].to_pylist()])
        step = max(1, TILE // len(ids))
        for start in range(0, len(asked), step):
            scores = inner_products(asked[start : start + step], vectors)
            for i in np.flatnonzero(scores.max(1) >= floors[start : start + step]):
                reached = best_of(scores[i], ids, floors[start + i], k)
                positions += [start + i] * len(reached)
                best += ids[reached].tolist()
                scored += scores[i, reached].astype(np.int64).tolist()
    taken = queries.take(pa.array(positions, pa.int64()))
    return pa.table({"row": taken["row"], "query_id": taken["id"], "id": pa.array(best, pa.int64()), "score": pa.array(scored, pa.int64())})


def highest_inner_products(vectors: DataFrame, asks: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each row where ``asks`` holds, the ``k`` rows with the highest inner product: ``query_id``, ``rank``, ``id``, ``score``.

    Components count as ``floor(256 * x)``, held to 2 ** 27 either way, and scores are exact.  Ranks start at 1;
    equal scores go to the smaller id.  Fewer than ``k`` rows come back only where there are no more.  All rows
    but the query's own are searched, copies of it and other rows with its id included.  Vectors that are null,
    hold a null or non-finite component, or have no id take no part; of vectors of unequal length, the shorter
    one is filled up with zeros.  An empty table gives an empty result; other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(asks, F.lit(False)).alias("asks"),
        F.col(vector_column).alias("embedding"),
    ).where("id is not null")
    chosen = rows.where("embedding is not null").orderBy(F.xxhash64("id", "row")).select("embedding").limit(SAMPLE).toArrow()
    sample = matrix(chosen["embedding"])
    sample = whole_numbers(sample[np.isfinite(sample).all(1)])
    if not len(sample):
        sample = np.zeros((1, 1))
    pivots, rows_per_tile = Pivots.fit(sample), max(1, TILE // max(1, sample.shape[1]))
    keyed = stored(rows.mapInArrow(pivots.key, KEYED), "keyed-vectors")
    if keyed.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")

    annuli = Annuli.join(keyed, rows_per_tile)
    of_annulus = lambda values: F.get(F.lit(values), F.col("annulus"))
    dealt = (
        keyed.withColumn("annulus", F.get(F.lit(annuli.number), F.col("pivot") * RINGS + F.col("ring")))
        .withColumn("part", F.pmod(F.xxhash64("row"), of_annulus(annuli.parts)).cast("int"))
        .select("annulus", "part", "row", "id", "asks", "vector")
    )
    asked = stored(dealt.groupBy("annulus", "part").applyInArrow(lambda tile: search_own(tile, pivots, annuli, k), ASKED), "asked-vectors")

    visits = asked.withColumnsRenamed({"annulus": "own_annulus", "part": "own_part"}).withColumn("annulus", F.explode("visit"))
    asking = {r["annulus"]: r["count"] for r in visits.groupBy("annulus").count().collect()}
    blocks = [-(-asking.get(i, 0) // rows_per_tile) for i in range(len(annuli.parts))]
    queries = (
        visits.withColumn("part", F.explode(F.sequence(F.lit(0), of_annulus(annuli.parts) - 1)))
        .where("annulus <> own_annulus or part <> own_part")
        .select("annulus", "part", F.pmod(F.xxhash64("row"), of_annulus(blocks)).cast("int").alias("block"), "row", "id", "vector", "floor")
    )
    visited = (
        dealt.where(of_annulus(blocks) > 0)
        .withColumn("block", F.explode(F.sequence(F.lit(0), of_annulus(blocks) - 1)))
        .select("annulus", "part", "block", "id", "vector")
    )
    tile = ["annulus", "part", "block"]
    elsewhere = queries.groupBy(tile).cogroup(visited.groupBy(tile)).applyInArrow(lambda q, t: search_tile(q, t, k), FOUND)
    at_home = asked.select("row", F.col("id").alias("query_id"), F.explode("found").alias("best")).select("row", "query_id", "best.id", "best.score")
    by_score = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = at_home.unionByName(elsewhere).withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
