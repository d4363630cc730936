"""Packing documents into training sequences next to documents that share their rare tokens.

Documents are tokenised once, sorted by a sketch of their rare tokens, and cut in that order into
shards of bounded size, so that similar ones meet wherever they lie in the input.  Each shard has an inverted index
with BM25 weights; the first document of a window is the query, and the best unused documents fill
the window.  Token frequencies for the weights are counted over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.byte_bpe import SPLIT, read_ranks, segments
from frostline.llm.storage import stored

WINDOW = 1024
#: Tokens in a shard, about 100 MB with its index.
SHARD_TOKENS = 1 << 21
#: Tokens that this share of a shard's documents has keep a weight for every document, not a list of those that have it.
COMMON = 1 / 16
#: Tokens in the sketch that documents are sorted by; each further one splits those that share the ones before.
SKETCH_TOKENS = 4
K1, B = 1.2, 0.75


#: How ids are kept until they are packed; a vocabulary of up to 65,536 tokens fits.
SHORT, LONG = "<u2", "<u4"


def tokenise(docs: DataFrame, ranks: bytes, kind: str = LONG, end: int = 0) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned integers of ``kind``), each document closed by ``end``.

    ``ranks`` is the content of a byte-level BPE rank file.  Special tokens count as ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, under 1 MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding(
            "packing", pat_str=SPLIT, mergeable_ranks=read_ranks(shared.value), special_tokens={}
        ).encode_ordinary

        def ids(text: str) -> bytes:
            return b"".join(np.array(part, kind).tobytes() for part in [*map(encode, segments(text)), [end]])

        for batch in batches:
            values = pa.array([ids(t.as_py() or "") for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, ids binary")


def token_documents(tokens: DataFrame, kind: str) -> dict[int, int]:
    """In how many documents each token occurs; as many entries as the vocabulary has tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found = np.unique(np.frombuffer(ids.as_py(), kind))
                if found[-1] >= len(total):
                    total = np.pad(total, (0, int(found[-1]) + 1 - len(total)))
                total[found] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token", "n"])

    counted = tokens.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return {r["token"]: r["n"] for r in counted.collect()}


def sorted_by_sketch(tokens: DataFrame, total: np.ndarray, rarity: np.ndarray, kind: str) -> DataFrame:
    """``doc_id`` and ``ids`` with documents that share rare tokens next to each other.

    A sketch is a weighted MinHash: each of its tokens is the document's first one in a random order in
    which rare tokens tend to come early, so two documents agree in it the more often the more rare
    tokens they share.  Tokens of a single document come last.
    """
    weight = np.where(total > 1, np.maximum(np.square(rarity), 1e-9), 1e-12)
    draws = np.random.default_rng(0).exponential(size=(SKETCH_TOKENS, len(total))) / weight
    shared = tokens.sparkSession.sparkContext.broadcast(draws.argsort(axis=1).argsort(axis=1).astype(np.uint32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["ids"].to_pylist()
            if not texts:
                continue
            ids = np.frombuffer(b"".join(texts), kind)
            starts = np.cumsum([0, *(len(t) for t in texts[:-1])]) // ids.itemsize
            first = np.stack([np.minimum.reduceat(place[ids], starts) for place in shared.value], axis=1).astype(">u4")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array([f.tobytes() for f in first], pa.binary())], ["doc_id", "ids", "sketch"])

    sketched = tokens.mapInArrow(run, f"doc_id {dict(tokens.dtypes)['doc_id']}, ids binary, sketch binary")
    # The row number lets copies, whose sketches are equal, go to several partitions.
    order = ["sketch", "row"]
    return sketched.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")


class ShardIndex:
    """An inverted index over the documents of one shard.

    The lists of common tokens, which hold nearly every document, are rows of a matrix that are added up
    as a whole; only the short lists of the others are followed entry by entry.
    """

    def __init__(self, docs: list[np.ndarray], rarity: np.ndarray):
        sizes = np.fromiter(map(len, docs), np.int64, len(docs))
        owner = np.repeat(np.arange(len(docs)), sizes)
        keys, counts = np.unique(np.concatenate(docs).astype(np.int64) * len(docs) + owner, return_counts=True)
        token, owner = np.divmod(keys, len(docs))
        weight = (rarity[token] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[owner] / sizes.mean()))).astype(np.float32)
        held = np.bincount(token, minlength=len(rarity))
        common = np.flatnonzero(held > COMMON * len(docs))
        self.row = np.full(len(rarity), -1)
        self.row[common] = np.arange(len(common))
        self.weights = np.zeros((len(common), len(docs)), np.float32)
        inside = self.row[token] >= 0
        self.weights[self.row[token[inside]], owner[inside]] = weight[inside]
        self.owner, self.weight = owner, weight
        self.starts = np.concatenate([[0], np.cumsum(held)])
        # The distinct tokens of each document are its query.
        by_owner = np.argsort(owner, kind="stable")
        self.queries = np.split(token[by_owner], np.cumsum(np.bincount(owner, minlength=len(docs)))[:-1])

    def scores(self, doc: int) -> np.ndarray:
        """BM25 of every document of the shard for all tokens of ``doc``."""
        query = self.queries[doc]
        row = self.row[query]
        rare = query[row < 0]
        first, lengths = self.starts[rare], self.starts[rare + 1] - self.starts[rare]
        at = np.arange(lengths.sum()) + np.repeat(first - np.cumsum(lengths) + lengths, lengths)
        asked = np.zeros(len(self.weights), np.float32)
        asked[row[row >= 0]] = 1
        return asked @ self.weights + np.bincount(self.owner[at], self.weight[at], minlength=self.weights.shape[1])


def fill_windows(docs: list[np.ndarray], rarity: np.ndarray, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill one window after the other.

    The document that opens a window is its query.  A document that does not fit is cut, and its rest
    opens the next window.
    """
    index, used = ShardIndex(docs, rarity), np.zeros(len(docs), dtype=bool)
    sequence = filled = 0
    doc, next_unused, scores = 0, 0, None
    while True:
        used[doc], start, size = True, 0, len(docs[doc])
        while start < size:
            length = min(size - start, window - filled)
            yield doc, start, length, sequence, filled
            opened = filled == 0
            start, filled = start + length, filled + length
            if filled == window:
                sequence, filled, scores = sequence + 1, 0, None
            elif opened:
                scores = None if size == 0 else index.scores(doc)
        while next_unused < len(docs) and used[next_unused]:
            next_unused += 1
        if next_unused == len(docs):
            return
        doc = next_unused
        if filled and scores is not None:
            scores[used] = -1
            best = int(scores.argmax())
            doc = best if scores[best] > 0 else next_unused


def pack_documents(docs: DataFrame, ranks: bytes, window: int = WINDOW) -> DataFrame:
    """Cut and pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``,
    ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.  Every token lies in exactly
    one piece and sequences have no gaps; only the last sequence of a shard is shorter than the window.

    A null text counts as empty and gives its end token alone.  Repeated rows are packed as often as
    they occur; an empty table gives no pieces.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    kind = SHORT if ranks.count(b"\n") < 1 << 16 else LONG
    tokens = stored(tokenise(docs, ranks, kind), "token-ids")
    found = token_documents(tokens, kind)
    total = np.zeros(max(found, default=0) + 1)
    total[list(found)] = list(found.values())
    # Every document has the end token, so its count is the number of documents.
    # Robertson's weight: a token that half of the documents have tells nothing about them.
    rarity = np.maximum(0, np.log((total.max() - total + 0.5) / (total + 0.5)))
    shared = docs.sparkSession.sparkContext.broadcast(rarity)  # one number per token of the vocabulary
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40

        def packed(doc_ids: list, shard: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            nonlocal first
            pieces = list(fill_windows(shard, shared.value, window))
            for i in range(0, len(pieces), 10_000):
                doc, start, length, sequence, offset = map(np.array, zip(*pieces[i : i + 10_000], strict=True))
                ids = [shard[d][s : s + n].astype(LONG).tobytes() for d, s, n in zip(doc, start, length, strict=True)]
                sizes = [len(shard[d]) for d in doc]
                columns = [doc_ids[d] for d in doc], start, length, ids, sizes, sequence + first, offset
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)
            first += pieces[-1][3] + 1

        doc_ids, shard, size = [], [], 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                doc_ids.append(doc_id)
                shard.append(np.frombuffer(ids.as_py(), kind))
                size += len(shard[-1])
                if size >= SHARD_TOKENS:
                    yield from packed(doc_ids, shard)
                    doc_ids, shard, size = [], [], 0
        if shard:
            yield from packed(doc_ids, shard)

    return sorted_by_sketch(tokens, total, rarity, kind).mapInArrow(run, schema)
