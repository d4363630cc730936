"""Dropping lines that many documents share, without joining the lines themselves.

1. Each document's distinct line keys are hashed to 128 bits; counting them gives, for every line
   in enough documents, the count and the document that keeps it.
2. These lines are dealt to shards by hash.  Each shard becomes one row: a minimal perfect hash and
   arrays of fingerprints, counts and keeping documents.
3. Documents send their line hashes to the shards in packed batches.  A task loads a shard's arrays
   once and streams all batches through them; only the numbers of lines to drop come back.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.perfect_hash import PerfectHash
from frostline.llm.rows import text_hash
from frostline.llm.storage import stored
from frostline.operators.scoring import shuffle_partitions

#: Lines in a shard's arrays, about 5 MB, and line occurrences sent to one copy of a shard.
SHARD_LINES = 1 << 17
SHARD_PROBES = 1 << 22
PROBE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8"), ("mark", "<i8"), ("line", "<i4")])
_PACKED = "shard int, copy int, is_probe boolean, payload binary"


def long_line_keys(text: str | None, min_chars: int) -> Iterator[tuple[int, bytes]]:
    """Number and key of each line whose key has at least ``min_chars`` code points.

    The key is the line without white space (ASCII) at its ends, A to Z in lower case.
    """
    for number, line in enumerate((text or "").encode().lower().split(b"\n")):
        if len(line) >= min_chars:
            key = line.strip()
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                yield number, key


def _hashed_lines(batch: pa.RecordBatch, marks: Iterable[int], min_chars: int) -> np.ndarray:
    """Every long line as a ``PROBE``; ``marks`` tell rows with one ``doc_id`` apart."""
    found = []
    for doc_id, mark, text in zip(batch["doc_id"].to_pylist(), marks, batch["text"], strict=True):
        for number, key in long_line_keys(text.as_py(), min_chars):
            value = xxhash.xxh3_128_intdigest(key)
            found.append((value >> 64, value & 0xFFFFFFFFFFFFFFFF, doc_id, mark, number))
    return np.array(found, dtype=PROBE)


def shared_lines(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """Hash, number of documents and largest ``doc_id`` of each line in at least ``min_docs`` documents."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = np.unique(_hashed_lines(batch, range(len(batch)), min_chars)[["high", "low", "doc_id", "mark"]])
            yield pa.RecordBatch.from_arrays(
                [pa.array(lines[c].astype("<i8")) for c in ("high", "low", "doc_id")], ["high", "low", "doc_id"]
            )

    lines = docs.mapInArrow(hashes, "high long, low long, doc_id long")
    counted = lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keep_id"))
    return counted.where(F.col("n_docs") >= min_docs)


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """One row per shard and copy: the arrays that documents probe.

    A shard whose lines occur very often is written several times, so that its probes are dealt out.
    """

    def build(table: pa.Table) -> pa.Table:
        column = {c: table[c].to_numpy() for c in ("high", "low", "n_docs", "keep_id")}
        index = PerfectHash.build(column["high"].view(np.uint64))
        order = np.argsort(index.find(column["high"].view(np.uint64)))
        arrays = [index.levels, *(column[c][order] for c in ("low", "n_docs", "keep_id"))]
        copies = int(column["n_docs"].sum()) // SHARD_PROBES + 1
        payload = pickle.dumps(arrays, protocol=5)
        return pa.table({
            "shard": pa.array([table["shard"][0].as_py()] * copies, pa.int32()),
            "copy": pa.array(range(copies), pa.int32()),
            "is_probe": pa.array([False] * copies),
            "payload": pa.array([payload] * copies, pa.binary()),
        })

    # Lines that share the upper half of their hash would need one number: the index keeps one of
    # them and the others stay in the text, a chance of n * n / 2**65 for n shared lines.
    return (
        lines.dropDuplicates(["high"])
        .withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
        .groupBy("shard")
        .applyInArrow(build, _PACKED)
    )


def lines_to_drop(docs: DataFrame, index: DataFrame, shards: int, min_chars: int) -> DataFrame:
    """``doc_id``, ``text_hash`` and the numbers of its lines that another document keeps."""
    copies = {r["shard"]: r["n"] for r in index.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1").collect()}

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            lines = _hashed_lines(batch, batch["text_hash"].to_pylist(), min_chars)
            shard = np.mod(lines["high"].astype("<i8"), shards)
            order = np.argsort(shard, kind="stable")
            shard, lines = shard[order], lines[order]
            names, starts = np.unique(shard, return_index=True)
            parts = np.split(lines, starts[1:]) if len(names) else []
            start = int(lines["doc_id"][0]) + number if len(lines) else 0
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(names.astype(np.int32)),
                    pa.array([start % copies.get(int(s), 1) for s in names], pa.int32()),
                    pa.array([True] * len(names), pa.bool_()),
                    pa.array([p.tobytes() for p in parts], pa.binary()),
                ],
                ["shard", "copy", "is_probe", "payload"],
            )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = arrays = index = None
        for batch in batches:
            for row in batch.to_pylist():
                if not row["is_probe"]:
                    place, (levels, *arrays) = (row["shard"], row["copy"]), pickle.loads(row["payload"])
                    index = PerfectHash(levels)
                elif (row["shard"], row["copy"]) == place:
                    lines = np.frombuffer(row["payload"], dtype=PROBE)
                    prints, _, keep = arrays
                    at = index.find(lines["high"])
                    hit = (at >= 0) & (prints[at] == lines["low"].astype("<i8")) & (keep[at] != lines["doc_id"])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(lines[c][hit]) for c in ("doc_id", "mark", "line")], ["doc_id", "text_hash", "line"]
                    )

    probes = docs.mapInArrow(pack, _PACKED)
    return (
        index.unionByName(probes)
        .repartition(shards, "shard", "copy")
        .sortWithinPartitions("shard", "copy", "is_probe")
        .mapInArrow(probe, "doc_id long, text_hash long, line int")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list("line").alias("drop"))
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, counted: bool = True) -> DataFrame:
    """The documents without lines that at least ``min_docs`` documents hold.

    Such a line stays in the document with the largest ``doc_id`` among its holders, there every time
    it occurs.  Lines whose key (see ``long_line_keys``) is shorter than ``min_chars`` always stay.
    If ``counted``, adds ``n_lines`` (before dropping) and ``n_dropped``, in place of columns that have these
    names; all other columns are unchanged.  A null or
    empty text is one empty line and stays as it is.  Of rows that share a ``doc_id`` each counts as a
    document, and if that id keeps a line, all of them do.  A row without ``doc_id`` keeps all its lines
    and counts for none.  An empty table gives an empty result.
    """
    named = docs.where("doc_id is not null").select("doc_id", text_hash().alias("text_hash"), "text")
    lines = stored(shared_lines(named, min_chars, min_docs), "shared-lines")
    partitions = shuffle_partitions(docs.sparkSession)
    shards = max(partitions, lines.count() // SHARD_LINES + 1)
    index = stored(line_index(lines, shards), "line-index")
    drops = lines_to_drop(named, index, shards, min_chars).toDF("__doc_id", "__text_hash", "__drop")
    same = (docs["doc_id"] == drops["__doc_id"]) & (text_hash() == drops["__text_hash"])
    joined = docs.join(drops, same, "left").drop("__doc_id", "__text_hash")
    counts = {c: F.lit(0).cast("long") for c in ("n_lines", "n_dropped")} if counted else {}
    schema = joined.drop("__drop").withColumns(counts).schema

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, drop in zip(batch["text"], batch["__drop"], strict=True):
                text = text.as_py()
                n_lines.append((text or "").count("\n") + 1)
                drop = set(drop.as_py() or ())
                n_dropped.append(len(drop))
                texts.append("\n".join(x for i, x in enumerate(text.split("\n")) if i not in drop) if drop else text)
            out = {c: batch[c] for c in batch.schema.names if c != "__drop"}
            out["text"] = pa.array(texts, pa.string())
            if counted:
                out |= {"n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(n_dropped, pa.int64())}
            yield pa.RecordBatch.from_arrays([out[f.name] for f in schema], schema.names)

    return joined.mapInArrow(cut, schema)
