"""Near-duplicate documents by MinHash bands, sequential Bayesian verification and an exact check.

1. Documents with the same set of word shingles form one class; its first row stands for it.
2. Classes whose signatures agree in a whole band share a bucket.
3. In each bucket the classes are compared with one of them, the leader, not all with each other.  A
   pair's signatures are compared a batch at a time; it is dropped as soon as the posterior chance
   that the similarity reaches the threshold falls below ``MISS``.  Survivors are checked on their
   full shingle sets.
4. Linked classes merge.  Buckets that still hold several groups get another leader, and at last the
   signatures of all their classes in different groups are compared, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.llm.rows import chosen_once, text_hash
from frostline.llm.storage import stored
from frostline.operators.scoring import shuffle_partitions

#: Bands of a signature and hashes in each: a pair at 0.8 shares no band with a chance of 1e-7.
BANDS, ROWS = 40, 5
HASHES = BANDS * ROWS
#: A bucket's number holds the band above this many bits of the band's hash.
BAND_SHIFT = 57
#: Hashes compared at a time, and the chance at which a similar pair may be dropped after each batch.
BATCH = 40
MISS = 1e-6
#: Rounds in which each bucket has one leader, before all remaining pairs are compared.
LEADER_ROUNDS = 2
#: Shingles that a task remembers, about 32 MB.
REMEMBERED = 1 << 22
#: A set of shingles that more than one in so many rows have is looked up by broadcast; there can be no more such sets.
OFTEN = 1000
#: Classes of a bucket that a task compares with as many others at a time.
TILE = 1024

_FACTORS = np.random.default_rng(5).integers(0, 1 << 63, (2, HASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * _M1
    x = (x ^ (x >> np.uint64(29))) * _M2
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes, size: int) -> np.ndarray:
    """The distinct shingles of ``size`` words as sorted 64-bit hashes.

    Words are separated by ASCII white space, A to Z count as lower case.  A shorter text is one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = _mix(joined * _M1 + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(joined)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``HASHES`` minima per non-empty set."""
    out = np.empty((HASHES, len(sets)), np.uint32)
    start = 0
    while start < len(sets):
        end, total = start, 0
        while end < len(sets) and (end == start or total + len(sets[end]) <= 1 << 16):
            total, end = total + len(sets[end]), end + 1
        values = np.concatenate(sets[start:end])
        offsets = np.cumsum([0, *map(len, sets[start : end - 1])])
        work = np.empty_like(values)
        for i in range(HASHES):
            np.bitwise_xor(values, _FACTORS[0, i], out=work)
            np.multiply(work, _FACTORS[1, i], out=work)
            out[i, start:end] = np.minimum.reduceat(work, offsets) >> np.uint64(32)
        start = end
    return np.ascontiguousarray(out.T)


def least_matches(threshold: float) -> dict[int, int]:
    """For each number of compared hashes, the matches below which a pair is dropped.

    With a uniform prior and m of n hashes equal, the similarity reaches t with the chance that a
    binomial variable of n + 1 trials at t is at most m.
    """
    least = {}
    for n in range(BATCH, HASHES + 1, BATCH):
        chance, m = 0.0, 0
        while (chance := chance + comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)) < MISS:
            m += 1
        least[n] = m
    return least


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """Per document the number of shingles, a digest of the set, its signature and its packed text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = [(t.as_py() or "").encode() for t in batch["text"]]
            named = batch["doc_id"].is_valid().to_pylist()
            sets = [shingles(t, size) for t in texts]
            filled = [i for i, s in enumerate(sets) if len(s)]
            rows = dict(zip(filled, signatures([sets[i] for i in filled]), strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].cast(pa.int64()),
                    batch["text_hash"],
                    pa.array(map(len, sets), pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) and known else None for s, known in zip(sets, named, strict=True)], pa.binary()),
                    pa.array([rows[i].tobytes() if i in rows else None for i in range(len(sets))], pa.binary()),
                    pa.array([pack(t) for t in texts], pa.binary()),
                ],
                ["doc_id", "text_hash", "n_shingles", "set_id", "signature", "words"],
            )

    return docs.select("doc_id", text_hash().alias("text_hash"), "text").mapInArrow(run, "doc_id long, text_hash long, n_shingles long, set_id binary, signature binary, words binary")


def buckets(sketches: DataFrame) -> DataFrame:
    """(bucket, class_id, n_shingles) for each band of each signature, without buckets of one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), table.shape[:2])
            for i in range(ROWS):
                keys = _mix(keys * _M2 + table[:, :, i])
            keys = (keys >> np.uint64(64 - BAND_SHIFT)) | (np.arange(BANDS, dtype=np.uint64) << np.uint64(BAND_SHIFT))
            columns = keys.reshape(-1).view(np.int64), *(np.repeat(batch[c].to_numpy(), BANDS) for c in ("class_id", "n_shingles"))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["bucket", "class_id", "n_shingles"])

    members = sketches.select("class_id", "n_shingles", "signature").mapInArrow(run, "bucket long, class_id long, n_shingles long")
    shared = members.groupBy("bucket").agg(F.min("class_id").alias("a"), F.max("class_id").alias("b")).where("a < b").select("bucket")
    return members.join(shared, "bucket")


class Texts:
    """Exact comparison of packed texts; the shingles of recent classes are remembered."""

    def __init__(self, size: int, percent: int):
        self.percent, self.recent = percent, {}
        self.unpack, self.size = zstandard.ZstdDecompressor().decompress, size
        self.held = 0

    def shingles(self, class_id, words: pa.Scalar) -> np.ndarray:
        if (found := self.recent.get(class_id)) is None:
            if self.held > REMEMBERED:
                self.recent, self.held = {}, 0
            found = self.recent[class_id] = shingles(self.unpack(words.as_py()), self.size)
            self.held += len(found)
        return found

    def similar(self, a, words_a: pa.Scalar, b, words_b: pa.Scalar) -> bool:
        left, right = self.shingles(a, words_a), self.shingles(b, words_b)
        places = np.searchsorted(left, right)
        common = np.count_nonzero(left[np.minimum(places, len(left) - 1)] == right)
        return 100 * common >= self.percent * (len(left) + len(right) - common)


def verified(pairs: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have ``percent`` percent of their union in common."""
    least = least_matches(percent / 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = Texts(size, percent)
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint32).reshape(-1, HASHES) for c in ("signature_a", "signature_b"))
            left, matches = np.arange(len(a)), np.zeros(len(a), np.int64)
            for n, needed in least.items():
                matches[left] += (a[left, n - BATCH : n] == b[left, n - BATCH : n]).sum(1)
                left = left[matches[left] >= needed]
            linked = [i for i in left.tolist() if texts.similar(*(batch[c][i] for c in ("a", "words_a", "b", "words_b")))]
            yield batch.select(["a", "b"]).take(pa.array(linked, pa.int64()))

    side = lambda name: sketches.select(F.col("class_id").alias(name), F.col("signature").alias(f"signature_{name}"), F.col("words").alias(f"words_{name}"))
    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return both.sortWithinPartitions("a").mapInArrow(run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """(node, root): for each linked node the smallest node it can reach, if not itself.

    Every round hangs each node's neighbours below the smallest of them, first the larger ones, then
    the smaller ones, until nothing changes.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct()
    edges = stored(edges, "links")
    state = None
    while True:
        found = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if found == state:
            return edges
        state = found
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("other > node").join(lowest, "node").select(F.col("other").alias("node"), F.col("low").alias("root")).distinct()
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(lowest, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges = stored(smaller.union(lowest).distinct(), "links")


def _pairs_with_leaders(members: DataFrame, seed: int, percent: int) -> DataFrame:
    """Each bucket's classes paired with its leader (a, b), if in different groups and alike in size."""
    order = F.xxhash64("class_id", F.lit(seed)) if seed else F.col("class_id")
    leaders = (
        members.groupBy("bucket")
        .agg(F.min(F.struct(order.alias("order"), "class_id", "group", "n_shingles")).alias("leader"))
        .select("bucket", F.col("leader.class_id").alias("a"), F.col("leader.group").alias("group_a"), F.col("leader.n_shingles").alias("n_a"))
    )
    alike = 100 * F.least("n_a", "n_shingles") >= percent * F.greatest("n_a", "n_shingles")
    return (
        members.join(leaders, "bucket")
        .where((F.col("group") != F.col("group_a")) & alike)
        .select("a", F.col("class_id").alias("b"))
        .distinct()
    )


def remaining_links(members: DataFrame, sketches: DataFrame, size: int, percent: int) -> DataFrame:
    """The links (a, b) between classes that share a bucket but are in different groups.

    A bucket's classes are dealt into tiles of about ``TILE``; a task compares two tiles at a time, so
    that neither a large bucket nor its pairs are ever gathered.  Of the buckets that a pair shares,
    the one with the first band checks it.
    """
    least = least_matches(percent / 100)
    sizes = members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / TILE).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("class_id"), F.col("tiles")).cast("int")
    dealt = (
        members.join(sizes, "bucket")
        .select("bucket", "class_id", "group", "n_shingles", tile.alias("tile"), F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
        .withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})
        .join(sketches.select("class_id", "signature", "words"), "class_id")
        .drop("other")
    )

    def compare(rows: pa.Table, texts: Texts) -> Iterator[tuple[int, int]]:
        doc, group, n_shingles, tile = (rows[c].to_numpy() for c in ("class_id", "group", "n_shingles", "tile"))
        table = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint32).reshape(-1, HASHES)
        bands, band = table.reshape(-1, BANDS, ROWS), rows["bucket"][0].as_py() >> BAND_SHIFT
        one_tile = rows["low"][0].as_py() == rows["high"][0].as_py()
        for i in range(len(doc)):
            alike = 100 * np.minimum(n_shingles, n_shingles[i]) >= percent * np.maximum(n_shingles, n_shingles[i])
            alike &= (group != group[i]) & (doc > doc[i])
            left = np.flatnonzero(alike if one_tile else alike & (tile != tile[i]))
            matches = np.zeros(len(doc), np.int64)
            for n, needed in least.items():
                matches[left] += (table[left, n - BATCH : n] == table[i, n - BATCH : n]).sum(1)
                left = left[matches[left] >= needed]
            if len(left):
                for j in left[(bands[left] == bands[i]).all(2).argmax(1) == band].tolist():
                    if texts.similar(doc[i], rows["words"][i], doc[j], rows["words"][j]):
                        yield doc[i], doc[j]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = Texts(size, percent)

        def found(rows: pa.Table) -> pa.RecordBatch:
            pairs = np.array(list(compare(rows, texts)), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            keys = np.stack([table[c].to_numpy().astype(np.int64) for c in ("bucket", "low", "high")])
            starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(0)) + 1).tolist()]
            for start, end in zip(starts, starts[1:], strict=False):
                yield found(table.slice(start, end - start))
            rest = table.slice(starts[-1])
        if rest is not None and len(rest):
            yield found(rest)

    place = ["bucket", "low", "high"]
    partitions = shuffle_partitions(members.sparkSession)
    return dealt.repartition(partitions, *place).sortWithinPartitions(*place).mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar sets of ``size``-word shingles.

    Two documents are linked when ``percent`` percent of their shingles are common.  Returns per row
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` reachable over links),
    ``kept`` (true for that document) and ``text_hash``.

    A document without words has no shingles and is linked with none.  A row without ``doc_id`` is
    linked with none either and is kept.  Rows that share a ``doc_id`` are grouped each by its own text.
    An empty table gives an empty result; other columns are ignored.
    """
    sketches = stored(sketch(docs, size).withColumn("row", F.monotonically_increasing_id()), "sketches")
    classes = stored(
        sketches.where("set_id is not null").groupBy("set_id").agg(
            F.min("row").alias("class_id"), F.min("doc_id").alias("least_id"), F.count(F.lit(1)).alias("n_rows")
        ),
        "classes",
    )
    shown = sketches.select(F.col("row").alias("class_id"), "n_shingles", "signature", "words")
    members = stored(buckets(shown.join(classes, "class_id", "left_semi")), "buckets")
    wanted = stored(shown.join(members.select("class_id").distinct(), "class_id", "left_semi"), "candidates")
    groups = wanted.select("class_id", F.col("class_id").alias("group"))
    for turn in range(LEADER_ROUNDS + 1):
        members = members.drop("group").join(groups, "class_id") if turn else members.withColumn("group", F.col("class_id"))
        if turn:
            open_ = members.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y").select("bucket")
            members = stored(members.join(open_, "bucket", "left_semi"), "open-buckets")
        if turn < LEADER_ROUNDS:
            links = verified(_pairs_with_leaders(members, turn, percent), wanted, size, percent)
        else:
            links = remaining_links(members, wanted, size, percent)
        names = groups.withColumnRenamed("group", "root")
        between = links.join(names.toDF("a", "group_a"), "a").join(names.toDF("b", "group_b"), "b").select("group_a", "group_b").toDF("a", "b")
        roots = connected(between)
        groups = stored(
            groups.join(roots.withColumnRenamed("node", "group"), "group", "left").select("class_id", F.coalesce("root", "group").alias("group")),
            "groups",
        )
    linked = classes.join(groups, "class_id")
    least = linked.groupBy("group").agg(F.min("least_id").alias("component_id"))
    named = linked.join(least, "group").select("set_id", "component_id")
    component = stored(
        classes.join(named, "set_id", "left").select("set_id", "n_rows", F.coalesce("component_id", "least_id").alias("component_id")),
        "components",
    )
    rows = sketches.select("doc_id", "text_hash", "n_shingles", "set_id")
    often = F.broadcast(component.where(F.col("n_rows") * OFTEN > sketches.count()).drop("n_rows"))
    seldom = rows.where("set_id is not null").join(often, "set_id", "left_anti").join(component.drop("n_rows"), "set_id")
    alone = rows.where("set_id is null").withColumn("component_id", F.col("doc_id"))
    return (
        rows.join(often, "set_id")
        .unionByName(seldom)
        .unionByName(alone)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "text_hash")
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each near-duplicate group, all columns unchanged.

    Rows that repeat both ``doc_id`` and text leave one of them.
    """
    return chosen_once(docs, near_duplicates(docs, size, percent).where("kept"))
