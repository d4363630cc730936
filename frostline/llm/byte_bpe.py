"""Byte-level BPE encoding and decoding of whole documents.

Most pieces of text are tokens themselves: a minimal perfect hash over the vocabulary resolves them
at once.  The rest are merged pair by pair, lowest rank first, with a heap over linked bytes.
"""

from __future__ import annotations

import base64
import heapq
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame

from frostline.llm.perfect_hash import PerfectHash

#: The public split pattern of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPACES = r"\t-\r\x20\x85\xa0  -     　"
#: Characters split at a time, and pieces remembered with their ids.
SEGMENT = 1 << 19
REMEMBERED = 600_000


@lru_cache
def splitter(limit: int = 0x10000) -> re.Pattern:
    """``SPLIT`` with its classes written out for code points below ``limit``, which ``re`` scans faster."""

    def ranges(category: str) -> str:
        codes = (c for c in range(limit) if unicodedata.category(chr(c))[0] == category)
        runs = ([c for _, c in run] for _, run in groupby(enumerate(codes), lambda x: x[1] - x[0]))
        return "".join(f"\\U{r[0]:08x}-\\U{r[-1]:08x}" for r in runs)

    pattern = SPLIT.replace(r"[^\s\p{L}\p{N}]", f"[^{SPACES}{ranges('L')}{ranges('N')}]")
    pattern = pattern.replace(r"\p{L}", f"[{ranges('L')}]").replace(r"\p{N}", f"[{ranges('N')}]")
    return re.compile(pattern.replace(r"\s", f"[{SPACES}]").replace(r"\S", f"[^{SPACES}]"))


_BREAK = re.compile(r"(?<=[^\s]) (?=[^\s])")


def segments(text: str) -> Iterator[str]:
    """A text in parts of bounded size, cut before single spaces between words."""
    start = 0
    while start < len(text):
        found = _BREAK.search(text, start + SEGMENT) if len(text) - start > SEGMENT else None
        end = found.start() if found else len(text)
        yield text[start:end]
        start = end


def split_text(text: str) -> Iterator[list[str]]:
    """The pieces of a text, in lists of bounded size; one always begins where segments are cut."""
    for part in segments(text):
        plain = part.isascii() or 2 * len(part) == len(part.encode("utf-16-le"))
        yield splitter().findall(part) if plain else regex.findall(SPLIT, part)


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ids from the content of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class Codec:
    """Encodes and decodes with one vocabulary, given as the content of its rank file."""

    def __init__(self, content: bytes):
        self.ranks = read_ranks(content)
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        words = list(self.ranks)
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.index = PerfectHash.build(keys)
        self.words = [b""] * len(words)
        for at, word in zip(self.index.find(keys).tolist(), words, strict=True):
            self.words[at] = word
        self.memory: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """The ids of a piece that is no token itself."""
        ranks, n = self.ranks, len(piece)
        after = list(range(1, n + 2))  # start of the part after the one that starts here
        before = list(range(-1, n))
        alive = [True] * n
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            if not alive[i] or (j := after[i]) >= n or after[j] != end:
                continue  # one of the two parts has been merged since
            alive[j] = False
            after[i] = end
            if end < n:
                before[end] = i
                if (rank := ranks.get(piece[i : after[end]])) is not None:
                    heapq.heappush(heap, (rank, i, after[end]))
            if i and (rank := ranks.get(piece[before[i] : end])) is not None:
                heapq.heappush(heap, (rank, before[i], end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def learn(self, pieces: set[str]) -> None:
        """Remember the ids of new pieces: by the perfect hash, else by merging."""
        if len(self.memory) + len(pieces) > REMEMBERED:
            self.memory.clear()
        names, pack = list(pieces), np.dtype("<u4")
        data = [p.encode() for p in names]
        places = self.index.find(np.fromiter(map(xxhash.xxh3_64_intdigest, data), np.uint64, len(data)))
        for name, piece, at in zip(names, data, places.tolist(), strict=True):
            if at >= 0 and self.words[at] == piece:
                self.memory[name] = self.ranks[piece].to_bytes(4, "little")
            else:
                self.memory[name] = np.array(self.merge(piece), pack).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        parts = []
        for pieces in split_text(text):
            try:
                parts.append(b"".join(map(self.memory.__getitem__, pieces)))
            except KeyError:
                wanted = set(pieces)
                self.learn(wanted if len(self.memory) + len(wanted) > REMEMBERED else wanted.difference(self.memory))
                parts.append(b"".join(map(self.memory.__getitem__, pieces)))
        return b"".join(parts)

    def decode(self, ids: bytes) -> bytes:
        values = np.frombuffer(ids, "<u4")
        return b"".join(
            b"".join(map(self.tokens.__getitem__, values[i : i + SEGMENT].tolist())) for i in range(0, len(values), SEGMENT)
        )


def _apply(df: DataFrame, content: bytes, source: str, target: str, convert) -> DataFrame:
    schema = df.drop(source, target).schema.add(target, "binary")
    shared = df.sparkSession.sparkContext.broadcast(content)  # a vocabulary file, a few MB

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            values = pa.array([convert(codec, v.as_py()) for v in batch[source]], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in schema[:-1]), values], schema.names)

    return df.mapInArrow(run, schema)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Replace ``text`` by ``ids``: its token ids as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file.  Special tokens are ordinary text.  A null text counts as
    empty and gives no ids.  A column that is already named ``ids`` gives way; all others, repeated rows
    and empty tables pass through.
    """
    return _apply(docs, ranks, "text", "ids", lambda codec, text: codec.encode(text or ""))


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Replace ``ids`` by ``decoded``, also where a column has that name: the bytes of the text they stand for."""
    return _apply(encoded, ranks, "ids", "decoded", lambda codec, ids: codec.decode(ids or b""))
