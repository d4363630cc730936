"""A minimal perfect hash over 64-bit keys, built and probed in whole numpy arrays."""

from __future__ import annotations

import numpy as np

_STEP = 0x9E3779B97F4A7C15
_MASK = 0xFFFFFFFFFFFFFFFF


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    x = keys ^ np.uint64((level + 1) * _STEP & _MASK)
    for factor in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        x = (x ^ (x >> np.uint64(33))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


class PerfectHash:
    """Gives each of n distinct keys its own number from 0 to n - 1, at about four bits a key.

    Each level is a bit array.  A key sets its bit at the first level where no other key left over
    from the levels before wants the same bit; its number is the count of set bits before it.
    Keys that were not built in give -1 or any number, so callers compare a fingerprint.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = []
        total = 0
        for words in levels:
            counts = np.cumsum(np.bitwise_count(words), dtype=np.int64)
            self.before.append(np.concatenate(([0], counts[:-1])) + total)
            total += int(counts[-1])
        self.size = total

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        left, levels = np.asarray(keys, dtype=np.uint64), []
        while len(left):
            if len(levels) > 200:
                raise ValueError("the keys are not distinct")
            words = max(1, (2 * len(left) + 63) // 64)
            slots = _mixed(left, len(levels)) % np.uint64(words * 64)
            alone = np.bincount(slots.astype(np.int64), minlength=words * 64) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[slots.astype(np.int64)]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key."""
        keys = np.asarray(keys, dtype=np.uint64)
        found = np.full(len(keys), -1, dtype=np.int64)
        open_ = np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self.before, strict=True)):
            if not len(open_):
                break
            slots = _mixed(keys[open_], level) % np.uint64(len(words) * 64)
            at, bit = (slots >> np.uint64(6)).astype(np.int64), np.uint64(1) << (slots & np.uint64(63))
            hit = (words[at] & bit) != 0
            found[open_[hit]] = before[at[hit]] + np.bitwise_count(words[at[hit]] & (bit[hit] - np.uint64(1)))
            open_ = open_[~hit]
        return found
