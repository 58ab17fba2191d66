"""A minimal perfect hash over 64-bit keys, built and probed in whole arrays."""

from __future__ import annotations

import numpy as np


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scatter 64-bit keys evenly, differently for every seed."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct keys to 0..n-1 without storing them.

    Level after level, keys that fall alone on a bit of the level's bit array
    settle there and the others go on to the next level.  A key's number is
    the count of set bits before its own.  A key that was never put in gets an
    arbitrary number or -1, so callers compare a stored fingerprint.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = []
        total = 0
        for bits in levels:
            ends = np.cumsum(bits, dtype=np.int64)
            self.ranks.append(total + ends - 1)
            total += int(ends[-1])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, left = [], np.unique(keys)
        while len(left):
            size = 2 * len(left)
            at = (mix(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[at]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, or -1 where no level has its bit."""
        found = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            at = (mix(keys[open_], level) % np.uint64(len(bits))).astype(np.int64)
            hit = bits[at]
            found[open_[hit]] = self.ranks[level][at[hit]]
            open_ = open_[~hit]
        return found

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], "<i8")
        return sizes.tobytes() + b"".join(np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        count = int(np.frombuffer(data, "<i8", 1)[0])
        sizes, at, levels = np.frombuffer(data, "<i8", count, 8), 8 * (count + 1), []
        for size in map(int, sizes):
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels)
