"""A minimal perfect hash over 128-bit keys, built and queried with whole arrays."""

from __future__ import annotations

import struct

import numpy as np

_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Slots for each key left in a level; more slots mean fewer levels.
_SPACE = 2


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (keys[:, 0] ^ np.uint64(level + 1)) * _MIX
        x ^= (x >> np.uint64(29)) ^ keys[:, 1]
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
    return (x % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps each of n distinct keys to its own number below n; any other key maps to some number or to -1.

    A level is a bit array in which the keys that have a slot to themselves set it. The others go on to the next level.
    A key's number is the count of set bits in front of its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.ranks = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.before = [np.cumsum(x, dtype=np.int64) - 1 for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """`keys` are distinct rows of two uint64 values."""
        levels: list[np.ndarray] = []
        while len(keys):
            size = _SPACE * len(keys) + 1
            slots = _slots(keys, len(levels), size)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(levels)

    def find(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for n, level in enumerate(self.levels):
            slots = _slots(keys[left], n, len(level))
            hit = level[slots]
            found[left[hit]] = self.ranks[n] + self.before[n][slots[hit]]
            left = left[~hit]
        return found

    def to_bytes(self) -> bytes:
        sizes = [len(x) for x in self.levels]
        return struct.pack(f"<{len(sizes) + 1}q", len(sizes), *sizes) + b"".join(np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        (n,) = struct.unpack_from("<q", data)
        sizes, at, levels = struct.unpack_from(f"<{n}q", data, 8), 8 * (n + 1), []
        for size in sizes:
            packed = np.frombuffer(data, np.uint8, (size + 7) // 8, at)
            levels.append(np.unpackbits(packed, count=size).astype(bool))
            at += len(packed)
        return cls(levels)
