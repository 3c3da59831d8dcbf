"""A cuckoo filter: approximate membership of 64-bit keys that also supports removal."""

from __future__ import annotations

import numpy as np

from eventide.llm.textblocks import mix

SLOTS = 4


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; each key has two possible buckets.

    ``contains`` never misses a key that is held and wrongly reports about one
    foreign key in ten thousand. Removing a key that was never added is an error
    of the caller's, as in any cuckoo filter.
    """

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def for_keys(cls, keys: np.ndarray) -> CuckooFilter:
        """A filter of a size that holds ``keys`` with room for as many again."""
        buckets = 1 << max(2, int(len(keys) // 2).bit_length())
        while True:
            made = cls(np.zeros((buckets, SLOTS), np.uint16))
            if all(made.add(key) for key in keys):
                return made
            buckets *= 2

    @classmethod
    def from_bytes(cls, raw: bytes) -> CuckooFilter:
        return cls(np.frombuffer(raw, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spread = mix(np.asarray(keys).astype(np.uint64))
        prints = ((spread >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = (spread & np.uint64(len(self.table) - 1)).astype(np.int64)
        return prints, first, self._other(prints, first)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        jump = mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)
        return bucket ^ jump.astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return ((self.table[first] == prints[:, None]).any(1)
                | (self.table[second] == prints[:, None]).any(1))

    def add(self, key: int) -> bool:
        """Add a key; false if the filter is too full and must be rebuilt larger."""
        prints, first, second = self._places(np.array([key]))
        held, bucket = prints, first
        for turn in range(500):
            for place in (bucket, second) if turn == 0 else (bucket,):
                free = np.flatnonzero(self.table[place[0]] == 0)
                if len(free):
                    self.table[place[0], free[0]] = held[0]
                    return True
            slot = turn % SLOTS
            pushed = self.table[bucket[0], slot]
            self.table[bucket[0], slot] = held[0]
            held = np.array([pushed], np.uint16)
            bucket = self._other(held, bucket)
        return False

    def remove(self, key: int) -> bool:
        """Remove one copy of a key; false if it is not there."""
        prints, first, second = self._places(np.array([key]))
        for bucket in (first[0], second[0]):
            slots = np.flatnonzero(self.table[bucket] == prints[0])
            if len(slots):
                self.table[bucket, slots[0]] = 0
                return True
        return False
