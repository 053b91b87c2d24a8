"""A cuckoo filter over 64-bit keys: approximate membership with deletion."""

from __future__ import annotations

import numpy as np

SLOTS = 4
MAX_KICKS = 500


class CuckooFilter:
    """Buckets of four 16-bit fingerprints; each key may lie in either of two buckets.

    ``contains`` never misses a key that was added and not removed; it errs for about one other key in
    8,000. A filter that ran full has ``table`` None and answers yes to every key.
    """

    def __init__(self, table: np.ndarray | None):
        self.table = table

    @classmethod
    def sized(cls, n_keys: int) -> CuckooFilter:
        """An empty filter with room for about twice ``n_keys``."""
        buckets = 1 << max(4, int(np.ceil(np.log2(max(n_keys, 1) / SLOTS))) + 1)
        return cls(np.zeros((buckets, SLOTS), np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes | None) -> CuckooFilter:
        return cls(None if data is None else np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes | None:
        return None if self.table is None else self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.int64).view(np.uint64)
        marks = (keys >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (keys & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ ((np.int64(1) + mark) * np.int64(0x5BD1E995) & (len(self.table) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        if self.table is None:
            return np.ones(len(keys), bool)
        marks, first, second = self._places(keys)
        found = (self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])
        return found.any(axis=1)

    def add(self, keys: np.ndarray) -> None:
        if self.table is None:
            return
        for mark, *buckets in zip(*self._places(keys)):
            if not self._put(mark, buckets):
                self.table = None
                return

    def _put(self, mark: np.uint16, buckets: list[np.int64]) -> bool:
        for bucket in buckets:
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        bucket = buckets[0]
        for kick in range(MAX_KICKS):
            slot = kick % SLOTS
            mark, self.table[bucket, slot] = self.table[bucket, slot], mark
            bucket = self._other(bucket, mark)
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return True
        return False

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were added before; others must not be passed."""
        if self.table is None:
            return
        for mark, *buckets in zip(*self._places(keys)):
            for bucket in buckets:
                at = np.flatnonzero(self.table[bucket] == mark)
                if len(at):
                    self.table[bucket, at[0]] = 0
                    break
