"""A cuckoo filter over 64-bit keys: a small approximate set from which keys can be taken out again."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Evictions in a row after which the buckets get wider.
ROUNDS = 200


class CuckooFilter:
    """Buckets of 16-bit marks; a key's mark lies in one of two buckets.

    A key that was added is always found; about one in 8,000 others is found too while
    buckets hold four marks.  Where no room is left, all buckets get four slots more.
    Add a key once, and remove only keys that were added.
    """

    def __init__(self, buckets: int, content: bytes = b""):
        self.slots = np.frombuffer(content, np.uint16).reshape(buckets, -1).copy() if content else np.zeros((buckets, SLOTS), np.uint16)

    @classmethod
    def sized_for(cls, keys: int) -> CuckooFilter:
        """An empty filter with room for twice as many keys at most."""
        return cls(1 << max(4, int(np.ceil(np.log2(max(keys, 1) / (0.9 * SLOTS))))))

    @property
    def buckets(self) -> int:
        return len(self.slots)

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = keys.view(np.uint64)
        mark = (keys >> np.uint64(48)).astype(np.uint16)
        return np.maximum(mark, 1), (keys & np.uint64(self.buckets - 1)).astype(np.int64)

    def _other(self, mark: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return bucket ^ ((mark.astype(np.int64) * 0x5BD1E995 >> 7) & (self.buckets - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, bucket = self._place(keys)
        there = lambda at: (self.slots[at] == mark[:, None]).any(axis=1)
        return there(bucket) | there(self._other(mark, bucket))

    def add(self, keys: np.ndarray) -> None:
        mark, bucket = self._place(keys)
        rng, tries = np.random.default_rng(1), 0
        while len(mark):
            tries += 1
            if tries % ROUNDS == 0:
                self.slots = np.hstack([self.slots, np.zeros((self.buckets, SLOTS), np.uint16)])
            order = np.argsort(bucket, kind="stable")
            mark, bucket = mark[order], bucket[order]
            rank = np.arange(len(bucket)) - np.searchsorted(bucket, bucket)
            taken = self.slots[bucket] != 0
            room = (~taken).sum(axis=1)
            fits = rank < room
            free = np.argsort(taken[fits], axis=1, kind="stable")
            self.slots[bucket[fits], free[np.arange(len(free)), rank[fits]]] = mark[fits]
            # The first one without room takes a slot of its bucket; whoever was there moves on.
            swap = np.flatnonzero(rank == room)
            slot = rng.integers(self.slots.shape[1], size=len(swap))
            evicted = self.slots[bucket[swap], slot]
            self.slots[bucket[swap], slot] = mark[swap]
            mark[swap] = evicted
            mark, bucket = mark[~fits], bucket[~fits]
            bucket = self._other(mark, bucket)

    def remove(self, keys: np.ndarray) -> None:
        mark, bucket = self._place(keys)
        while len(mark):
            here = (self.slots[bucket] == mark[:, None]).any(axis=1)
            bucket = np.where(here, bucket, self._other(mark, bucket))
            # Equal marks of one bucket leave one at a time.
            _, first = np.unique(bucket << 16 | mark, return_index=True)
            at = self.slots[bucket[first]] == mark[first, None]
            found = at.any(axis=1)
            self.slots[bucket[first][found], at.argmax(axis=1)[found]] = 0
            left = np.ones(len(mark), bool)
            left[first] = False
            mark, bucket = mark[left], bucket[left]
