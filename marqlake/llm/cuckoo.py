"""A cuckoo filter over 64-bit keys, built and probed many keys at a time."""

from __future__ import annotations

import numpy as np

from marqlake.llm.textarrays import mix64

SLOTS = 4
LOAD = 0.8
MAX_ROUNDS = 1000  # of moving keys, before a filter gets more buckets


class CuckooFilter:
    """Holds a 16-bit tag of each key in one of two buckets.  It may claim a key
    it never saw (about one in 8,000), never deny one it holds, and keys can be
    taken out again."""

    def __init__(self, tags: np.ndarray) -> None:
        self.tags = tags  # buckets x SLOTS; 0 is a free slot

    @classmethod
    def of(cls, keys: np.ndarray, buckets: int = 0) -> CuckooFilter:
        """A filter of the given distinct keys, with at least so many buckets (a
        power of two).  If too many keys share their places, it gets twice as many."""
        buckets = max(buckets, 1 << max(1, int(np.ceil(np.log2(max(1, len(keys)) / SLOTS / LOAD)))))
        made = cls(np.zeros((buckets, SLOTS), np.uint16))
        tag, at, _ = made._places(keys)
        used = np.zeros(buckets, np.int64)
        rng = np.random.default_rng(0)
        for _ in range(MAX_ROUNDS):
            if not len(tag):
                return made
            order = np.argsort(at, kind="stable")
            tag, at = tag[order], at[order]
            turn = np.arange(len(at)) - np.searchsorted(at, at)
            fits = used[at] + turn < SLOTS
            made.tags[at[fits], used[at[fits]] + turn[fits]] = tag[fits]
            np.add.at(used, at[fits], 1)
            tag, at, turn = tag[~fits], at[~fits], turn[~fits]
            # the first key that finds a full bucket takes a slot there and puts its holder out
            full = np.append(True, at[1:] != at[:-1])[: len(at)]
            slot = rng.integers(0, SLOTS, len(at))
            out = made.tags[at[full], slot[full]]
            made.tags[at[full], slot[full]] = tag[full]
            tag[full] = out
            at = made._other(tag, at)
        return cls.of(keys, 2 * buckets)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.tags.tobytes()

    def _other(self, tag: np.ndarray, at: np.ndarray) -> np.ndarray:
        return at ^ (mix64(tag.astype(np.uint64)) & np.uint64(len(self.tags) - 1)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        mixed = mix64(keys.astype(np.uint64))
        tag = np.maximum(mixed >> np.uint64(48), 1).astype(np.uint16)
        at = (mixed & np.uint64(len(self.tags) - 1)).astype(np.int64)
        return tag, at, self._other(tag, at)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        tag, one, two = self._places(keys)
        return ((self.tags[one] == tag[:, None]) | (self.tags[two] == tag[:, None])).any(axis=1)

    def remove(self, keys: np.ndarray) -> None:
        """Take out distinct keys that the filter holds; others are left alone."""
        for tag, one, two in zip(*self._places(keys)):
            for at in (one, two):
                found = np.flatnonzero(self.tags[at] == tag)
                if len(found):
                    self.tags[at, found[0]] = 0
                    break
