"""Counting quotient filters: lossless, compact and mergeable counters.

A key is a row of 64-bit numbers.  Its first number is permuted with the help
of the others.  The upper bits of the result, the quotient, are not stored: the
filter keeps how many keys each quotient has, and for each key the remaining
bits.  As nothing is cut off and the permutation can be undone, no two keys are
ever taken for one another, and the keys can be listed again.

Filters are sorted, so that merging some of them is a merge of sorted runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from marqlake.llm.textarrays import mix64

_U64 = np.uint64


def unmix64(x: np.ndarray) -> np.ndarray:
    """Undo ``mix64``."""
    x = x ^ (x >> _U64(31)) ^ (x >> _U64(62))
    x = x * _U64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> _U64(27)) ^ (x >> _U64(54))
    x = x * _U64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> _U64(30)) ^ (x >> _U64(60))


def _shift_of(keys: np.ndarray) -> np.ndarray:
    """What the later numbers of each key add to the first one."""
    shift = np.zeros(len(keys), _U64)
    for column in keys.T[:0:-1]:
        shift = mix64(shift + column)
    return shift


def permute(keys: np.ndarray) -> np.ndarray:
    """Spread the keys' first numbers evenly, whatever the keys have in common."""
    out = keys.copy()
    out[:, 0] = mix64(keys[:, 0] + _shift_of(keys))
    return out


def restore(keys: np.ndarray) -> np.ndarray:
    """Undo ``permute``."""
    out = keys.copy()
    out[:, 0] = unmix64(keys[:, 0]) - _shift_of(keys)
    return out


class Counts(NamedTuple):
    """Sorted permuted keys, each once, and how often they occurred."""

    keys: np.ndarray
    counts: np.ndarray


def count(keys: np.ndarray, counts: np.ndarray | None = None) -> Counts:
    """Add up equal permuted keys."""
    order = np.argsort(keys[:, 0], kind="quicksort" if counts is None else "stable")  # counts come in sorted runs
    counts = np.ones(len(keys), np.int64) if counts is None else counts
    ordered = keys[order]
    same = ordered[1:, 0] == ordered[:-1, 0]
    if (same & (ordered[1:] != ordered[:-1]).any(axis=1)).any():  # two keys share all 64 bits of the first number
        order = np.lexsort(keys.T[::-1])
        ordered = keys[order]
        same = (ordered[1:] == ordered[:-1]).all(axis=1)
    first = np.flatnonzero(np.append(True, ~same)[: len(keys)])
    return Counts(ordered[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0])


def pack(found: Counts) -> bytes:
    """The filter's bytes: quotient size, keys per quotient, then the remainders,
    the other numbers and the counts."""
    n = len(found.keys)
    size = min(3, max(0, n.bit_length() - 1) // 8)  # bytes of the quotient, of which there are at most n
    quotients = (found.keys[:, 0] >> _U64(64 - 8 * size)).astype(np.int64) if size else np.zeros(n, np.int64)
    per_quotient = np.bincount(quotients, minlength=1 << 8 * size).astype(np.uint32)
    first = found.keys[:, 0].astype(">u8").view(np.uint8).reshape(n, 8)
    rest = found.keys[:, 1:]
    parts = [
        np.array([size, found.keys.shape[1]], np.uint8),
        per_quotient.view(np.uint8).reshape(-1, 4).T,  # by byte position: the upper ones are zeros and compress well
        first[:, size:],
        np.ascontiguousarray(rest),
        found.counts.astype(np.int64).view(np.uint8).reshape(n, 8).T,
    ]
    return b"".join(part.tobytes() for part in parts)


def unpack(data: bytes) -> Counts:
    """The counts in a filter's bytes."""
    size, width = data[0], data[1]
    raw, at = np.frombuffer(data, np.uint8), 2 + (4 << 8 * size)
    per_quotient = np.ascontiguousarray(raw[2:at].reshape(4, -1).T).view(np.uint32).ravel()
    n = int(per_quotient.sum())
    first = np.zeros((n, 8), np.uint8)
    first[:, size:] = raw[at : at + n * (8 - size)].reshape(n, 8 - size)
    at += n * (8 - size)
    keys = np.empty((n, width), _U64)
    keys[:, 0] = first.view(">u8").ravel()
    if size:
        keys[:, 0] |= np.repeat(np.arange(1 << 8 * size, dtype=_U64) << _U64(64 - 8 * size), per_quotient)
    rest = n * 8 * (width - 1)
    keys[:, 1:] = np.frombuffer(data[at : at + rest], _U64).reshape(n, width - 1)
    counts = np.ascontiguousarray(raw[at + rest :].reshape(8, n).T).view(np.int64).ravel()
    return Counts(keys, counts)


def merge(filters: list[bytes]) -> Counts:
    """The sums of some filters."""
    parts = [unpack(data) for data in filters]
    return count(np.concatenate([p.keys for p in parts]), np.concatenate([p.counts for p in parts]))
