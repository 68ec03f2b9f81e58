"""Suffix sorting by doubling: suffixes in the order of their first symbols are
soon in the order of twice as many."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def _double(rank: np.ndarray, width: int, ranks: int) -> np.ndarray:
    """Codes that order suffixes by 2 * ``width`` symbols, from ranks (1 to
    ``ranks`` - 1) that order them by ``width``.  A suffix that ends is smaller."""
    codes = rank * ranks
    codes[:-width] += rank[width:]
    return codes


def sort_suffixes(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in lexicographic order.

    With a ``depth``, suffixes with the same first ``depth`` symbols stand together,
    but in any order."""
    if not len(text):
        return np.zeros(0, np.int64)
    symbols, rank = np.unique(text, return_inverse=True)
    rank, ranks, width = rank.astype(np.int64) + 1, len(symbols) + 1, 1
    while ranks**2 < 2**63 and width < len(text):  # so many symbols fit into one code
        rank, ranks, width = _double(rank, width, ranks), ranks**2, 2 * width
    while True:
        order = np.argsort(rank)
        found = rank[order]
        place = np.cumsum(np.append(True, found[1:] != found[:-1]))
        if place[-1] == len(text) or width >= min(depth or len(text), len(text)):
            return order
        rank[order] = place
        rank, width = _double(rank, width, int(place[-1]) + 1), 2 * width


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of all suffixes in lexicographic order."""
    return sort_suffixes(np.asarray(text, np.int64)).tolist()
