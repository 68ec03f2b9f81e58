"""Texts of made-up words."""

from __future__ import annotations

import random


def prose(seed: int, words: int, vocabulary: int = 3000) -> str:
    """Made-up words in random order, twelve to a line."""
    rng = random.Random(seed)
    names = ["".join(random.Random(k).choices("abcdefghijklmnoprstu", k=3 + k % 6)) for k in range(vocabulary)]
    drawn = [rng.choice(names) for _ in range(words)]
    return "\n".join(" ".join(drawn[k : k + 12]) for k in range(0, words, 12))
