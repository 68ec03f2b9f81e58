"""Phrase counts and scores against a plain version of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from llm_texts import prose
from marqlake.llm import quotient_filter
from marqlake.llm.collocations import collocations


def plain_collocations(rows, least, top):
    lower = lambda t: "".join(c.lower() if c < "\x80" else c for c in t or "")
    counts = {}
    for lang, text in rows:
        found = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            found.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, found in counts.items():
        n = sum(c for phrase, c in found.items() if len(phrase) == 1)
        often = {p: c for p, c in found.items() if len(p) > 1 and c >= least}
        around = Counter()
        for p, c in often.items():
            for inner in {p[:2], p[1:]} - {p}:
                around[inner] = max(around[inner], c)
        scored = []
        for p, a in often.items():
            if len(p) == 2 and around[p] and 100 * around[p] >= 50 * a:
                continue
            score, k = min((10**6 * a * a // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("id_bits", [64, 9])
def test_collocations_equal_a_plain_count(spark, folder, id_bits):
    rng = random.Random(1)
    parts = [*"a b c d".split(), "New York", "new york city", "é", "É", "x.y", "so;", "\n", "\t", "  ", "to be or not"]
    rows = [(rng.choice(["en", "fr", None, ""]), " ".join(rng.choices(parts, k=rng.randint(0, 60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), ("en", "?!"), ("und", prose(1, 20_000, 60)), ("en", "w" * 5000 + " z")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "lang string, text string, word string, n int").repartition(5)
    for top in (2000, 7):
        found = collocations(docs, f"{folder}/{top}", least=5, top=top, id_bits=id_bits)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 5, top)


def test_an_empty_table_has_no_collocations(spark, corpus, folder):
    assert collocations(corpus([]), folder).count() == 0


def test_quotient_filters_lose_nothing():
    rng = np.random.default_rng(3)
    for size in (1, 2, 3):
        for n in (0, 1, 40, 3000, 100_000):
            keys = rng.integers(0, 50, (n, size)).astype(np.uint64) * np.uint64(1 << 40)
            parts = [quotient_filter.pack(quotient_filter.count(quotient_filter.permute(x))) for x in np.array_split(keys, 3)]
            found = quotient_filter.merge(parts)
            want = Counter(map(tuple, keys.tolist()))
            assert dict(zip(map(tuple, quotient_filter.restore(found.keys).tolist()), found.counts.tolist())) == want
    twins = np.array([[5, 2], [5, 1], [5, 2]], np.uint64)  # equal first numbers, as after a clash of the permutation
    assert quotient_filter.count(twins).counts.tolist() == [1, 2]
