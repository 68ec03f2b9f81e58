"""Linked documents against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from llm_texts import prose
from marqlake.llm import jaccard_join as join


def all_pairs(texts, words, percent):
    """For each text: its set's size, the first text of its group, its links."""
    split = [re.findall(r"[^ \t-\r]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()) for w in split]
    group, links = list(range(len(texts))), [0] * len(texts)
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    return {k: (len(s), g, n) for k, (s, g, n) in enumerate(zip(sets, group, links))}


@pytest.mark.parametrize("percent, block", [(90, 1 << 18), (75, 3000)])
def test_links_equal_all_pairs(corpus, folder, monkeypatch, percent, block):
    monkeypatch.setattr(join, "BLOCK_NGRAMS", block)
    rng = random.Random(percent)
    texts = []
    for k in range(260):  # copies of seven texts, some long and some of a few words, with words changed or cut off
        words = prose(k % 7, (9, 14, 25, 60, 120, 200, 400)[k % 7]).split()
        for _ in range(rng.randint(0, 1 + len(words) // 60)):
            words[rng.randrange(len(words))] = "changed" + str(rng.randint(0, 9))
        text = " ".join(words[: len(words) - rng.choice([0, 0, 1, len(words) // 12])])
        texts.append(text.upper() if k % 5 == 0 else text)
    texts += [None, "", " \n", "one", "ONE", "two words", prose(9, 20_000), prose(9, 20_000) + " end"]
    docs = corpus([*texts, (None, "no id")]).withColumn("key", F.lit("an extra column"))
    found = {row[0]: tuple(row[1:]) for row in join.jaccard_join(docs, folder, words=3, percent=percent).collect()}
    assert found.pop(None) == (1, None, 0)
    assert found == all_pairs(texts, 3, percent)


def test_repeated_rows_and_empty_tables(corpus, folder):
    text = prose(3, 50)
    found = join.jaccard_join(corpus([(4, text), (4, text), (7, text + " more"), (9, "")]), folder)
    assert {tuple(row)[::2] for row in found.collect()} == {(4, 4), (7, 4), (9, 9)}
    assert join.jaccard_join(corpus([]), folder + "-empty").count() == 0


def test_alike_sets_have_a_part_in_common():
    rng = np.random.default_rng(7)
    for size in [*range(1, 60), 333, 2000]:
        for percent in (80, 90):
            for _ in range(20):
                ngrams = rng.integers(0, 1 << 63, 2 * size).astype(np.uint64) * np.uint64(2)
                changed = size * (100 - percent) // (100 + percent)  # on each side
                a, b = np.unique(ngrams[:size]), np.unique(ngrams[changed : size + changed])
                assert np.isin(join.part_keys(a, percent), join.part_keys(b, percent)).any()
                shorter = np.sort(rng.permutation(a)[: -(-len(a) * percent // 100)])
                assert np.isin(join.part_keys(a, percent), join.part_keys(shorter, percent)).any()
