"""Source profiles against a plain version of the same rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from llm_texts import prose
from marqlake.llm.divergence import radix_order, source_divergence


def plain_divergence(rows, least, top):
    lower = lambda t: "".join(c.lower() if c < "\x80" else c for c in t or "")
    n, docs = {}, {}
    for lang, source, text in rows:
        terms = re.findall("[^\x00-@\\[-`{-\x7f]+", lower(text))
        n.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        docs.setdefault(lang or "", Counter()).update(set(terms))
    out = []
    for lang, sources in n.items():
        kept = [t for t, d in docs[lang].items() if d >= least]

        def profile(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        whole, own = profile(sum(sources.values(), Counter())), {s: profile(c) for s, c in sources.items()}
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_divergence_equals_plain_arithmetic(spark, folder):
    rng = random.Random(4)
    words = prose(2, 400, 80).split() + ["É", "é", "Abcdefgh", "abcdefghi", "x" * 16, "x" * 17, "y" * 33, "z" * 5000, "a_b", "12", "ß" * 8, "{", "it's"]
    pick = lambda k: " ".join(rng.choices(words[k % 7 :: 1 + k % 3], k=rng.randint(0, 50)))
    rows = [(rng.choice(["en", "fr", None, ""]), rng.choice(["a", "b", "c", None]), pick(k)) for k in range(400)]
    rows += [("en", "a", None), ("en", "empty", ""), ("xx", "s", "rare"), ("xx", "t", None), ("yy", "alone", "rare"), ("en", "b", prose(1, 20_000, 60))]
    docs = spark.createDataFrame([(*row, "extra", 1) for row in rows], "lang string, source string, text string, term string, n int").repartition(5)
    found = source_divergence(docs, folder, least_docs=9, top_terms=12)
    assert sorted(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())) == plain_divergence(rows, 9, 12)


def test_an_empty_table_has_no_sources(corpus, folder):
    assert source_divergence(corpus([]), folder).count() == 0


def test_radix_order_is_stable():
    rng = np.random.default_rng(1)
    for high in (2, 1 << 20, 1 << 63):
        columns = [rng.integers(0, high, 5000).astype(np.uint64) for _ in range(2)]
        assert (radix_order(columns) == np.lexsort(columns)).all()
