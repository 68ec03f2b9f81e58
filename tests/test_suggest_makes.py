"""Suggested makes equal a comparison of every missed name with every make."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marqlake.functions import contract
from marqlake.operators import makes
from marqlake.plans import reports
from marqlake.sources import tables


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _plain(asked: list[str], known: set[str], limit: int) -> list[tuple]:
    form = lambda name: makes.fold_text(name.replace("%20", " ")).strip(contract.WHITESPACE_CHARS)
    found = []
    for name, n in Counter(asked).items():
        if name and name not in known:
            distance, make = min(((_edits(form(name), form(make)), make) for make in known), default=(limit + 1, None))
            found.append((name, n, make, distance) if distance <= limit else (name, n, None, None))
    return sorted(found, key=repr)


@pytest.mark.parametrize("limit", [0, 1, 2, 3])
def test_made_up_names(spark, limit):
    rng = random.Random(limit)
    name = lambda: "".join(rng.choices("abÀ\U0001f697 ", k=rng.randrange(7)))
    known = {name() for _ in range(60)} | {"Citroën", "Alfa Romeo"}
    asked = [name() for _ in range(300)] + ["citroen", " alfa%20romeo", "Alfa Romeos", "%20", "x" * 5000]
    frame = lambda names: spark.createDataFrame([(n,) for n in names], "manufacturer string")
    got = makes.suggest_makes(frame(asked), frame(known), limit).collect()
    assert sorted(map(tuple, got), key=repr) == _plain(asked, known, limit)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_logged_lookups(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    asked = [r.manufacturer for r in tables.lookup_requests(spark, tables_dir).collect()]
    known = {r.manufacturer for r in tables.operational_items(spark, tables_dir).collect()}
    assert sorted(map(tuple, reports.suggest_makes(spark, tables_dir).collect()), key=repr) == _plain(asked, known, 2)
