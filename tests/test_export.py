"""Export of the lookup table to a key-value store at a capped rate."""

from __future__ import annotations

import json
import os

import pytest
from pyspark import TaskContext

from same_rows import canon
from marqlake import session
from marqlake.operators import keyed
from marqlake.sources import kv_export, tables


def json_lines_store(folder):
    """A local folder in place of a store service: one file for each writer."""

    class JsonLinesStore:
        def __init__(self, partition):
            os.makedirs(folder, exist_ok=True)
            self.path = os.path.join(folder, f"part-{partition:05d}.jsonl")
            self.staging = f"{self.path}.{TaskContext.get().attemptNumber()}.tmp"
            self.handle = open(self.staging, "w", encoding="utf-8")

        def put_batch(self, items):
            self.handle.writelines(json.dumps(item) + "\n" for item in items)

        def commit(self):
            self.handle.flush()
            os.replace(self.staging, self.path)

        def close(self):
            self.handle.close()

    return JsonLinesStore


@pytest.mark.parametrize("rate, batch", [(10.0, 10), (25 * 0.5 / 8, 25)])
def test_limiter_holds_the_rate_for_any_batch(rate, batch):
    now = [0.0]
    limiter = kv_export.RateLimiter(rate, clock=lambda: now[0], sleep=lambda s: now.__setitem__(0, now[0] + s))
    for _ in range(5):
        limiter.take(batch)
    assert now[0] == pytest.approx(4 * batch / rate)  # the first batch goes at once


def test_export_round_trip(spark, small_dir):
    items = keyed.upsert_by_batch(tables.operational_items(spark, small_dir), tables.bronze_history(spark, small_dir))
    store = session.run_dir(spark, "test-export").removeprefix("file:") + "/store"
    kv_export.export_items(items, json_lines_store(store), capacity_units=100000.0, writers=4)
    back = spark.read.schema(tables.OPERATIONAL).json(store)
    assert canon(back.collect()) == canon(items.collect())
