"""Export the keyed lookup table into an outside key-value store.

Every task writes its partition through a client the caller supplies
(``open_client(partition_id) -> client`` with ``put_batch(items)``,
``commit()`` after the last batch, and ``close()``), in batches, slowed down so that all writers
together stay at ``share`` of the store's write capacity.  A write is a
put by key, so a task retried after a lost executor rewrites the same keys
with the same values.  Items are hashed to writers by manufacturer and
sorted by key within each writer.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator

from pyspark import TaskContext
from pyspark.sql import DataFrame, Row


class RateLimiter:
    """Allows ``rate`` units per second on average.  A batch of any size goes at
    once if earlier ones are paid for; the next one waits until it is."""

    def __init__(self, rate: float, clock: Callable[[], float] = time.monotonic, sleep: Callable[[float], None] = time.sleep):
        self.rate, self.clock, self.sleep = rate, clock, sleep
        self.free_at = clock()

    def take(self, units: float) -> None:
        wait = self.free_at - self.clock()
        if wait > 0:
            self.sleep(wait)
        self.free_at = max(self.free_at, self.clock()) + units / self.rate


def _batches(rows: Iterable[Row], size: int) -> Iterator[list[dict]]:
    batch: list[dict] = []
    for row in rows:
        batch.append(row.asDict())
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


def export_items(
    items: DataFrame,
    open_client: Callable[[int], object],
    capacity_units: float,
    share: float = 0.5,
    writers: int = 8,
    batch_size: int = 25,
) -> None:
    """Write every item with at most ``writers`` concurrent tasks, each at
    ``capacity_units * share / writers`` items per second."""
    per_writer = capacity_units * share / writers

    def write_partition(rows: Iterable[Row]) -> None:
        context = TaskContext.get()
        client = open_client(context.partitionId() if context else 0)
        limiter = RateLimiter(per_writer)
        try:
            for batch in _batches(rows, batch_size):
                limiter.take(len(batch))
                client.put_batch(batch)
            client.commit()
        finally:
            client.close()

    items.repartition(writers, "manufacturer").sortWithinPartitions("manufacturer", "year_month").foreachPartition(
        write_partition
    )
