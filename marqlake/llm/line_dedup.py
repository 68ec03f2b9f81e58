"""Reversible removal of lines that repeat across documents.

A ``LineIndex`` is a folder of tables that grows with every change:

* ``refs`` is the exact reference table: one row for each document and distinct
  line key.  A key's references are its rows.
* ``state`` has a cuckoo filter of every batch's keys, by shard of the key space,
  and the keys that an older filter, or their own batch, had seen before.
* ``removed`` has the documents taken out again.

A new batch is checked against the filters, shard by shard.  Only keys that may
be known need the exact table, and most lines of a corpus are new.  Taking
documents out also takes keys out of their batch's filter once no document of the
batch holds them, so a line that was a repeat can become unique again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marqlake.llm.cuckoo import CuckooFilter

MIN_CHARS = 10
SPACE = b" \t\n\x0b\x0c\r"

_REFS = "key binary, shard int, doc_id long"
_STATE = "shard int, batch int, filter binary, key binary"


def line_key(line: bytes) -> bytes | None:
    """A 128-bit hash of a lower-cased line without white space at its ends;
    none for a line of fewer than ``MIN_CHARS`` characters."""
    line = line.strip(SPACE)
    if len(line) < MIN_CHARS or len(line) < 4 * MIN_CHARS and len(line.decode()) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(line)


def _first_half(keys: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """The keys' first 64 bits, which stand for them in the filters."""
    return np.frombuffer(b"".join(keys.to_pylist()), "<u8")[::2]


def _keys_of(docs: DataFrame, shards: int) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys = {line_key(line) for line in (text.as_py() or "").encode().lower().split(b"\n")} - {None}
                if keys:
                    shard = [int.from_bytes(key[8:12]) % shards for key in keys]
                    columns = [pa.array(list(keys), pa.binary()), pa.array(shard, pa.int32()), pa.array([doc_id] * len(keys), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "shard", "doc_id"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(_joined(read), "key binary, shard int, doc_id long")


def _joined(read):
    """Join the many small batches of a reader into larger ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in read(batches):
            held.append(batch)
            rows += len(batch)
            if rows >= 50_000:
                yield from pa.Table.from_batches(held).combine_chunks().to_batches()
                held, rows = [], 0
        if held:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()

    return run


def _filters(table: pa.Table) -> dict[int, CuckooFilter]:
    """A shard's filters by batch."""
    return {batch: CuckooFilter.from_bytes(data) for batch, data in zip(table["batch"].to_pylist(), table["filter"].to_pylist())}


def _state(shard: int, filters: dict[int, CuckooFilter], keys: list[bytes]) -> pa.Table:
    """A shard's filters and the keys that may repeat, one a row."""
    data, free = [f.to_bytes() for f in filters.values()], [None] * len(keys)
    columns = [[shard] * (len(data) + len(keys)), [*filters, *free], data + free, [None] * len(data) + keys]
    types = pa.int32(), pa.int32(), pa.binary(), pa.binary()
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "batch", "filter", "key"])


def _no_rows(spark: SparkSession, schema: str) -> DataFrame:
    """An empty table.  Spark would read an empty list with Python workers of a kind
    of their own, which take up memory from then on."""
    return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)))


class LineIndex:
    """Line references of the documents inserted so far, in a shared folder.

    A new folder starts an empty index.  To go on with an old one, give its last
    ``version``.  ``shards`` divides the key space; a task holds one shard of a
    batch at a time, so take about one shard for a million new lines."""

    def __init__(self, spark: SparkSession, folder: str, shards: int, version: int | None = None) -> None:
        self.spark, self.folder, self.shards, self.version = spark, folder, shards, version or 0
        if version is None:
            for name, schema in (("refs", _REFS), ("state", _STATE), ("removed", "doc_id long")):
                self._write(_no_rows(spark, schema), name)

    def _write(self, df: DataFrame, name: str) -> None:
        df.withColumn("version", F.lit(self.version)).write.parquet(f"{self.folder}/{name}/{self.version}")

    def _read(self, name: str, version: str = "*") -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}/{version}")

    def _change(self, keys: DataFrame, by_shard: Callable[[tuple, pa.Table, pa.Table], pa.Table]) -> None:
        """Write new filters, made from the last ones and the changed keys."""
        last = self._read("state", str(self.version - 1)).where("filter is not null")
        self._write(last.groupBy("shard").cogroup(keys.groupBy("shard")).applyInArrow(by_shard, _STATE), "state")

    def refs(self) -> DataFrame:
        """The references of all documents that are in the index, with their batch."""
        refs, gone = self._read("refs").alias("r"), self._read("removed").alias("g")
        return refs.join(gone, F.expr("r.doc_id = g.doc_id and r.version < g.version"), "left_anti").withColumnRenamed("version", "batch")

    def insert(self, docs: DataFrame) -> None:
        """Add documents (doc_id, text); rows without an id are left out."""
        self.version += 1
        batch = self.version
        self._write(_keys_of(docs, self.shards), "refs")

        def probe(shard: tuple, filters: pa.Table, keys: pa.Table) -> pa.Table:
            held = _filters(filters)
            half = _first_half(keys["key"])
            known = np.zeros(len(half), bool)
            for cuckoo in held.values():
                known |= cuckoo.contains(half)
            held[batch] = CuckooFilter.of(np.unique(half))
            return _state(shard[0].as_py(), held, keys["key"].filter(pa.array(known | keys["again"].to_numpy())).to_pylist())

        # one row for each key, combined before the shuffle, so a frequent line weighs no more than a rare one
        again = (F.min("doc_id") != F.max("doc_id")).alias("again")
        self._change(self._read("refs", str(self.version)).groupBy("key", "shard").agg(again), probe)

    def remove(self, docs: DataFrame) -> None:
        """Take the documents with these ids out again."""
        ids, refs = docs.select("doc_id").distinct(), self.refs()
        staying = refs.join(ids, "doc_id", "left_anti").select("key", "batch")
        leaving = refs.join(ids, "doc_id", "left_semi").select("key", "shard", "batch").distinct().join(staying, ["key", "batch"], "left_anti")

        def forget(shard: tuple, filters: pa.Table, keys: pa.Table) -> pa.Table:
            held = _filters(filters)
            half, batch = _first_half(keys["key"]), keys["batch"].to_numpy()
            for own, cuckoo in held.items():
                cuckoo.remove(half[batch == own])
            return _state(shard[0].as_py(), held, [])

        self.version += 1
        self._change(leaving, forget)
        self._write(ids, "removed")

    def repeated(self) -> DataFrame:
        """Exact: the keys that two documents or more hold, and the smallest of their ids."""
        maybe = self._read("state").where("key is not null").select("key").distinct()
        held = self.refs().join(maybe, "key", "left_semi").groupBy("key")
        return held.agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")


def drop_repeated_lines(docs: DataFrame, index: LineIndex) -> DataFrame:
    """Take out of every document the lines that a document with a smaller id
    holds too.  ``text`` becomes what is left, and ``n_lines`` and ``n_dropped``
    are added (or replaced).

    A null text counts as one empty line.  Documents without an id keep all
    their lines.  Rows that share an id count as one document."""
    repeats = index.refs().join(index.repeated(), "key").where("doc_id > first")
    repeats = repeats.groupBy("doc_id").agg(F.collect_set("key").alias("_drop"))

    @F.arrow_udf("struct<text: string, n_dropped: long>")
    def strip(texts: pa.Array, drops: pa.Array) -> pa.Array:
        kept, counts = [], []
        for text, drop in zip(texts, drops):
            text = text.as_py() or ""
            if drop.is_valid:
                drop, lines = set(drop.as_py()), text.split("\n")
                left = [line for line, key in zip(lines, text.encode().lower().split(b"\n")) if line_key(key) not in drop]
                kept.append("\n".join(left))
                counts.append(len(lines) - len(left))
            else:
                kept.append(text)
                counts.append(0)
        return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(counts, pa.int64())], ["text", "n_dropped"])

    rows = docs.select("doc_id", F.struct("*").alias("_row")).join(repeats, "doc_id", "left")
    found = F.when(F.col("_drop").isNotNull(), strip("_row.text", "_drop"))
    text = F.coalesce(F.col("_row.text"), F.lit(""))
    lines = (F.char_length(text) - F.char_length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")
    rows = rows.select("_row", lines.alias("_lines"), found.alias("_found")).select("_row.*", "_lines", "_found")
    changes = {"n_lines": F.col("_lines"), "n_dropped": F.coalesce("_found.n_dropped", F.lit(0).cast("long"))}
    return rows.withColumns({"text": F.coalesce("_found.text", "text", F.lit("")), **changes}).drop("_lines", "_found")
