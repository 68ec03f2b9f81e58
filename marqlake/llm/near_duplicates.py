"""Near-duplicate documents by MinHash, with links confirmed on full sets.

A document is the set of its distinct word shingles.  One hash of each shingle
serves all MinHash values: it picks a bin and the bin keeps its smallest value.
An empty bin takes the value of another one, found by hashing (bin, attempt).
Bands of bins are the buckets in which candidates meet.

* Documents with equal sets are one node of the graph from the start.
* In each bucket, every node is compared with the smallest one only (a star),
  so the number of pairs grows with the nodes and not with their square.
* Two nodes of a bucket can be alike although neither is like the star's
  centre.  Buckets that still hold several components are therefore compared
  in full, in blocks of bounded size that give back only links that join
  components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marqlake.llm.graph import connected_components
from marqlake.llm.membership import BITS, bitmap, held
from marqlake.llm.textarrays import TextSlice, ascii_lower, mix64, shingles, slices, words

BANDS, ROWS = 40, 5  # two sets with a similarity of 0.8 miss each other once in 10 million
BINS = BANDS * ROWS
BLOCK_SHINGLES = 1_000_000

# for each bin, all bins in the order in which an empty one looks for a value
_ATTEMPTS = np.argsort(mix64(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)


def shingle_sets(part: TextSlice, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased.  A text
    of fewer words is one shingle, and a text without words has none."""
    found = words(part._replace(data=ascii_lower(part.data)))
    text, value = shingles(found, size)
    rows = np.arange(len(part.offsets))
    cuts, word_cuts = np.searchsorted(text, rows), np.searchsorted(found.text, rows)
    for a, b, first, last in zip(cuts[:-1], cuts[1:], word_cuts[:-1], word_cuts[1:]):
        if a == b and first < last:
            whole = found.hash[first:last]
            yield np.frombuffer(xxhash.xxh3_64_digest(whole.tobytes()), np.uint64)
        else:
            yield np.unique(value[a:b])


def bucket_keys(shingle_set: np.ndarray) -> np.ndarray:
    """The bucket of each band for a set that is not empty."""
    bins = (shingle_set >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))  # the set is sorted
    value, full = np.zeros(BINS, np.uint64), np.zeros(BINS, bool)
    taken = bins[first].astype(np.int64)
    value[taken], full[taken] = shingle_set[first], True
    empty = np.flatnonzero(~full)
    if len(empty):
        tries = _ATTEMPTS[empty]
        value[empty] = value[tries[np.arange(len(empty)), full[tries].argmax(axis=1)]]
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in range(ROWS):
        keys = mix64(keys + value[row::ROWS])
    return keys


def _sketch(docs: DataFrame, size: int) -> DataFrame:
    """Set size, a digest of the set, and its buckets (none for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, buckets = [], [], []
            for part in slices(batch.column(1)):
                for found in shingle_sets(part, size):
                    counts.append(len(found))
                    digests.append(xxhash.xxh3_128_digest(found.tobytes()))
                    buckets.append(bucket_keys(found).view(np.int64) if len(found) else None)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()), pa.array(buckets, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "buckets"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, buckets array<long>")


def _alike(shared: np.ndarray | int, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | bool:
    return 100 * shared >= percent * (a + b - shared)


def _confirm(percent: int):
    """Whether two full sets are alike."""

    @F.arrow_udf("boolean")
    def confirm(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            a, b = a.values.to_numpy(), b.values.to_numpy()
            shared = len(a) + len(b) - len(np.unique(np.concatenate((a, b))))
            out.append(bool(_alike(shared, len(a), len(b), percent)))
        return pa.array(out, pa.bool_())

    return confirm


def _compare_block(percent: int):
    """Links between the components of one block (or pair of blocks) of a bucket."""

    def compare(table: pa.Table) -> pa.Table:
        node, component = table["node"].to_numpy(), table["component"].to_numpy()
        sets = [x.values.to_numpy() for chunk in table["shingles"].chunks for x in chunk]
        sizes = np.array([len(x) for x in sets])
        owner, value = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
        order = np.argsort(value, kind="stable")
        owner, value = owner[order], value[order]
        names, label, members = np.unique(component, return_inverse=True, return_counts=True)
        links = []
        for k in np.flatnonzero(label != members.argmax()):  # two members of the largest component need no link
            start, stop = np.searchsorted(value, sets[k]), np.searchsorted(value, sets[k], "right")
            runs = stop - start
            at = np.arange(runs.sum()) + np.repeat(start - np.append(0, np.cumsum(runs)[:-1]), runs)
            shared = np.bincount(owner[at], minlength=len(sets))
            for other in np.flatnonzero(_alike(shared, sizes[k], sizes, percent) & (label != label[k])):
                if label[other] != label[k]:
                    links.append((node[k], node[other]))
                    label[label == label[other]] = label[k]
        a, b = zip(*links) if links else ((), ())
        return pa.Table.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return compare


def near_duplicates(docs: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose sets of ``words``-word shingles have
    at least ``percent`` of their union in common, directly or over others.

    Returns (doc_id, n_shingles, component_id) for every row; component_id is
    the smallest doc_id of the group.  A document without words is alone.  A row
    without an id is compared with nothing and has no component.  Rows that share
    an id count as one document.  Intermediate tables go to ``folder``."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(_sketch(docs, words), "sketches")
    full = sketches.where("doc_id is not null and n_shingles > 0")
    nodes = full.groupBy("digest").agg(F.min(F.struct("doc_id", "buckets")).alias("least"))
    met = nodes.select(F.col("least.doc_id").alias("node"), F.explode("least.buckets").alias("bucket"))
    centres = met.groupBy("bucket").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1")
    met = stored(met.join(centres, "bucket"), "met")
    pairs = stored(met.where("node > centre").select("node", "centre").distinct(), "pairs")

    wanted = pairs.select(F.col("node").alias("doc_id")).union(pairs.select("centre")).distinct()
    table = bitmap(wanted.select(F.xxhash64("doc_id")))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(held(table, batch.column(2).to_numpy())))
            for part in slices(batch.column(1)):
                found = [x.view(np.int64) for x in shingle_sets(part, words)]
                yield pa.RecordBatch.from_arrays([batch.column(0)[part.first : part.first + len(found)], pa.array(found, pa.list_(pa.int64()))], ["node", "shingles"])

    # the bitmap is read where the sets are made: a filter before that would take a second Python worker for each task
    texts = docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(BITS)))
    sets = texts.mapInArrow(to_sets, "node long, shingles array<long>")
    sets = stored(sets.join(wanted.withColumnRenamed("doc_id", "node"), "node", "left_semi"), "sets")
    other = sets.select(F.col("node").alias("centre"), F.col("shingles").alias("others"))
    links = pairs.join(sets, "node").join(other, "centre").where(_confirm(percent)("shingles", "others"))
    links = stored(links.select(F.col("node").alias("a"), F.col("centre").alias("b")), "links")
    components = connected_components(links, f"{folder}/components")

    # the exact rest: buckets of three or more nodes that still hold several components
    met = met.where("n > 2").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    size = sets.select("node", F.size("shingles").cast("long").alias("size"))
    total = met.join(size, "node").groupBy("bucket").agg(F.sum("size").alias("total"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_buckets = total.where("low < high").select("bucket", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = met.join(open_buckets, "bucket").withColumn("block", block)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "component")
    rest = dealt.join(sets, "node").groupBy("bucket", "i", "j").applyInArrow(_compare_block(percent), "a long, b long")
    components = connected_components(links.union(rest), f"{folder}/all_components")

    groups = nodes.select("digest", F.col("least.doc_id").alias("node")).join(components, "node", "left")
    groups = groups.select("digest", F.coalesce("component", "node").alias("component_id"))
    rows = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.join(groups, "digest", "left").select("doc_id", "n_shingles", component.alias("component_id"))
