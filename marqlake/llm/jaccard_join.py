"""Documents that share most of their word n-grams, by a blocked matrix product.

Documents and n-grams form a sparse matrix.  Its product with itself counts the
n-grams that two documents share.  Only blocks of the product are computed that
can hold a link, and these follow from the sizes of the sets: two sets that are
alike enough differ in at most h n-grams.  So if the n-grams are dealt out to
h + 3 parts by their hash, at least three parts of the two sets are equal.
Documents with an equal part are neighbours, and neighbours of neighbours form an
area.  All links lie within areas.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marqlake.llm.graph import connected_components
from marqlake.llm.membership import maybe_in
from marqlake.llm.near_duplicates import shingle_sets
from marqlake.llm.textarrays import mix64, slices, span_bytes

SPARE_PARTS = 2
BLOCK_NGRAMS = 1 << 18
DENSE_SHARE = 16  # an n-gram is multiplied densely if one set in so many holds it
CELLS = 1 << 22  # counts and common n-grams of one run of rows

_U64 = np.uint64
#: Size classes: class c has the sizes from _CLASS_STARTS[c] up to the next start.
_CLASS_STARTS = np.unique(np.floor(1.25 ** np.arange(150))).astype(np.int64)


def part_keys(ngrams: np.ndarray, percent: int) -> np.ndarray:
    """One key for each part of a sorted set, in every size class in which it can
    meet a set like it.

    Empty parts say little and get no key, unless so many are empty that they may
    be all that two sets have in common."""
    largest = len(ngrams) * 100 // percent
    low, high = np.searchsorted(_CLASS_STARTS, [len(ngrams), largest], "right") - 1
    sums = np.append(_U64(0), np.cumsum(mix64(ngrams), dtype=_U64))
    keys = []
    for size_class in range(low, high + 1):
        most = int(_CLASS_STARTS[size_class + 1]) - 1
        parts = 2 * most * (100 - percent) // (100 + percent) + 1 + SPARE_PARTS
        place = ((ngrams >> _U64(32)) * _U64(parts) >> _U64(32)).astype(np.int64)
        edges = np.searchsorted(place, np.arange(parts + 1))
        key = mix64(sums[edges[1:]] - sums[edges[:-1]] + mix64(np.arange(parts, dtype=_U64) + _U64(size_class << 32)))
        full = edges[1:] > edges[:-1]
        keys.append(key if parts - full.sum() > SPARE_PARTS else key[full])
    return np.concatenate(keys)


def _sketch(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Set size, a digest of the set, and the keys of its parts (none for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                sets = list(shingle_sets(part, size))
                columns = [
                    batch.column(0)[part.first : part.first + len(sets)],
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary()),
                    pa.array([part_keys(x, percent).view(np.int64) if len(x) else None for x in sets], pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "keys"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """The matrix product of two blocks of sets: for runs of rows of ``left``, the
    first row's number and how many n-grams each has in common with each right set.

    N-grams that many right sets hold are multiplied as a dense matrix."""
    width = len(right)
    owner = np.repeat(np.arange(width), [len(x) for x in right])
    names, column, held_by = np.unique(np.concatenate(right), return_inverse=True, return_counts=True)
    is_dense = held_by * DENSE_SHARE >= width
    dense_column = np.cumsum(is_dense) - 1
    own = is_dense[column]
    dense = np.zeros((int(is_dense.sum()), width))
    dense[dense_column[column[own]], owner[own]] = 1
    holders = owner[~own][np.argsort(column[~own], kind="stable")]
    ends = np.cumsum(np.where(is_dense, 0, held_by))

    at = [np.searchsorted(names, x) for x in left]
    at = [k[names[np.minimum(k, len(names) - 1)] == x] for k, x in zip(at, left)]
    cost = np.cumsum([width + len(dense) + held_by[k][~is_dense[k]].sum() for k in at])
    first = 0
    while first < len(left):
        stop = max(first + 1, int(np.searchsorted(cost, (cost[first - 1] if first else 0) + CELLS, "right")))
        row = np.repeat(np.arange(stop - first), [len(k) for k in at[first:stop]])
        column = np.concatenate(at[first:stop])
        own = is_dense[column]
        rows = np.zeros((stop - first, len(dense)))
        rows[row[own], dense_column[column[own]]] = 1
        row, column = row[~own], column[~own]
        cells = np.repeat(row * width, held_by[column]) + holders[span_bytes(ends[column] - held_by[column], ends[column])]
        sparse = np.bincount(cells, minlength=(stop - first) * width).reshape(stop - first, width)
        yield first, sparse + np.rint(rows @ dense).astype(np.int64)
        first = stop


def _links(percent: int):
    """The links within one block of an area, or between two of its blocks."""

    def run(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        i, j = key[1].as_py(), key[2].as_py()
        _, kept = np.unique(np.array(table["digest"].to_pylist(), object), return_index=True)
        table = table.take(pa.array(kept)).combine_chunks().sort_by("block")
        sets = [x.values.to_numpy().view(np.uint64) for chunk in table["ngrams"].chunks for x in chunk]
        node, copies, size = table["node"].to_numpy(), table["copies"].to_numpy(), np.array([len(x) for x in sets], np.int64)
        cut = len(sets) if i == j else int((table["block"].to_numpy() == i).sum())
        start = 0 if i == j else cut
        links, label = np.zeros(len(sets), np.int64), np.arange(len(sets))
        if cut and start < len(sets):
            for first, shared in _overlaps(sets[:cut], sets[start:]):
                rows = np.arange(first, first + len(shared))
                # two sets of a and b n-grams are alike if they share percent / (100 + percent) of a + b
                linked = (100 + percent) * shared >= percent * (size[rows][:, None] + size[start:])
                if i == j:
                    linked[np.arange(len(rows)), rows] = False
                links[rows] += linked @ copies[start:]
                if i < j:
                    links[start:] += copies[rows] @ linked
                for row, others in zip(rows, linked):
                    found = np.unique(label[start:][others])
                    if (found != label[row]).any():
                        found = np.append(found, label[row])
                        label[np.isin(label, found)] = found.min()
        return pa.Table.from_arrays([pa.array(node), pa.array(node[label]), pa.array(links)], ["node", "other", "links"])

    return run


def jaccard_join(docs: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents (doc_id, text) whose sets of ``words``-word shingles have at
    least ``percent`` of their union in common.

    A-Z count as a-z, and a text of fewer words is one shingle.  Returns for every
    row (doc_id, n_shingles, component_id, n_links): the smallest doc_id that links
    lead to, itself included, and how many other documents it is linked with.  A
    null or empty text, or one without words, has no links.  A row without an id is
    compared with nothing and has no component.  Rows that share an id count as one
    document.  Intermediate tables go to ``folder``.

    Equal sets are compared once, however many documents have them.  The work for a
    group of different texts that are all alike grows with the links in it; it is
    spread over blocks."""
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(_sketch(docs, words, percent), "sketches")
    full = sketches.where("doc_id is not null and n_shingles > 0")
    nodes = full.groupBy("digest").agg(F.min(F.struct("doc_id", "n_shingles", "keys")).alias("least"), F.count("*").alias("copies"))
    nodes = nodes.select("digest", F.col("least.doc_id").alias("node"), "least.n_shingles", "copies", "least.keys")
    met = nodes.select("node", F.explode("keys").alias("key"))
    centres = stored(met.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last"), "centres")
    near = met.where(maybe_in(F.col("key"), centres.select("key"))).join(centres, "key").where("node > centre")
    areas = connected_components(near.select(F.col("node").alias("a"), F.col("centre").alias("b")), f"{folder}/areas")

    members = stored(nodes.drop("keys").join(areas.withColumnRenamed("component", "area"), "node"), "members")
    total = members.groupBy("area").agg(F.ceil(F.sum("n_shingles") / BLOCK_NGRAMS).cast("int").alias("blocks"))
    members = members.join(total, "area").select("digest", "node", "copies", "area", "blocks")

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(0)):
                sets = list(shingle_sets(part, words))
                digests = pa.array([xxhash.xxh3_128_digest(x.tobytes()) for x in sets], pa.binary())
                yield pa.RecordBatch.from_arrays([digests, pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))], ["digest", "ngrams"])

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").where(maybe_in(F.col("doc_id"), wanted)).join(wanted, "doc_id", "left_semi")
    sets = texts.select("text").mapInArrow(to_sets, "digest binary, ngrams array<long>").join(members, "digest")
    sets = sets.withColumn("block", F.pmod(F.xxhash64("digest"), F.col("blocks")).cast("int"))
    dealt = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("area", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "digest", "node", "copies", "ngrams")
    links = stored(dealt.groupBy("area", "i", "j").applyInArrow(_links(percent), "node long, other long, links long"), "links")

    components = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")), f"{folder}/components")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = nodes.select("digest", "node", "copies").join(components, "node", "left").join(counts, "node", "left")
    groups = groups.select("digest", F.coalesce("component", "node").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = sketches.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("digest")).alias("digest"))
    return rows.join(groups, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
