"""Removal of passages that an earlier document holds too.

Every string of ``length`` bytes that also starts in a document with a smaller
id is removed, overlaps included.  Suffix arrays find them, but only where
documents can have something in common:

1. Each string of that length has an anchor: its eight-byte hash that is
   smallest among all 16-byte substrings.  Equal strings have equal anchors.
2. Anchors meet by hash.  The surroundings of an anchor are all strings that have
   it.  Where they equal those in an earlier document, all of them are repeats.
3. Where surroundings differ, their strings are taken in runs of neighbouring
   starts.  A run is of interest only if the bytes that all its strings have in
   common occur in another document too, and of equal runs only those in the
   first document are needed.
   What is left is suffix-sorted together, which shows the common strings.
4. An anchor with very many places, as at the edges of a passage that much of the
   corpus quotes, would make one sort too large.  Its strings meet by their own
   hash instead.

No task takes all places of a common anchor or string: they are dealt out by
document first, and only what is new in its part meets the rest.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from marqlake.llm.fingerprints import packed
from marqlake.llm.suffix_array import sort_suffixes
from marqlake.llm.textarrays import TextSlice, mix64, prefix_hashes, slices, span_hashes

ANCHOR_BYTES = 16
SORTED_BYTES = 1 << 14  # about how much text is suffix-sorted at once; more would leave the processor's cache
RUN = 12  # neighbouring starts in a run
CROWD = 10_000  # places from which on an anchor's strings are not sorted but hashed
PARTS = 256  # of the documents that share a common anchor or string
SAMPLED_DOCS = 2_000


def _sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, fill, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: n - width + 1], ahead[width - 1 : n])


def anchors(part: TextSlice, length: int) -> tuple[np.ndarray, ...]:
    """Text index, position, anchor hash, a hash of the surroundings, and how many
    bytes before and after the position they begin and end."""
    n, width = len(part.data), length - ANCHOR_BYTES + 1
    if n < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    sums = prefix_hashes(part.data)
    at = np.arange(n - ANCHOR_BYTES + 1)
    value = span_hashes(sums, at, at + ANCHOR_BYTES)
    least = _sliding(value, width, np.minimum, 2**64 - 1)  # for each string
    ends = np.repeat(part.offsets[1:], np.diff(part.offsets))
    least[at[: len(least)] + length > ends[: len(least)]] = 0  # strings lie in one text
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    at = np.flatnonzero((_sliding(padded, width, np.maximum, 0) == value) & (value > 0))
    value = value[at]
    before, strings = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    for k in range(width):  # the strings that have this anchor start next to each other
        own = padded[at + width - 1 - k] == value
        before[own] = k
        strings += own
    after = strings - 1 - before + length
    around = mix64(span_hashes(sums, at - before, at + after) + before.astype(np.uint64))
    text = np.searchsorted(part.offsets, at, "right") - 1
    return text, at - part.offsets[text], value, around, before, after


def _all_anchors(docs: DataFrame, length: int) -> DataFrame:
    bits = length.bit_length()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                text, at, value, around, before, after = anchors(part, length)
                # the extent takes the place of the hash's last bits, which keeps the shuffled rows small
                around = around.view(np.int64) >> 2 * bits << 2 * bits | before << bits | after
                columns = [pa.array(x) for x in (ids[part.first + text], value.view(np.int64), around, at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "anchor", "around", "at"])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(run, "doc_id long, anchor long, around long, at int")


def _spans(lists: pa.Array) -> Iterator[list[tuple[int, int]]]:
    """The (start, end) pairs of each list; none for a null list."""
    flat, ends = lists.flatten(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)).tolist()
    pairs = list(zip(flat.field("start").to_pylist(), flat.field("end").to_pylist()))
    for first, last in zip([0, *ends], ends):
        yield pairs[first:last]


@F.arrow_udf(ArrayType(BinaryType()))
def _cut(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Cut the places (start, end) out of the compressed texts."""
    out, sizes, decompress = [], [0], zstandard.ZstdDecompressor().decompress
    for text, spans in zip(texts, _spans(places)):
        data = decompress(text.as_py())
        out += [data[start:end] for start, end in spans]
        sizes.append(len(out))
    return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(out, pa.binary()))


def _runs(rows: list[tuple[int, int, int, bytes]], length: int, ranges: list, pieces: list) -> None:
    """Sort out the surroundings (doc_id, anchor position, start, bytes) of one
    anchor: ``ranges`` gets what certainly repeats, ``pieces`` what is to be sorted."""
    cores: dict[tuple[int, bytes], dict[tuple[int, bytes], list[tuple[int, int]]]] = {}
    for doc_id, at, begin, data in rows:
        for low in range(at - length + ANCHOR_BYTES, at + 1, RUN):
            high = min(low + RUN - 1, at)  # the last start of the run
            start, last = max(low, begin), min(high, begin + len(data) - length)
            if start <= last:
                core = low - at, data[high - begin : low + length - begin]
                piece = start - at, data[start - begin : last + length - begin]
                cores.setdefault(core, {}).setdefault(piece, []).append((doc_id, start))
    open_runs = []
    for found in cores.values():
        firsts = []
        for (_, data), holders in found.items():
            first = min(holders)
            ranges += [(doc_id, start, start + len(data)) for doc_id, start in holders if doc_id > first[0]]
            firsts += [(doc_id, start, data) for doc_id, start in holders if doc_id == first[0]]
        if len({doc_id for doc_id, _, _ in firsts}) > 1:
            open_runs += firsts
    for doc_id, start, data in sorted(open_runs):
        if pieces and pieces[-1][0] == doc_id:
            _, begin, last = pieces[-1]
            shared = begin + len(last) - start
            if shared == length - 1 and last[-shared:] == data[:shared]:  # the next run of the same text
                pieces[-1] = doc_id, begin, last + data[shared:]
                continue
        pieces.append((doc_id, start, data))


def _repeats(ids: np.ndarray, starts: np.ndarray, pieces: Sequence[bytes], length: int) -> Iterator[tuple[int, int, int]]:
    """(doc_id, start, end) of repeated strings in pieces of documents, joined
    where they overlap in one piece."""
    sizes = np.array([len(x) + 1 for x in pieces])
    joined = np.zeros(sizes.sum(), np.int64)  # 0 ends a piece
    owner = np.repeat(np.arange(len(pieces)), sizes)
    first = np.append(0, np.cumsum(sizes)[:-1])
    inside = np.ones(len(joined), bool)
    inside[first + sizes - 1] = False
    joined[inside] = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64) + 1
    order = sort_suffixes(joined, length)
    order = order[order + length < (first + sizes)[owner[order]]]  # a whole string fits
    if not len(order):
        return
    sums = prefix_hashes(np.append(np.frombuffer(b"\0".join(pieces), np.uint8), 0).astype(np.uint8))
    string = span_hashes(sums, order, order + length)
    new = np.append(True, string[1:] != string[:-1])
    doc = ids[owner[order]]
    least = np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
    found = np.sort(order[doc > least])
    if len(found):
        cuts = np.flatnonzero(np.append(True, (np.diff(found) > length) | (np.diff(owner[found]) > 0)))
        for a, b in zip(found[cuts], found[np.append(cuts[1:], len(found)) - 1]):
            k = owner[a]
            yield int(ids[k]), int(starts[k] + a - first[k]), int(starts[k] + b - first[k] + length)


def _sort_shard(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in the order of their anchors."""
        ranges, pieces = [], []

        def sort() -> pa.RecordBatch:
            if pieces:
                ids, starts, data = zip(*pieces)
                ranges.extend(_repeats(np.array(ids), np.array(starts), data, length))
            columns = [pa.array([r[k] for r in ranges], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32()))]
            ranges.clear()
            pieces.clear()
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "end"])

        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, same_anchor in groupby(rows, key=itemgetter(0)):
            _runs([row[1:] for row in same_anchor], length, ranges, pieces)
            if len(pieces) * length > SORTED_BYTES:
                yield sort()
        yield sort()

    return run


def _common_anchors(docs: DataFrame, length: int, crowd: int) -> DataFrame:
    """Anchors that have at least about ``crowd`` places, judging by a sample."""
    share = min(1.0, SAMPLED_DOCS / max(1, docs.count()))
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    often = _all_anchors(sample, length).groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") >= max(10, crowd * share))
    return often.select("anchor", F.lit(True).alias("common"))


def _part(common: Column) -> Column:
    """Where the places of something common are dealt to; 0 takes all others."""
    return F.when(common, F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)) + 1).otherwise(0).cast("int")


def _equal_strings(pieces: DataFrame, length: int) -> DataFrame:
    """Strings of the pieces that a document with a smaller id has too."""
    rows = pieces.select("anchor", "doc_id", "start", "bytes", F.explode(F.sequence(F.lit(0), F.octet_length("bytes") - length)).alias("k"))
    string = F.xxhash64(F.substring("bytes", F.col("k") + 1, F.lit(length)))
    rows = rows.select("anchor", string.alias("string"), "doc_id", (F.col("start") + F.col("k")).alias("start"), _part(F.lit(True)).alias("part"))
    repeats = F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("anchor", "string", "part"))
    rows = rows.withColumn("part", F.when(repeats, F.col("part")).otherwise(0))  # the first of each part meet in 0
    repeats = F.col("doc_id") > F.min("doc_id").over(Window.partitionBy("anchor", "string", "part"))
    rows = rows.withColumn("repeats", (F.col("part") > 0) | repeats)
    return rows.where("repeats").select("doc_id", "start", (F.col("start") + length).alias("end"))


def repeated_passages(docs: DataFrame, folder: str, length: int = 50, crowd: int = CROWD) -> DataFrame:
    """Byte ranges (doc_id, start, end) covered by strings of ``length`` bytes that
    also start in a document with a smaller id.  Ranges may overlap."""
    spark, bits = docs.sparkSession, length.bit_length()
    same_anchor, same_around = Window.partitionBy("anchor", "part"), Window.partitionBy("anchor", "part", "around")
    met = _all_anchors(docs, length).join(F.broadcast(_common_anchors(docs, length, crowd)), "anchor", "left")
    met = met.select("doc_id", "anchor", "around", "at", _part(F.col("common")).alias("part"))
    met = met.withColumn("least", F.min("doc_id").over(same_anchor)).withColumn("most", F.max("doc_id").over(same_anchor))
    met = met.withColumn("crowded", (F.col("part") > 0) | (F.count("*").over(same_anchor) >= crowd)).where("part > 0 or least < most")
    met = met.withColumn("kinds", (F.col("part") > 0) | (F.min("around").over(same_anchor) != F.max("around").over(same_anchor)))
    # of equal surroundings only those in the first document are looked at further, at all their places there
    met = met.withColumn("copy", F.col("doc_id") > F.min("doc_id").over(same_around)).withColumn("open", F.col("kinds") & ~F.col("copy"))
    before, after = (F.shiftright("around", by).bitwiseAND((1 << bits) - 1).cast("int") for by in (bits, 0))
    open_at = F.when(~F.col("copy"), F.struct("anchor", "at", "crowded"))
    met = met.where("copy or open").select("doc_id", (F.col("at") - before).alias("start"), (F.col("at") + after).alias("end"), "copy", open_at.alias("open"))
    met.write.parquet(f"{folder}/anchors")
    met = spark.read.parquet(f"{folder}/anchors")

    copied = met.where("copy").select("doc_id", "start", "end")
    places = met.where("not copy").groupBy("doc_id").agg(F.collect_list(F.struct("open.*", "start", "end")).alias("places"))
    cut = docs.where("text is not null").select("doc_id", packed(F.col("text")).alias("text")).join(places, "doc_id")
    cut = cut.select("doc_id", "places", _cut("text", "places").alias("bytes"))
    pieces = cut.select("doc_id", F.inline(F.arrays_zip("places", "bytes")))
    pieces = pieces.select("places.anchor", "doc_id", "places.at", "places.start", "bytes", "places.crowded")
    pieces.write.option("compression", "zstd").parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    dealt = pieces.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    found = dealt.mapInArrow(_sort_shard(length), "doc_id long, start int, end int")
    return copied.union(found).union(_equal_strings(pieces.where("crowded"), length))


def _without(text: Column, ranges: Column) -> Column:
    @F.arrow_udf("struct<kept: binary, n_removed: long, n_spans: long>")
    def remove(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts, _spans(lists)):
            data = (text.as_py() or "").encode()
            kept, end, spans, at = [], 0, 0, -1
            for r in sorted(found):
                if r[0] > at:  # not even touching the last range
                    kept.append(data[max(end, 0) : r[0]])
                    spans += 1
                at = end = max(end, min(r[1], len(data)))
            kept = b"".join(kept) + data[end:]
            out.append({"kept": kept, "n_removed": len(data) - len(kept), "n_spans": spans})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    return remove(text, ranges)


def drop_repeated_passages(docs: DataFrame, folder: str, length: int = 50, crowd: int = CROWD) -> DataFrame:
    """Add ``kept`` (the bytes that are left of ``text``), ``n_removed`` and
    ``n_spans`` (runs of removed bytes) to every row, or replace them.

    A null text is empty.  Rows without an id lose nothing, and rows that share
    an id are not repeats of each other."""
    ranges = repeated_passages(docs, folder, length, crowd).distinct()
    ranges = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_ranges"))
    rows = docs.select("doc_id", F.struct("*").alias("_row")).join(ranges, "doc_id", "left")
    rows = rows.select("_row", _without(F.col("_row.text"), F.col("_ranges")).alias("_left")).select("_row.*", "_left")
    return rows.withColumns({name: F.col("_left")[name] for name in ("kept", "n_removed", "n_spans")}).drop("_left")
