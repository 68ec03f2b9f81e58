"""Phrases whose words occur together more often than apart.

Words get 64-bit ids, and phrases of two or more words are counted as rows of
ids in counting quotient filters: every task counts what it reads, cuts its
filter into shards, and each shard's filters are merged.  The texts are read
once for each phrase length, so that only phrases are counted whose shorter
parts are frequent themselves.

Everything is kept apart by language: the same word has another id in another
language.  Words that share an id by chance are found and get other ones, so
all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marqlake.llm import quotient_filter
from marqlake.llm.membership import BITS, bitmap, held
from marqlake.llm.textarrays import TextSlice, ascii_lower, mix64, slices, span_bytes, span_strings, words

NO_LANGUAGE = "und"
TASK_KEYS = 1 << 20  # phrases that a task holds before it writes a filter
SHARD_KEYS = 1 << 19  # occurrences of words for each shard

_BREAKS = np.zeros(256, bool)  # bytes that end a piece; no phrase goes across them
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_CLASSES = np.where(_BREAKS, 0, 1).astype(np.uint8)
_CLASSES[[0x20, 0x09]] = 0


def _with_ids(batch: pa.RecordBatch, clashes: list[np.ndarray], id_bits: int) -> Iterator[tuple]:
    """For each slice of the texts (lang, text): its lower-case bytes, the words'
    spans, ids, pieces and text numbers."""
    codes = {name: xxhash.xxh3_64_intdigest(name) for name in set(batch.column(0).to_pylist())}
    lang = np.array([codes[name] for name in batch.column(0).to_pylist()], np.uint64)
    for part in slices(batch.column(1)):
        part = part._replace(data=ascii_lower(part.data))
        found = words(part, _CLASSES)
        ids = mix64(found.hash + lang[part.first + found.text]) >> np.uint64(64 - id_bits)
        for seed, shared in enumerate(clashes):
            for k in np.flatnonzero(np.isin(ids, shared)):
                word = part.data[found.start[k] : found.end[k]].tobytes()
                ids[k] = xxhash.xxh3_64_intdigest(word, seed=int(lang[part.first + found.text[k]]) + seed & (1 << 64) - 1)
        piece = np.cumsum(_BREAKS[part.data])[found.start] + found.text  # differs between texts too
        yield part, found, ids, piece


def _count_words(docs: DataFrame, clashes: list[np.ndarray], id_bits: int) -> DataFrame:
    """(lang, word, id, n) for all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0)
            for part, found, ids, _ in _with_ids(batch, clashes, id_bits):
                if not len(ids):
                    continue
                values, first, own, n = np.unique(ids, return_index=True, return_inverse=True, return_counts=True)
                # a word that is not the one which its id stands for in this slice is listed by itself
                size = found.end - found.start
                same = size == size[first][own]
                a, b = found.start[same], found.start[first][own][same]
                differs = part.data[span_bytes(a, a + size[same])] != part.data[span_bytes(b, b + size[same])]
                same[np.flatnonzero(same)[np.repeat(np.arange(len(a)), size[same])[differs]]] = False
                others = np.flatnonzero(~same)
                n -= np.bincount(own[others], minlength=len(n))
                at = np.append(first, others)
                columns = [
                    names.take(pa.array(part.first + found.text[at])),
                    span_strings(part.data, found.start[at], found.end[at]),
                    pa.array(ids[at].view(np.int64)),
                    pa.array(np.append(n, np.ones(len(others), np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "word", "id", "n"])

    rows = docs.mapInArrow(run, "lang string, word string, id long, n long")
    return rows.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _places(keys: np.ndarray) -> np.ndarray:
    """An evenly spread number for each key; that of a single word is its id."""
    return keys[:, 0] if keys.shape[1] == 1 else quotient_filter.permute(keys)[:, 0]


def _count_phrases(docs: DataFrame, size: int, parts: np.ndarray, shards: int, least: int, clashes: list[np.ndarray], id_bits: int) -> DataFrame:
    """(ids, place, n) for phrases of ``size`` words with n of at least ``least``.
    ``parts`` has the bits of the frequent phrases that are one word shorter."""

    def candidates(ids: np.ndarray, piece: np.ndarray) -> np.ndarray:
        shorter = np.lib.stride_tricks.sliding_window_view(ids, size - 1)
        known = held(parts, (_places(shorter) & np.uint64(BITS - 1)).astype(np.int64))
        found = np.flatnonzero(known[1:] & known[:-1] & (piece[size - 1 :] == piece[: len(piece) - size + 1]))
        return np.lib.stride_tricks.sliding_window_view(ids, size)[found]

    def filters(keys: list[np.ndarray]) -> pa.RecordBatch:
        found = quotient_filter.count(quotient_filter.permute(np.concatenate(keys)))
        shard = ((found.keys[:, 0] >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int32)
        cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        packed = [quotient_filter.pack(quotient_filter.Counts(found.keys[a:b], found.counts[a:b])) for a, b in zip(cuts, [*cuts[1:], len(shard)])]
        return pa.RecordBatch.from_arrays([pa.array(shard[cuts]), pa.array(packed, pa.binary())], ["shard", "filter"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = [], 0
        for batch in batches:
            for _, _, ids, piece in _with_ids(batch, clashes, id_bits):
                if len(ids) >= size:
                    keys.append(candidates(ids, piece))
                    n += len(keys[-1])
                if n >= TASK_KEYS:
                    yield filters(keys)
                    keys, n = [], 0
        if n:
            yield filters(keys)

    def merge(table: pa.Table) -> pa.Table:
        found = quotient_filter.merge(table["filter"].to_pylist())
        often = found.counts >= least
        keys, counts = found.keys[often], found.counts[often]
        ids = quotient_filter.restore(keys).view(np.int64).ravel()
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * size, pa.int32()), pa.array(ids))
        return pa.Table.from_arrays([lists, pa.array(keys[:, 0].view(np.int64)), pa.array(counts)], ["ids", "place", "n"])

    packed = docs.mapInArrow(run, "shard int, filter binary")
    return packed.groupBy("shard").applyInArrow(merge, "ids array<long>, place long, n long")


def collocations(docs: DataFrame, folder: str, max_words: int = 3, least: int = 10, inside_percent: int = 50, top: int = 2000, id_bits: int = 64) -> DataFrame:
    """The ``top`` phrases of each language by how firmly their words belong together.

    ``docs`` has text and lang (null: empty and ``und``).  A-Z count as a-z.  A
    phrase has 2 to ``max_words`` words, lies within a piece between punctuation
    marks or line ends, and occurs at least ``least`` times (a).  Cut into two
    parts with l and r occurrences, it scores a * a / (l * r) in millionths; the
    lowest cut counts, and of equal ones the first.  A phrase is left out if a
    longer one around it occurs ``inside_percent`` as often or more.

    Returns (lang, rank, phrase, a, l, r, n, score), n being the language's
    words.  Equal scores: the more frequent phrase first, then by its bytes.  An
    empty table gives no rows.  Intermediate tables go to ``folder``."""
    spark = docs.sparkSession
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    clashes: list[np.ndarray] = []
    while True:
        vocabulary = stored(_count_words(docs, clashes, id_bits), f"words-{len(clashes)}")
        shared = vocabulary.groupBy("id").count().where("count > 1").select("id").collect()  # by chance only: none below a billion words
        if not shared:
            break
        clashes.append(np.array([row.id for row in shared], np.int64).view(np.uint64))
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    shards = 1 + (totals.agg(F.sum("total")).first()[0] or 0) // SHARD_KEYS
    known = vocabulary.where(F.col("n") >= least)

    levels = [known.select(F.array("id").alias("ids"), F.col("id").alias("place"), "n")]
    for size in range(2, max_words + 1):
        parts = bitmap(levels[-1].select("place"))
        levels.append(stored(_count_phrases(docs, size, parts, shards, least, clashes, id_bits), f"phrases-{size}"))
    counts = reduce(DataFrame.union, levels).select("ids", "n")
    phrases = reduce(DataFrame.union, levels[1:]).select("ids", F.col("n").alias("a"))

    inner = [
        longer.select(F.explode(F.array(*(F.slice("ids", k + 1, length) for k in range(size - length + 1)))).alias("ids"), "n")
        for size, longer in enumerate(levels[2:], 3)
        for length in range(2, size)
    ]
    if inner:
        around = reduce(DataFrame.union, inner).groupBy("ids").agg(F.max("n").alias("around"))
        phrases = phrases.join(around, "ids", "left").where(F.coalesce(100 * F.col("around") < inside_percent * F.col("a"), F.lit(True)))

    cuts = phrases.select("ids", "a", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("ids", F.lit(1), F.col("k")), "right": F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k"))})
    cuts = cuts.join(counts.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    exact = {name: F.col(name).cast("decimal(15,0)") for name in "alr"}
    cuts = cuts.withColumns({"aa": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "lr": exact["l"] * exact["r"]})
    lowest = cuts.groupBy("ids", "a").agg(F.min(F.struct(F.expr("aa div lr").alias("score"), "k", "l", "r")).alias("cut"))

    named = lambda k: known.select(F.col("id").alias(f"id{k}"), F.col("word").alias(f"word{k}"), *(["lang"] if k == 0 else []))
    scored = lowest.select("a", "cut.*", *(F.get("ids", F.lit(k)).alias(f"id{k}") for k in range(max_words))).join(named(0), "id0")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    best = scored.withColumn("rank", F.rank().over(by_score)).where(F.col("rank") <= top)
    for k in range(1, max_words):
        best = best.join(named(k), f"id{k}", "left")
    best = best.withColumn("phrase", F.concat_ws(" ", *(f"word{k}" for k in range(max_words)))).join(totals, "lang")
    in_order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = best.withColumn("rank", F.row_number().over(in_order).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
