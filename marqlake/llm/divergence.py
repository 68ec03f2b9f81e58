"""How the sources of a corpus differ in their words.

Terms are counted by length.  Up to 8 bytes fit into one unsigned 64-bit
number, up to 16 into two; these are put in order by a radix sort over 16-bit
digits, and runs of equal numbers are counted.  Longer terms go into buckets of
similar length and are sorted as bytes.

A source's profile gives every term a share of its text, in billionths and
smoothed.  Profiles are compared in blocks of terms: a block holds all sources'
shares of some terms, and the differences of the blocks are added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marqlake.llm.textarrays import TextSlice, ascii_lower, slices, span_bytes, span_strings, word_spans

SCALE = 1_000_000_000
SMOOTHING = 5
BLOCK_CELLS = 1 << 22  # shares of one block of terms
SLICE_BYTES = 1 << 22  # text counted at once

_CLASSES = np.zeros(256, np.uint8)
_CLASSES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
_KEPT_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


def radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows of unsigned 64-bit numbers, the last column first.

    Goes through the 16-bit digits from the lowest on; NumPy sorts these by
    counting.  Digits that all rows share are skipped."""
    order = np.arange(len(columns[0]))
    for column in columns:
        for digit in np.ascontiguousarray(column).view(np.uint16).reshape(-1, 4).T:
            if (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _buckets(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length bucket: which terms it holds, their stable order by value,
    and whether each one in that order differs from the one before it."""
    size = end - start
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the 8 bytes from every position on
    for low, high in ((0, 8), (8, 16)):
        own = np.flatnonzero((size > low) & (size <= high))
        if len(own):
            packed = [eight[start[own] + at] & _KEPT_BYTES[np.clip(size[own] - at, 0, 8)] for at in range(0, high, 8)]
            order = radix_order(packed)
            yield own, order, np.append(True, np.any([x[order[1:]] != x[order[:-1]] for x in packed], axis=0))
    width = 32
    while (size > width // 2).any():
        own = np.flatnonzero((size > max(16, width // 2)) & (size <= width))
        if len(own):
            cells = np.zeros((len(own), width), np.uint8)
            cells[np.repeat(np.arange(len(own)), size[own]), span_bytes(np.zeros(len(own), np.int64), size[own])] = data[span_bytes(start[own], end[own])]
            values = cells.view(f"S{width}").ravel()
            order = np.argsort(values, kind="stable")
            yield own, order, np.append(True, values[order[1:]] != values[order[:-1]])
        width *= 2


def count_terms(part: TextSlice, group: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]]:
    """Group, term, occurrences and texts of every term in every group.  Texts
    of one group have to follow each other."""
    data = ascii_lower(part.data)
    start, end, text = word_spans(part, _CLASSES)
    for own, order, new in _buckets(data, start, end):
        at = own[order]
        owner = text[at]
        next_text = new | np.append(True, owner[1:] != owner[:-1])
        first = np.flatnonzero(new | np.append(True, group[owner[1:]] != group[owner[:-1]]))
        counts = np.diff(np.append(first, len(at)))
        texts = np.add.reduceat(next_text.astype(np.int64), first)
        yield group[owner[first]], span_strings(data, start[at[first]], end[at[first]]), counts, texts


def _term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.take(pc.sort_indices(batch, sort_keys=[("lang", "ascending"), ("source", "ascending")]))
            lang, source = np.array(batch.column(0).to_pylist(), object), np.array(batch.column(1).to_pylist(), object)
            group = np.cumsum(np.append(False, (lang[1:] != lang[:-1]) | (source[1:] != source[:-1]))[: len(lang)])
            row = np.searchsorted(group, np.arange(group[-1] + 1)) if len(group) else group  # a row of each group
            for part in slices(batch.column(2), SLICE_BYTES):
                for owner, terms, n, texts in count_terms(part, group[part.first : part.first + len(part.offsets) - 1]):
                    rows = pa.array(row[owner])
                    columns = [batch.column(0).take(rows), batch.column(1).take(rows), terms, pa.array(n), pa.array(texts)]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "docs"])

    rows = docs.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return rows.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: str, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths, in exact arithmetic."""
    return F.expr(f"1 + (CAST({SCALE} AS DECIMAL(10, 0)) * CAST({n} + {SMOOTHING} AS DECIMAL(19, 0))) div CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(19, 0))")


def _differences(left: pa.Table, right: pa.Table) -> pa.Table:
    """The summed differences of all sources' shares in one block of terms.

    ``left`` has the shares of terms that occur, ``right`` every source with its
    share of a term that doesn't."""
    names = sorted(zip(right["source"].to_pylist(), right["absent"].to_pylist()))
    place = {source: k for k, (source, _) in enumerate(names)}
    terms = left["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(np.array([absent for _, absent in names], np.int64)[:, None], len(terms.dictionary), axis=1)
    owner = np.array([place[source] for source in left["source"].to_pylist()], np.int64)
    shares[owner, terms.indices.to_numpy()] = left["share"].to_numpy()
    a, b, value = [], [], []
    for k in range(1, len(names)):
        a.append(np.full(k, k))
        b.append(np.arange(k))
        value.append(np.abs(shares[:k] - shares[k]).sum(axis=1))
    source = pa.array([name for name, _ in names], pa.string())
    joined = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
    lang = pa.array(right["lang"].to_pylist()[:1] * sum(map(len, a)), pa.string())
    return pa.Table.from_arrays([lang, source.take(pa.array(joined(a))), source.take(pa.array(joined(b))), pa.array(joined(value))], ["lang", "a", "b", "value"])


def source_divergence(docs: DataFrame, folder: str, least_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compare each source of a language with the others and with the language.

    ``docs`` has text, lang and source (null: empty).  Terms are runs of letters
    and non-ASCII characters, A-Z as a-z; those found in ``least_docs`` documents
    of the language count.  Returns (lang, source, part, item, value, rank):

    * part ``pair``: for every other source, the sum of all differences between
      the two profiles; 0 if the language has no term that counts;
    * part ``term``: the ``top_terms`` terms that the source uses more than the
      language as a whole, by the difference.

    Ranks go by falling value, then by the item's bytes.  An empty table gives no
    rows.  Intermediate tables go to ``folder``."""
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counted = stored(_term_counts(docs), "terms")
    in_lang = counted.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    in_lang = stored(in_lang.drop("docs"), "kept")
    langs = in_lang.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count("*").alias("terms"))
    kept = counted.join(in_lang, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n")
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = stored(sources.na.fill(0, ["total", "terms", "lang_total"]), "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total", "terms"))
    shares = stored(shares.withColumn("lang_share", _share("lang_n", "lang_total", "terms")).select("lang", "source", "term", "share", "lang_share"), "shares")

    more = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value")).where("value > 0")
    by_value = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    more = more.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)

    # all sources of a language meet in each block of its terms; the more sources, the smaller the blocks
    width = sources.groupBy("lang").agg(F.count("*").alias("n_sources"), F.max("terms").alias("terms"))
    blocks = width.select("lang", F.ceil((F.col("terms") * F.col("n_sources") + 1) / BLOCK_CELLS).cast("int").alias("blocks"))
    own = shares.join(blocks, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "source", "term", "share")
    absent = F.when(F.col("terms") > 0, _share("0", "total", "terms")).otherwise(0).alias("absent")
    every = sources.select("lang", "source", absent).join(blocks, "lang")
    every = every.select("lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source", "absent")
    parts = own.groupBy("lang", "block").cogroup(every.groupBy("lang", "block")).applyInArrow(_differences, "lang string, a string, b string, value long")
    sums = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    pairs = sums.select("lang", both.alias("x"), "value").select("lang", "x.source", F.lit("pair").alias("part"), "x.item", "value")
    return pairs.withColumn("rank", F.row_number().over(by_value)).unionByName(more)
