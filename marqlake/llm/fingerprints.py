"""Document fingerprints: quartile bucket digests of hashed byte triplets.

Three triplets of every four-byte window are hashed into 128 buckets.  The
digest keeps, for each bucket, the quartile its count falls into among all
buckets of the text, and the text's length on a logarithmic scale.  Small
edits move few buckets across a quartile, so similar texts have similar
digests, and equal texts have equal digests.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marqlake.llm.textarrays import TextSlice, slices

BUCKETS = 128
LENGTH_STEPS = 8  # digest steps for each doubling of the length
TRIPLETS = ((1, 2), (1, 3), (2, 3))  # second and third byte, after the first
DIGEST_BYTES = 1 + BUCKETS // 4
ROWS_AT_ONCE = 500  # texts that are unpacked together
FAR_LENGTH = 16  # length steps beyond which the difference no longer grows


def _bucket_counts(part: TextSlice) -> np.ndarray:
    n = len(part.offsets) - 1
    sizes = np.diff(part.offsets)
    row = np.repeat(np.arange(n, dtype=np.int32) * BUCKETS, sizes)
    left = np.repeat(part.offsets[1:], sizes) - np.arange(len(part.data))  # bytes up to the text's end
    data = part.data.astype(np.uint32)
    counts = np.zeros(n * BUCKETS, np.int64)
    for salt, (second, third) in enumerate(TRIPLETS, 1):
        m = max(0, len(data) - third)
        code = data[:m] | data[second : second + m] << 8 | data[third:] << 16
        bucket = (code + np.uint32(salt << 24)) * np.uint32(0x9E3779B1) >> np.uint32(33 - BUCKETS.bit_length())
        inside = left[:m] > third
        counts += np.bincount((row[:m] + bucket)[inside], minlength=n * BUCKETS)
    return counts.reshape(n, BUCKETS)


def digests(texts: pa.Array) -> np.ndarray:
    """One digest of ``DIGEST_BYTES`` bytes for each text (null: empty)."""
    out = np.zeros((len(texts), DIGEST_BYTES), np.uint8)
    for part in slices(texts):
        counts = _bucket_counts(part)
        rank = np.sort(counts, axis=1)
        level = sum((counts > rank[:, k * BUCKETS // 4 - 1, None]).astype(np.uint8) for k in (1, 2, 3))
        rows = slice(part.first, part.first + len(counts))
        length = LENGTH_STEPS * np.log2(np.diff(part.offsets) + 1.0)
        out[rows, 0] = np.minimum(np.rint(length), 255)
        out[rows, 1:] = level[:, 0::4] | level[:, 1::4] << 2 | level[:, 2::4] << 4 | level[:, 3::4] << 6
    return out


def likenesses(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 minus the difference score over its bound: 1 for equal digests.

    A bucket adds the square of its quartile distance (0 to 9), and the length
    adds up to a tenth of what all buckets can."""
    score = np.zeros(len(a))
    for shift in (0, 2, 4, 6):
        step = (a[:, 1:] >> shift & 3).astype(np.int16) - (b[:, 1:] >> shift & 3)
        score += (step * step).sum(axis=1)
    most = 9 * BUCKETS
    length = np.abs(a[:, 0].astype(np.int16) - b[:, 0])
    score += np.minimum(length, FAR_LENGTH) / FAR_LENGTH * most / 10
    return 1 - score / (1.1 * most)


def _from_binary(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), DIGEST_BYTES)


def fingerprint(text: Column) -> Column:
    """The digest of a text column as binary."""

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in digests(texts)], pa.binary())

    return digest.asNondeterministic()(text)  # else each use of the column would run it again


def likeness(a: Column, b: Column) -> Column:
    """How alike two digests are, from 0 to 1."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(likenesses(_from_binary(left), _from_binary(right)), pa.float64())

    return compare(a, b)


def packed(text: Column) -> Column:
    """Texts as compressed binary (null stays null), for a shuffle that has to
    carry them whole."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        return pa.array([compress(x.as_py()) if x.is_valid else None for x in texts.cast(pa.binary())], pa.binary())

    return pack.asNondeterministic()(text)


def packed_with_fingerprint(text: Column) -> Column:
    """Struct of each text, compressed, and its digest (null: empty)."""

    @F.arrow_udf("struct<text: binary, fingerprint: binary>")
    def pack(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1).compress
        data = pa.array([compress((x.as_py() or "").encode()) for x in texts], pa.binary())
        return pa.StructArray.from_arrays([data, pa.array([row.tobytes() for row in digests(texts)], pa.binary())], ["text", "fingerprint"])

    return pack.asNondeterministic()(text)


def half_rewritten(own: Column, following: Column) -> Column:
    """What happens to a text's digest when the beginning of another text takes the
    place of its second half.

    Both columns come from ``packed_with_fingerprint``.  Gives a struct: n_chars,
    edited_sha256 (of the edited text), edited_fingerprint, near_edited and
    near_next, the likeness to the edited and to the other text."""
    fields = {"n_chars": pa.int64(), "edited_sha256": pa.string(), "edited_fingerprint": pa.binary(), "near_edited": pa.float64(), "near_next": pa.float64()}

    @F.arrow_udf("struct<n_chars: long, edited_sha256: string, edited_fingerprint: binary, near_edited: double, near_next: double>")
    def rewrite(left: pa.Array, right: pa.Array) -> pa.Array:
        decompress = zstandard.ZstdDecompressor().decompress
        parts = []
        for first in range(0, len(left), ROWS_AT_ONCE):
            here, there = left[first : first + ROWS_AT_ONCE], right[first : first + ROWS_AT_ONCE]
            sizes, edited = [], []
            for a, b in zip(here.field("text"), there.field("text")):
                text = decompress(a.as_py()).decode()
                half = len(text) // 2
                sizes.append(len(text))
                edited.append(text[: len(text) - half] + decompress(b.as_py()).decode()[:half])
            before, after = _from_binary(here.field("fingerprint")), digests(pa.array(edited, pa.string()))
            columns = [sizes, [hashlib.sha256(x.encode()).hexdigest() for x in edited], [x.tobytes() for x in after]]
            columns += [likenesses(before, after), likenesses(before, _from_binary(there.field("fingerprint")))]
            parts.append(pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())], list(fields)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(list(fields.items())))

    return rewrite.asNondeterministic()(own, following)


def with_next(df: DataFrame, key: str, columns: dict[str, str], ranges: int) -> DataFrame:
    """Add the given columns of the next row in descending order of ``key``
    (after the last row: the first), under the new names.

    Rows are dealt out by ``ranges`` ranges of the key, and the first row of
    each range also goes to the range before it, so that no task sees more
    than one range.  Null keys come last.  Rows with equal keys follow each
    other in the order of their other values."""
    order = F.coalesce(F.col(key), F.lit(-(2**63)))
    df = df.select(F.struct("*").alias("row"), order.alias("_key"))
    cuts = df.approxQuantile("_key", [i / ranges for i in range(1, ranges)], 0.25 / ranges)
    splits = [-math.inf, *sorted(set(cuts or [0.0])), math.inf]
    in_ranges = Bucketizer(splits=splits, inputCol="_at_key", outputCol="_range")
    df = in_ranges.transform(df.withColumn("_at_key", F.col("_key").cast("double"))).drop("_at_key")
    df = df.withColumn("_range", F.col("_range").cast("int"))
    tops = sorted(df.groupBy("_range").agg(F.max("_key")).collect())  # at most one row for each range
    if not tops:
        tops = [(0, 0)]
    lent = [(key, [tops[(i + 1) % len(tops)][0]]) for i, (_, key) in enumerate(tops)]
    lent = F.broadcast(df.sparkSession.createDataFrame(lent, "_key long, _to array<int>"))
    own = F.array(F.struct(F.lit(0).alias("lent"), F.col("_range").alias("range")))
    guests = F.transform(F.coalesce("_to", F.array()), lambda r: F.struct(F.lit(1).alias("lent"), r.alias("range")))
    dealt = df.join(lent, "_key", "left").withColumn("_at", F.explode(F.concat(own, guests)))
    following = Window.partitionBy("_at.range").orderBy("_at.lent", F.desc("_key"), "row")
    added = [F.lead(F.col("row")[old]).over(following).alias(new) for new, old in columns.items()]
    return dealt.select("row", "_at", *added).where("_at.lent = 0").select("row.*", *columns)
