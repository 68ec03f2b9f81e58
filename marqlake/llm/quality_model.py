"""Quality classifier: logistic regression over hashed word n-grams.

Features are single words and word pairs, of the words themselves and of
their shapes (letter case, digits, punctuation, a word said twice), hashed
into a fixed number of weights.  Training follows the regularised leader
(per-coordinate steps with L1 and L2 terms); a score is a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marqlake.llm.textarrays import TextSlice, Words, ascii_lower, mix64, prefix_hashes, slices, span_hashes, words

WEIGHT_BITS = 18
EPOCHS = 3
STEP, SMOOTHING, L1, L2 = 0.3, 1.0, 0.002, 0.001
SCALE = 10.0  # of a feature's share among its text's features

# letters and digits, and runs of ASCII punctuation, are words of their own
_CLASSES = np.full(256, 2, np.uint8)
_CLASSES[[*range(0x21), 0x7F]] = 0
for _range in (range(0x30, 0x3A), range(0x41, 0x5B), range(0x61, 0x7B), range(0x80, 0x100)):
    _CLASSES[_range] = 1


def _shapes(part: TextSlice, found: Words) -> np.ndarray:
    """0 lower case, 1 with capitals, 2 all capitals, 3 with digits, 4 punctuation."""
    data = part.data

    def share(mask: np.ndarray) -> np.ndarray:
        seen = np.append(0, np.cumsum(mask))
        return (seen[found.end] - seen[found.start]) / np.maximum(found.end - found.start, 1)

    capitals = share((data >= 0x41) & (data <= 0x5A))
    digits = share((data >= 0x30) & (data <= 0x39))
    shape = np.where(capitals > 0.5, 2, np.where(capitals > 0, 1, 0))
    shape = np.where(digits > 0, 3, shape)
    return np.where(_CLASSES[data[found.start]] == 2, 4, shape).astype(np.uint64)


def features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Text index and weight index of every feature occurrence in a slice."""
    found = words(part, _CLASSES)
    sums = prefix_hashes(ascii_lower(part.data))
    word = span_hashes(sums, found.start, found.end)
    shape = _shapes(part, found)
    same_text = found.text[1:] == found.text[:-1]
    echo = (word[1:] == word[:-1]).astype(np.uint64)
    kinds = (
        (found.text, word),
        (found.text[1:][same_text], mix64(word[:-1] + np.uint64(1))[same_text] + word[1:][same_text]),
        (found.text[1:][same_text], (shape[:-1] * 5 + shape[1:] + echo * 25)[same_text]),
    )
    text = np.concatenate([t for t, _ in kinds])
    value = np.concatenate([mix64(v + np.uint64(k << 56)) for k, (_, v) in enumerate(kinds)])
    return text, (value >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)


def _sparse_rows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for part in slices(texts):
        text, index = features(part)
        order = np.argsort(text, kind="stable")
        cuts = np.searchsorted(text[order], np.arange(len(part.offsets)))
        for a, b in zip(cuts[:-1], cuts[1:]):
            at, n = np.unique(index[order[a:b]], return_counts=True)
            yield at, SCALE * n / max(1, b - a)


def _follow_leader(rows: list[tuple[np.ndarray, np.ndarray, float]]) -> np.ndarray:
    """Weights after a few passes over the rows; the last weight is the bias."""
    size = (1 << WEIGHT_BITS) + 1
    z, n, weights = np.zeros(size), np.zeros(size), np.zeros(size)
    for epoch in range(EPOCHS):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            at, x, y = rows[k]
            at, x = np.append(at, size - 1), np.append(x, 1.0)
            zi, ni = z[at], n[at]
            w = np.where(np.abs(zi) <= L1, 0, -(zi - np.sign(zi) * L1) / ((SMOOTHING + np.sqrt(ni)) / STEP + L2))
            g = (_sigmoid(w @ x) - y) * x
            z[at] = zi + g - (np.sqrt(ni + g * g) - np.sqrt(ni)) / STEP * w
            n[at] = ni + g * g
    shrunk = np.where(np.abs(z) <= L1, 0, z - np.sign(z) * L1)
    weights[:] = -shrunk / ((SMOOTHING + np.sqrt(n)) / STEP + L2)
    return weights


def _sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def train(labelled: DataFrame, id: str = "doc_id", text: str = "text", label: str = "label", max_rows: int = 10_000) -> np.ndarray:
    """Learn weights from rows labelled 0 or 1; other labels are left out.

    At most about ``max_rows`` rows are used, chosen by a hash of their id.
    Their features are made where the rows lie, and one task learns from them.
    Without any row all weights are 0, and every score is one half."""
    labelled = labelled.where(F.col(label).isin(0, 1))
    share = min(1.0, max_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64(id), F.lit(1_000_000)) < share * 1_000_000)

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(at.astype("<i4").tobytes(), x.astype("<f4").tobytes()) for at, x in _sparse_rows(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([a for a, _ in rows], pa.binary()), pa.array([x for _, x in rows], pa.binary()), batch.column(2)],
                ["id", "at", "x", "y"],
            )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        parsed = [(np.frombuffer(at, "<i4"), np.frombuffer(x, "<f4").astype(float), float(y)) for _, at, x, y in rows]
        yield pa.RecordBatch.from_arrays([pa.array([_follow_leader(parsed).astype("<f4").tobytes()], pa.binary())], ["weights"])

    sparse = chosen.select(F.col(id).cast("string"), text, F.col(label).cast("double"))
    sparse = sparse.mapInArrow(featurise, "id string, at binary, x binary, y double")
    found = sparse.where("id is not null").repartition(1).mapInArrow(learn, "weights binary").collect()
    return np.frombuffer(found[0].weights, "<f4") if found else np.zeros((1 << WEIGHT_BITS) + 1, "<f4")


def score(text: Column, weights: np.ndarray) -> Column:
    """How likely label 1 is, from 0 to 1; a null or empty text has the bias alone."""

    @F.arrow_udf("double")
    def dot(texts: pa.Array) -> pa.Array:
        out = np.full(len(texts), float(weights[-1]))
        for part in slices(texts):
            text, index = features(part)
            n = len(part.offsets) - 1
            total = np.bincount(text, weights[index], n) / np.maximum(1, np.bincount(text, minlength=n))
            out[part.first : part.first + n] += SCALE * total
        return pa.array(_sigmoid(out), pa.float64())

    return dot(text)
