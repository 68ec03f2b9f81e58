"""Language identification by rank-order profiles.

A language's profile lists its most frequent byte n-grams (one to three bytes)
in order.  A document is ranked the same way, and the language whose profile
has the smallest total out-of-place distance is predicted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marqlake.llm.textarrays import slices

PROFILE_SIZE = 300
NO_LANGUAGE = "und"

# letters stay, every other ASCII byte counts as a space
_LETTERS = np.full(256, 0x20, np.uint8)
for _range in (range(0x61, 0x7B), range(0x80, 0x100)):
    _LETTERS[_range] = _range


def gram_counts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one lower-case text and how often each occurs."""
    text = np.concatenate(([0x20], _LETTERS[text], [0x20])).astype(np.uint32)
    text = text[np.append(True, (text[1:] != 0x20) | (text[:-1] != 0x20))]
    pairs = text[:-1] | text[1:] << 8
    return np.unique(np.concatenate((text[text != 0x20], pairs, pairs[:-1] | text[2:] << 16)), return_counts=True)


def top_grams(text: np.ndarray, size: int) -> np.ndarray:
    """The text's most frequent n-grams, ties in the order of their codes."""
    grams, counts = gram_counts(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE) -> DataFrame:
    """Rank the n-grams of all documents with a language: (lang, gram, place),
    places from 0.  At most ``size`` rows for each language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in sorted(set(names)):
                texts = batch.column(1).filter(pa.array(names == name))
                for part in slices(texts):
                    # texts meet in one run of bytes; a space between them keeps their n-grams apart
                    grams, counts = gram_counts(np.insert(part.data, part.offsets[1:-1], 0x20))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int64()), pa.array(counts, pa.int64())],
                        ["lang", "gram", "n"],
                    )

    known = docs.where(F.col(lang).isNotNull()).select(F.col(lang), F.lower(text))
    total = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    return total.withColumn("place", place - 1).where(F.col("place") < size).drop("n")


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(text: Column, profiles: DataFrame, size: int = PROFILE_SIZE) -> Column:
    """Struct of the predicted language and a score from 0 to 1: one minus the
    distance over the largest possible one.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text if there are no profiles.  Languages at equal distance: the first by
    name."""
    ranked = profiles.toPandas()  # at most ``size`` rows for each language
    langs = sorted(ranked["lang"].unique())
    grams = np.sort(ranked["gram"].unique())
    places = np.full((len(langs), len(grams) + 1), -1)
    for row, name in enumerate(langs):
        own = ranked[ranked["lang"] == name]
        places[row, np.searchsorted(grams, own["gram"])] = own["place"]

    @F.arrow_udf("struct<lang: string, score: double>")
    def nearest(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in slices(texts):
            for start, end in zip(part.offsets[:-1], part.offsets[1:]):
                top = top_grams(part.data[start:end], size)
                at = np.searchsorted(grams, top)
                at[grams[np.minimum(at, len(grams) - 1)] != top] = len(grams)
                away = np.abs(places[:, at] - np.arange(len(top)))
                away[places[:, at] < 0] = size
                distance = away.sum(axis=1)
                best = int(distance.argmin())
                names.append(langs[best])
                scores.append(1 - distance[best] / (size * max(1, len(top))))
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(NO_LANGUAGE).alias("lang"), F.lit(0.0).alias("score"))
    if not langs:
        return nothing
    nearest = nearest.asNondeterministic()  # else each use of the column would run it again
    return F.when(has_letter(text), nearest(F.lower(text))).otherwise(nothing)
