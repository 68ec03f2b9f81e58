"""Quality rules as a short-circuit cascade.

Every document gets the base counts.  The documents that pass the base rules
go through a list of further rules, and a document leaves at the first rule
that rejects it.  The order does not change any verdict, only the work: the
cost of each rule and the share it rejects are measured on a bounded sample,
and the rules run by rejections per second, best first.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marqlake.llm.textarrays import TextSlice, prefix_hashes, shingles, slices, span_hashes, words

Rule = Callable[[TextSlice], np.ndarray]

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _per_text(part: TextSlice, mask: np.ndarray) -> np.ndarray:
    """How many bytes of each text the mask marks."""
    seen = np.append(0, np.cumsum(mask))
    return seen[part.offsets[1:]] - seen[part.offsets[:-1]]


def _word_count(part: TextSlice) -> np.ndarray:
    return np.bincount(words(part).text, minlength=len(part.offsets) - 1)


def _repeated(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs twice or more, and whether it occurred before."""
    _, first, at, n = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
    return n[at] > 1, first[at] != np.arange(len(key))


def base_counts(part: TextSlice) -> np.ndarray:
    """The base counts, one column for each name in ``COUNTS``."""
    n = len(part.offsets) - 1
    found = words(part)
    starts_char = (part.data & 0xC0) != 0x80  # other bytes continue a code point
    chars = np.append(0, np.cumsum(starts_char))
    word_chars = np.bincount(found.text, chars[found.end] - chars[found.start], n)

    text, window = shingles(found, WINDOW)
    salt = text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again, _ = _repeated(window ^ salt)
    first = np.searchsorted(found.text, text) + np.arange(len(text)) - np.searchsorted(text, text)
    covered = np.zeros(len(found.text) + WINDOW, bool)
    for k in range(WINDOW):
        covered[first[again] + k] = True
    repeat_words = np.bincount(found.text, covered[: len(found.text)], n)

    breaks = np.flatnonzero(part.data == 0x0A)
    start = np.sort(np.concatenate((part.offsets[:-1], breaks + 1)))
    end = np.sort(np.concatenate((part.offsets[1:], breaks)))
    has_word = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[has_word], end[has_word]
    line_text = np.searchsorted(part.offsets, start, "right") - 1
    salt = line_text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, before = _repeated(span_hashes(prefix_hashes(part.data), start, end) ^ salt)
    dup_lines = np.bincount(line_text, before, n)

    counts = (np.bincount(found.text, minlength=n), word_chars, _per_text(part, SYMBOLS[part.data]), dup_lines, repeat_words)
    return np.stack(counts, axis=1).astype(np.int64)


def too_many_symbols(part: TextSlice) -> np.ndarray:
    """More than three symbols to ten words: markup, tables, decoration."""
    return 10 * _per_text(part, SYMBOLS[part.data]) > 3 * _word_count(part)


def shouting(part: TextSlice) -> np.ndarray:
    """More ASCII capitals than half of all ASCII letters."""
    data = part.data
    upper = _per_text(part, (data >= 0x41) & (data <= 0x5A))
    return 2 * upper > upper + _per_text(part, (data >= 0x61) & (data <= 0x7A))


def stuttering(part: TextSlice) -> np.ndarray:
    """More than a fifth of the words repeat the word before them."""
    found = words(part)
    echo = (found.hash[1:] == found.hash[:-1]) & (found.text[1:] == found.text[:-1])
    return 5 * np.bincount(found.text[1:][echo], minlength=len(part.offsets) - 1) > _word_count(part)


def few_letters(part: TextSlice) -> np.ndarray:
    """Fewer letters than half of all bytes other than white space."""
    data = part.data
    letters = _per_text(part, ((data | 0x20) >= 0x61) & ((data | 0x20) <= 0x7A) | (data >= 0x80))
    return 2 * letters < _per_text(part, (data > 0x20) & (data != 0x7F))


def run_on_words(part: TextSlice) -> np.ndarray:
    """Words of over 40 bytes on average: encoded data or text without spaces."""
    return _per_text(part, part.data > 0x20) > 40 * _word_count(part)


RULES: tuple[Rule, ...] = (too_many_symbols, shouting, stuttering, few_letters, run_on_words)


def take(part: TextSlice, rows: np.ndarray) -> TextSlice:
    """The given texts of a slice as a slice of their own."""
    sizes = np.diff(part.offsets)[rows]
    offsets = np.append(0, np.cumsum(sizes))
    at = np.arange(offsets[-1]) + np.repeat(part.offsets[:-1][rows] - offsets[:-1], sizes)
    return TextSlice(part.first, part.data[at], offsets)


def rejected(part: TextSlice, rules: Sequence[Rule]) -> np.ndarray:
    """Whether any rule rejects a text.  A rule sees only what earlier ones left."""
    out = np.zeros(len(part.offsets) - 1, bool)
    rows = np.arange(len(out))
    for rule in rules:
        if not len(rows):
            break
        bad = rule(part)
        out[rows[bad]] = True
        if bad.any():
            part, rows = take(part, np.flatnonzero(~bad)), rows[~bad]
    return out


def best_order(sample: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Order rules by rejections per second over a sample; rules that reject
    nothing there come last, the cheapest first.  An empty sample keeps the order."""

    def measure(batches):
        for batch in batches:
            for part in slices(batch.column(0)):
                for k, rule in enumerate(rules):
                    began = time.perf_counter()
                    bad = int(rule(part).sum())
                    cost = time.perf_counter() - began
                    yield pa.RecordBatch.from_pydict({"rule": [k], "bad": [bad], "cost": [cost]})

    measured = sample.select(text).mapInArrow(measure, "rule long, bad long, cost double")
    rows = measured.groupBy("rule").agg(F.sum("bad").alias("bad"), F.sum("cost").alias("cost")).collect()
    worth = {r.rule: (r.bad / max(r.cost, 1e-9), -r.cost) for r in rows}
    return [rules[k] for k in sorted(range(len(rules)), key=lambda k: worth.get(k, (0, 0)), reverse=True)]


def sample_of(docs: DataFrame, id: str = "doc_id", rows: int = 2_000) -> DataFrame:
    """About ``rows`` documents, chosen by a hash of their id."""
    share = min(1.0, rows / max(1, docs.count()))
    return docs.where(F.pmod(F.xxhash64(id), F.lit(1_000_000)) < share * 1_000_000)


def judge(text: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Struct of the base counts, ``base_failed`` and ``kept`` for each text.

    A null or empty text has no words, so it fails the base rules."""
    fields = [*((name, pa.int64()) for name in COUNTS), ("base_failed", pa.bool_()), ("kept", pa.bool_())]

    @F.arrow_udf(f"struct<{', '.join(f'{n}: bigint' for n in COUNTS)}, base_failed: boolean, kept: boolean>")
    def verdict(texts: pa.Array) -> pa.Array:
        counts, kept = np.zeros((len(texts), len(COUNTS)), np.int64), np.zeros(len(texts), bool)
        n = lambda name: counts[:, COUNTS.index(name)]
        failed = np.zeros(len(texts), bool)
        for part in slices(texts):
            rows = slice(part.first, part.first + len(part.offsets) - 1)
            counts[rows] = base_counts(part)
            failed[rows] = (n("n_words") < MIN_WORDS)[rows] | (100 * n("n_repeat_words") > MAX_REPEATED_PERCENT * n("n_words"))[rows]
            left = np.flatnonzero(~failed[rows])
            if len(left):
                kept[part.first + left] = ~rejected(take(part, left), rules)
        columns = [pa.array(counts[:, k]) for k in range(len(COUNTS))]
        return pa.StructArray.from_arrays([*columns, pa.array(failed), pa.array(kept)], fields=[pa.field(*f) for f in fields])

    return verdict(text)
