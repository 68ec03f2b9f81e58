"""NumPy views of a column of texts: bytes, words and 64-bit word hashes.

Tasks receive texts as Arrow arrays.  These helpers look at the UTF-8 bytes of
many texts at once, so that per-word work needs no Python loop.  Texts are
taken in slices of about a megabyte, which bounds the memory of a task; one
longer text is a slice of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class TextSlice(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a column; text i is
    ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice in reading order: byte span, text index and hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE_CODES = mix64(np.arange(1, 257, dtype=_U64) * _U64(_BASE))
#: Byte classes of white-space separated words: 0 separates, 1 belongs to a word.
WORD_CLASSES = np.ones(256, np.uint8)
WORD_CLASSES[[0x20, *range(0x09, 0x0E)]] = 0
_powers = [np.ones(1, _U64), np.ones(1, _U64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, _U64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=_U64)
    return _powers[0][:n], _powers[1][:n]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The column's texts (null: empty) in slices of about ``size`` bytes."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield TextSlice(row, data[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row])
        row = stop
    del texts, ends, data
    pa.default_memory_pool().release_unused()  # a worker lives on after its task


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums; ``span_hashes`` reads any span's hash off them."""
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(_BYTE_CODES[data] * powers(len(data))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes hash alike."""
    return mix64((sums[end] - sums[start]) * powers(len(sums))[1][start])


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """The same bytes with A-Z as a-z."""
    return np.where((data >= 65) & (data <= 90), data | 32, data)


def word_spans(part: TextSlice, classes: np.ndarray = WORD_CLASSES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of each word: the longest runs of bytes of one
    class other than 0.  By default only space and the bytes 0x09 to 0x0D
    separate words."""
    kind = np.zeros(len(part.data) + 2, np.uint8)
    kind[1:-1] = classes[part.data]
    edge = kind[1:] != kind[:-1]
    edge[part.offsets] = True  # a word ends where its text does
    start = np.flatnonzero(edge & (kind[1:] > 0))
    end = np.flatnonzero(edge & (kind[:-1] > 0))
    return start, end, np.searchsorted(part.offsets, start, "right") - 1


def words(part: TextSlice, classes: np.ndarray = WORD_CLASSES) -> Words:
    """The words of ``word_spans`` with their hashes."""
    start, end, text = word_spans(part, classes)
    return Words(start, end, text, span_hashes(prefix_hashes(part.data), start, end))


def span_bytes(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The positions of all bytes in the spans [start, end), one span after another."""
    sizes = end - start
    return np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)


def span_strings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts of the spans [start, end)."""
    offsets = np.append(0, np.cumsum(end - start)).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[span_bytes(start, end)])]
    return pa.LargeStringArray.from_buffers(len(start), *buffers[1:]).cast(pa.string())


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash of every run of ``size`` words inside one text."""
    n = max(0, len(found.hash) - size + 1)
    text = found.text[:n]
    whole = text == found.text[size - 1 :][:n]
    value = np.zeros(n, _U64)
    for k in range(size):
        value = mix64(value + found.hash[k : k + n] + _U64(k + 1))
    return text[whole], value[whole]
