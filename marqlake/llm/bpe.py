"""Byte-level BPE encoding and decoding in linear time.

An Aho-Corasick automaton over the vocabulary (bytes as Latin-1 characters)
gives the longest token at every position.  The encoder takes longest tokens
from left to right and steps back to shorter ones where two neighbours could
not stand side by side after the merges.  Whether two tokens are compatible
depends on them alone, so the answers are kept.  The result equals applying
the merges in rank order.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache, partial
from itertools import chain
from typing import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marqlake.llm.textarrays import slices

#: Splits a text into the pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 1 << 17
KEPT_PAIRS = 1 << 18


def _compatible(merged: dict[tuple[int, int], int], halves: dict[int, tuple[int, int]], left: int, right: int) -> bool:
    """Whether the border between two tokens survives all merges.

    The merges that formed the two are undone from the latest on.  If two
    parts that once met at the border have a merge that comes before the
    one undone last, it would have crossed the border."""
    undone = float("inf")
    while merged.get((left, right), undone) >= undone:
        inner_left, inner_right = halves[left][1], halves[right][0]
        if inner_left == left and inner_right == right:  # two single bytes
            return True
        if inner_right == right or inner_left != left and left > right:
            undone, left = left, inner_left
        else:  # of two equal merges the left one comes first
            undone, right = right + 1, inner_right
    return False


class ByteBpe:
    """Encoder and decoder for a rank file: one base64 token and its rank a line."""

    def __init__(self, rank_file: bytes, pattern: str = PATTERN) -> None:
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self.tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        self.ids = {token: rank for rank, token in self.tokens.items()}
        self.find_pieces = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        # holds the tables and not the codec, which is thus freed with its last use
        self.compatible = lru_cache(KEPT_PAIRS)(partial(_compatible, self.merged, self.halves))
        self.shorter: dict[int, int] = {}
        self.automaton = ahocorasick.Automaton()
        for rank in sorted(self.tokens):
            if self._add_merge(rank):
                token = self.tokens[rank]
                self.automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
        for rank in self.halves:
            token = self.tokens[rank]
            prefixes = (self.ids.get(token[:k]) for k in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((p for p in prefixes if p in self.halves), -1)
        self.automaton.make_automaton()

    def _add_merge(self, rank: int) -> bool:
        """Find the two tokens whose merge gives this one; a single byte has
        none, and a token that no merge reaches is used for whole pieces only."""
        token = self.tokens[rank]
        if len(token) == 1:
            self.halves[rank] = (rank, rank)
            return True
        for cut in range(len(token) - 1, 0, -1):
            left, right = self.ids.get(token[:cut], rank), self.ids.get(token[cut:], rank)
            if left in self.halves and right in self.halves and _compatible(self.merged, self.halves, left, right):
                self.halves[rank] = (left, right)
                self.merged[left, right] = rank
                return True
        return False

    def _longest_tokens(self, pieces: list[str]) -> list[int]:
        """The longest token at every byte of the pieces, which follow each
        other with one separator; no token holds that character."""
        joined = "\u0100".join(pieces)
        longest = [0] * len(joined)
        for end, (rank, more) in self.automaton.iter(joined):
            longest[end - more] = rank  # a later match from the same start is longer
        return longest

    def _encode_bytes(self, longest: list[int], start: int, stop: int) -> tuple[int, ...]:
        out: list[int] = []
        at, token, closed = start, longest[start], set()
        while at < stop:
            end = at + len(self.tokens[token])
            if end not in closed and (not out or self.compatible(out[-1], token)):
                out.append(token)
                at = end
                if at < stop:
                    token = longest[at]
            elif self.shorter[token] >= 0:
                token = self.shorter[token]
            else:  # nothing fits here: take the last token back and try a shorter one
                closed.add(at)
                token = out.pop()
                at -= len(self.tokens[token])
        return tuple(out)

    def _learn(self, pieces: list[str]) -> None:
        """Encode pieces and keep their ids."""
        data = [piece.encode() for piece in pieces]
        longest = self._longest_tokens([x.decode("latin-1") for x in data])
        start = 0
        for piece, x in zip(pieces, data):
            whole = self.ids.get(x)
            self.known[piece] = (whole,) if whole is not None else self._encode_bytes(longest, start, start + len(x))
            start += len(x) + 1

    def encode(self, text: str) -> chain[int]:
        pieces = self.find_pieces(text)
        found = list(map(self.known.get, pieces))
        new = [k for k, ids in enumerate(found) if ids is None]
        if new:
            if len(self.known) > KEPT_PIECES:
                self.known.clear()
            self._learn(list({pieces[k] for k in new}))
            for k in new:
                found[k] = self.known[pieces[k]]
        return chain.from_iterable(found)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def load_ranks(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Share a rank file with the tasks; its size is that of the vocabulary."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


# Each function makes its codec when a task begins, which takes about a second, and
# gives the memory back when the task ends.  Ids leave the task after about a megabyte
# of text, because those of a whole Arrow batch are several times as large as its texts.


def _portions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The texts in arrays of about a megabyte."""
    for texts in batches:
        for part in slices(texts):
            yield texts.slice(part.first, len(part.offsets) - 1)


def encode(text: Column, ranks: Broadcast[bytes], pattern: str = PATTERN) -> Column:
    """Token ids of each text (null or empty: no ids)."""
    return round_trip(text, ranks, pattern)["ids"]


def checked_ids(text: Column, ranks: Broadcast[bytes], pattern: str = PATTERN) -> Column:
    """Struct of each text's token ids and whether they decode to the same text.
    The decoded bytes stay in the task."""

    @F.arrow_udf("struct<ids: array<int>, exact: boolean>")
    def check(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteBpe(ranks.value, pattern)
        for texts in _portions(batches):
            ids, ends, exact = array("i"), [0], []
            for text in texts:
                text = text.as_py() or ""
                own = list(codec.encode(text))
                ids.extend(own)
                ends.append(len(ids))
                exact.append(codec.decode(own) == text.encode())
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
            yield pa.StructArray.from_arrays([lists, pa.array(exact, pa.bool_())], ["ids", "exact"])

    return check.asNondeterministic()(text)  # else each use of the column would run it again


def round_trip(text: Column, ranks: Broadcast[bytes], pattern: str = PATTERN) -> Column:
    """Struct of each text's token ids and the bytes that they stand for (null or
    empty: no ids and no bytes)."""

    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def there_and_back(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteBpe(ranks.value, pattern)
        for texts in _portions(batches):
            ids, ends, decoded = array("i"), [0], []
            for text in texts:
                own = list(codec.encode(text.as_py() or ""))
                ids.extend(own)
                ends.append(len(ids))
                decoded.append(codec.decode(own))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)))
            yield pa.StructArray.from_arrays([lists, pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return there_and_back.asNondeterministic()(text)  # else each use of the column would run it again


def decode(ids: Column, ranks: Broadcast[bytes], pattern: str = PATTERN) -> Column:
    """The bytes that the token ids stand for (null: none)."""

    @F.arrow_udf("binary")
    def to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = ByteBpe(ranks.value, pattern)
        for lists in batches:
            lists = pc.fill_null(lists, [])
            flat, ends = lists.flatten().to_numpy(), np.cumsum(pc.list_value_length(lists).to_numpy())
            yield pa.array([codec.decode(flat[a:b].tolist()) for a, b in zip([0, *ends[:-1]], ends)], pa.binary())

    return to_bytes(ids)
