"""Words of whole text columns as numpy arrays, without building a Python string per word.

A word is a run of bytes other than the ASCII white space characters (space, tab, line feed, vertical
tab, form feed, carriage return).  Each word gets a 64-bit key: a polynomial hash of its bytes, mixed.
Equal words have equal keys; two different words share a key with a chance of about 2**-55.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: The same words for Spark's and Python's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: ASCII characters other than letters and digits, which end a term but not a word.
_BETWEEN_TERMS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)
_powers: list[np.ndarray] = []


@dataclass
class Words:
    """Words of consecutive rows.  The words of row i are bounds[i]:bounds[i + 1]."""

    first_row: int
    text: np.ndarray  # bytes of the rows
    start: np.ndarray  # of each word in text
    end: np.ndarray
    key: np.ndarray  # uint64
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit keys over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        n = max(n, 1 << 20)
        _powers[:] = [np.concatenate([[np.uint64(1)], np.full(n - 1, b, np.uint64)]).cumprod(dtype=np.uint64)
                      for b in (_BASE, _INVERSE)]
    return _powers


def words_of(column: pa.Array, lower: bool = True) -> Iterator[Words]:
    """The words of every row.  Null and empty texts have none.  lower folds A-Z (ASCII only) first."""
    for at, text, edges in text_bytes(column):
        yield _split(at, text, edges, lower, _SPACE)


def terms_of(column: pa.Array) -> Iterator[Words]:
    """Terms of every row: runs of letters, digits and characters beyond ASCII, with A-Z folded."""
    for at, text, edges in text_bytes(column):
        yield _split(at, text, edges, True, _BETWEEN_TERMS)


def text_bytes(column: pa.Array, piece_bytes: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of whole rows of about piece_bytes each: first row, UTF-8 bytes, and the rows' edges in them."""
    if column.null_count:
        column = column.fill_null("")
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + piece_bytes, "right")) - 1)
        to = min(to, len(column))
        edges = offsets[at:to + 1] - offsets[at]
        yield at, data[offsets[at]:offsets[to]], edges
        at = to


def _split(first_row: int, text: np.ndarray, edges: np.ndarray, lower: bool, between: np.ndarray) -> Words:
    if lower:
        text = _LOWER[text]
    inside = np.zeros(len(text) + 2, bool)
    np.logical_not(between[text], out=inside[1:-1])
    begins = inside[1:] & ~inside[:-1]  # at i: a word starts; one more place at the end
    ends = inside[:-1] & ~inside[1:]  # at i: a word ended before i
    cut = edges[1:-1]
    cut = cut[inside[cut] & inside[cut + 1]]  # two texts meet with nothing between their words
    begins[cut] = ends[cut] = True
    return keyed(first_row, text, np.flatnonzero(begins), np.flatnonzero(ends), edges)


def keyed(first_row: int, text: np.ndarray, start: np.ndarray, end: np.ndarray, edges: np.ndarray) -> Words:
    """Words from their first and past-the-end bytes and the rows' edges in text."""
    power, inverse = _power_tables(len(text) + 1)
    total = np.zeros(len(text) + 1, np.uint64)
    np.cumsum((text + np.uint64(1)) * power[:len(text)], out=total[1:])
    key = mix((total[end] - total[start]) * inverse[start])
    return Words(first_row, text, start, end, key, np.searchsorted(start, edges))


def key_of(word: str) -> int:
    """The key of one word, as words_of computes it."""
    return int(next(words_of(pa.array([word]), lower=False)).key[0])
