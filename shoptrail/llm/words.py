"""Words of whole texts as 64-bit hashes, read straight from Arrow buffers.

The text operators compare word sequences, not words. Hashing every word with
array operations costs a few nanoseconds a byte and makes no Python object
per word, so a task can go over its texts several times.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

#: Texts are handled in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: White space between words: space, and tab to carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Everything in ASCII that is neither letter nor digit also ends a word.
PUNCTUATION = WHITE_SPACE | np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_LONG_WORD = 32


class Words(NamedTuple):
    """Words of consecutive texts: byte range and hash of each, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of two hashes in this order."""
    return mix(left * np.uint64(0x9E3779B97F4A7C15) + right)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield (first row, end row, bytes, offsets) of slices of a text column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end
    pa.default_memory_pool().release_unused()


def hash_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes from each start to each end, eight at a time."""
    length = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    hashes = mix(length.astype(np.uint64) + np.uint64(1))
    rows = np.flatnonzero(length > 0)
    for at in range(0, _LONG_WORD, 8):
        if not len(rows):
            break
        left = length[rows] - at
        value = eight[starts[rows] + at] & _KEEP[np.minimum(left, 8)]
        hashes[rows] = mix(hashes[rows] ^ value)
        rows = rows[left > 8]
    for row in rows:
        rest = data[starts[row] + _LONG_WORD:ends[row]].tobytes()
        hashes[row:row + 1] = mix(hashes[row:row + 1] ^ np.uint64(xxhash.xxh64_intdigest(rest)))
    return hashes


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool, breaks: np.ndarray = WHITE_SPACE) -> Words:
    """Split a slice of texts into words at ``breaks`` and hash each word."""
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~breaks[data]
    opens = inside[1:-1] & ~inside[:-2]
    closes = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    opens[edges] = inside[edges + 1]
    closes[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, starts, ends, hash_pieces(data, starts, ends), np.searchsorted(starts, offsets))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, by joining windows of half the length."""
    have = 1
    while have < size and len(hashes):
        step = min(have, size - have)
        hashes = combine(hashes[:-step], hashes[step:])
        have += step
    return hashes


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, sorted, and where each text's begin.

    A text of fewer words has its whole sequence as its one shingle; a text without words has none.
    """
    counts, text = words.counts, words.text_of_word()
    every = windows(words.hashes, size)
    inside = np.flatnonzero(text[:len(every)] == text[size - 1:]) if len(every) else np.zeros(0, np.int64)
    sizes = np.where(counts < size, np.minimum(counts, 1), counts - size + 1)
    first = np.concatenate([[0], np.cumsum(sizes)])
    hashes = np.empty(first[-1], dtype=np.uint64)
    hashes[np.repeat(counts >= size, sizes)] = every[inside]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            hashes[first[short]] = windows(words.hashes, n)[words.first[short]]
    # Texts are in order already; sorting each by itself takes a fraction of the time of sorting all by text and hash.
    for start, end in pairwise(first.tolist()):
        hashes[start:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[first[:-1][sizes > 0]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[first]
