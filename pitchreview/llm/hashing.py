"""Word and word-window hashes over Arrow batches of texts, by prefix sums.

A word's hash is a polynomial over its bytes, and a window's hash is one over
its words' hashes, both modulo 2^64. Prefix sums give every word and every
window of a block of texts in a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in blocks of about this many bytes, to bound memory.
BLOCK_BYTES = 1 << 20

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads each 64-bit value over all its bits (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=8)
def _powers_up_to(base: int, size: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    return _powers_up_to(base, 1 << max(16, int(count).bit_length()))[:count]


def _inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its offsets; a null text is empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1]
    data = values.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``limit`` bytes; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = max(last, first + 1)
        yield first, last
        first = last


def _cuts(data: np.ndarray) -> list[int]:
    """Spaces that cut a long text into pieces of about a block each; no word is cut."""
    cuts, at = [], BLOCK_BYTES
    while at < len(data):
        spaces = np.flatnonzero(_IS_SPACE[data[at:at + BLOCK_BYTES]])
        if len(spaces):
            at += int(spaces[0])
            cuts.append(at)
        at += BLOCK_BYTES
    return cuts


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and each text's first word position (and the end)."""
    base, size = int(offsets[0]), int(offsets[-1] - offsets[0])
    if size == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data, edges = data[base:base + size], offsets - base
    if len(edges) == 2 and (spaces := _cuts(data)):
        cuts = [0, *spaces, size]
        hashes = np.concatenate([word_hashes(data, np.array(ends))[0] for ends in zip(cuts, cuts[1:])])
        return hashes, np.array([0, len(hashes)])
    inside = ~_IS_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at = edges[:-1][edges[:-1] < size]
    begins[at] = inside[at]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    at = edges[1:][edges[1:] > 0] - 1
    ends[at] = inside[at]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BYTE_BASE, size), out=sums[1:])
    hashes = mixed((sums[end] - sums[start]) * _powers(_inverse(_BYTE_BASE), size)[start])
    return hashes, np.searchsorted(start, edges)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """The hash of each run of ``width`` words, by its first word's position."""
    count = len(words) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * _powers(_WORD_BASE, len(words)), out=sums[1:])
    return mixed((sums[width:] - sums[:-width]) * _powers(_inverse(_WORD_BASE), count))


def whole_windows(first_word: np.ndarray, count: int, width: int) -> np.ndarray:
    """Whether the window at each of ``count`` positions lies in one text."""
    inside = np.zeros(count + 1, np.int64)
    begins = first_word[:-1]
    stops = np.maximum(first_word[1:] - width + 1, begins)
    np.add.at(inside, np.minimum(begins, count), 1)
    np.add.at(inside, np.minimum(stops, count), -1)
    return np.cumsum(inside[:-1]) > 0


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return pick(values[:-rest], values[rest:]) if rest else values
