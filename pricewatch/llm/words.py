"""Hashing the words of whole Arrow columns of text without a Python loop
over words.

A word's hash is a polynomial of its bytes modulo 2**64.  With running sums
over a column's bytes, the polynomial of any slice is one subtraction, so all
words of a batch are hashed by a handful of array operations.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

# Everything in ASCII that is neither a letter nor a digit.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

# Bytes hashed at a time; bounds the memory of the running sums.
SPAN = 1 << 21

BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit values over all others (one-to-one)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LOWER_BYTE_VALUES = BYTE_VALUES.copy()
LOWER_BYTE_VALUES[65:91] = BYTE_VALUES[97:123]


@lru_cache(maxsize=2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, from 0 to n - 1."""
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=np.uint64))
    return out[0], out[1]


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for non-empty, ordered slices; equal
    slices hash alike wherever they stand."""
    out = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        base = int(starts[lo])
        hi = max(lo + 1, int(np.searchsorted(ends, base + SPAN, "right")))
        a, b = starts[lo:hi] - base, ends[lo:hi] - base
        n = int(b.max())
        up, down = powers(max(SPAN, 1 << (n - 1).bit_length()))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[base : base + n] * up[:n], out=sums[1:])
        out[lo:hi] = mix((sums[b] - sums[a]) * down[a])
        lo = hi
    return out


class Words(NamedTuple):
    """Words of a column of texts: hash, first and last byte (exclusive) of
    each, and the index of each text's first word (one more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and where each begins."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """First and last byte (exclusive) of every word; no word spans two texts."""
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(separators[data], out=inside[:-1])
    opens = inside[:-1].copy()
    opens[1:] &= ~inside[:-2]
    at = offsets[:-1][offsets[:-1] < len(data)]
    opens[at] = inside[at]
    closes = inside[:-1] & ~inside[1:]
    last = offsets[1:][offsets[1:] > 0] - 1
    closes[last] = inside[last]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def distinct_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                   separators: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, pa.Array]:
    """The distinct words among the spans of ``word_spans`` and, for each span,
    the index of its word."""
    offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int64)
    body = data[~separators[data]]
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(body)).dictionary_encode()
    return words.indices.to_numpy(zero_copy_only=False), words.dictionary


def hash_words(column: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Every word of every text (null: none); ``lower`` folds A-Z."""
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets, separators)
    table = LOWER_BYTE_VALUES if lower else BYTE_VALUES
    hashes = np.empty(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + SPAN, "right")))
        base = int(starts[lo])
        hashes[lo:hi] = slice_hashes(table[data[base : ends[hi - 1]]], starts[lo:hi] - base, ends[lo:hi] - base)
        lo = hi
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive words; element i covers words i to i + n - 1."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = mix(out + hashes[k : k + len(out)])
    return out
