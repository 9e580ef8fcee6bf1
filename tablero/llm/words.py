"""Words and word n-grams of whole Arrow text columns, hashed without a Python loop per word.

A word is a maximal run of characters other than the space and the control
characters tab to carriage return. Its hash covers its UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 1 << 20
LONG_WORD = 64

_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


class Words(NamedTuple):
    """Words of several documents: document d holds words ``offsets[d]`` to ``offsets[d + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    byte_offsets: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the byte offset of every text; NULL counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most_bytes`` of text each, so working arrays stay small; a longer text is alone."""
    _, offsets = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + most_bytes, side="right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield low, high
        low = high


def words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash every word; ``lower`` folds A to Z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_BREAK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(_hash(data, starts, ends), starts, ends, np.searchsorted(starts, offsets), data, offsets)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mix each word's bytes eight at a time; the few very long words go through xxHash."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    hashes = lengths.astype(np.uint64) * _STEP
    rows, done = np.arange(len(starts)), 0
    while len(rows := rows[lengths[rows] > done]) and done < LONG_WORD:
        part = eights[starts[rows] + done] & _KEEP[np.minimum(lengths[rows] - done, 8)]
        mixed = (hashes[rows] ^ part) * _MIX
        hashes[rows] = (mixed ^ (mixed >> _HALF)) * _STEP
        done += 8
    for row in rows:
        hashes[row] = xxhash.xxh3_64_intdigest(data[starts[row] : ends[row]].tobytes())
    return hashes ^ (hashes >> _HALF)


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive entries, runs over document borders included."""
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, dtype=np.uint64)
    for place in range(n):
        total = total * _MIX + hashes[place : place + count]
    total ^= total >> _HALF
    total *= _STEP
    return total ^ (total >> _HALF)


def shingles(found: Words, n: int) -> list[np.ndarray]:
    """Per document, the sorted distinct hashes of its ``n``-word shingles.

    A document of fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    grams, offsets = ngrams(found.hashes, n), found.offsets
    sets = []
    for first, last in zip(offsets[:-1], offsets[1:], strict=True):
        if last - first >= n:
            sets.append(np.unique(grams[first : last - n + 1]))
        else:
            sets.append(ngrams(found.hashes[first:last], last - first)[: last - first])
    return sets
