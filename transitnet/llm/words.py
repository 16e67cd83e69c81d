"""Vectorised word hashing over Arrow string columns.

A word is a maximal run of ASCII letters, digits, underscores and non-ASCII characters, lower-cased.
Each word becomes a 64-bit hash that is the same in every task, so hashes can be joined, counted and
compared across the cluster without shipping the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_CODE = np.zeros(256, np.uint64)
for _b in range(256):
    if _b >= 128 or chr(_b).isalnum() or _b == ord("_"):
        _WORD_CODE[_b] = _b + 1


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n+1 offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data, offsets


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``limit`` bytes each; a longer row is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def _hash_bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    code = np.zeros(len(data) + 1, np.uint64)
    code[:-1] = _WORD_CODE[data]
    inside = code != 0
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    starts[offsets[:-1]] = inside[offsets[:-1]]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cut = offsets[1:] - 1
    cut = cut[cut >= 0]
    ends[cut] = inside[cut]
    s, e = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    total = np.zeros(len(code) + 1, np.uint64)
    np.cumsum(code * powers(_BASE_INVERSE, len(code)), out=total[1:])
    hashes = mix((total[e] - total[s]) * powers(_BASE, len(code))[s])
    return hashes, np.searchsorted(s, offsets)


def hashed_words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of a string column, in slices of rows that bound the memory used.

    Yields (first row, row after the last, hashes, offsets): row ``first + i`` has the words
    ``hashes[offsets[i]:offsets[i + 1]]`` in text order. Null and empty texts have no words.
    """
    data, offsets = text_buffers(pc.utf8_lower(texts))
    for first, last in row_slices(offsets):
        own = offsets[first : last + 1]
        hashes, at = _hash_bytes(data[own[0] : own[-1]], own - own[0])
        yield first, last, hashes, at


def hash_word(word: str) -> int:
    """The hash that ``hashed_words`` gives a single word."""
    _, _, hashes, _ = next(hashed_words(pa.array([word])))
    if len(hashes) != 1:
        raise ValueError(f"not one word: {word!r}")
    return int(hashes[0])


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words inside each row, with row offsets.

    A row with one to ``width - 1`` words has one shingle of all its words; an empty row has none.
    """
    counts = np.diff(offsets)
    n = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out_offsets = np.zeros(len(offsets), np.int64)
    np.cumsum(n, out=out_offsets[1:])
    at = np.repeat(offsets[:-1] - out_offsets[:-1], n) + np.arange(out_offsets[-1])
    left = np.repeat(offsets[1:], n) - at
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for i in range(width):
        word = np.where(left > i, padded[at + i], np.uint64(0))
        out = (out ^ word) * np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(32)
    return out, out_offsets
