"""Hashed words and shingles of whole Arrow batches, without a Python loop over words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += 32
_AS_IS = np.arange(1, 257, dtype=np.uint64)
# Texts are handled in pieces of about this many bytes, which bounds the arrays in memory.
PIECE_BYTES = 2_000_000
_powers: dict[np.uint64, np.ndarray] = {}


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` - 1, modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, PIECE_BYTES * 2), base, dtype=np.uint64)
        known[0] = 1
        known = _powers[base] = np.multiply.accumulate(known)
    return known[:n]


def prefix_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """Running polynomial hashes; :func:`spans` turns differences into hashes of spans."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER if lower else _AS_IS)[data] * powers(_BASE, len(data)), out=out[1:])
    return out


def spans(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span of bytes, whatever its place."""
    return mixed((prefix[end] - prefix[start]) * powers(_INVERSE, len(prefix))[start])


def text_pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, last row + 1, bytes, offsets)`` of runs of texts; a null is empty.

    A run has at most ``most`` bytes or is a single text.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, places, data = texts.buffers()
    places = np.frombuffer(places, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(places, places[first] + most, side="right")) - 1)
        last = min(last, len(texts))
        yield first, last, data[places[first]:places[last]], places[first:last + 1] - places[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, and where each text's words begin."""
    space = np.ones(len(data) + 1, dtype=bool)
    space[:-1] = _SPACE[data]
    begins = ~space[:-1]
    ends = begins.copy()
    begins[1:] &= space[:-2]
    ends &= space[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] |= ~space[inner]
    ends[inner - 1] |= ~space[inner - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return spans(prefix_hashes(data, lower), start, end), np.searchsorted(start, offsets)


def shingles(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` words; fewer words make one shingle, none make none."""
    if not len(words):
        return words
    width = min(n, len(words))
    out = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        out = out * _BASE + words[i:len(words) - width + 1 + i]
    return mixed(out)


def short_shingles(words: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Texts of fewer than ``n`` words, but not none, and the one shingle of each, as :func:`shingles` makes it."""
    count = np.diff(at)
    text = np.flatnonzero((count > 0) & (count < n))
    count, start = count[text], at[text]
    out = count.astype(np.uint64)
    for i in range(n - 1):
        more = count > i
        out[more] = out[more] * _BASE + words[start[more] + i]
    return text, mixed(out)


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text, lower-cased from A to Z."""
    for first, last, data, offsets in text_pieces(texts):
        words, at = word_hashes(data, offsets)
        for i in range(last - first):
            yield np.unique(shingles(words[at[i]:at[i + 1]], n))
