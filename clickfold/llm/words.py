"""Words and word shingles of texts as 64-bit hashes, for whole Arrow batches at once.

A word is a longest run of characters other than space and the five control
characters from tab to carriage return. A-Z count as a-z; no other letter is
changed. Hashes do not depend on the process, the batch or the place of a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 22
SEGMENT_BYTES = 1 << 18

_random = np.random.default_rng(20260301)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[list(SPACES)] = 0
# Letters and digits only: every other ASCII character ends a word.
_LETTERS = _BYTE.copy()
_LETTERS[[i for i in range(128) if not chr(i).isalnum()]] = 0
_PLACE = _random.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < size:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(size, SEGMENT_BYTES * 2), base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


def byte_blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, UTF-8 bytes, offsets) of runs of whole texts of about ``most`` bytes; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def word_starts(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = _BYTE) -> np.ndarray:
    """Byte positions at which words begin; a word ends with its text."""
    solid = values[data] != 0
    start = solid.copy()
    start[1:] &= ~solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[firsts] = solid[firsts]
    return np.flatnonzero(start)


def hash_words(
    data: np.ndarray, offsets: np.ndarray, letters_only: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and for each text the index of its first word (and the end)."""
    values = _LETTERS if letters_only else _BYTE
    at = word_starts(data, offsets, values)
    out = np.empty(len(at), np.uint64)
    lo = 0
    while lo < len(at):
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + SEGMENT_BYTES)))
        part = data[at[lo] : at[hi] if hi < len(at) else len(data)]
        power, inverse = _power_tables(len(part))
        inside = at[lo:hi] - at[lo]
        out[lo:hi] = np.add.reduceat(values[part] * power[: len(part)], inside) * inverse[inside]
        lo = hi
    return mix(out), np.searchsorted(at, offsets)


def word_blocks(
    texts: pa.Array, letters_only: bool = False, most: int = BLOCK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, word hashes, bounds): text first+i has the words bounds[i] to bounds[i+1].

    With ``letters_only``, punctuation separates words too.
    """
    for first, data, offsets in byte_blocks(texts, most):
        yield first, *hash_words(data, offsets, letters_only)


def shingles(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words within a text, in order, and their bounds.

    A text of fewer words has one shingle, the whole text; one without words has none.
    """
    if not len(words):
        return words, bounds
    counts = np.diff(bounds)
    joined = np.zeros(len(words), np.uint64)
    for k in range(width):
        joined[: len(words) - k] += words[k:] * _PLACE[k]
    valid = np.ones(len(words), bool)
    for k in range(1, width):
        ends = bounds[1:][counts >= k] - k
        valid[ends] = False
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        a, b = bounds[i], bounds[i + 1]
        joined[a] = (words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
        valid[a] = True
    return mix(joined[valid]), np.concatenate([[0], np.cumsum(valid)])[bounds]
