"""Words of whole texts as numpy arrays: where each word lies in the UTF-8
bytes and a 64-bit hash of it, a slice of documents at a time.

Splitting and hashing work on the bytes of an Arrow string column, so no
Python string is made for a word. A slice holds whole documents and, unless a
single document is longer, at most ``SLICE_BYTES``, which bounds memory
whatever the batch holds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18
LONG_WORD = 256  # bytes from which patterns of letters could make sums of powers collide

# White space of the ASCII range: space, tab, newline, vertical tab, form feed, return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but digits and letters.
_NOT_ALNUM = np.ones(256, bool)
_NOT_ALNUM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
# Everything in ASCII but letters.
_NOT_ALPHA = _NOT_ALNUM.copy()
_NOT_ALPHA[0x30:0x3A] = True
SEPARATORS = {"space": _SPACE, "symbols": _NOT_ALNUM, "letters": _NOT_ALPHA}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all 64 bits (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Rolling:
    """Polynomial hashes, modulo 2**64, of any run of a sequence of values,
    from one prefix sum. ``seed`` picks the base."""

    def __init__(self, seed: int):
        base = (int(mix(np.array([seed + 1], np.uint64))[0]) & ~7) | 5
        self._steps = np.array([base, pow(base, -1, 2**64)], np.uint64)
        self._powers = np.ones((2, 1), np.uint64)

    def powers(self, n: int) -> np.ndarray:
        """Row 0: base**i, row 1: base**-i, for i below n."""
        if self._powers.shape[1] < n:
            steps = np.repeat(self._steps[:, None], max(2 * n, 1 << 16), axis=1)
            steps[:, 0] = 1
            self._powers = np.multiply.accumulate(steps, axis=1)
        return self._powers

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Sums from which any run's hash follows."""
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers(len(values) + 1)[0, : len(values)], out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the values from ``start`` to before ``end``, for each pair."""
        down = self.powers(len(sums))[1]
        return mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))

    def runs(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.between(self.prefix(values), start, end)


class WordHash:
    """Hash of a word's bytes; with ``lower``, A-Z count as a-z."""

    def __init__(self, seed: int = 0, lower: bool = False):
        self._byte = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(1000 * (seed + 1)))
        if lower:
            self._byte[65:91] = self._byte[97:123]
        self._rolling, self._lower, self._salt = Rolling(seed), lower, seed.to_bytes(8, "little")

    def __call__(self, words: Words) -> np.ndarray:
        hashes = self._rolling.runs(self._byte[words.data], words.start, words.end)
        for i in np.flatnonzero(words.end - words.start >= LONG_WORD):
            word = words.data[words.start[i]:words.end[i]].tobytes()
            digest = hashlib.blake2b(word.lower() if self._lower else word, digest_size=8, salt=self._salt).digest()
            hashes[i] = int.from_bytes(digest, "little")
        return hashes


@dataclass
class Words:
    """Words of the documents ``first_row`` onwards of a column."""

    first_row: int
    data: np.ndarray  # UTF-8 bytes of the slice
    start: np.ndarray  # byte bounds of each word in data
    end: np.ndarray
    first: np.ndarray  # document i has words first[i] to first[i + 1]
    cuts: np.ndarray  # and the bytes cuts[i] to cuts[i + 1]

    @property
    def rows(self) -> int:
        return len(self.first) - 1

    @property
    def row(self) -> np.ndarray:
        """Document of each word, counted from ``first_row``."""
        return np.repeat(np.arange(self.rows), np.diff(self.first))

    def text(self, i: int) -> str:
        return self.data[self.start[i]:self.end[i]].tobytes().decode("utf-8", "replace")

    def windows(self, n: int) -> np.ndarray:
        """First word of every run of n words that stays in one document."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self.start))
        return np.flatnonzero(left >= n)


class WordCache:
    """Values computed once per distinct word, as far as its fixed number of
    slots holds; a word that lost its slot is computed again."""

    def __init__(self, width: int, log2_slots: int = 19):
        self._keys = np.zeros(1 << log2_slots, np.uint64)
        self._values = np.zeros((1 << log2_slots, width), np.float32)

    def get(self, hashes: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """``compute`` gets positions of distinct missing words."""
        slots = (hashes & np.uint64(len(self._keys) - 1)).astype(np.int64)
        found = self._values[slots]
        missing = np.flatnonzero(self._keys[slots] != hashes)
        if len(missing):
            _, one, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            at = missing[one]
            values = compute(at)
            found[missing] = values[back]
            self._keys[slots[at]], self._values[slots[at]] = 0, 0
            last = np.unique(slots[at], return_index=True)[1]  # one word per slot
            self._keys[slots[at[last]]], self._values[slots[at[last]]] = hashes[at[last]], values[last]
        return found


def words_of(texts: pa.Array, separators: str = "space", slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Cut a string column into words, slice by slice; null has no words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    every = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    is_separator = SEPARATORS[separators]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + slice_bytes, "right")) - 1)
        part = every[bounds[row]: bounds[stop]]
        cuts = bounds[row: stop + 1] - bounds[row]
        inside = np.zeros(len(part) + 2, bool)
        np.logical_not(is_separator[part], out=inside[1:-1])
        begins = inside[1:] & ~inside[:-1]
        ends = inside[:-1] & ~inside[1:]
        # A word that runs into the next document is two words.
        joined = cuts[1:-1][inside[cuts[1:-1]] & inside[cuts[1:-1] + 1]]
        begins[joined] = ends[joined] = True
        start, end = np.flatnonzero(begins), np.flatnonzero(ends)
        yield Words(row, part, start, end, np.searchsorted(start, cuts), cuts)
        row = stop
