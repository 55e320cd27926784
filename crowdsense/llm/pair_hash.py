"""A minimal perfect hash of 64-bit keys, and counts kept under it.

Every key of a set gets its own number from 0 to one less than their count.
Keys are dealt into a table of bits; those that get a bit alone keep it, the
others try again in a further, smaller table. A key's number is how many bits
are set before its own. That takes a few bits a key, but any other key gets a
number too, so the keys themselves are kept in that order to tell.

A set is dealt into buckets that are hashed apart, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from crowdsense.llm.words import mix


def _places(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) % np.asarray(size, np.uint64)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Bits of all tables of distinct ``keys``, the tables' sizes, and the
    keys by number."""
    left, tables, ordered = keys.astype(np.uint64), [], []
    while len(left):
        size = len(left) * 2
        places = _places(left, len(tables), size)
        alone = np.bincount(places, minlength=size) == 1
        chosen = alone[places]
        ordered.append(left[chosen][np.argsort(places[chosen])])
        tables.append(alone)
        left = left[~chosen]
    return np.concatenate([np.zeros(0, bool), *tables]), [len(t) for t in tables], np.concatenate([np.zeros(0, np.uint64), *ordered])


@dataclass
class PairHash:
    """The hashes of some buckets as one; a key's bucket is that of its upper
    half modulo ``buckets``."""

    buckets: int
    spans: list[tuple[int, int, int]]  # each bucket with its keys' numbers, from and to before
    keys: np.ndarray
    _bits: np.ndarray
    _before: np.ndarray  # set bits before each word of 64
    _starts: np.ndarray  # of each table, by bucket and level
    _sizes: np.ndarray

    @classmethod
    def joined(cls, buckets: int, parts: Sequence[tuple[int, bytes, list[int], bytes]]) -> PairHash:
        """From (bucket, packed bits, table sizes, keys) of each bucket."""
        levels = max((len(sizes) for _, _, sizes, _ in parts), default=0)
        starts, sizes_of = np.zeros((buckets, levels), np.int64), np.zeros((buckets, levels), np.int64)
        bits, keys, spans, at, n = [], [], [], 0, 0
        for bucket, packed, sizes, own in parts:
            starts[bucket, : len(sizes)] = at + np.cumsum([0, *sizes[:-1]])
            sizes_of[bucket, : len(sizes)] = sizes
            bits.append(np.frombuffer(packed, np.uint8))
            keys.append(np.frombuffer(own, np.uint64))
            spans.append((bucket, n, n + len(keys[-1])))
            at, n = at + 8 * len(bits[-1]), n + len(keys[-1])
        every = np.concatenate([np.zeros(0, np.uint8), *bits, np.zeros(-at // 8 % 8, np.uint8)])
        in_word = np.bitwise_count(every.view(np.uint64)).astype(np.int64)
        return cls(buckets, spans, np.concatenate([np.zeros(0, np.uint64), *keys]), every, np.cumsum(in_word) - in_word, starts, sizes_of)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 for one that isn't in the set."""
        keys = keys.astype(np.uint64)
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        bucket = ((keys >> np.uint64(32)) % np.uint64(self.buckets)).astype(np.int64)
        for level in range(self._sizes.shape[1]):
            size = self._sizes[bucket[left], level]
            left, size = left[size > 0], size[size > 0]
            at = self._starts[bucket[left], level] + _places(keys[left], level, size)
            hit = (self._bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
            found[left[hit]] = self._rank(at[hit])
            left = left[~hit]
        known = found >= 0
        known[known] = self.keys[found[known]] == keys[known]
        return np.where(known, found, -1)

    def _rank(self, at: np.ndarray) -> np.ndarray:
        """Bits set before the places ``at``."""
        words = self._bits.view(">u8")[at >> 6].astype(np.uint64)
        inside = (at & 63).astype(np.uint64)
        return self._before[at >> 6] + np.bitwise_count((words >> np.uint64(1)) >> (np.uint64(63) - inside)).astype(np.int64)
