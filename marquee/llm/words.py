"""Words and word n-grams of a text, as the operators of this package count them."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import xxhash

# Bytes of words that a cache holds, with what Python needs for each entry.
CACHE_BYTES = 12_000_000
ENTRY_BYTES = 160
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


def words(text: str | None) -> list[bytes]:
    """Runs of characters other than space and U+0009 to U+000D, A-Z in lower case.

    On bytes, `lower` changes ASCII letters only and `split` cuts at exactly
    these six characters.  A null text has no words.
    """
    return text.encode("utf-8", "surrogatepass").lower().split() if text else []


class WordCache(dict):
    """Word -> compute(word), in bounded memory.

    When it is full, the words are put aside, and only those that occur again
    come back before it is full the next time.
    """

    def __init__(self, compute: Callable[[Any], Any]):
        super().__init__()
        self.compute, self.aside, self.size = compute, {}, 0

    def __missing__(self, word):
        value = self.aside.get(word)
        if value is None:
            value = self.compute(word)
        self.size += len(word) + ENTRY_BYTES
        if self.size > CACHE_BYTES:
            self.aside, self.size = dict(self), 0
            self.clear()
        self[word] = value
        return value


class WordHashes(WordCache):
    """Word -> 64-bit hash."""

    def __init__(self):
        super().__init__(xxhash.xxh3_64_intdigest)

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def mix(codes: np.ndarray) -> np.ndarray:
    """Spread 64-bit codes evenly (a one-to-one mapping)."""
    codes = (codes ^ (codes >> np.uint64(30))) * _MIX
    return codes ^ (codes >> np.uint64(29))


def shingles(codes: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of the runs of `width` words, ascending, as int64.

    A shorter text counts as one run; without words the result is empty.
    """
    if not len(codes):
        return np.empty(0, np.int64)
    width = min(width, len(codes))
    last = len(codes) - width + 1
    out = np.full(last, width, np.uint64)
    for i in range(width):
        out = mix(out * _STEP + codes[i:i + last])
    return np.unique(out.view(np.int64))
