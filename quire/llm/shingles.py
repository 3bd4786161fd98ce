"""Sets of word shingles and their MinHash signatures, in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_BASE = np.uint64(0x9E3779B97F4A7C15)
_CHUNK = 512
_REMEMBERED = 250_000


class WordHashes(dict):
    """A 64-bit hash for each word, remembered for as many words as fit."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: bytes, hashes: WordHashes) -> np.ndarray:
    """The distinct five-word shingles of a text, A-Z lower-cased, as sorted 64-bit hashes.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    length = min(SHINGLE_WORDS, len(words))
    rolling = values[: len(words) - length + 1]
    for at in range(1, length):
        rolling = rolling * _BASE + values[at : len(words) - length + 1 + at]
    return np.unique(mixed(rolling + np.uint64(length)))


class MinHash:
    """Minima of a set's elements under several hash functions, as 32-bit numbers."""

    def __init__(self, n_hashes: int, seed: int = 1):
        random = np.random.default_rng(seed)
        self.factors = random.integers(1 << 31, size=n_hashes, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
        self.offsets = random.integers(1 << 32, size=n_hashes, dtype=np.uint32)

    def minima(self, elements: np.ndarray) -> np.ndarray:
        """The least value of each hash function over a set that isn't empty."""
        short = (elements >> np.uint64(32)).astype(np.uint32)
        least = np.full(len(self.factors), np.iinfo(np.uint32).max, np.uint32)
        for at in range(0, len(short), _CHUNK):
            hashed = short[at : at + _CHUNK, None] * self.factors
            hashed += self.offsets
            np.minimum(least, hashed.min(0), out=least)
        return least
