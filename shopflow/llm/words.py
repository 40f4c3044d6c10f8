"""Hashes of words and of runs of words, equal on every machine."""

from __future__ import annotations

import numpy as np
import xxhash

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every `size` consecutive words, by the place of the first; empty if there are fewer."""
    n = max(0, len(hashes) - size + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(size if n else 0):
        mixed = mixed * _FACTOR + hashes[i:i + n]
    return (mixed ^ mixed >> np.uint64(32)) * _FACTOR
