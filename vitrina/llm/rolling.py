"""Hashes of word runs, computed for a whole text at once."""

from __future__ import annotations

import numpy as np
import xxhash

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# Distinct words whose hashes a task keeps; beyond that it starts afresh.
_KEPT = 500_000


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of a common 64-bit hash)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class WordHashes(dict):
    """64-bit hash of each word, computed once per distinct word."""

    def __init__(self, seed: int = 0):
        super().__init__()
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _KEPT:
            self.clear()
        h = self[word] = xxhash.xxh3_64_intdigest(word, self.seed)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive words; none when there are fewer."""
    n = len(hashes)
    if n < width:
        return np.empty(0, np.uint64)
    back = np.full(n, _BACK)
    back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(back), dtype=np.uint64)])
    ahead = np.full(n - width + 1, _BASE)
    ahead[0] = 1
    return mix((sums[width:] - sums[:-width]) * np.cumprod(ahead))


def smallest(values: np.ndarray, run: int) -> np.ndarray:
    """The smallest of each ``run`` consecutive values; none when there are fewer."""
    if len(values) < run:
        return values[:0]
    out, have = values, 1
    while have < run:
        step = min(have, run - have)
        out, have = np.minimum(out[:-step], out[step:]), have + step
    return out
