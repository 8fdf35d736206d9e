"""Hashes of any stretches of a byte string, from running sums."""

from __future__ import annotations

from functools import cache

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, b)]), dtype=np.uint64) for b in (BASE, inverse))


class StretchHashes:
    """64-bit polynomial hashes of stretches of ``text``: equal bytes give equal hashes wherever they stand."""

    def __init__(self, text: bytes):
        powers, self._inverses = _powers(1 << len(text).bit_length())
        terms = (np.frombuffer(text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)) * powers[:len(text)]
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(terms, dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverses[starts])
