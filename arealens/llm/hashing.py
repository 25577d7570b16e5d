"""64-bit fingerprints of all parts of a text at once."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)


class RollingHash:
    """Fingerprints of any parts of one byte string, from sums over its prefixes.

    A part is a polynomial in BASE over random values of its bytes, modulo 2^64, so equal
    parts have equal fingerprints wherever they lie.
    """

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(self._powers) <= n:
            size = 2 * n + 2
            for name, base in (("_powers", BASE), ("_inverse", pow(BASE, -1, 2**64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(RollingHash, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * self._powers[:n], out=self.sums[1:])

    def parts(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of data[start:end] for each pair."""
        return mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts])

    def windows(self, width: int) -> np.ndarray:
        """Fingerprints of every part of `width` bytes, by start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * self._inverse[:n])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences over all 64 bits; different values stay different."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
