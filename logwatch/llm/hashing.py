"""Rolling hashes over arrays, computed for all positions at once."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of any range of ``values`` (unsigned 64-bit) from prefix sums."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.full(n, _BASE, np.uint64)
        self.inverse = np.full(n + 1, _INVERSE, np.uint64)
        self.inverse[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.inverse, out=self.inverse)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * powers, out=self.sums[1:])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every window of ``size`` values."""
        count = max(0, len(self.sums) - size)
        return mixed((self.sums[size : size + count] - self.sums[:count]) * self.inverse[:count])

    def ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each range ``[start, end)``."""
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def window_minima(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    low, covered = values, 1
    while 2 * covered <= size:
        low = np.minimum(low[:-covered], low[covered:])
        covered *= 2
    rest = size - covered
    return np.minimum(low[: len(low) - rest], low[rest:]) if rest else low
