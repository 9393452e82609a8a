"""Hashes of all substrings of a byte array from one running sum."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    powers = []
    for factor in (base, pow(base, -1, 1 << 64)):
        steps = np.full(size, factor, np.uint64)
        steps[0] = 1
        powers.append(np.cumprod(steps, dtype=np.uint64))
    return powers[0], powers[1]


class RunningHash:
    """Polynomial hashes modulo 2^64; equal substrings hash alike wherever they stand."""

    def __init__(self, data: np.ndarray, base: int = BASES[0]) -> None:
        size = 1 << max(16, len(data).bit_length())
        powers, self.inverse = _powers(base, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each substring from ``starts`` to ``ends``."""
        return scramble((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def all(self, length: int) -> np.ndarray:
        """The hash of every substring of one length."""
        count = len(self.sums) - length
        return scramble((self.sums[length:] - self.sums[:count]) * self.inverse[:count])


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all bits."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)
