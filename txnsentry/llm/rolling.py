"""Hashes of runs of values, taken from running sums modulo 2**64."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15             # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class RunHasher:
    """Running sums over an array, from which any run's hash follows in constant time."""

    def __init__(self) -> None:
        self._grow(1 << 12)

    def _grow(self, count: int) -> None:
        self.up, self.down = _powers(_BASE, count), _powers(_INVERSE, count)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Running sums along the first axis, one longer than ``values``."""
        if len(values) >= len(self.up):
            self._grow(2 * len(values))
        sums = np.zeros((len(values) + 1, *values.shape[1:]), dtype=np.uint64)
        up = self.up[:len(values)].reshape(-1, *[1] * (values.ndim - 1))
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * up, axis=0, out=sums[1:])
        return sums

    def between(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of the runs from ``starts`` up to ``ends``: equal runs hash alike wherever they stand."""
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def every(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hashes of all runs of one length, by their start."""
        down = self.down[:len(sums) - length].reshape(-1, *[1] * (sums.ndim - 1))
        return mix((sums[length:] - sums[:-length]) * down)
