"""Hashes of any byte range of a text, for many ranges at once, inside Spark tasks.

Equal byte strings have equal hashes wherever they stand, so tasks on
different machines can compare passages by eight bytes instead of their text.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of ``values`` so that their order is as good as random. Distinct values stay distinct."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def at_least(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            steps = np.full(size, _BASE, np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = pow(_BASE, -1, 2**64)
            self.down = np.multiply.accumulate(steps)


_powers = _Powers()


class RangeHashes:
    """Hashes of byte ranges of ``data`` (an array of bytes)."""

    def __init__(self, data: np.ndarray):
        _powers.at_least(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers.up[: len(data)], out=self.sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for each pair, good for equality; pass it to ``mixed`` before ordering by it."""
        return (self.sums[end] - self.sums[start]) * _powers.down[start]

    def windows(self, length: int) -> np.ndarray:
        """Mixed hash of the ``length`` bytes from each position that has as many."""
        n = len(self.sums) - length
        return mixed((self.sums[length:] - self.sums[:n]) * _powers.down[:n])
