"""64-bit hashes of many spans of one text at once.

Each byte adds its code times a power of BASE to a running sum, modulo 2^64; the difference of
two sums, shifted back by the power at its start, depends on the bytes of the span alone.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit number over the whole number, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``; the worker keeps the longest table it needed."""
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, 1 << 16), base, np.uint64)
        factors[0] = 1
        table = _POWERS[base] = np.cumprod(factors)
    return table[:n]


class SpanHashes:
    """Hashes of the spans ``[start, end)`` of ``data``."""

    def __init__(self, data: bytes):
        codes = _CODES[np.frombuffer(data, np.uint8)]
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * _powers(_BASE, len(data)), out=self._sums[1:])
        self._back = _powers(_INVERSE, len(data) + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of the span of ``length`` bytes from each place that has one."""
        sums = self._sums
        return mix((sums[length:] - sums[:-length]) * self._back[: len(sums) - length])
