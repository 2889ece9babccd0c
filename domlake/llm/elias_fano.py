"""Elias-Fano coding of ascending numbers, with direct access to each."""

from dataclasses import dataclass

import numpy as np

SAMPLE = 64


@dataclass
class EliasFano:
    """Ascending numbers from 0 in about ``2 + log2(largest / n)`` bits each.

    A number's low ``width`` bits are stored as they are.  Its high part is the
    count of zeros before its one in the bit string ``high``.  ``samples`` holds
    the place of every 64th one, so ``select`` reads a few bytes only.
    """

    n: int
    width: int
    low: bytes
    high: bytes
    samples: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        ones = (values >> width) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        low = (values[:, None] >> np.arange(width)) & 1
        pack = lambda bits: np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, width, pack(low), pack(high), ones[::SAMPLE].astype("<u4").tobytes())

    def select(self, i: int) -> int:
        """The ``i``-th number, from 0."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        place = int(np.frombuffer(self.samples, "<u4", 1, i // SAMPLE * 4)[0])
        left, at = i % SAMPLE, place // 8
        byte = self.high[at] >> place % 8 << place % 8
        while left >= byte.bit_count():
            left -= byte.bit_count()
            at += 1
            byte = self.high[at]
        for _ in range(left):
            byte &= byte - 1
        one = 8 * at + (byte & -byte).bit_length() - 1
        first = i * self.width
        bits = int.from_bytes(self.low[first // 8 : (first + self.width + 7) // 8], "little") >> first % 8
        return (one - i) << self.width | bits & (1 << self.width) - 1

    def values(self) -> np.ndarray:
        """All numbers."""
        bits = lambda data, n: np.unpackbits(np.frombuffer(data, np.uint8), count=n, bitorder="little")
        ones = np.flatnonzero(bits(self.high, None))
        low = bits(self.low, self.n * self.width).reshape(self.n, self.width).astype(np.int64)
        return (ones - np.arange(self.n) << self.width) + low @ (1 << np.arange(self.width))
