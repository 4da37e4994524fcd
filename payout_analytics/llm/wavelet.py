"""A wavelet matrix: a sequence of small numbers as bit planes that answer access, rank and select."""

from __future__ import annotations

import numpy as np

_WORD_BITS = 64


class _Bits:
    """A bit plane with the number of ones before each 64-bit word, made when first asked for."""

    def __init__(self, packed: np.ndarray, size: int):
        self.packed, self.size = packed, size
        self._before: np.ndarray | None = None

    def unpacked(self) -> np.ndarray:
        return np.unpackbits(self.packed, count=self.size, bitorder="little").view(bool)

    def _words(self) -> tuple[np.ndarray, np.ndarray]:
        if self._before is None:
            padded = np.zeros(-(-max(self.size, 1) // _WORD_BITS) * 8, np.uint8)
            padded[: len(self.packed)] = self.packed
            self.words = padded.view("<u8")
            self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        return self.words, self._before

    def rank(self, at: int) -> int:
        """Ones before ``at``."""
        words, before = self._words()
        word, bit = divmod(at, _WORD_BITS)
        return int(before[word]) + ((int(words[word]) & ((1 << bit) - 1)).bit_count() if bit else 0)

    def get(self, at: int) -> int:
        return int(self.packed[at >> 3]) >> (at & 7) & 1

    def select(self, bit: int, number: int) -> int:
        """Where the ``number``-th (from 0) bit of this kind is."""
        _, before = self._words()
        found = before if bit else np.arange(len(before)) * _WORD_BITS - before
        word = int(np.searchsorted(found, number, side="right")) - 1
        left, at = number - int(found[word]), word * _WORD_BITS
        while True:
            if self.get(at) == bit:
                if left == 0:
                    return at
                left -= 1
            at += 1


class WaveletMatrix:
    """Planes from the highest bit to the lowest; each next plane has the zeros of the last one first."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size = size
        self.planes = [_Bits(plane, size) for plane in planes]
        self.zeros = [size - int(np.bitwise_count(plane).sum(dtype=np.int64)) for plane in planes]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        planes, n_bits = [], int(values.max()).bit_length() if len(values) else 0
        values = values.astype(np.uint16) if n_bits <= 16 else values
        for shift in reversed(range(n_bits)):
            ones = values & values.dtype.type(1 << shift) != 0
            planes.append(np.packbits(ones, bitorder="little"))
            values = np.concatenate([values[~ones], values[ones]])
        return cls(len(values), planes)

    def to_bytes(self) -> bytes:
        return b"".join(plane.packed.tobytes() for plane in self.planes)

    @classmethod
    def from_bytes(cls, size: int, data: bytes) -> WaveletMatrix:
        width = -(-size // 8)
        return cls(size, list(np.frombuffer(data, np.uint8).reshape(-1, width)) if width and data else [])

    def values(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        result = np.zeros(self.size, kind)
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            ones, above = plane.unpacked(), np.empty_like(result)
            above[~ones] = result[:zeros]
            above[ones] = result[zeros:] | kind(1 << shift)
            result = above
        return result

    def access(self, at: int) -> int:
        value = 0
        for plane, zeros in zip(self.planes, self.zeros, strict=True):
            bit, ones = plane.get(at), plane.rank(at)
            value, at = value << 1 | bit, zeros + ones if bit else at - ones
        return value

    def _range(self, value: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of a value before ``stop`` lie below the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for shift, plane, zeros in zip(reversed(range(len(self.planes))), self.planes, self.zeros, strict=True):
            first, last = plane.rank(start), plane.rank(stop)
            start, stop = (zeros + first, zeros + last) if value >> shift & 1 else (start - first, stop - last)
        return start, stop

    def count(self, value: int, stop: int | None = None) -> int:
        """Occurrences of a value before ``stop``."""
        start, end = self._range(value, self.size if stop is None else stop)
        return end - start

    def locate(self, value: int, number: int) -> int:
        """The place of the ``number``-th (from 0) occurrence of a value."""
        start, end = self._range(value, self.size)
        if not 0 <= number < end - start:
            raise IndexError(number)
        at = start + number
        for shift, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros), strict=True)):
            bit = value >> shift & 1
            at = plane.select(bit, at - zeros if bit else at)
        return at
