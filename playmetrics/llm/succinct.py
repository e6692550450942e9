"""Elias-Fano coded monotone sequences with random access and search, over numpy arrays."""

from __future__ import annotations

import json

import numpy as np

_ONE = np.uint64(1)
# Place of the k-th set bit of a byte.
_SELECT = np.array([([i for i in range(8) if byte >> i & 1] + [8] * 8)[:8] for byte in range(256)],
                   dtype=np.uint8)


class EliasFano:
    """A non-decreasing sequence: low bits packed, high bits in unary with a rank directory.

    ``arrays`` may be views into a mapped file.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.size, self.low_bits = (int(x) for x in arrays["head"])
        self.low, self.high = arrays["low"], arrays["high"]
        self.bytes = self.high.view(np.uint8)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, dtype=np.uint64)
        size, top = len(values), int(values[-1]) + 1 if len(values) else 1
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        bits = np.empty((size, low_bits), dtype=np.uint8)
        for bit in range(low_bits):  # one plane at a time keeps the temporary arrays small
            bits[:, bit] = values >> np.uint64(bit) & _ONE
        low = np.packbits(bits.reshape(-1), bitorder="little")
        high = np.zeros(size + (top >> low_bits) + 2, dtype=np.uint8)
        high[(values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)] = 1
        packed = np.packbits(high, bitorder="little")

        def words(x):
            return np.pad(x, (0, -len(x) % 8 + 16)).view(np.uint64)

        high = words(packed)
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high).astype(np.int64))])
        return cls({"head": np.array([size, low_bits]), "low": words(low), "high": high,
                    "ones": ones.astype(np.uint32)})

    def _select(self, k: np.ndarray, ones: bool) -> np.ndarray:
        """The place of the k-th (from 0) set or clear bit of the high part."""
        before = self.arrays["ones"]
        if not ones:
            before = self._zeros_before()
        word = np.searchsorted(before, k, side="right") - 1
        rest, base = k - before[word].astype(np.int64), word * 8
        flip = np.uint8(0 if ones else 255)
        place, found = np.zeros(len(k), dtype=np.int64), np.zeros(len(k), dtype=bool)
        for step in range(8):
            byte = self.bytes[base + step] ^ flip
            held = np.bitwise_count(byte).astype(np.int64)
            here = ~found & (rest < held)
            place[here] = (base[here] + step) * 8 + _SELECT[byte[here], rest[here]]
            found |= here
            rest = np.where(found, rest, rest - held)
        return place

    def _zeros_before(self) -> np.ndarray:
        if not hasattr(self, "_zeros"):
            ones = self.arrays["ones"].astype(np.int64)
            self._zeros = np.arange(len(ones)) * 64 - ones
        return self._zeros

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        value = self.low[word] >> shift
        more = np.where(shift > 0, self.low[word + 1] << (np.uint64(64) - np.maximum(shift, _ONE)),
                        np.uint64(0))
        return ((value | more) & ((_ONE << np.uint64(self.low_bits)) - _ONE)).astype(np.int64)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        """The values at the given places."""
        return (self._select(at, True) - at << self.low_bits) | self._low(at)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: jump to its high part, then compare low parts."""
        high, low = values >> self.low_bits, values & (1 << self.low_bits) - 1
        out = np.full(len(values), -1, dtype=np.int64)
        last = int(self[np.array([self.size - 1])][0]) if self.size else -1
        left = np.flatnonzero(values <= last)
        high, low = high[left], low[left]
        at = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) + 1 - high, 0)
        end = self._select(high, False) - high
        while len(left):
            open_ = at < end
            left, at, end, low = left[open_], at[open_], end[open_], low[open_]
            have = self._low(at)
            out[left[have == low]] = at[have == low]
            on = have < low
            left, at, end, low = left[on], at[on] + 1, end[on], low[on]
        return out


def write_arrays(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Store named arrays in one file that can be mapped into memory."""
    head, at = {}, 0
    for name, array in arrays.items():
        head[name] = (at, str(array.dtype), len(array))
        at += array.nbytes + -array.nbytes % 8
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    with open(path, "wb") as file:
        file.write(np.array([len(text)], dtype=np.int64).tobytes() + text)
        for array in arrays.values():
            file.write(array.tobytes() + b"\0" * (-array.nbytes % 8))


def map_arrays(path: str) -> dict[str, np.ndarray]:
    """The arrays of a file written by :func:`write_arrays`, as views of the mapped file."""
    data = np.memmap(path, dtype=np.uint8, mode="r")
    size = int(data[:8].view(np.int64)[0])
    head, start = json.loads(data[8:8 + size].tobytes()), 8 + size
    return {name: data[start + at:start + at + n * np.dtype(kind).itemsize].view(kind)
            for name, (at, kind, n) in head.items()}
