"""A wavelet matrix: a sequence of integers as bit planes that answer access, count and search questions."""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

MAGIC = b"WVM1"
_HEAD = struct.Struct("<4sIQ")
_BLOCK = 512  # bits between two stored ranks


class WaveletMatrix:
    """Bit planes of ``n`` integers, most significant bit first.

    Each plane holds one bit of every value; the values are then reordered,
    zeros first, for the next plane.
    """

    def __init__(self, n: int, planes: list[np.ndarray], ranks: list[np.ndarray]):
        self.n, self.planes, self.ranks = n, planes, ranks
        self.zeros = [n - self._ones(k, n) for k in range(len(planes))]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        """Index non-negative integers below 2**32."""
        n, width = len(values), max(1, int(values.max(initial=0)).bit_length())
        values = values.astype(np.uint16 if width <= 16 else np.uint32)
        planes, ranks = [], []
        for shift in range(width - 1, -1, -1):
            bits = (values >> shift & 1).astype(bool)
            packed = np.packbits(bits, bitorder="little")
            packed = np.pad(packed, (0, -len(packed) % (_BLOCK // 8)))
            planes.append(packed)
            ones = np.bitwise_count(packed.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(1)
            ranks.append(np.append(0, np.cumsum(ones)).astype(np.uint32))
            halves = [pa.BooleanArray.from_buffers(pa.bool_(), n, [None, pa.py_buffer(p)]) for p in (~packed, packed)]
            values = np.concatenate([pa.array(values).filter(half).to_numpy() for half in halves])
        return cls(n, planes, ranks)

    def to_bytes(self) -> bytes:
        body = b"".join(p.tobytes() + r.tobytes() for p, r in zip(self.planes, self.ranks))
        return _HEAD.pack(MAGIC, len(self.planes), self.n) + zstandard.compress(body, 1)

    @classmethod
    def from_bytes(cls, raw: bytes) -> WaveletMatrix:
        magic, width, n = _HEAD.unpack_from(raw)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix")
        body = zstandard.decompress(raw[_HEAD.size:])
        blocks = -(-n // _BLOCK)
        size = blocks * (_BLOCK // 8) + 4 * (blocks + 1)
        if len(body) != width * size:
            raise ValueError("wavelet matrix of the wrong length")
        cut = blocks * (_BLOCK // 8)
        parts = [body[k * size:(k + 1) * size] for k in range(width)]
        return cls(n, [np.frombuffer(p[:cut], np.uint8) for p in parts], [np.frombuffer(p[cut:], np.uint32) for p in parts])

    def _ones(self, plane: int, stop: int) -> int:
        """Set bits of a plane before ``stop``."""
        block = stop // _BLOCK
        bits = np.unpackbits(self.planes[plane][block * _BLOCK // 8:-(-stop // 8)], bitorder="little")
        return int(self.ranks[plane][block]) + int(bits[:stop - block * _BLOCK].sum())

    def _place(self, plane: int, position: int, bit: int) -> int:
        """Where a position of this plane lies in the next one."""
        ones = self._ones(plane, position)
        return self.zeros[plane] + ones if bit else position - ones

    def _bit(self, plane: int, position: int) -> int:
        return int(self.planes[plane][position // 8]) >> position % 8 & 1

    def values(self) -> np.ndarray:
        """All integers, in order."""
        width = len(self.planes)
        out = np.zeros(self.n, np.uint16 if width <= 16 else np.uint32)
        for plane in range(width - 1, -1, -1):
            bits = np.unpackbits(self.planes[plane], count=self.n, bitorder="little").astype(bool)
            before = np.empty_like(out)
            before[~bits] = out[:self.zeros[plane]]
            before[bits] = out[self.zeros[plane]:] | out.dtype.type(1 << width - 1 - plane)
            out = before
        return out

    def access(self, position: int) -> int:
        """The integer at a position."""
        value = 0
        for plane in range(len(self.planes)):
            bit = self._bit(plane, position)
            value, position = value << 1 | bit, self._place(plane, position, bit)
        return value

    def _range(self, value: int, start: int, stop: int) -> tuple[int, int]:
        for plane in range(len(self.planes)):
            bit = value >> len(self.planes) - 1 - plane & 1
            start, stop = self._place(plane, start, bit), self._place(plane, stop, bit)
        return start, stop

    def count(self, value: int, start: int = 0, stop: int | None = None) -> int:
        """How often an integer occurs between two positions."""
        if value >> len(self.planes):
            return 0
        a, b = self._range(value, start, self.n if stop is None else stop)
        return b - a

    def find(self, value: int, k: int) -> int:
        """The position of the k-th occurrence (from 0) of an integer; -1 if there are fewer."""
        if k >= self.count(value):
            return -1
        position = self._range(value, 0, 0)[0] + k
        for plane in range(len(self.planes) - 1, -1, -1):
            bit = value >> len(self.planes) - 1 - plane & 1
            position = self._select(plane, bit, position - self.zeros[plane] * bit)
        return position

    def _select(self, plane: int, bit: int, k: int) -> int:
        """The position of the k-th one or zero of a plane."""
        ranks = self.ranks[plane].astype(np.int64)
        if not bit:
            ranks = np.arange(len(ranks)) * _BLOCK - ranks
        block = int(np.searchsorted(ranks, k, "right")) - 1
        bits = np.unpackbits(self.planes[plane][block * _BLOCK // 8:(block + 1) * _BLOCK // 8], bitorder="little")
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[k - ranks[block]])
