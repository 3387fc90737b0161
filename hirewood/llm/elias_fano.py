"""Elias-Fano encoding of a non-decreasing sequence, with random access through `select`.

For n values below u, the low log2(u / n) bits of each are stored verbatim. The high bits h of entry
i set bit h + i of a second bit vector, so an entry takes about 2 + log2(u / n) bits. Entry i is
decoded from the position of the i-th set bit, located using a sample of every 256th such position.
"""

import struct
from typing import NamedTuple

import numpy as np

# Entry count, first value, bit width of the low part, and byte length of the high part.
_HEADER_FORMAT = "<IqBI"
_SAMPLE_INTERVAL = 256


class EliasFano(NamedTuple):
    count: int
    base: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode sorted 64-bit integers. Negative and duplicate values are allowed."""
        if np.any(values[1:] < values[:-1]):
            raise ValueError("Elias-Fano coding needs sorted values.")
        count = len(values)
        base = int(values[0]) if len(values) else 0
        offsets = (values - base).view(np.uint64)
        max_offset = int(offsets.max(initial=0))
        width = max((max_offset // max(count, 1)).bit_length() - 1, 0)
        low = (offsets[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        positions = (offsets >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros((max_offset >> width) + count, bool)
        high[positions] = True
        samples = positions[::_SAMPLE_INTERVAL].astype("<u4")
        return cls(
            count,
            base,
            width,
            np.packbits(low.astype(bool)),
            np.packbits(high),
            samples,
        )

    @classmethod
    def from_buffer(cls, buffer: memoryview) -> "EliasFano":
        """Return a zero-copy view of the `to_bytes` output at the start of `buffer`."""
        count, base, width, high_bytes = struct.unpack_from(_HEADER_FORMAT, buffer)
        body = buffer[struct.calcsize(_HEADER_FORMAT) :]
        low = np.frombuffer(body, np.uint8, -(-count * width // 8))
        high = np.frombuffer(body, np.uint8, high_bytes, len(low))
        samples = np.frombuffer(
            body, "<u4", -(-count // _SAMPLE_INTERVAL), len(low) + high_bytes
        )
        return cls(count, base, width, low, high, samples)

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.base, self.width, len(self.high)
        )
        return b"".join([header, self.low, self.high, self.samples])

    def select(self, start: int, stop: int) -> np.ndarray:
        """Decode entries `start` to `stop - 1`, reading only bits between the nearest samples."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"Entries {start} to {stop} of {self.count}.")
        if start == stop:
            return np.zeros(0, np.int64)
        start_block, skip = divmod(start, _SAMPLE_INTERVAL)
        end_block = -(-stop // _SAMPLE_INTERVAL)
        start_bit = int(self.samples[start_block])
        end_bit = (
            int(self.samples[end_block])
            if end_block < len(self.samples)
            else 8 * len(self.high)
        )
        positions = (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, end_bit))[skip:][
                : stop - start
            ]
        )
        high = (positions - np.arange(start, stop)).astype(np.uint64) << np.uint64(
            self.width
        )
        low = _unpack_bits(self.low, start * self.width, stop * self.width).astype(
            np.uint64
        )
        weights = np.uint64(1) << np.arange(self.width, dtype=np.uint64)
        return (high + low.reshape(stop - start, self.width) @ weights).view(
            np.int64
        ) + self.base


def _unpack_bits(packed: np.ndarray, start: int, end: int) -> np.ndarray:
    return np.unpackbits(packed[start // 8 : -(-end // 8)])[start % 8 :][: end - start]
