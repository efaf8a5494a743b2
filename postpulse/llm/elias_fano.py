"""Elias-Fano encoding of non-decreasing integer sequences, with random access via `select`.

For `n` values spanning a range of `u`, the low log2(u / n) bits are stored verbatim. The high bits are stored in
unary: value `i` sets bit `high + i` of a bit vector. This takes at most log2(u / n) + 3 bits per value. The
position of every 256th set bit is also sampled, so finding the `i`-th scans only a short segment of the vector.
"""

import struct
from dataclasses import dataclass

import numpy as np

from postpulse.llm.arrays import lengths_to_offsets

ONES_PER_SAMPLE = 256

# Header fields: value count, first value, low bits per value, bit vector size in bytes.
_HEADER_FORMAT = "<IqBI"

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_POPCOUNT = _BITS_OF_BYTE.sum(axis=1, dtype=np.uint8)
_SELECT_IN_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    count: int
    first: int
    low_width: int
    low_bits: np.ndarray
    high_bits: np.ndarray
    samples: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-empty, non-decreasing array of signed 64-bit integers."""
        if not len(values) or (values[1:] < values[:-1]).any():
            raise ValueError(
                "Elias-Fano needs one or more values in non-decreasing order"
            )
        offsets = (values.astype(np.int64) - values[0]).view(np.uint64)
        low_width = max((int(offsets[-1]) // len(values)).bit_length() - 1, 0)
        low_bits = np.unpackbits(
            offsets.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            count=low_width,
            bitorder="little",
        )
        set_positions = (offsets >> np.uint64(low_width)).astype(np.int64) + np.arange(
            len(values)
        )
        high_bits = np.zeros(set_positions[-1] + 1, bool)
        high_bits[set_positions] = True
        packed = (
            np.packbits(bits, bitorder="little")
            for bits in (low_bits.ravel(), high_bits)
        )
        return cls(
            len(values),
            int(values[0]),
            low_width,
            *packed,
            set_positions[::ONES_PER_SAMPLE].astype("<u4"),
        )

    def to_bytes(self) -> bytes:
        header = struct.pack(
            _HEADER_FORMAT, self.count, self.first, self.low_width, len(self.high_bits)
        )
        return b"".join(
            [
                header,
                self.low_bits.tobytes(),
                self.high_bits.tobytes(),
                self.samples.tobytes(),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes, offset: int = 0) -> tuple["EliasFano", int]:
        """Deserialize the sequence at `offset` and return it with the offset of the next unread byte."""
        count, first, low_width, n_high_bytes = struct.unpack_from(
            _HEADER_FORMAT, data, offset
        )
        offset += struct.calcsize(_HEADER_FORMAT)
        arrays = []
        n_low_bytes = -(-count * low_width // 8)
        n_samples = -(-count // ONES_PER_SAMPLE)
        for dtype, n in (("u1", n_low_bytes), ("u1", n_high_bytes), ("<u4", n_samples)):
            arrays.append(np.frombuffer(data, dtype, n, offset))
            offset += arrays[-1].nbytes
        return cls(count, first, low_width, *arrays), offset

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the set bits with the given ranks, scanning only between the enclosing samples."""
        first_sample = ranks.min() // ONES_PER_SAMPLE
        last_sample = ranks.max() // ONES_PER_SAMPLE + 1
        first_byte, first_bit = divmod(int(self.samples[first_sample]), 8)
        end_byte = (
            int(self.samples[last_sample]) // 8 + 1
            if last_sample < len(self.samples)
            else None
        )
        segment = self.high_bits[first_byte:end_byte]
        ranks = (
            ranks
            - first_sample * ONES_PER_SAMPLE
            + int(_BITS_OF_BYTE[segment[0], :first_bit].sum())
        )
        prefix_popcount = lengths_to_offsets(_BYTE_POPCOUNT[segment])
        byte_index = np.searchsorted(prefix_popcount, ranks, "right") - 1
        return (first_byte + byte_index) * 8 + _SELECT_IN_BYTE[
            segment[byte_index], ranks - prefix_popcount[byte_index]
        ]

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at the given indices."""
        indices = np.asarray(indices, np.int64)
        if indices.min() < 0 or indices.max() >= self.count:
            raise IndexError(f"the sequence has {self.count} values")
        offsets = (self.select(indices) - indices).astype(np.uint64) << np.uint64(
            self.low_width
        )
        for bit in range(self.low_width):
            position = indices * self.low_width + bit
            offsets |= _BITS_OF_BYTE[self.low_bits[position >> 3], position & 7].astype(
                np.uint64
            ) << np.uint64(bit)
        return offsets.view(np.int64) + self.first
