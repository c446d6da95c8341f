"""Elias-Fano encoding: store n sorted integers up to u in about n * (2 + log2(u / n)) bits, with random access.

The low bits of each value are bit-packed. The i-th value, with high bits h, sets bit h + i of a second array.
Reading the i-th value is then a select query for the i-th set bit, accelerated by a rank directory with one
32-bit entry per 512-bit block.
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

# Header fields: value count, low bits per value, number of high-bit blocks.
_HEADER = struct.Struct("<IBI")
_BLOCK_BYTES = 64
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_ONES_IN_BYTE = _BITS_OF_BYTE.sum(axis=1, dtype=np.int16)
_NTH_ONE_IN_BYTE = np.argsort(1 - _BITS_OF_BYTE, axis=1, kind="stable")


@dataclass(frozen=True)
class EliasFano:
    count: int
    low_bits: int
    lows: np.ndarray
    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of unsigned integers."""
        values = np.asarray(values, np.uint64)
        if (values[1:] < values[:-1]).any():
            raise ValueError("The numbers must not decrease")
        count = len(values)
        max_value = int(values.max(initial=0))
        low_bits = max((max_value // max(count, 1)).bit_length() - 1, 0)
        bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(count, 8),
            axis=1,
            bitorder="little",
        )

        block_bits = 8 * _BLOCK_BYTES
        highs = np.zeros(
            (((max_value >> low_bits) + count) // block_bits + 1, block_bits), bool
        )
        highs.flat[
            (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(count)
        ] = True
        popcounts = highs.sum(axis=1)
        lows = np.packbits(bits[:, :low_bits], bitorder="little")
        return cls(
            count,
            low_bits,
            lows,
            np.packbits(highs, 1, "little"),
            (np.cumsum(popcounts) - popcounts).astype("<u4"),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices` without decoding the rest of the sequence."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.count)).any():
            raise IndexError(f"There are only {self.count} numbers")
        values = (self._place_of_one(indices) - indices).astype(np.uint64) << np.uint64(
            self.low_bits
        )
        for bit in range(self.low_bits):
            bit_offsets = indices * self.low_bits + bit
            values |= (self.lows[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
                np.uint64
            ) << np.uint64(bit)
        return values

    def _place_of_one(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each rank, searching by block, then byte, then bit."""
        block_ids = np.searchsorted(self.ones_before, ranks, side="right") - 1
        ranks = ranks - self.ones_before[block_ids]
        popcounts = _ONES_IN_BYTE[self.blocks[block_ids]]
        precedes_target = np.cumsum(popcounts, axis=1, dtype=np.int16) <= ranks[:, None]
        byte_offsets = precedes_target.sum(axis=1)
        ranks = ranks - popcounts.sum(axis=1, where=precedes_target)
        return (
            8 * (block_ids * _BLOCK_BYTES + byte_offsets)
            + _NTH_ONE_IN_BYTE[self.blocks[block_ids, byte_offsets], ranks]
        )

    def to_bytes(self) -> bytes:
        header = _HEADER.pack(self.count, self.low_bits, len(self.blocks))
        return (
            header
            + self.lows.tobytes()
            + self.blocks.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def read(cls, stream: BinaryIO) -> "EliasFano":
        count, low_bits, block_count = _HEADER.unpack(stream.read(_HEADER.size))
        lows = np.frombuffer(stream.read((count * low_bits + 7) // 8), np.uint8)
        blocks = np.frombuffer(
            stream.read(block_count * _BLOCK_BYTES), np.uint8
        ).reshape(block_count, _BLOCK_BYTES)
        return cls(
            count,
            low_bits,
            lows,
            blocks,
            np.frombuffer(stream.read(4 * block_count), "<u4", block_count),
        )
