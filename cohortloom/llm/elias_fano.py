"""Elias-Fano encoding: stores n sorted integers up to u in about 2 + log2(u / n) bits each, with random access."""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np

from cohortloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

_BLOCK_BYTES = 64
# Header fields: value count, low-bit width, block count.
_HEADER_FORMAT = "<III"
# Lookup table of bit positions for each byte value, with the set bits listed first.
_SET_BIT_POSITIONS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, kind="stable"
)


class EliasFano:
    """An Elias-Fano encoded sequence of non-decreasing integers.

    Value `i` stores its low `width` bits in `lows` and sets bit `i + (value >> width)` of `highs`, so its high
    bits can be recovered from the position of the i-th set bit. To speed up that select query, `ones_before`
    stores a 32-bit cumulative popcount for each 512-bit block.
    """

    def __init__(
        self,
        count: int,
        width: int,
        lows: np.ndarray,
        highs: np.ndarray,
        ones_before: np.ndarray,
    ) -> None:
        self.count, self.width = count, width
        self.lows = lows
        self.highs = highs.reshape(-1, _BLOCK_BYTES)
        self.ones_before = ones_before

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        """Encode a non-empty, non-decreasing array of unsigned integers."""
        values, count = values.astype(np.uint64), len(values)
        if (values[1:] < values[:-1]).any():
            raise ValueError("the numbers must be in rising order")
        width = max((int(values[-1]) // count).bit_length() - 1, 0)
        all_bits = np.unpackbits(
            values.astype("<u8").view(np.uint8).reshape(-1, 8),
            axis=1,
            bitorder="little",
        )
        bit_positions = (values >> width).astype(np.int64) + np.arange(count)
        block_starts = np.arange(0, bit_positions[-1] + 1, _BLOCK_BYTES * 8)
        high_bits = np.zeros(len(block_starts) * _BLOCK_BYTES * 8, bool)
        high_bits[bit_positions] = True
        lows, highs = (
            np.packbits(bits, bitorder="little")
            for bits in (all_bits[:, :width], high_bits)
        )
        return cls(
            count,
            width,
            lows,
            highs,
            np.searchsorted(bit_positions, block_starts).astype("<u4"),
        )

    def select(self, indices: np.ndarray) -> np.ndarray:
        """Decode the values at `indices`, scanning a single block for each."""
        blocks = (
            np.searchsorted(self.ones_before, indices.astype(np.uint32), "right") - 1
        )
        rank_in_block = indices - self.ones_before[blocks]
        cum_popcounts = np.cumsum(
            np.bitwise_count(self.highs[blocks]), axis=1, dtype=np.int16
        )
        byte_offsets = (cum_popcounts <= rank_in_block[:, None]).sum(axis=1)
        target_bytes = self.highs[blocks, byte_offsets]
        rank_in_byte = (
            rank_in_block
            - cum_popcounts[np.arange(len(indices)), byte_offsets]
            + np.bitwise_count(target_bytes)
        )
        bit_positions = (blocks * _BLOCK_BYTES + byte_offsets) * 8 + _SET_BIT_POSITIONS[
            target_bytes, rank_in_byte
        ]

        values = (bit_positions - indices).astype(np.uint64) << self.width
        for bit in range(self.width):
            bit_offset = indices * self.width + bit
            values |= (self.lows[bit_offset >> 3] >> (bit_offset & 7) & 1).astype(
                np.uint64
            ) << bit
        return values

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.select(np.array([range(self.count)[index]]))[0])

    def to_bytes(self) -> bytes:
        header = struct.pack(_HEADER_FORMAT, self.count, self.width, len(self.highs))
        return (
            header
            + self.lows.tobytes()
            + self.highs.tobytes()
            + self.ones_before.tobytes()
        )

    @classmethod
    def read(cls, file: BinaryIO) -> EliasFano:
        """Deserialize the output of `to_bytes`, starting at the current file position."""
        count, width, n_blocks = struct.unpack(
            _HEADER_FORMAT, file.read(struct.calcsize(_HEADER_FORMAT))
        )
        sections = (
            ((count * width + 7) // 8, "u1"),
            (n_blocks * _BLOCK_BYTES, "u1"),
            (n_blocks, "<u4"),
        )
        return cls(
            count,
            width,
            *(
                np.frombuffer(file.read(n * np.dtype(dtype).itemsize), dtype, n)
                for n, dtype in sections
            ),
        )
