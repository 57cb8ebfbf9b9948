"""Patched frame-of-reference encoding (Zukowski et al., "Super-scalar RAM-CPU cache compression").

Each block of 256 ids stores deltas from the block minimum, bit-packed at the width needed for a
given percentile of them. The high bits of larger deltas are stored in an exception list.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillwise.llm.chunks import offsets

BLOCK_SIZE = 256

# A block with bit width w packs into exactly w rows of this size.
_ROW_BYTES = BLOCK_SIZE // 8
_BLOCKS_PER_BATCH = 512


class EncodedBlocks(NamedTuple):
    """Encoded ids. The two ``*_starts`` offset arrays let each block be decoded independently."""

    minimums: np.ndarray
    row_starts: np.ndarray
    exception_starts: np.ndarray
    exception_places: np.ndarray
    exception_highs: np.ndarray
    packed: np.ndarray


def encode(ids: np.ndarray, percentile: float = 90) -> EncodedBlocks:
    """Encode a non-empty array of uint32 ids, padding the last block with its minimum."""
    pad_value = ids[(len(ids) - 1) // BLOCK_SIZE * BLOCK_SIZE :].min()
    values = np.pad(
        ids, (0, -len(ids) % BLOCK_SIZE), constant_values=pad_value
    ).reshape(-1, BLOCK_SIZE)
    minimums = values.min(axis=1)
    values -= minimums[:, None]

    rank = max(int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1, 0)
    widths = np.frexp(np.partition(values, rank, axis=1)[:, rank])[1].astype(np.int64)
    exception_blocks, positions = np.nonzero(
        values > ((1 << widths) - 1).astype(values.dtype)[:, None]
    )
    high_bits = values[exception_blocks, positions] >> widths[exception_blocks]

    row_starts = offsets(widths)
    rows = np.empty((row_starts[-1], _ROW_BYTES), np.uint8)
    for width, block_indices in _group_by_width(widths):
        bits = np.unpackbits(
            values[block_indices].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)
        packed = np.packbits(bits[:, :width].ravel(), bitorder="little")
        rows[row_starts[block_indices, None] + np.arange(width)] = packed.reshape(
            -1, width, _ROW_BYTES
        )

    exception_starts = offsets(np.bincount(exception_blocks, minlength=len(values)))
    metadata_arrays = minimums, row_starts, exception_starts, positions, high_bits
    return EncodedBlocks(*map(narrowest, metadata_arrays), rows.ravel())


def decode(blocks: EncodedBlocks, start: int, end: int) -> np.ndarray:
    """Decode the ids at positions ``[start, end)``, reading only the blocks that contain them."""
    start_block = start // BLOCK_SIZE
    end_block = -(-end // BLOCK_SIZE)
    row_starts = blocks.row_starts[start_block : end_block + 1].astype(np.int64)
    widths = np.diff(row_starts)
    rows = blocks.packed.reshape(-1, _ROW_BYTES)
    values = np.zeros((end_block - start_block, BLOCK_SIZE), "<u4")
    for width, block_indices in _group_by_width(widths):
        packed = rows[row_starts[block_indices, None] + np.arange(width)]
        bits = np.zeros((len(block_indices) * BLOCK_SIZE, 32), np.uint8)
        bits[:, :width] = np.unpackbits(packed, bitorder="little").reshape(-1, width)
        values[block_indices] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_SIZE)
        )

    exception_starts = blocks.exception_starts[start_block : end_block + 1].astype(
        np.int64
    )
    exception_slice = slice(exception_starts[0], exception_starts[-1])
    exception_blocks = np.repeat(np.arange(len(values)), np.diff(exception_starts))
    high_bits = (
        blocks.exception_highs[exception_slice].astype(np.int64)
        << widths[exception_blocks]
    )
    values[
        exception_blocks, blocks.exception_places[exception_slice]
    ] |= high_bits.astype(values.dtype)
    values += blocks.minimums[start_block:end_block, None]
    return values.ravel()[
        start - start_block * BLOCK_SIZE : end - start_block * BLOCK_SIZE
    ]


def narrowest(numbers: np.ndarray) -> np.ndarray:
    """Downcast non-negative integers to the smallest unsigned dtype that holds them all."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)).newbyteorder("<"))


def _group_by_width(widths: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for width in np.unique(widths[widths > 0]).tolist():
        block_indices = np.flatnonzero(widths == width)
        for start in range(0, len(block_indices), _BLOCKS_PER_BATCH):
            yield width, block_indices[start : start + _BLOCKS_PER_BATCH]
