"""Bit-sliced Hamming distances between 64-bit fingerprints, 64 candidates per machine word.

Fingerprints are transposed into bit planes in blocks of 64: word ``p`` of a block holds bit ``p``
of each fingerprint, one per lane. Distance counters are also bit-sliced, one word per counter bit.
"""

from collections.abc import Iterator

import numpy as np

from tillwise.llm.chunks import expand_runs

LANES = 64

_ALL_LANES = np.uint64(2**64 - 1)
_PLANES_BETWEEN_CHECKS = 8
_COMPARISONS_PER_BATCH = 2**14


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose unsigned fingerprints into bit planes, indexed by plane and block."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    bits = (
        (padded >> np.uint64(plane) & np.uint64(1)).astype(bool) for plane in range(64)
    )
    return np.stack(
        [np.packbits(plane, bitorder="little").view("<u8") for plane in bits]
    )


def find_close_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    queries = np.flatnonzero(ends > np.arange(len(ends)) + 1)
    first_block = (queries + 1) // LANES
    run_ids, block_offsets = expand_runs((ends[queries] - 1) // LANES - first_block + 1)
    for start in range(0, len(run_ids), _COMPARISONS_PER_BATCH):
        batch = slice(start, start + _COMPARISONS_PER_BATCH)
        query = queries[run_ids[batch]]
        block = first_block[run_ids[batch]] + block_offsets[batch]
        candidate_mask = _lane_mask_from(query + 1 - block * LANES) & ~_lane_mask_from(
            ends[query] - block * LANES
        )
        matches, lane_masks = _within_radius(
            planes, fingerprints[query], block, candidate_mask, radius
        )
        row, lane = np.divmod(
            np.flatnonzero(np.unpackbits(lane_masks.view(np.uint8), bitorder="little")),
            LANES,
        )
        yield query[matches][row], block[matches][row] * LANES + lane


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES << np.clip(first_lane, 0, LANES - 1).astype(np.uint64)
    return np.where(first_lane < LANES, shifted, np.uint64(0))


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the masked lanes of its block; return matching indices and lane masks.

    The counters are initialized so that they overflow as soon as the distance exceeds ``radius``.
    """
    counter_bits = max(radius.bit_length(), 1)
    initial_count = 2**counter_bits - 1 - radius
    counters = np.zeros((counter_bits, len(queries)), np.uint64)
    counters[[bit for bit in range(counter_bits) if initial_count >> bit & 1]] = (
        _ALL_LANES
    )
    remaining = np.arange(len(queries))

    for plane in range(0, 64, 2):
        diff_a, diff_b = (
            planes[p, blocks] ^ (queries >> np.uint64(p) & np.uint64(1)) * _ALL_LANES
            for p in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit, producing a single carry.
        partial_sum = diff_a ^ diff_b
        carry = diff_a & diff_b | counters[0] & partial_sum
        counters[0] ^= partial_sum
        for counter in counters[1:]:
            counter ^= carry
            carry &= ~counter
        lane_masks = lane_masks & ~carry

        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            remaining, queries, blocks = (
                remaining[active],
                queries[active],
                blocks[active],
            )
            lane_masks = lane_masks[active]
            counters = counters[:, active]
    return remaining, lane_masks
