"""Bit-sliced Hamming comparison: one fingerprint against 64 others per machine operation.

Fingerprints are stored transposed, in blocks of 64. Word b of a block holds bit b of all its
fingerprints, one per lane, and the distances are accumulated in bit-sliced counters.
"""

from collections.abc import Iterator

import numpy as np

from laudaria.llm.support.arrays import bounded_slices, expand_ranges

BITS = 64

_LANES = 64
_ALL_ONES = ~np.uint64(0)
_COMPARISONS_PER_BATCH = 1 << 14
_PLANES_BETWEEN_CHECKS = 8


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit word into a row of 64 bits, least significant first."""
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack every 64 bits along the last axis into a 64-bit word; the inverse of `unpack_bits`."""
    return np.packbits(np.ascontiguousarray(bits), axis=-1, bitorder="little").view(
        "<u8"
    )


def find_close_pairs(
    fingerprints: np.ndarray, group_ends: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of all row pairs i < j < `group_ends[i]` within Hamming distance `max_distance`."""
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % _LANES))).T
    )
    rows = np.flatnonzero(group_ends > np.arange(len(fingerprints)) + 1)
    first_blocks = (rows + 1) // _LANES
    block_counts = (group_ends[rows] - 1) // _LANES - first_blocks + 1
    for batch in bounded_slices(block_counts, _COMPARISONS_PER_BATCH):
        range_indices, blocks = expand_ranges(first_blocks[batch], block_counts[batch])
        query_rows = rows[batch][range_indices]
        lane_masks = _lane_mask_from(
            query_rows + 1 - blocks * _LANES
        ) & ~_lane_mask_from(group_ends[query_rows] - blocks * _LANES)
        comparison_indices, match_masks = _compare_blocks(
            planes, fingerprints[query_rows], blocks, lane_masks, max_distance
        )
        mask_indices, lanes = np.nonzero(unpack_bits(match_masks))
        yield query_rows[comparison_indices[mask_indices]], blocks[
            comparison_indices[mask_indices]
        ] * _LANES + lanes


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < _LANES,
        _ALL_ONES << first_lane.clip(0, _LANES - 1).astype(np.uint64),
        np.uint64(0),
    )


def _compare_blocks(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the (query, block) comparisons with lanes within `max_distance`, and their lane masks."""
    # Initialize the counters so that they overflow exactly when a distance exceeds `max_distance`.
    counter_width = max(max_distance.bit_length(), 1)
    initial_count = (1 << counter_width) - 1 - max_distance
    counters = [
        np.full(len(queries), _ALL_ONES if initial_count >> bit & 1 else 0, np.uint64)
        for bit in range(counter_width)
    ]
    comparison_indices = np.arange(len(queries))
    for plane in range(0, BITS, 2):
        first_diff, second_diff = (
            planes[bit][blocks] ^ ((queries >> bit & 1) * _ALL_ONES)
            for bit in (plane, plane + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit with a single carry.
        partial_sum = counters[0] ^ first_diff
        carry = (counters[0] & first_diff) | (partial_sum & second_diff)
        counters[0] = partial_sum ^ second_diff
        for bit in range(1, counter_width):
            counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            comparison_indices, queries, blocks, lane_masks, *counters = (
                array[active]
                for array in (
                    comparison_indices,
                    queries,
                    blocks,
                    lane_masks,
                    *counters,
                )
            )
    return comparison_indices, lane_masks
