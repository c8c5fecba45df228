"""Vectorized Simple-8b word-aligned encoding of unsigned integers (Anh and Moffat, 2010).

The top 4 bits of a 64-bit word select how many equal-width values are packed into the other 60 bits.
Selectors 0 and 1 encode runs of zeros. A value wider than 60 bits is escaped: a word with selector 0
and a non-zero payload holds the top 4 bits of the single value in the next word. Words never span a
block boundary, so decoding can start at any block.
"""

import numpy as np

from laudaria.llm.support.arrays import lengths_to_offsets

# Values per word and bits per value, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

BLOCK_VALUES = 1024
WORD_TYPE = np.dtype("<u8")

_PAYLOAD_BITS = 60
_PAYLOAD_MASK = (1 << _PAYLOAD_BITS) - 1
_SINGLE_VALUE_SELECTOR = len(COUNTS) - 1


def encode(
    values: np.ndarray, block_size: int = BLOCK_VALUES
) -> tuple[np.ndarray, np.ndarray]:
    """Encode an array of unsigned integers, returning the words and the block offsets into them."""
    densest_selectors = _find_densest_selectors(values, block_size)
    starts = _find_word_starts(densest_selectors, block_size)
    selectors = densest_selectors[starts]
    words = selectors.astype(WORD_TYPE) << _PAYLOAD_BITS
    for selector, word_indices in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = np.zeros(len(word_indices), WORD_TYPE)
        for slot in range(COUNTS[selector]):
            payload |= values[slot:][group_starts].astype(WORD_TYPE) << (
                slot * WIDTHS[selector]
            )
        words[word_indices] |= payload & _PAYLOAD_MASK

    single_value_indices = np.flatnonzero(selectors == _SINGLE_VALUE_SELECTOR)
    top_bits = values[starts[single_value_indices]].astype(WORD_TYPE) >> _PAYLOAD_BITS
    escaped = single_value_indices[top_bits > 0]
    block_offsets = np.searchsorted(
        starts, np.append(np.arange(0, len(values), block_size), len(values))
    )
    return np.insert(
        words, escaped, top_bits[top_bits > 0]
    ), block_offsets + np.searchsorted(escaped, block_offsets)


def decode(words: np.ndarray, dtype: np.dtype = WORD_TYPE) -> np.ndarray:
    """Decode the words of complete blocks. `dtype` must be wide enough to hold the values."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    escapes = np.flatnonzero((selectors == 0) & (words != 0))
    counts = COUNTS[selectors]
    counts[escapes] = 0
    starts = lengths_to_offsets(counts)
    values = np.zeros(starts[-1], dtype)
    for selector, word_indices in _group_by_selector(selectors):
        group_starts = starts[word_indices]
        payload = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[slot:][group_starts] = (payload >> (slot * width)) & (
                (1 << width) - 1
            )
    values[starts[escapes]] |= words[escapes] << _PAYLOAD_BITS
    return values


def _group_by_selector(selectors: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Return (selector, word indices) for each selector that occurs and has a non-zero bit width."""
    groups = (
        (selector, np.flatnonzero(selectors == selector))
        for selector in np.flatnonzero(WIDTHS)
    )
    return [
        (selector, word_indices)
        for selector, word_indices in groups
        if len(word_indices)
    ]


def _find_densest_selectors(values: np.ndarray, block_size: int) -> np.ndarray:
    """For each start position, find the selector that packs the most values within the block.

    Values that fit a selector also fit all sparser ones, so counting the selectors that fit is enough.
    """
    num_blocks = -(-len(values) // block_size)
    remaining_in_block = np.tile(
        np.arange(block_size, 0, -1).clip(max=255).astype(np.uint8), num_blocks
    )
    selectors = np.full(len(values), _SINGLE_VALUE_SELECTOR, np.uint8)
    window_max = values
    for selector in reversed(range(_SINGLE_VALUE_SELECTOR)):
        extra_values = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-extra_values], window_max[extra_values:])
        fits = (window_max < 1 << WIDTHS[selector]) & (
            remaining_in_block[: len(window_max)] >= int(COUNTS[selector])
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _find_word_starts(densest_selectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return the positions where the greedy encoder starts a word. All blocks advance one word per step."""
    is_word_start = np.zeros(len(densest_selectors), bool)
    cursors = np.arange(0, len(densest_selectors), block_size)
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[densest_selectors[cursors]]
        cursors = cursors[
            (cursors % block_size != 0) & (cursors < len(densest_selectors))
        ]
    return np.flatnonzero(is_word_start)
