"""An FM-index (Ferragina and Manzini, 2000) over one shard's words, with batched phrase queries."""

import numpy as np

from laudaria.llm.support.arrays import is_run_start, lengths_to_offsets, stable_argsort

SAMPLE_RATE = 8


class BitVector:
    """A bit vector with constant-time rank queries, using a cumulative popcount per 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def probe(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bit at each position and its rank (the number of set bits before it)."""
        word_indices = positions >> 6
        shifted_words = self._words[word_indices] >> (positions & 63).astype(np.uint64)
        return (shifted_words & 1).astype(bool), self._before[
            word_indices + 1
        ] - np.bitwise_count(shifted_words)


class WaveletTree:
    """A wavelet tree for symbol rank queries, with one bit vector shared by all nodes of a level.

    Level d partitions by bit d of the symbols, zeros first, so the leaves are sorted by symbol. Descending
    from a position therefore ends at (number of smaller symbols) + (its rank among the equal ones).
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for bit in range(int(symbols.max()).bit_length()):
            is_set = (symbols & (1 << bit)) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((BitVector(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the stable-sort index of a symbol at each position; `symbols` defaults to the stored ones."""
        for bit, (level, num_zeros) in enumerate(self._levels):
            stored_bits, ones_before = level.probe(positions)
            go_right = stored_bits if symbols is None else (symbols >> bit) & 1
            positions = np.where(
                go_right, num_zeros + ones_before, positions - ones_before
            )
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    Every symbol must be less than `len(symbols)`, and the last symbol must be unique.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = symbols.astype(np.int64)
    prefix_length = 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] * size + rank.take(suffixes + prefix_length, mode="clip")
        key_order = stable_argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_group_start = is_run_start(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        tied = tied.compress(~(is_group_start & np.append(is_group_start[1:], True)))
        prefix_length *= 2
    return order


class FMIndex:
    """Stores the Burrows-Wheeler transform in a wavelet tree, and samples every `sample_rate`-th text position."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(symbols)
        self._preceding = WaveletTree(symbols[suffixes - 1])
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each phrase's first matching suffix array row and match count, using backward search.

        Phrase p is `symbols[offsets[p]:offsets[p + 1]]`. A negative symbol never matches.
        """
        lengths = np.diff(offsets)
        is_searchable = (lengths > 0) & (
            np.diff(lengths_to_offsets(symbols < 0)[offsets]) == 0
        )
        row_ranges = np.zeros((2, len(lengths)), np.int64)
        row_ranges[1] = is_searchable * self._size
        active = np.flatnonzero(is_searchable)
        num_matched = 0
        while len(active):
            num_matched += 1
            row_ranges[:, active] = self._preceding.sorted_place(
                row_ranges[:, active], symbols[offsets[active + 1] - num_matched]
            )
            active = active[
                (row_ranges[0, active] < row_ranges[1, active])
                & (lengths[active] > num_matched)
            ]
        return row_ranges[0], row_ranges[1] - row_ranges[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row, following the LF mapping back to a sampled position."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled, sample_indices = self._is_sampled.probe(rows)
            positions[active[is_sampled]] = (
                self._samples[sample_indices[is_sampled]] + steps
            )
            active = active[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
            steps += 1
        return positions
