"""Numerical routines for an interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

For a word w after the words u and v, with discounts D that depend on whether a count is 1, 2 or more:

    P(w | u v) = (c(uvw) - D) / c(uv.) + mass(uv) / c(uv.) * P(w | v)
    P(w | v)   = (n(.vw) - D) / n(.v.) + mass(v)  / n(.v.) * P(w)
    P(w)       = (n(.w)  - D) / n(..)  + mass()   / n(..)  / vocabulary size

c counts occurrences, n counts distinct predecessors, and mass is the sum of a context's discounts.
The first line equals the backoff weight of uv times ((c(uvw) - D) / mass(uv) + P(w | v)). That weight
is applied one position earlier, where uv are the last two words, so every lookup for a position is
keyed by its final bigram or by a single word. The probability of an unseen bigram,
mass(v) / n(.v.) * P(w), has one factor per word, which is applied during that word's lookup. The
correction for an observed bigram then requires only one lookup in one shard.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from laudaria.llm.quality.count_blocks import distinct_rows, sort_rows
from laudaria.llm.support.arrays import (
    TokenizedTexts,
    is_run_start,
    concat_text_bytes,
    lengths_to_offsets,
    split_words,
)

BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2
ID_BITS = 31
# Counts are capped at this value, so the last level also includes all larger counts.
SPECTRUM_LEVELS = 5
SUMMARY_COLUMNS = 2 + 2 * SPECTRUM_LEVELS

# Split on whitespace and sentence punctuation. Other symbols stay in the word and make it out-of-vocabulary.
_SEPARATORS = b' \t\n\x0b\x0c\r.,;:"()'
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_DISCOUNT_INDEX_BY_LEVEL = np.minimum(np.arange(1, SPECTRUM_LEVELS + 1), 3)
_ID = 0
_PREDECESSORS = 1
_BIGRAMS = slice(2, 2 + SPECTRUM_LEVELS)
_TRIGRAMS = slice(2 + SPECTRUM_LEVELS, SUMMARY_COLUMNS)


def tokenize_texts(texts: pa.Array) -> TokenizedTexts:
    """Split texts into words using the model's separators."""
    return split_words(*concat_text_bytes(texts), _SEPARATORS)


def combine_ids(high_ids: np.ndarray, low_ids: np.ndarray) -> np.ndarray:
    """Pack each pair of ids into a composite key that preserves their sort order."""
    return high_ids << ID_BITS | low_ids


def extract_trigrams(
    word_ids: np.ndarray, text_lengths: np.ndarray
) -> list[np.ndarray]:
    """Return the ids (u, v, w) at each position, given concatenated `word_ids` and per-text word counts.

    A text of n words has n + 2 positions. The first consists of three boundary tokens, predicts nothing
    and only contributes the backoff weight of the initial context; the last predicts the end of the text.
    """
    w = np.insert(
        word_ids, np.repeat(lengths_to_offsets(text_lengths), 2)[1:-1], BOUNDARY
    )
    v = np.roll(w, 1)
    return [np.roll(w, 2) * (v != BOUNDARY), v, w]


def frequency_spectrum(
    group_ids: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    levels: int = SPECTRUM_LEVELS,
) -> np.ndarray:
    """Return how many counts in each group are 1, 2, ... and `levels` or more, with one row per level."""
    bin_indices = (np.minimum(counts, levels) - 1) * num_groups + group_ids
    return np.bincount(bin_indices, minlength=levels * num_groups).reshape(
        levels, num_groups
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3 or more, falling back to defaults if data is too sparse."""
    frequencies = counts_of_counts[:4].astype(float)
    if frequencies.all():
        count = np.arange(1, 4)
        estimate = (
            count
            - (count + 1)
            * frequencies[0]
            / (frequencies[0] + 2 * frequencies[1])
            * frequencies[1:]
            / frequencies[:3]
        )
        if (estimate > 0).all():
            return np.append(0.0, estimate)
    return np.array(_FALLBACK_DISCOUNTS)


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts[np.minimum(counts, 3)]


def summarize_trigrams(trigrams: np.ndarray) -> np.ndarray:
    """Compute a partial summary for each word in a shard's bigrams: its id, its distinct predecessor count,
    and the `frequency_spectrum` of the bigrams it starts and of the trigrams where it is the middle word.
    """
    v, w, counts = sort_rows(
        [*trigrams[1:3], np.minimum(trigrams[3], SPECTRUM_LEVELS)], 2
    )
    v_starts = np.flatnonzero(is_run_start(v))
    bigram_starts = np.flatnonzero(is_run_start(v, w))
    w_ids, w_counts = np.unique(w[bigram_starts].astype(np.int32), return_counts=True)
    (ids,), inverse, _ = distinct_rows(np.append(v[v_starts], w_ids))
    v_indices = np.repeat(inverse[: len(v_starts)], np.diff(v_starts, append=len(v)))
    num_words = len(ids)
    predecessors = np.zeros(num_words, np.int64)
    predecessors[inverse[len(v_starts) :]] = w_counts
    spectra = frequency_spectrum(
        v_indices[bigram_starts], np.diff(bigram_starts, append=len(v)), num_words
    ), frequency_spectrum(v_indices, counts, num_words)
    return np.vstack([ids, predecessors, *spectra])


def tally(summary: np.ndarray) -> np.ndarray:
    """Aggregate complete word summaries into totals for `Smoothing`. Totals of disjoint word sets are additive."""
    ids = summary[_ID]
    predecessors = summary[_PREDECESSORS]
    sums = [
        subset.sum(axis=1)
        for subset in (summary[:, ids == BOUNDARY], summary[:, ids == UNKNOWN], summary)
    ]
    return np.concatenate(
        [
            *sums,
            np.bincount(
                np.minimum(predecessors, SPECTRUM_LEVELS), minlength=SPECTRUM_LEVELS + 1
            )[1:],
        ]
    )


@dataclass(frozen=True)
class Smoothing:
    """Global smoothing parameters. Methods accept complete summaries for any subset of words."""

    word_discounts: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray
    pairs: int
    uniform: float
    unknown_cost: float
    special: np.ndarray  # summaries of BOUNDARY and UNKNOWN

    @classmethod
    def from_tally(
        cls, totals: np.ndarray, known_types: int, unknown_types: int
    ) -> "Smoothing":
        """Estimate the parameters from the `tally` of all words.

        The UNKNOWN probability is divided equally among the `unknown_types` out-of-vocabulary words.
        """
        sums = totals[:-SPECTRUM_LEVELS].reshape(3, SUMMARY_COLUMNS)
        word_spectrum = totals[-SPECTRUM_LEVELS:]
        word_discounts = estimate_discounts(word_spectrum)
        num_bigrams = int(sums[2, _PREDECESSORS])
        backoff_weight = (
            word_discounts[_DISCOUNT_INDEX_BY_LEVEL] @ word_spectrum / num_bigrams
            if num_bigrams
            else 1.0
        )
        return cls(
            word_discounts=word_discounts,
            bigram_discounts=estimate_discounts(sums[2, _BIGRAMS]),
            trigram_discounts=estimate_discounts(sums[2, _TRIGRAMS]),
            pairs=num_bigrams,
            uniform=backoff_weight / (FIRST_WORD + known_types),
            unknown_cost=float(np.log(max(unknown_types, 1))),
            special=sums[:2].T,
        )

    def unigram(self, summary: np.ndarray) -> np.ndarray:
        """Return the unigram probability P(w)."""
        return (
            _apply_discounts(summary[_PREDECESSORS], self.word_discounts)
            / max(self.pairs, 1)
            + self.uniform
        )

    def bigram_backoff(self, summary: np.ndarray) -> np.ndarray:
        """Return the bigram backoff weight mass(v) / n(.v.)."""
        discount_mass = (
            self.bigram_discounts[_DISCOUNT_INDEX_BY_LEVEL] @ summary[_BIGRAMS]
        )
        total = summary[_TRIGRAMS].sum(axis=0)
        return np.where(total > 0, discount_mass / np.maximum(total, 1), 1.0)

    def word_costs(self, summary: np.ndarray) -> np.ndarray:
        """Return each word's cost per occurrence, in nats, as the end of one unseen bigram and the start of the next."""
        log_weight = np.log(self.unigram(summary) * self.bigram_backoff(summary))
        return self.unknown_cost * (summary[_ID] == UNKNOWN) - log_weight


class CountShard:
    """N-gram statistics for the bigrams assigned to one shard, indexed for joining with text positions.

    `trigrams` has rows u, v, w, count and the three-level frequency spectrum of uv, for the shard's
    bigrams vw. `contexts` has rows u, v, total count and the same spectrum, for the shard's bigrams uv.
    `summary` holds the complete summaries of the words in the shard's bigrams.
    """

    def __init__(
        self,
        trigrams: np.ndarray,
        contexts: np.ndarray,
        summary: np.ndarray,
        smoothing: Smoothing,
    ):
        discounts = smoothing.trigram_discounts
        u, v, w, counts = trigrams[:4]
        # A bigram's id is the 1-based index of one of its trigrams; zero is reserved for unseen bigrams.
        self._pairs = KeyIndex(combine_ids(v, w))
        bigram_ids = self._pairs.numbers
        summary_index = LookupTable(summary[_ID], np.arange(summary.shape[1]))
        continuations = np.bincount(bigram_ids, minlength=1)
        seen_ids = np.flatnonzero(continuations > 0)
        backoff_probs = np.ones(len(continuations))
        v_indices = summary_index(v[seen_ids - 1])
        w_indices = summary_index(w[seen_ids - 1])
        backoff_probs[seen_ids] = (
            smoothing.bigram_backoff(summary)[v_indices]
            * smoothing.unigram(summary)[w_indices]
        )
        bigram_terms = (
            _apply_discounts(continuations[seen_ids], smoothing.bigram_discounts)
            / summary[_TRIGRAMS].sum(axis=0)[v_indices]
        )
        trigram_terms = _apply_discounts(counts, discounts) / (
            discounts[1:] @ trigrams[4:]
        )
        self._bigrams = np.zeros(len(continuations))
        self._bigrams[seen_ids] = bigram_terms / backoff_probs[seen_ids]
        self._trigrams = LookupTable(
            combine_ids(bigram_ids, u), trigram_terms / backoff_probs[bigram_ids]
        )
        self._backoffs = LookupTable(
            combine_ids(*contexts[:2]),
            np.log(discounts[1:] @ contexts[3:] / contexts[2]),
        )

    def costs(self, u: np.ndarray, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return each position's contribution to its text's negative log probability, in nats, excluding `word_costs`."""
        bigram_keys = combine_ids(v, w)
        bigram_ids = self._pairs(bigram_keys)
        return -np.log1p(
            self._trigrams(combine_ids(bigram_ids, u)) + self._bigrams[bigram_ids]
        ) - self._backoffs(bigram_keys)


class KeyIndex:
    """Hash index that maps a non-negative key to one of its 1-based positions in `keys`, or zero if absent.

    `numbers` holds the lookup results for `keys` themselves. Hashing is used because a binary search would
    cause a cache miss on most steps. Collisions are resolved by open addressing with quadratic probing.
    """

    def __init__(self, keys: np.ndarray):
        self._bits = len(keys).bit_length() + 2
        self._keys = np.append(-1, keys)
        self._holders = np.zeros(1 << self._bits, np.min_scalar_type(len(keys)))
        slots, step = self._first_slots(keys), 0
        self._holders[slots] = np.arange(1, len(keys) + 1, dtype=self._holders.dtype)
        self.numbers = self._holders[slots].astype(np.int64)
        pending = np.flatnonzero(self._keys[self.numbers] != keys)
        while len(pending):
            step += 1
            slots[pending] = probe_slots = (slots[pending] + step) & (
                len(self._holders) - 1
            )
            is_empty = self._holders[probe_slots] == 0
            self._holders[probe_slots[is_empty]] = pending[is_empty] + 1
            self.numbers[pending] = entries = self._holders[probe_slots]
            pending = pending[self._keys[entries] != keys[pending]]

    def __call__(self, query_keys: np.ndarray) -> np.ndarray:
        slots, step = self._first_slots(query_keys), 0
        positions = self._holders[slots].astype(np.int64)
        pending = np.flatnonzero(
            (self._keys[positions] != query_keys) & (positions > 0)
        )
        while len(pending):
            step += 1
            slots[pending] = probe_slots = (slots[pending] + step) & (
                len(self._holders) - 1
            )
            positions[pending] = entries = self._holders[probe_slots]
            pending = pending[
                (self._keys[entries] != query_keys[pending]) & (entries > 0)
            ]
        return positions

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        # Must differ from the sharding hash, under which the keys of one shard would cluster.
        hashes = (keys >> 29 ^ keys).view(np.uint64)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes >>= 64 - self._bits
        return hashes.view(np.int64)


class LookupTable:
    """Maps unique non-negative keys to values, returning zero for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._number_of = KeyIndex(keys)
        self._values = np.append(0, values)

    def __call__(self, query_keys: np.ndarray) -> np.ndarray:
        return self._values[self._number_of(query_keys)]
