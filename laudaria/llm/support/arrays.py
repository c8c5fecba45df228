"""Vectorised helpers for processing a batch of texts inside a task."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ASCII_LOWER_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated item, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column, including the first row."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative 64-bit keys.

    Sorting values is several times faster than `argsort`, so each key's index is packed into the low
    bits. Keys too wide for that need a second pass over their high bits. For keys of at most two
    bytes, `argsort` is faster still because it uses radix sort instead of comparisons.
    """
    max_key = int(keys.max(initial=0))
    if max_key < 1 << 16:
        return np.argsort(keys.astype(np.min_scalar_type(max_key)), kind="stable")
    positions = np.arange(len(keys))
    position_bits = len(keys).bit_length()
    digit_bits = 63 - position_bits

    def argsort_digits(digits: np.ndarray) -> np.ndarray:
        packed = digits << position_bits | positions
        packed.sort()
        return packed & ((1 << position_bits) - 1)

    if max_key.bit_length() <= digit_bits:
        return argsort_digits(keys)
    order = argsort_digits(keys & ((1 << digit_bits) - 1))
    return order[argsort_digits(keys[order] >> digit_bits)]


def bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most `max_weight`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def concat_text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from `data` and byte offsets, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(row_indices: np.ndarray, values: pa.Array, num_rows: int) -> pa.Array:
    """Group values into one list per row. The values must already be sorted by row index."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=num_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    vocabulary: pa.Array
    codes: np.ndarray  # each word's index in the vocabulary
    bounds: np.ndarray  # the words of text t are in the range bounds[t]:bounds[t + 1]
    starts: np.ndarray  # byte offsets into the concatenated texts
    ends: np.ndarray


def split_words(data: bytes, offsets: np.ndarray, separators: bytes) -> TokenizedTexts:
    """Split texts into non-empty words on the ASCII `separators`, lowercasing A-Z."""
    is_word_byte = np.frombuffer(
        data.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    words = binary_array(
        data.translate(_ASCII_LOWER_TABLE, separators),
        lengths_to_offsets(ends - starts),
    )
    encoded = words.dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(starts, offsets),
        starts,
        ends,
    )
