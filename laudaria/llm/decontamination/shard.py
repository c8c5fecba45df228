"""Search one shard of documents for benchmark n-grams."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from laudaria.llm.decontamination.fm_index import FMIndex
from laudaria.llm.support.arrays import (
    expand_ranges,
    concat_text_bytes,
    list_array,
    lengths_to_offsets,
    split_words,
)

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

MATCHES_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
CLEANED_TEXT_SCHEMA = "rest string, emptied boolean"

# Returns a fresh iterable of the benchmark's (item_id, words) batches on each call.
NgramSource = Callable[[], Iterable[pa.RecordBatch]]


class ShardIndex:
    """An FM-index over one shard. Each document ends in a unique sentinel, so no match spans two documents."""

    def __init__(self, texts: pa.Array):
        self._data, self._offsets = concat_text_bytes(texts)
        self._words = split_words(self._data, self._offsets, _SEPARATORS)
        self._size = len(texts)
        doc_indices = np.arange(self._size)
        self._end_marks = self._words.bounds[1:] + doc_indices
        self._index = FMIndex(
            np.insert(
                self._words.codes + self._size, self._words.bounds[1:], doc_indices
            )
        )

    def find(self, ngram_batches: Iterable[pa.RecordBatch]) -> dict:
        """Search for batches of (item_id, words) and return each document's `MATCHES_SCHEMA` columns."""
        # For each word, the exclusive end of the longest match that starts at it.
        match_ends = np.zeros(len(self._words.codes), np.int64)
        item_ids_by_doc = [set() for _ in range(self._size)]
        for batch in ngram_batches:
            self._search(batch, match_ends, item_ids_by_doc)
        is_matched = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
        return {
            "n_words": np.diff(self._words.bounds),
            "n_hit": np.diff(lengths_to_offsets(is_matched)[self._words.bounds]),
            "item_ids": pa.array(
                [sorted(item_ids - {None}) for item_ids in item_ids_by_doc],
                pa.list_(pa.string()),
            ),
            "spans": self._spans(is_matched),
        }

    def _search(
        self, ngrams: pa.RecordBatch, match_ends: np.ndarray, item_ids_by_doc: list[set]
    ) -> None:
        lengths = pc.list_value_length(ngrams["words"]).to_numpy()
        codes = pc.index_in(
            ngrams["words"].flatten().cast(pa.binary()), self._words.vocabulary
        )
        symbols = pc.fill_null(pc.add(codes, self._size), -1).to_numpy()
        first_rows, counts = self._index.search(symbols, lengths_to_offsets(lengths))
        matched = np.flatnonzero(counts)

        # Deduplicate so that an n-gram shared by several items is located only once.
        dedup_keys = (
            first_rows[matched] * (int(lengths.max(initial=0)) + 1) + lengths[matched]
        )
        _, unique_indices, inverse_indices = np.unique(
            dedup_keys, return_index=True, return_inverse=True
        )
        ngram_indices, rows = expand_ranges(
            first_rows[matched[unique_indices]], counts[matched[unique_indices]]
        )
        positions = self._index.locate(rows)
        doc_indices = np.searchsorted(self._end_marks, positions)
        starts = positions - doc_indices
        np.maximum.at(
            match_ends, starts, starts + lengths[matched[unique_indices]][ngram_indices]
        )

        item_ids_by_ngram = [set() for _ in unique_indices]
        for ngram_index, item_id in zip(
            inverse_indices.tolist(), ngrams["item_id"].take(matched).to_pylist()
        ):
            item_ids_by_ngram[ngram_index].add(item_id)
        for pair_key in np.unique(ngram_indices * self._size + doc_indices).tolist():
            ngram_index, doc_index = divmod(pair_key, self._size)
            item_ids_by_doc[doc_index] |= item_ids_by_ngram[ngram_index]

    def _spans(self, is_matched: np.ndarray) -> pa.Array:
        """Return each document's maximal runs of matched words, as code point offsets into its text."""
        continues_run = np.zeros(len(is_matched) + 1, bool)
        continues_run[1:-1] = is_matched[1:] & is_matched[:-1]
        continues_run[self._words.bounds] = False
        first_words = np.flatnonzero(is_matched & ~continues_run[:-1])
        last_words = np.flatnonzero(is_matched & ~continues_run[1:])
        doc_indices = np.searchsorted(self._words.bounds, first_words, "right") - 1
        continuation_bytes = np.flatnonzero(
            (np.frombuffer(self._data, np.uint8) & 0xC0) == 0x80
        )
        doc_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (
                self._offsets[doc_indices],
                self._words.starts[first_words],
                self._words.ends[last_words],
            )
        )
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return list_array(doc_indices, spans, self._size)


def strip_passages(texts: pa.Array, read_ngrams: NgramSource) -> dict:
    """Remove matched spans until none remain, and return the `CLEANED_TEXT_SCHEMA` columns.

    `rest` is the cleaned text, or null if nothing was removed; `emptied` is true if every word was removed.
    """
    cleaned_texts = [None] * len(texts)
    is_emptied = np.zeros(len(texts), bool)
    rows = np.arange(len(texts))
    while len(rows):
        matches = ShardIndex(texts).find(read_ngrams())
        contaminated = np.flatnonzero(matches["n_hit"])
        rows = rows[contaminated]
        is_emptied[rows] = (
            matches["n_hit"][contaminated] == matches["n_words"][contaminated]
        )
        for row, text, spans in zip(
            rows,
            texts.take(contaminated).to_pylist(),
            matches["spans"].take(contaminated).to_pylist(),
        ):
            boundaries = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(text),
            ]
            cleaned_texts[row] = "".join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            )
        texts = pa.array([cleaned_texts[row] for row in rows], pa.string())
    return {"rest": pa.array(cleaned_texts, pa.string()), "emptied": is_emptied}
