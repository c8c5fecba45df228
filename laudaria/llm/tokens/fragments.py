"""Split texts at boundaries no token can span, so each distinct fragment is tokenized once.

Natural text is repetitive, so a worker that caches fragments sends only a few percent of them to
the tokenizer. The split points are known to be safe for the two common byte-pair encoding (BPE)
configurations; texts are left unsplit for any other tokenizer.
"""

import json
import re
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from laudaria.llm.support.arrays import binary_array, concat_text_bytes

# The split pattern of word-level BPE tokenizers, and the normalizers used with it.
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_GRAPHIC_ASCII_BYTES = bytes(range(0x21, 0x7F))
# UTF-8 lead bytes that never start a whitespace character. C2 and E1-E3 are excluded because they can.
_NON_WHITESPACE_LEAD_BYTES = (
    _GRAPHIC_ASCII_BYTES + bytes(range(0xC3, 0xE1)) + bytes(range(0xE4, 0xF5))
)

# A word of Latin or Cyrillic letters that each remain a single letter after NFC normalization or lowercasing.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-žЀ-џ]+")
# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points from U+0100 up.
_BYTE_LEVEL_CODE_POINTS = {
    byte: 256 + n for n, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}

_MAX_CACHED_FRAGMENTS = 1_000_000
_MAX_CACHED_FRAGMENT_LENGTH = 48
_FRAGMENTS_PER_CALL = 2_000


class FragmentSplitter:
    """Splits texts at positions that are always pre-token boundaries for the given tokenizer.

    These are before the last space in a whitespace run, between a word and trailing punctuation, and
    before a line break.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        # Adjacent (left, right) byte classes that mark a boundary. Each pair gets one bit in both lookup tables.
        pairs = [
            (
                b" ",
                _NON_WHITESPACE_LEAD_BYTES.translate(
                    None, bytes(token[0] for token in added_tokens)
                ),
            ),
            ((string.ascii_letters + string.digits).encode(), b".,;:!?"),
            (_GRAPHIC_ASCII_BYTES, b"\r\n"),
        ]
        self._left, self._right = (
            bytes(
                sum((byte in pair[side]) << bit for bit, pair in enumerate(pairs))
                for byte in range(256)
            )
            for side in (0, 1)
        )
        self._is_safe = _is_supported_config(config) and not any(
            b" " in token or self._cuts(token).any() for token in added_tokens
        )
        self._reads_words = self._is_safe and not any(
            _PLAIN_WORD.fullmatch(token.decode()) for token in added_tokens
        )
        self._drops_spaces = _WORD_SPLIT in _get_component_steps(
            config["pre_tokenizer"]
        )
        self._lowers = {"type": "Lowercase"} in _get_component_steps(
            config["normalizer"]
        )

    def _cuts(self, data: bytes) -> np.ndarray:
        left, right = (
            np.frombuffer(data.translate(table), np.uint8)
            for table in (self._left, self._right)
        )
        pair_bits = left[:-1] & right[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = pair_bits > 1
        is_boundary[:-2] |= pair_bits == 1
        return is_boundary

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all fragments in order and the per-text offsets into them. Null texts have no fragments."""
        data, text_offsets = concat_text_bytes(texts)
        is_boundary = (
            self._cuts(data) if self._is_safe else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(data, boundaries), np.searchsorted(boundaries, text_offsets)

    def plain_pre_tokens(self, fragments: list[str]) -> list[str]:
        """Return the single pre-token of each plain-word fragment, and "" for all other fragments.

        This lets most fragments skip the library's normalizer and pre-tokenizer, which cost more than
        the BPE merges.
        """
        words = "\0".join(
            text if self._reads_words and _PLAIN_WORD.fullmatch(text) else ""
            for text in fragments
        )
        words = words.replace(" ", "") if self._drops_spaces else words
        words = words.lower() if self._lowers else words
        return (
            words.encode()
            .decode("latin-1")
            .translate(_BYTE_LEVEL_CODE_POINTS)
            .split(chr(_BYTE_LEVEL_CODE_POINTS[0]))
        )


def _get_component_steps(component: dict | None) -> list[dict]:
    return (
        component.get("normalizers", component.get("pretokenizers", [component]))
        if component
        else []
    )


def _is_supported_config(config: dict) -> bool:
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    if any(token[flag] for token in config["added_tokens"] for flag in flags):
        return False
    normalizers = _get_component_steps(config["normalizer"])
    match _get_component_steps(config["pre_tokenizer"]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [split, {"type": "ByteLevel", "add_prefix_space": False}]:
            return split == _WORD_SPLIT and all(
                step in _WORD_NORMALIZERS for step in normalizers
            )
    return False


class FragmentCache:
    """A bounded LRU cache of the integer list that `compute_fn` returns for each fragment."""

    def __init__(
        self,
        compute_fn: Callable[[list[str]], pa.ListArray],
        capacity: int = _MAX_CACHED_FRAGMENTS,
    ):
        self._compute = compute_fn
        self._capacity = capacity
        self._fragments = pa.array([], pa.binary())
        self._results = pa.array([], pa.list_(pa.int32()))
        self._idle = np.zeros(0, np.int32)

    def look_up(self, fragments: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return the results for the distinct fragments and each input fragment's index into them."""
        encoded = fragments.dictionary_encode()
        # Probe the small batch dictionary with the cached keys to avoid building a hash table of the large cache.
        dictionary_indices = pc.fill_null(
            pc.index_in(self._fragments, encoded.dictionary), -1
        ).to_numpy()
        hits = np.flatnonzero(dictionary_indices >= 0)
        result_indices = np.full(len(encoded.dictionary), -1)
        result_indices[dictionary_indices[hits]] = np.arange(len(hits))
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = len(hits) + np.arange(len(misses))

        new_fragments = encoded.dictionary.take(misses)
        texts = new_fragments.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        batch_starts = range(0, len(texts), _FRAGMENTS_PER_CALL)
        computed = [
            self._compute(texts[start : start + _FRAGMENTS_PER_CALL])
            for start in batch_starts
        ]
        results = pa.concat_arrays([self._results.take(hits), *computed])
        self._idle += 1
        self._idle[hits] = 0
        self._remember(new_fragments, results[len(hits) :])
        return results, result_indices[encoded.indices.to_numpy()]

    def _remember(self, fragments: pa.Array, results: pa.ListArray) -> None:
        cacheable = np.flatnonzero(
            pc.binary_length(fragments).to_numpy() <= _MAX_CACHED_FRAGMENT_LENGTH
        )
        self._fragments = pa.concat_arrays([self._fragments, fragments.take(cacheable)])
        self._results = pa.concat_arrays([self._results, results.take(cacheable)])
        self._idle = np.concatenate([self._idle, np.zeros(len(cacheable), np.int32)])
        if len(self._idle) > self._capacity:
            recent = np.sort(
                np.argsort(self._idle, kind="stable")[: 3 * self._capacity // 4]
            )
            self._fragments, self._results = self._fragments.take(
                recent
            ), self._results.take(recent)
            self._idle = self._idle[recent]
