"""Exact token counting with a fast path that skips BPE merges for pre-tokens known to be a single token.

Vocabulary membership is not sufficient, because the merge rules may never produce an entry from its
own characters. Every entry is therefore encoded once before the job runs, and only entries that
encode to themselves use the fast path.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from laudaria.llm.support.arrays import lengths_to_offsets
from laudaria.llm.support.tasks import add_columns_from_text
from laudaria.llm.tokens.encoding import broadcast_tokenizer, load_tokenizer
from laudaria.llm.tokens.fragments import FragmentSplitter, FragmentCache

_COUNT_COLUMNS = ("n_tokens", "n_whole", "n_merged")


def find_whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that the tokenizer's model encodes as their own single vocabulary entry."""
    word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    tokenize = tokenizer.model.tokenize
    return frozenset(
        entry.removesuffix(word_suffix)
        for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items()
        if [token.id for token in tokenize(entry.removesuffix(word_suffix))]
        == [token_id]
    )


class TokenCounter:
    """Counts tokens in chunks of texts inside a task."""

    def __init__(self, tokenizer_json: str, whole_tokens: frozenset[str]):
        tokenizer = load_tokenizer(tokenizer_json)
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = re.compile(
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        self._whole = whole_tokens
        self._cutter = FragmentSplitter(tokenizer_json)
        self._memo = FragmentCache(self._count_fragments)

    def _count_fragments(self, fragments: list[str]) -> pa.ListArray:
        counts = map(
            self._count_one, fragments, self._cutter.plain_pre_tokens(fragments)
        )
        return pa.array(list(counts), pa.list_(pa.int32()))

    def _count_one(self, fragment: str, plain_pre_token: str) -> list[int]:
        pre_tokens, n_tokens = (
            ([plain_pre_token], 0) if plain_pre_token else self._split(fragment)
        )
        n_merged = 0
        for pre_token in pre_tokens:
            if pre_token in self._whole:
                n_tokens += 1
            else:
                n_tokens += len(self._merge(pre_token))
                n_merged += 1
        return [n_tokens, len(pre_tokens) - n_merged, n_merged]

    def _split(self, fragment: str) -> tuple[list[str], int]:
        """Return the fragment's pre-tokens and the number of added tokens it contains."""
        parts = self._added.split(fragment)
        return [
            pre_token
            for part in parts
            for pre_token, _ in self._pre_tokenize(self._normalize(part))
        ], len(parts) - 1

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Return per-text counts of tokens, fast-path pre-tokens and pre-tokens that required BPE merges."""
        fragments, bounds = self._cutter.cut(texts)
        distinct_counts, indices = self._memo.look_up(fragments)
        counts = distinct_counts.flatten().to_numpy().reshape(-1, len(_COUNT_COLUMNS)).T
        return {
            name: np.diff(lengths_to_offsets(values[indices])[bounds])
            for name, values in zip(_COUNT_COLUMNS, counts)
        }


@lru_cache(maxsize=1)
def _get_worker_counter(
    tokenizer_json: str, whole_tokens: frozenset[str]
) -> TokenCounter:
    return TokenCounter(tokenizer_json, whole_tokens)


def _validate_tokenizer(tokenizer: Tokenizer) -> None:
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None:
        raise ValueError(
            "The shortcut needs a tokenizer that splits texts into pre-tokens"
        )
    if any(
        token.single_word or token.lstrip or token.rstrip or token.normalized
        for token in added_tokens
    ):
        raise ValueError(
            "Added tokens must match literally, without stripping or normalizing"
        )


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens in each document's full text using a `tokenizers` JSON file, without a shuffle.

    Returns `doc_id`, `n_bytes` (UTF-8), `n_tokens`, and the number of pre-tokens that used the fast path
    (`n_whole`) or required BPE merges (`n_merged`). No BOS or EOS token is added; a special token's
    string inside a text counts as one token. All counts are zero for null or empty text, and rows are
    not deduplicated. Extra columns are ignored, and empty input returns no rows.
    """
    spark = docs_df.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    tokenizer = load_tokenizer(tokenizer_broadcast.value)
    _validate_tokenizer(tokenizer)
    whole_tokens_broadcast = spark.sparkContext.broadcast(find_whole_tokens(tokenizer))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counts_df = add_columns_from_text(
        docs_df.select("doc_id", n_bytes, "text"),
        "text",
        lambda texts: _get_worker_counter(
            tokenizer_broadcast.value, whole_tokens_broadcast.value
        ).count(texts),
        ", ".join(f"{name} long" for name in _COUNT_COLUMNS),
    )
    return counts_df.drop("text")
