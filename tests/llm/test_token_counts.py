import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from laudaria.llm import queries
from laudaria.llm.tables import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from laudaria.llm.tokens.counting import TokenCounter, count_tokens, find_whole_tokens
from laudaria.llm.tokens.encoding import Encoder
from laudaria.llm.tokens.fragments import FragmentSplitter, FragmentCache
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\r\t.,!'<|>asdtL1Σéİ\u0301\u0338\u00a0\u2003\u3000\x85\x1c日🙂",
    "'re",
    "<|endoftext|>",
    "  ",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
    ).map("".join)
)


@cache
def tools(tokenizer_name):
    tokenizer_json = Path(resolve_tokenizer_path(tokenizer_name)).read_text("utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    return (
        reference_tokenizer,
        Encoder(tokenizer_json),
        TokenCounter(tokenizer_json, find_whole_tokens(reference_tokenizer)),
    )


def reference_token_ids(tokenizer_name, text):
    return tools(tokenizer_name)[0].encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_fragment_encoding_matches_full_text_ids_and_counts(name, texts):
    _, encoder, counter = tools(name)
    expected = [reference_token_ids(name, text) for text in texts]
    text_array = pa.array(texts, pa.string())
    token_ids, offsets = encoder.encode(text_array, end_id=7)
    assert [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == [[*ids, 7] for ids in expected]
    assert counter.count(text_array)["n_tokens"].tolist() == list(map(len, expected))


def test_fast_path_excludes_tokens_unreachable_by_bpe_merges():
    vocab = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocab, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    whole_tokens = find_whole_tokens(tokenizer)
    assert whole_tokens == set(vocab) - {"abc"}
    counts = TokenCounter(tokenizer.to_str(), whole_tokens).count(
        pa.array(["abc ab c"])
    )
    assert {column: values[0] for column, values in counts.items()} == {
        "n_tokens": 4,
        "n_whole": 2,
        "n_merged": 1,
    }


def test_text_is_not_split_for_unsupported_tokenizer_config():
    config = json.loads(tools(BYTE_TOKENIZER)[0].to_str())
    assert len(FragmentSplitter(json.dumps(config)).cut(pa.array(["one two."]))[0]) == 3
    config["pre_tokenizer"]["add_prefix_space"] = True
    assert len(FragmentSplitter(json.dumps(config)).cut(pa.array(["one two."]))[0]) == 1


def test_full_cache_evicts_entries_not_recently_used():
    cache_misses = []

    def compute(fragments):
        cache_misses.extend(fragments)
        return pa.array(
            [[int(fragment)] for fragment in fragments], pa.list_(pa.int32())
        )

    fragment_cache = FragmentCache(compute, capacity=8)
    for number in [*range(1, 30), 1]:
        results, indices = fragment_cache.look_up(
            pa.array([b"0", b"%d" % number, b"0"])
        )
        assert results.take(indices).to_pylist() == [[0], [number], [0]]
    assert (cache_misses.count("0"), cache_misses.count("1")) == (1, 2)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_counts_match_reference_tokenizer(spark, name):
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows()), resolve_tokenizer_path(name)
    )
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in make_edge_case_rows()
    ]
    assert collect_sorted_tuples(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == sort_rows(expected)


def test_empty_table(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        ).collect()
        == []
    )


def test_token_counts_query_matches_reference_on_sample(spark, sample_dir, sample_rows):
    expected_counts = [
        (doc_id, len(reference_token_ids(WORD_TOKENIZER, text)))
        for doc_id, text in sample_rows
    ]
    actual = collect_sorted_tuples(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert actual == sort_rows(
        (doc_id, n_tokens, n_tokens > 2048) for doc_id, n_tokens in expected_counts
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_european_letter_encoding_matches_reference_tokenizer(name):
    texts = [
        f"{letter} a{letter}b {letter}{letter}"
        for letter in map(chr, range(0x41, 0x500))
    ]
    token_ids, _ = tools(name)[1].encode(pa.array(texts), end_id=0)
    assert token_ids.tolist() == [
        token_id for text in texts for token_id in (*reference_token_ids(name, text), 0)
    ]
