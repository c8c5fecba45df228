import re
from collections import defaultdict
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from laudaria.llm import queries
from laudaria.llm.decontamination import passages
from laudaria.llm.decontamination.fm_index import FMIndex, suffix_array
from laudaria.llm.decontamination.passages import find_passages, remove_passages
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.support.compare import stored

TWELVE_WORDS = "a b c d e f g h i j k l"


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, items, ngram_size=10):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, 3), min_size=4, max_size=150),
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_all_occurrences(text, pattern):
    symbols = [*text, 3, 0]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )
    index = FMIndex(np.array(symbols), sample_rate=5)
    (range_start,), (count,) = index.search(
        np.array(pattern), np.array([0, len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(range_start, range_start + count))) == expected


@pytest.mark.parametrize("broadcast_bytes", [passages.BROADCAST_BYTES, 0])
def test_edge_case_rows_match_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(passages, "BROADCAST_BYTES", broadcast_bytes)
    rng = Random(5)

    def generate_text(max_words):
        return "".join(
            rng.choice("aAbé") + rng.choice(" ,\n_")
            for _ in range(rng.randint(0, max_words))
        )

    rows = make_edge_case_rows() + [
        (doc_id, generate_text(60)) for doc_id in range(200)
    ]
    items = [(item_id, f"{generate_text(9)} a b") for item_id in range(12)]
    items += [
        (20, None),
        (21, "..."),
        (None, "two WORDS"),
        (9, "one"),
        (100, "one"),
        (22, rows[13][1][500:900]),
    ]
    matches_df = find_passages(
        make_documents_df(spark, rows),
        make_benchmark_df(spark, items),
        window=5,
        shard_bytes=2000,
    )
    assert collect_sorted_tuples(
        matches_df, "doc_id", "n_words", "n_hit", "item_ids"
    ) == sort_rows(brute_force_contamination(rows, items, 5))


def test_spans_are_merged_and_do_not_cross_documents(spark):
    rows = [
        (1, f"né 🙂 {TWELVE_WORDS.upper()}! then {TWELVE_WORDS}"),
        (2, TWELVE_WORDS),
        (3, "a b c d e"),
        (4, "f g h i j"),
    ]
    matches_df = find_passages(
        make_documents_df(spark, rows, 1).sortWithinPartitions("doc_id"),
        make_benchmark_df(spark, [(1, TWELVE_WORDS)]),
    )
    spans = {row.doc_id: list(map(tuple, row.spans)) for row in matches_df.collect()}
    assert spans == {1: [(5, 28), (35, 58)], 2: [(0, 23)], 3: [], 4: []}


def test_removes_contaminated_passages_and_preserves_other_text(spark):
    contaminated_rows = [
        (1, f"Avant é: {TWELVE_WORDS}. Après"),
        (2, f"({TWELVE_WORDS})"),
        (3, f"a b c d e {TWELVE_WORDS} f g h i j"),
    ]
    docs_df = make_documents_df(spark, make_edge_case_rows() + contaminated_rows)
    cleaned_df = remove_passages(docs_df, make_benchmark_df(spark, [(1, TWELVE_WORDS)]))
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(cleaned_df, "*") == collect_sorted_tuples(
        make_documents_df(spark, [*make_edge_case_rows(), (1, "Avant é: . Après")]), "*"
    )


def test_handles_empty_tables(spark):
    assert (
        remove_passages(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, TWELVE_WORDS)])
        ).collect()
        == []
    )
    matches_df = find_passages(
        make_documents_df(spark, [(1, TWELVE_WORDS)]), make_benchmark_df(spark, [])
    )
    assert collect_sorted_tuples(matches_df, "n_words", "n_hit") == [(12, 0)]


def test_contamination_query_matches_brute_force_on_sample_data(
    spark, sample_dir, sample_rows
):
    items = [(row["item_id"], row["text"]) for row in stored(sample_dir, "benchmark")]
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, item_ids in brute_force_contamination(
            sample_rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted_tuples(
        queries.contamination(spark, sample_dir), "*"
    ) == sort_rows(expected)
