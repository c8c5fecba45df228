import math
import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from laudaria.llm import queries
from laudaria.llm.quality import kneser_ney, perplexity
from laudaria.llm.quality.count_blocks import (
    partition_by_shard,
    pack_table,
    sort_rows,
    sum_by_key,
    unpack_table,
)
from laudaria.llm.quality.kneser_ney import score_perplexity, train_language_model
from laudaria.llm.quality.perplexity import (
    filter_by_perplexity,
    evaluate_perplexity,
    compute_language_quantiles,
)
from laudaria.llm.quality.trigrams import LookupTable, KeyIndex
from laudaria.llm.support.arrays import stable_argsort
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
    collect_sorted_tuples,
)

EDGE, UNKNOWN = "(edge)", "(unknown)"


def split_words(text):
    return re.findall(r'[^ \t-\r.,;:"()]+', (text or "").encode().lower().decode())


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney, using the recursive definition."""

    def __init__(self, texts):
        word_counts = Counter(word for text in texts for word in split_words(text))
        self.known = {word for word, count in word_counts.items() if count > 1}
        self.unknown_types = len(word_counts) - len(self.known)
        ngram_counts = Counter(
            ngram
            for text in texts
            if split_words(text)
            for ngram in self.trigrams(text)
        )
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(ngram_counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)
        self.masses = {
            context: (
                sum(next_word_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in next_word_counts.values()
                ),
            )
            for context, next_word_counts in self.followers.items()
        }

    def trigrams(self, text):
        words = [
            EDGE,
            EDGE,
            *(word if word in self.known else UNKNOWN for word in split_words(text)),
            EDGE,
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 2)
        )
        if ngram[:-1] not in self.masses:
            return lower_order_prob
        (total, discount_mass), count = self.masses[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        probabilities = (
            self.probability(ngram)
            / (self.unknown_types if ngram[-1] == UNKNOWN else 1)
            for ngram in ngrams
        )
        return (
            math.exp(-sum(map(math.log, probabilities)) / len(ngrams))
            if split_words(text)
            else None
        )


@given(
    st.lists(
        st.tuples(st.integers(-(2**40), 2**62), st.integers(0, 300), st.just(0)),
        max_size=50,
    )
)
def test_pack_unpack_round_trip(rows):
    table = np.array(rows, np.int64).reshape(-1, 3).T
    assert unpack_table(pack_table(table)).tolist() == table.tolist()


@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**21, 2**31 - 1])] * 3), max_size=50)
)
def test_trigram_keys_with_large_ids_do_not_collide(rows):
    table = np.array([(*row, 1) for row in rows], np.int64).reshape(-1, 4).T
    assert sum_by_key(table, 3).T.tolist() == [
        [*row, count] for row, count in sorted(Counter(rows).items())
    ]


@given(
    st.lists(
        st.tuples(
            st.integers(0, 3), st.integers(-(2**40), 2**62), st.integers(0, 70_000)
        ),
        max_size=50,
    )
)
def test_partition_by_shard_routes_rows_and_preserves_order(rows):
    table = np.array(rows, np.int64).reshape(-1, 3).T
    rows_by_shard = {
        shard: unpack_table(payload).T.tolist()
        for shard, payload in partition_by_shard(table, table[0])
    }
    assert rows_by_shard == {
        shard: [list(row) for row in rows if row[0] == shard] for shard, *_ in rows
    }


@given(
    st.dictionaries(st.integers(0, 2**62), st.integers(1, 99)),
    st.lists(st.integers(0, 2**62)),
)
def test_lookup_table_returns_stored_value_or_zero(entries, extra_keys):
    keys, values, query_keys = (
        np.array(list(items), np.int64)
        for items in (entries, entries.values(), [*extra_keys, *entries])
    )
    assert LookupTable(keys, values)(query_keys).tolist() == [
        entries.get(key, 0) for key in query_keys.tolist()
    ]


def test_key_index_maps_duplicate_keys_to_same_position():
    keys = np.random.default_rng(1).integers(0, 50_000, 65_535) * 2
    key_index = KeyIndex(keys)
    assert keys[key_index.numbers - 1].tolist() == keys.tolist()
    assert len(set(key_index.numbers)) == len(set(keys))
    assert key_index(keys).tolist() == key_index.numbers.tolist()
    assert not key_index(keys + 1).any()


@given(
    st.lists(st.sampled_from([0, 1, 255, 256, 2**16 - 1, 2**16, 2**62]), max_size=50)
)
def test_stable_argsort_handles_small_and_large_keys(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([0, 1, 2**21 - 1, 2**21, 2**31 - 1])] * 3),
        max_size=50,
    )
)
def test_sort_rows_preserves_rows_regardless_of_bit_width(rows):
    actual = list(zip(*sort_rows(np.array(rows, np.int64).reshape(-1, 3).T, 2)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in rows)
    assert sorted(actual) == sorted(rows)


@given(
    st.lists(
        st.lists(st.tuples(st.integers(-(2**40), 2**62), st.integers(0, 300))),
        min_size=1,
        max_size=4,
    )
)
def test_unpack_table_concatenates_blocks(blocks):
    payloads = [
        pack_table(np.array(rows, np.int64).reshape(-1, 2).T) for rows in blocks
    ]
    assert unpack_table(*payloads).T.tolist() == [
        list(row) for rows in blocks for row in rows
    ]


def test_sharded_scores_match_reference_model(spark, sample_rows, monkeypatch):
    trusted_rows = [*sample_rows[:150], (1, None), (2, "")]
    reference_model = ReferenceKneserNeyModel([text for _, text in trusted_rows])
    for context in [(EDGE, EDGE), ("of", "the"), ("the", UNKNOWN)]:
        total_probability = sum(
            reference_model.probability((*context, word))
            for word in [*reference_model.known, EDGE, UNKNOWN]
        )
        assert total_probability == pytest.approx(1)

    monkeypatch.setattr(kneser_ney, "_REQUESTS_PER_TASK", 2000)
    texts = [text for _, text in make_edge_case_rows() + sample_rows[130:250]]
    model = train_language_model(
        make_documents_df(spark, trusted_rows), shard_trigrams=9000
    )
    scored_rows = (
        score_perplexity(
            make_documents_df(spark, list(enumerate(texts))), model, waves=3
        )
        .orderBy("doc_id")
        .collect()
    )
    assert model.shards > 4
    assert [row.n_words for row in scored_rows] == [
        len(split_words(text)) for text in texts
    ]
    expected = [
        value and pytest.approx(value, rel=1e-4)
        for value in map(reference_model.perplexity, texts)
    ]
    assert [row.perplexity for row in scored_rows] == expected


def test_vocabulary_has_no_size_or_word_length_limit(spark):
    # Synthetic vocabulary.
    texts = [
        " ".join(f"w{start + n}" for n in range(1000))
        for start in range(0, 300_000, 1000)
    ] + ["x" * 100]
    model = train_language_model(
        make_documents_df(spark, list(enumerate([*texts, *texts, "once"])))
    )
    eval_texts = [texts[-2], texts[-2].replace("w", "z"), "x" * 100, "y" * 100]
    scored_df = score_perplexity(
        make_documents_df(spark, list(enumerate(eval_texts))), model, waves=1
    )
    seen, unseen, long_seen, long_unseen = (
        row.perplexity for row in scored_df.orderBy("doc_id").collect()
    )
    assert seen < 2 and unseen > 1000
    assert long_seen < long_unseen
    assert (model.vocabulary.size, model.vocabulary.unknown_types) == (300_001, 1)


def test_computes_quantiles_per_language(spark):
    rows = [
        (lang, float(scale * n))
        for lang, scale in (("a", 1), (None, 9))
        for n in range(1, 101)
    ]
    scored_df = spark.createDataFrame(
        [*rows, ("a", None), ("b", 5.0), ("b", 5.0)], "lang string, perplexity double"
    )
    actual = {
        row.lang: row.quantile
        for row in compute_language_quantiles(scored_df, 0.9).collect()
    }
    assert actual == pytest.approx({"a": 90, None: 810, "b": 5}, rel=1.1e-3)


def test_rejects_text_slightly_above_quantile_threshold(spark):
    rng = Random(5)
    trusted_df = make_documents_df(
        spark, [(i, f"{generate_prose(rng, 200)} rare{i}") for i in range(300)]
    )
    # Synthetic inputs: clean prose, and the same prose with a few noise words appended.
    clean_text = generate_prose(rng, 200)
    noisy_text = clean_text + "".join(f" zq{i}" for i in range(12))
    clean_row, noisy_row = (
        evaluate_perplexity(
            make_documents_df(spark, [(1, clean_text), (2, noisy_text)]), trusted_df
        )
        .orderBy("doc_id")
        .collect()
    )
    assert noisy_row.perplexity < 2 * clean_row.perplexity
    assert clean_row.kept and not noisy_row.kept


def test_filter_by_perplexity_handles_edge_cases(spark):
    rng = Random(8)
    trusted_df = make_documents_df(
        spark, [(i, f"{generate_prose(rng, 200)} rare{i}") for i in range(300)]
    )
    clean_text = generate_prose(rng, 200)
    noise = " ".join(f"zq{i}" for i in range(80))
    expected_rows = [
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, clean_text, None),
        (3, noise, "xx"),
        (4, generate_prose(rng, 30_000)),
    ]
    rejected_rows = [
        (1, noise),
        (None, noise),
        (3, noise),
        (5, noise, None),
        (6, None),
        (7, "", None),
        (8, " . ", "xx"),
    ]
    filtered_df = filter_by_perplexity(
        make_documents_df(spark, expected_rows + rejected_rows), trusted_df
    )
    assert collect_sorted_tuples(filtered_df, "*") == collect_sorted_tuples(
        make_documents_df(spark, expected_rows), "*"
    )


def test_low_resource_languages_get_separate_thresholds(spark):
    rng = Random(4)
    # Synthetic languages.
    languages = {
        "en": (200, "ka lo mi ren"),
        "aa": (12, "pu ve do xi na"),
        "bb": (1, "gor ith ul em"),
    }
    rows = [
        (0, generate_prose(rng, 100, syllables), lang)
        for lang, (n_docs, syllables) in languages.items()
        for _ in range(n_docs)
    ]
    trusted_df = make_documents_df(spark, rows)
    evaluated_rows = evaluate_perplexity(trusted_df, trusted_df).collect()
    for lang in languages:
        lang_rows = [row for row in evaluated_rows if row.lang == lang]
        expected = np.quantile(
            [row.perplexity for row in lang_rows], 0.99, method="inverted_cdf"
        )
        assert [row.threshold for row in lang_rows] == pytest.approx(
            [expected] * len(lang_rows), rel=1.1e-3
        )


def test_trusted_documents_are_scored_once_and_contribute_to_threshold(
    spark, monkeypatch
):
    rng, scored_dfs = Random(6), []
    rows = [(i, generate_prose(rng, 60)) for i in range(12)]

    def score_and_record(*args):
        scored_dfs.append(score_perplexity(*args))
        return scored_dfs[-1]

    monkeypatch.setattr(perplexity, "score_perplexity", score_and_record)
    evaluated_rows = evaluate_perplexity(
        make_documents_df(spark, rows[:8]), make_documents_df(spark, rows), quantile=0.5
    ).collect()

    scores = sorted(
        row.perplexity for fold_df in scored_dfs for row in fold_df.collect()
    )
    assert len(scores) == 12
    assert [row.threshold for row in evaluated_rows] == pytest.approx(
        [scores[5]] * 8, rel=1.1e-3
    )


def test_trusted_texts_are_scanned_once_to_train_all_models(spark, monkeypatch):
    rng = Random(7)
    texts_read = spark.sparkContext.accumulator(0)
    rows = [(i, generate_prose(rng, 60)) for i in range(20)]
    docs_df = make_documents_df(spark, rows)
    trusted_df = make_documents_df(spark, rows[:12])
    original_map_in_arrow = type(docs_df).mapInArrow

    def count_text_rows(batches):
        for batch in batches:
            texts_read.add(len(batch) if "text" in batch.schema.names else 0)
            yield batch

    def instrumented_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(count_text_rows(batches)), schema
        )

    monkeypatch.setattr(type(docs_df), "mapInArrow", instrumented_map_in_arrow)
    assert (
        evaluate_perplexity(docs_df, trusted_df).filter("perplexity > 1").count() == 20
    )
    assert texts_read.value == 20 + 12


def test_empty_tables(spark):
    empty_df = make_documents_df(spark, [])
    assert filter_by_perplexity(empty_df, empty_df).collect() == []
    evaluated_df = evaluate_perplexity(
        make_documents_df(spark, [(1, "some words"), (2, None)]), empty_df
    )
    assert collect_sorted_tuples(evaluated_df, "doc_id", "threshold", "kept") == [
        (1, None, True),
        (2, None, False),
    ]


def test_perplexity_query_agrees_with_quality_labels(spark, sample_dir, sample_quality):
    rows = queries.perplexity_verdicts(spark, sample_dir).collect()
    kept_by_label = {
        label: [row.kept for row in rows if sample_quality.get(row.doc_id) == label]
        for label in (0, 1)
    }
    assert np.mean(kept_by_label[1]) >= 0.99
    assert np.mean(kept_by_label[0]) <= 0.3
