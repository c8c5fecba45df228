import re
from collections import Counter
from random import Random

import pytest

from laudaria.llm import queries
from laudaria.llm.quality.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from laudaria.llm.quality.rules import (
    apply_labeling_rules,
    filter_by_rules,
    evaluate_rules,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    collect_sorted_tuples,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(doc_id, text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_edge_cases_match_brute_force(spark):
    rng = Random(4)
    half_repeated_text = " ".join(
        f"w{i}" for i in [*range(15), *range(15), *range(100, 130)]
    )
    # Enough distinct trigrams to cause 32-bit hash collisions.
    high_cardinality_text = " ".join(map(str, range(300_000)))
    rows = make_edge_case_rows() + [
        (1, "a a a"),
        (2, "a a a a"),
        (3, half_repeated_text),
        (4, half_repeated_text + " w0 w1 w2"),
        (5, high_cardinality_text),
    ]
    rows += [
        (10 + i, "".join(rng.choices("ab#  \n", k=rng.randint(0, 300))))
        for i in range(100)
    ]
    assert collect_sorted_tuples(
        evaluate_rules(make_documents_df(spark, rows)), *BASE_COLUMNS
    ) == sort_rows(reference_counts(*row) for row in rows)


def test_computes_additional_quality_signals(spark):
    (row,) = apply_labeling_rules(
        make_documents_df(spark, [(1, "The 12 | of é 3a a3 and… 🙂 WHAT?! the ##")])
    ).collect()
    assert (row.n_letterless_words, row.n_upper, row.n_symbol_runs) == (4, 5, 2)
    assert (row.n_non_letters, row.n_stop_words, row.n_sentence_ends) == (11, 2, 1)


def test_label_model_recovers_accuracies_without_labels():
    rng = Random(0)
    accuracy_on_good = (0.95, 0.8, 0.9, 0.6)
    accuracy_on_bad = (0.7, 0.9, 0.85, 0.55)

    def simulate_votes():
        true_label, accuracies = (
            (GOOD, accuracy_on_good) if rng.random() < 0.7 else (BAD, accuracy_on_bad)
        )
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        return tuple(ABSTAIN if rng.random() < 0.2 else vote for vote in votes)

    model = fit_label_model(Counter(simulate_votes() for _ in range(60_000)), 4)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good + model.accuracy_on_bad == pytest.approx(
        accuracy_on_good + accuracy_on_bad, abs=0.02
    )


def test_filter_tolerates_one_bad_vote_but_rejects_multiple(spark):
    rng = Random(6)
    clean_rows = [(i, generate_prose(rng, 150)) for i in range(150)]
    unpunctuated_rows = [
        (200 + i, re.sub("[.,]", "", generate_prose(rng, 300))) for i in range(5)
    ]
    low_quality_rows = [
        (300 + i, generate_prose(rng, 150).replace(" ", rng.choice(["### ", " | "])))
        for i in range(30)
    ]
    short_rows = [(400, None), (401, ""), (0, "too short"), (None, "too short")]
    expected_rows = [
        *clean_rows,
        *unpunctuated_rows,
        clean_rows[0],
        (None, generate_prose(rng, 99)),
    ]
    docs_df = make_documents_df(spark, expected_rows + low_quality_rows + short_rows)
    assert collect_sorted_tuples(
        apply_labeling_rules(docs_df).where("doc_id = 200"), "votes.sentences"
    ) == [(BAD,)]
    assert collect_sorted_tuples(
        filter_by_rules(docs_df), "*"
    ) == collect_sorted_tuples(make_documents_df(spark, expected_rows), "*")


def test_label_model_rejects_no_rows_from_clean_corpus(
    spark, sample_rows, sample_quality
):
    evaluated_df = evaluate_rules(
        make_documents_df(
            spark, [row for row in sample_rows if sample_quality.get(row[0]) == 1]
        )
    )
    assert evaluated_df.where("NOT base_failed AND NOT kept").count() == 0


def test_labeling_plan_has_no_python_udf_or_shuffle(spark, sample_dir, capsys):
    apply_labeling_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    ).explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)


def test_filter_plan_has_no_join_or_shuffle(spark, sample_dir, capsys):
    filter_by_rules(spark.read.parquet(f"{sample_dir}/documents.parquet")).explain()
    assert not re.search("Join|Exchange", capsys.readouterr().out)


def test_empty_table(spark):
    assert filter_by_rules(make_documents_df(spark, [])).collect() == []


def test_rules_query_matches_reference_and_labels_on_sample(
    spark, sample_dir, sample_rows, sample_quality
):
    evaluated_df = queries.rule_verdicts(spark, sample_dir)
    assert collect_sorted_tuples(evaluated_df, *BASE_COLUMNS) == sort_rows(
        reference_counts(*row) for row in sample_rows
    )
    assert evaluated_df.where("base_failed AND kept").count() == 0
    labeled_rows = [
        row
        for row in evaluated_df.collect()
        if row.doc_id in sample_quality and not row.base_failed
    ]
    assert sum(
        row.kept == sample_quality[row.doc_id] for row in labeled_rows
    ) >= 0.99 * len(labeled_rows)
