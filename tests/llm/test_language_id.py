import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from laudaria.llm import queries
from laudaria.llm.language_id import (
    fit_language_centroids,
    identify_languages,
    spherical_k_means,
    compute_tfidf_vectors,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    collect_sorted_tuples,
)
from tests.support.compare import stored

# Synthetic languages; the first is written in two scripts with no syllables in common.
SYLLABLES = [("aa", "ka lo mi ren"), ("aa", "жа ко ли ну"), ("bb", "shu thy wex qua")]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (None, generate_prose(rng, 100, syllables), lang)
        for lang, syllables in SYLLABLES
        for _ in range(150)
    ]
    ignored_rows = [(1, None, "cc"), (2, "12 34", "cc"), (3, "words", None)]
    return fit_language_centroids(
        make_documents_df(spark, rows + rows[:5] + ignored_rows), sample_per_language=60
    )


def test_identifies_each_script_and_rejects_unknown_language(spark, model):
    assert model.languages == ("aa",) * 4 + ("bb",) * 4
    texts = [
        generate_prose(Random(9), 110, syllables)
        for _, syllables in [*SYLLABLES, ("", "πα ρο συ τε")]
    ]
    rows = (
        identify_languages(make_documents_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.lang for row in rows] == ["aa", "aa", "bb", "und"]
    assert min(row.score for row in rows[:3]) > 0.85 > rows[3].score
    assert rows[3].rejected and rows[3].nearest_lang in ("aa", "bb")


def test_nearest_language_is_undetermined_only_for_text_without_letters(spark, model):
    rows = identify_languages(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert sort_rows(
        (row.doc_id, row.nearest_lang == "und") for row in rows
    ) == sort_rows(expected)
    assert all(0 <= row.score <= 1 for row in rows)


def test_classification_uses_full_text(model):
    text = (
        generate_prose(Random(1), 2000, SYLLABLES[0][1])
        + " "
        + generate_prose(Random(1), 20_000, SYLLABLES[2][1])
    )
    assert model.classify(pa.array([text]))["nearest_lang"].to_pylist() == ["bb"]


def test_tfidf_vectors_ignore_case_and_punctuation(model):
    plain, noisy, empty = compute_tfidf_vectors(
        pa.array(["olá mundo", " OLÁ,,, 12 Mundo!!", None]), model.idf
    )
    assert plain @ noisy == pytest.approx(1) and not empty.any()


def test_duplicate_vectors_yield_single_centroid():
    assert spherical_k_means(np.array([[0.6, 0.8]] * 5, np.float32), 3).shape == (1, 2)


def test_empty_tables(spark, model):
    assert identify_languages(make_documents_df(spark, []), model).collect() == []
    untrained_model = fit_language_centroids(make_documents_df(spark, []))
    result_df = identify_languages(
        make_documents_df(spark, [(1, "words")]), untrained_model
    )
    assert collect_sorted_tuples(result_df, "nearest_lang", "score", "rejected") == [
        ("und", 0.0, True)
    ]


def test_held_out_accuracy_on_sample(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in stored(sample_dir, "documents")
    }
    rows = queries.languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in true_labels
    }
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        >= 0.98
    )
