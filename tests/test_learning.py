"""Tests for the ML jobs: held-out accuracy, determinism and absence of label leakage."""

from collections import defaultdict
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from laudaria.jobs.trial import evaluate_variants, build_default_variants
from laudaria.learning import predictions
from laudaria.learning.naive_bayes import NaiveBayes
from laudaria.queries import jobs, learning, statistics
from laudaria.sources.tables import read_table
from tests.support import plain_documents
from tests.support.compare import compute_roc_auc, assert_same_rows, stored
from tests.support.fakes import make_reports_df
from tests.support.plain_rules import ReferenceReport


def load_latest_reviews(data_dir):
    reviews = [
        row
        for row in stored(data_dir, "doctor_reviews")
        if row["birads_medico"] is not None
    ]
    reviews.sort(key=lambda row: (row["dt_revisao"], row["id_revisao"]))
    return {row["cd_atendimento"]: row for row in reviews}


def load_held_out_labels(data_dir):
    return {
        visit_id: review["birads_medico"]
        for visit_id, review in load_latest_reviews(data_dir).items()
        if review["dt_revisao"] >= learning.CUTOFF
    }


def test_classifier_returns_one_row_per_held_out_visit(spark, data_dir):
    visit_ids = {row["cd_atendimento"] for row in stored(data_dir, "processed_reports")}
    expected = [
        pair for pair in load_held_out_labels(data_dir).items() if pair[0] in visit_ids
    ]
    rows = learning.birads_classifier(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(row["birads_previsto"] is not None for row in rows)


def test_error_risk_uses_latest_successful_result_per_held_out_visit(spark, data_dir):
    def recency_key(row):
        document_json = row["laudo_estruturado"]
        return row["dt_processamento"], document_json is not None, document_json or ""

    results = [
        row
        for row in stored(data_dir, "processed_reports")
        if row["processamento_sucesso"]
    ]
    latest_by_visit = {
        row["cd_atendimento"]: row for row in sorted(results, key=recency_key)
    }
    expected = [
        (
            visit_id,
            plain_documents.birads(
                plain_documents.parse_row_document(latest_by_visit[visit_id])
            )
            != label,
        )
        for visit_id, label in load_held_out_labels(data_dir).items()
        if visit_id in latest_by_visit
    ]
    rows = learning.extraction_error_risk(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in rows], expected)
    assert all(0 <= row["risco"] <= 1 for row in rows)


def test_triage_scores_every_non_blank_report(spark, data_dir):
    scores = dict(learning.backlog_triage(spark, data_dir).collect())
    backlog = stored(data_dir, "report_backlog")
    assert len(scores) == len(backlog)
    score_by_text = {
        row["ds_laudo_medico"]: scores[row["cd_atendimento"]] for row in backlog
    }
    for row in backlog:
        score = scores[row["cd_atendimento"]]
        text = row["ds_laudo_medico"]
        assert score == score_by_text[text]
        assert 0 <= score <= 1 if (text or "").strip() else score is None


@pytest.mark.parametrize(("scale", "least"), [("sf0.01", 0.6), ("sf0.1", 0.8)])
def test_classifier_accuracy(spark, data_root, scale, least):
    rows = learning.birads_classifier(spark, f"{data_root}/{scale}").collect()
    assert fmean(label == predicted for _, label, predicted in rows) >= least


def test_error_risk_ranks_incorrect_extractions_first(spark, data_root):
    rows = learning.extraction_error_risk(spark, f"{data_root}/sf0.1").collect()
    assert compute_roc_auc([(risk, is_error) for _, is_error, risk in rows]) >= 0.7


def test_triage_ranks_suspicious_reports_first(spark, data_root):
    dataset_dir = f"{data_root}/sf0.01"
    scores = dict(learning.backlog_triage(spark, dataset_dir).collect())
    terms = stored(dataset_dir, "term_map")
    labeled_scores = [
        (scores[row["cd_atendimento"]], category in "45")
        for row in stored(dataset_dir, "report_backlog")
        if (
            category := ReferenceReport(row["ds_laudo_medico"], terms).birads()[
                "categoria_birads"
            ]
        )
    ]
    assert compute_roc_auc(labeled_scores) >= 0.9


@pytest.mark.parametrize(
    "predict", [predictions.predict_categories, predictions.predict_errors]
)
def test_predictions_are_independent_of_held_out_labels_and_partitioning(
    spark, data_root, predict
):
    results_df = read_table(spark, f"{data_root}/sf0.01", "processed_reports")
    reviews_df = read_table(spark, f"{data_root}/sf0.01", "doctor_reviews")
    label_col = F.col("birads_medico")
    is_held_out = (
        F.col("dt_revisao") >= F.lit(learning.CUTOFF)
    ) & label_col.isNotNull()
    relabeled_df = reviews_df.withColumn(
        "birads_medico", F.when(is_held_out, "6").otherwise(label_col)
    )

    baseline_rows = predict(results_df, reviews_df, learning.CUTOFF).collect()
    perturbed_rows = predict(
        results_df.repartition(7), relabeled_df, learning.CUTOFF
    ).collect()

    assert {row[0]: row[2] for row in baseline_rows} == {
        row[0]: row[2] for row in perturbed_rows
    }


def test_model_fit_on_empty_training_set_predicts_null(spark):
    df = spark.createDataFrame([(["a"], "x")], "words array<string>, label string")
    words_col = F.col("words")
    model = NaiveBayes.fit(df.limit(0), words_col, F.col("label"))
    assert df.select(
        model.predict(words_col), model.probability(words_col, "x")
    ).first() == (None, 0.0)


def test_rules_agreement(spark, data_dir):
    text_by_visit = {}
    for row in stored(data_dir, "processed_reports"):
        visit_id = row["cd_atendimento"]
        text_by_visit[visit_id] = max(
            text_by_visit.get(visit_id, ""), row["ds_laudo_medico"] or ""
        )
    matches_by_origin = {}
    for visit_id, review in load_latest_reviews(data_dir).items():
        if visit_id in text_by_visit:
            category, origin = (
                ReferenceReport(text_by_visit[visit_id], stored(data_dir, "term_map"))
                .birads()
                .values()
            )
            matches_by_origin.setdefault(origin, []).append(
                category == review["birads_medico"]
            )
    expected = [
        (origin, len(matches), fmean(matches))
        for origin, matches in matches_by_origin.items()
    ]
    rows = statistics.rules_agreement(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)


def test_trial_without_service_scores_each_model_on_its_first_responses(
    spark, data_dir
):
    results = stored(data_dir, "processed_reports")
    latest_reviews = load_latest_reviews(data_dir)
    sorted_results = sorted(results, key=lambda row: row["ds_laudo_medico"] or "")
    text_by_visit = {
        row["cd_atendimento"]: row["ds_laudo_medico"] or "" for row in sorted_results
    }
    eval_visits = {
        visit_id
        for visit_id in latest_reviews
        if text_by_visit.get(visit_id, "").strip()
    }

    scores = jobs.prompt_variant_trial(spark, data_dir).collect()

    assert len(scores) == (
        len(stored(data_dir, "model_endpoints")) if eval_visits else 0
    )
    for score in scores:
        runs_by_visit = defaultdict(lambda: defaultdict(set))
        for row in results:
            if (
                row["modelo_llm"] == score["variante"]
                and (visit_id := row["cd_atendimento"]) in eval_visits
            ):
                document = (
                    plain_documents.parse_row_document(row)
                    if row["processamento_sucesso"]
                    else {}
                )
                is_correct = (
                    plain_documents.birads(document)
                    == latest_reviews[visit_id]["birads_medico"]
                )
                is_parse_error = (row["erro_processamento"] or "").startswith(
                    ("JSON não", "JSONDecodeError")
                )
                has_response = row["processamento_sucesso"] or is_parse_error
                runs_by_visit[visit_id][row["dt_processamento"]].add(
                    (has_response, is_correct)
                )
        # Any row in a visit's earliest run may count as its first response, so assert bounds.
        first_runs = [
            runs_by_time[min(runs_by_time)] for runs_by_time in runs_by_visit.values()
        ]
        min_counts, max_counts = (
            [sum(flags) for flags in zip(*map(agg, first_runs))] for agg in (min, max)
        )
        assert (score["laudos"], score["reproduzido"]) == (len(eval_visits), True)
        assert score["cobertura"] == pytest.approx(score["pares"] / len(eval_visits))
        assert min_counts[0] <= score["pares"] <= max_counts[0]
        assert (
            min_counts[1] <= round(score["acuracia"] * score["pares"]) <= max_counts[1]
        )


def test_trial_evaluates_every_variant_on_reviewed_reports(spark, service, small):
    # The reports and reviews are synthetic; the last report has no review.
    reports_df = make_reports_df(spark, "4", "1", "falha em modelo-rapido", "5")
    review_rows = [
        (i, f"00{i}", learning.CUTOFF, label) for i, label in enumerate("413")
    ]
    reviews_df = spark.createDataFrame(
        review_rows,
        "id_revisao long, cd_atendimento string, dt_revisao timestamp, birads_medico string",
    )
    variants = build_default_variants(list(small.endpoints().values())[:2])

    scores = evaluate_variants(
        reports_df, reviews_df, service.model(), variants
    ).collect()

    requests = service.requests()
    assert (
        len({(r["model"], r["temperature"], str(r["messages"])) for r in requests})
        == 18
    )
    assert len(requests) == 18
    # Raising on the hard report must not improve a model's accuracy, and ranks it below the one that responded.
    assert {(row["laudos"], row["pares"], row["acuracia"]) for row in scores} == {
        (3, 2, 1.0)
    }
    ranking = [(row["variante"].partition(",")[0], row["cobertura"]) for row in scores]
    assert (
        ranking
        == [("modelo-grande", 1)] * 3 + [("modelo-rapido", pytest.approx(2 / 3))] * 3
    )
