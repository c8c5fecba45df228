"""Test the ingestion, structuring and estimation queries against plain Python reference implementations."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from laudaria.queries import inputs, jobs, streams
from laudaria.sources.tables import EXPORT_COLUMNS
from tests.support import plain_csv, plain_documents
from tests.support.compare import assert_same_rows, collect_dicts, stored


def drop_run_time(df):
    rows = collect_dicts(df, "laudo_estruturado")
    run_times = {row.pop("dt_processamento") for row in rows}
    assert len(run_times) <= 1 and None not in run_times
    return rows


def test_csv_ingest(spark, data_dir):
    expected = plain_csv.read_accepted_records(stored(data_dir, "report_files"))
    assert_same_rows(collect_dicts(jobs.csv_ingest(spark, data_dir)), expected)


def test_csv_file_audit(spark, data_dir):
    expected = []
    for file in stored(data_dir, "report_files"):
        missing_columns, accepted_rows, rejected_count = plain_csv.read_export(
            file["conteudo"]
        )
        blank_count = sum(
            not (row["ds_laudo_medico"] or "").strip() for row in accepted_rows
        )
        counts = (
            (None, None, None)
            if missing_columns
            else (len(accepted_rows), rejected_count, blank_count)
        )
        expected.append(
            (file["id_arquivo"], not missing_columns, missing_columns, *counts)
        )
    assert_same_rows(inputs.csv_file_audit(spark, data_dir).collect(), expected)


def test_structure_csv_files(spark, data_dir):
    records = plain_csv.read_accepted_records(stored(data_dir, "report_files"))
    outcomes = plain_documents.expected_outcomes(
        records, stored(data_dir, "model_replies")
    )
    expected = [
        outcome | {"id_arquivo": record["id_arquivo"]}
        for record, outcome in zip(records, outcomes)
    ]
    assert_same_rows(drop_run_time(jobs.structure_csv_files(spark, data_dir)), expected)


def test_structure_reports(spark, data_dir):
    reports = stored(data_dir, "reports")
    outcomes = plain_documents.expected_outcomes(
        reports, stored(data_dir, "model_replies")
    )
    expected = [
        outcome | {name: report[name] for name in ("ds_laudo_medico", "dt_recebimento")}
        for report, outcome in zip(reports, outcomes)
    ]
    assert_same_rows(drop_run_time(jobs.structure_reports(spark, data_dir)), expected)


def test_chunked_run(spark, data_dir):
    reports = stored(data_dir, "reports")
    outcomes = plain_documents.expected_outcomes(
        reports, stored(data_dir, "model_replies")
    )
    result_df = streams.chunked_run(spark, data_dir)
    actual_df = result_df.drop("dt_processamento")
    expected = [
        {name: (report | outcome)[name] for name in actual_df.columns}
        for report, outcome in zip(reports, outcomes)
    ]
    assert_same_rows(collect_dicts(actual_df), expected)
    assert not reports or result_df.select("dt_processamento").distinct().count() >= 3


def test_structure_distinct_texts(spark, data_dir):
    reports = stored(data_dir, "reports")
    report_outcomes = list(
        zip(
            reports,
            plain_documents.expected_outcomes(
                reports, stored(data_dir, "model_replies")
            ),
        )
    )
    by_id_desc = sorted(
        report_outcomes, key=lambda pair: pair[0]["cd_atendimento"], reverse=True
    )
    outcome_by_text = {
        report["ds_laudo_medico"]: result
        for report, result in by_id_desc
        if result["processamento_sucesso"]
    }
    expected = []
    for report, outcome in report_outcomes:
        text = report["ds_laudo_medico"]
        visit_key = {"cd_atendimento": report["cd_atendimento"]}
        outcome = outcome_by_text.get(text, outcome)
        document = outcome["laudo_estruturado"]
        expected.append(
            outcome
            | visit_key
            | {
                "ds_laudo_medico": text,
                "laudo_estruturado": document and document | visit_key,
            }
        )
    assert_same_rows(
        drop_run_time(jobs.structure_distinct_texts(spark, data_dir)), expected
    )


def test_extraction_without_service_validates_replayed_responses(spark, data_dir):
    fields = stored(data_dir, "template_fields")
    expected = []
    reports = stored(data_dir, "reports")
    calls = stored(data_dir, "model_replies")
    for outcome in plain_documents.expected_outcomes(reports, calls):
        confidence, has_errors = None, True
        if document := outcome["laudo_estruturado"]:
            confidence = float(plain_documents.mean_confidence(document))
            checks = (
                plain_documents.template_violations,
                plain_documents.inconsistencies,
            )
            has_errors = any(check(document, fields) for check in checks)
        expected.append(
            outcome
            | {
                "confianca_media": confidence,
                "tem_erros_validacao": has_errors,
                "reproduzido": True,
            }
        )
    assert_same_rows(
        drop_run_time(jobs.live_model_extraction(spark, data_dir)), expected
    )


def test_input_profile(spark, data_dir):
    reports = stored(data_dir, "reports")
    columns = EXPORT_COLUMNS | {"dt_recebimento": "timestamp"}
    expected = [
        (
            name,
            position,
            data_type,
            len(values),
            values.count(None),
            len(set(values) - {None}),
        )
        for position, (name, data_type) in enumerate(columns.items(), 1)
        for values in [[report[name] for report in reports]]
    ]
    assert_same_rows(inputs.input_profile(spark, data_dir).collect(), expected)


def test_backlog_volume_estimate(spark, data_dir):
    texts_by_group = defaultdict(list, {(True, None): []})
    for row in stored(data_dir, "report_backlog"):
        if (row["ds_laudo_medico"] or "").strip():
            texts_by_group[True, None].append(row["ds_laudo_medico"])
            texts_by_group[False, row["cd_procedimento"]].append(row["ds_laudo_medico"])

    rows = inputs.backlog_volume_estimate(spark, data_dir).collect()

    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(texts)) for key, texts in texts_by_group.items()],
    )
    for row in rows:
        distinct_count = len(set(texts_by_group[row[:2]]))
        assert abs(row["textos"] - distinct_count) <= max(2, 0.05 * distinct_count)


def test_latency_percentiles(spark, data_dir):
    latencies_by_model = defaultdict(list)
    for call in {
        call["id_chamada"]: call for call in stored(data_dir, "model_replies")
    }.values():
        if call["tempo_s"] is not None:
            latencies_by_model[call["modelo"]].append(call["tempo_s"])

    rows = inputs.latency_percentiles(spark, data_dir).collect()

    assert_same_rows(
        [row[:2] for row in rows],
        [(m, len(latencies)) for m, latencies in latencies_by_model.items()],
    )
    for model, count, *estimates in rows:
        sorted_latencies = sorted(latencies_by_model[model])
        rank_tolerance = 0.001 * count + 1
        assert estimates == sorted(estimates) and set(estimates) <= set(
            sorted_latencies
        )
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = bisect_left(sorted_latencies, estimate) + 1
            max_rank = bisect_right(sorted_latencies, estimate)
            assert (
                min_rank - rank_tolerance
                <= quantile * count
                <= max_rank + rank_tolerance
            )
