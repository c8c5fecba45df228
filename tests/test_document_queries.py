"""Test queries that traverse whole documents against plain Python reference implementations."""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from statistics import fmean

from laudaria.queries import documents, statistics, worklists
from tests.support import plain_documents as plain
from tests.support.compare import assert_same_rows, collect_dicts, stored


@cache
def successes(data_dir):
    """Return (row, key columns, parsed document) for each successfully processed row."""
    return [
        (
            row,
            {name: row[name] for name in ("cd_atendimento", "dt_processamento")},
            document,
        )
        for row in stored(data_dir, "processed_reports")
        if row["processamento_sucesso"]
        for document in [plain.parse_row_document(row)]
    ]


def expected_violations(data_dir, document):
    fields = stored(data_dir, "template_fields")
    return plain.template_violations(document, fields) + plain.inconsistencies(
        document, fields
    )


@cache
def queued(data_dir):
    """Return (row, BI-RADS category, mean confidence, validation error flag) for each row that needs review."""
    rows = stored(data_dir, "processed_reports")
    review_entries = [
        (row, None, None, True) for row in rows if not row["processamento_sucesso"]
    ]
    for row, _, document in successes(data_dir):
        category = plain.birads(document)
        confidence = plain.mean_confidence(document)
        has_errors = bool(expected_violations(data_dir, document))
        if has_errors or category in ("4", "5") or confidence < Fraction(7, 10):
            review_entries.append((row, category, confidence, has_errors))
    return review_entries


def test_model_notes(spark, data_dir):
    expected = [
        {
            "cd_atendimento": row["cd_atendimento"],
            "dt_processamento": row["dt_processamento"],
            "anotacoes_llm": (
                plain.extract_notes(plain.parse_row_document(row))
                if succeeded
                else None
            ),
        }
        for row in stored(data_dir, "processed_reports")
        for succeeded in [row["processamento_sucesso"]]
    ]
    assert_same_rows(collect_dicts(documents.model_notes(spark, data_dir)), expected)


def test_frequent_notes(spark, data_dir):
    counts = Counter(
        note
        for *_, document in successes(data_dir)
        for note in plain.extract_notes(document)
    )
    total = counts.total()

    rows = statistics.frequent_model_notes(spark, data_dir).collect()

    assert len(dict(rows)) == len(rows)
    assert {note for note, count in counts.items() if count >= 0.01 * total} <= set(
        dict(rows)
    )
    for note, estimate in rows:
        assert counts[note] >= 0.005 * total
        assert abs(estimate - counts[note]) <= 0.005 * total


def test_id_repair(spark, data_dir):
    expected = []
    for row, key, document in successes(data_dir):
        previous_id = document.get("cd_atendimento")
        repaired = document | {"cd_atendimento": row["cd_atendimento"]}
        changes = {
            "id_anterior": previous_id if isinstance(previous_id, str) else None,
            "id_documento": row["cd_atendimento"],
            "chaves": sorted(repaired),
            "laudo_estruturado": repaired,
        }
        expected.append(key | changes)
    assert_same_rows(
        collect_dicts(documents.id_inject(spark, data_dir), "laudo_estruturado"),
        expected,
    )


def test_findings_list(spark, data_dir):
    expected = [
        key
        | {
            "birads": plain.birads(document),
            "num_achados": len(findings),
            "achados": findings,
        }
        for _, key, document in successes(data_dir)
        if (findings := plain.as_list(document.get("descricao_achados")))
    ]
    assert_same_rows(
        collect_dicts(documents.findings_list(spark, data_dir), "achados"), expected
    )


def test_typed_conversion_preserves_valid_documents(spark, data_dir):
    def drop_null_fields(value):
        if isinstance(value, dict):
            return {
                key: drop_null_fields(child)
                for key, child in value.items()
                if child is not None
            }
        return list(map(drop_null_fields, value)) if isinstance(value, list) else value

    typed_by_visit = defaultdict(list)
    for row in collect_dicts(documents.typed_document(spark, data_dir)):
        typed_by_visit[row["cd_atendimento"]].append(
            drop_null_fields(row["documento"] | {"cd_atendimento": None})
        )

    assert sum(map(len, typed_by_visit.values())) == len(successes(data_dir))
    for row, _, document in successes(data_dir):
        if not plain.template_violations(document, stored(data_dir, "template_fields")):
            assert (
                drop_null_fields(document | {"cd_atendimento": None})
                in typed_by_visit[row["cd_atendimento"]]
            )


def test_template_violations(spark, data_dir):
    expected = [
        key | {"caminho": path, "regra": rule}
        for _, key, document in successes(data_dir)
        for path, rule in plain.template_violations(
            document, stored(data_dir, "template_fields")
        )
    ]
    assert_same_rows(
        collect_dicts(documents.template_validate(spark, data_dir)), expected
    )


def test_inconsistencies(spark, data_dir):
    expected = [
        key | {"caminho": path, "regra": rule}
        for _, key, document in successes(data_dir)
        for path, rule in plain.inconsistencies(
            document, stored(data_dir, "template_fields")
        )
    ]
    assert_same_rows(
        collect_dicts(documents.consistency_validate(spark, data_dir)), expected
    )


def test_validation_summary(spark, data_dir):
    occurrences = Counter()
    report_counts = Counter()
    model_totals = Counter()
    for row, _, document in successes(data_dir):
        model = row["modelo_llm"]
        violations = [
            (model, re.sub(r"\[\d+\]", "[]", p), r)
            for p, r in expected_violations(data_dir, document)
        ]
        occurrences.update(violations)
        report_counts.update(set(violations))
        model_totals[model] += 1
    expected = [
        (*key, occurrences[key], count, 100 * count / model_totals[key[0]])
        for key, count in report_counts.items()
    ]
    assert_same_rows(documents.validation_summary(spark, data_dir).collect(), expected)


def test_field_completeness(spark, data_dir):
    parsed_documents = [document for *_, document in successes(data_dir)]
    elements = [
        element
        for doc in parsed_documents
        for element in plain.as_list(doc.get("descricao_achados"))
    ]
    findings = [element for element in elements if isinstance(element, dict)]
    expected = []
    for field in stored(data_dir, "template_fields"):
        if not field["tipo"].startswith("object"):
            relative_path = field["caminho"].removeprefix("descricao_achados[].")
            records = (
                parsed_documents if relative_path == field["caminho"] else findings
            )
            filled_count = sum(
                plain.get_path(record, relative_path) not in (None, "", [])
                for record in records
            )
            filled_pct = 100 * filled_count / len(records) if records else None
            expected.append((field["caminho"], len(records), filled_count, filled_pct))
    assert_same_rows(documents.field_completeness(spark, data_dir).collect(), expected)


def test_review_queue(spark, data_dir):
    categories_desc = sorted(
        {c for _, c, *_ in queued(data_dir) if c is not None}, reverse=True
    )

    def sort_key(category, confidence):
        return (
            [*categories_desc, None].index(category),
            confidence is not None,
            confidence or 0,
        )

    sorted_keys = sorted(
        sort_key(category, confidence)
        for _, category, confidence, _ in queued(data_dir)
    )
    expected = [
        {
            "posicao": bisect_left(sorted_keys, sort_key(category, confidence)) + 1,
            "cd_atendimento": row["cd_atendimento"],
            "dt_processamento": row["dt_processamento"],
            "birads": category,
            "confianca_media": None if confidence is None else float(confidence),
            "tem_erros_validacao": has_errors,
        }
        for row, category, confidence, has_errors in queued(data_dir)
    ]
    assert_same_rows(collect_dicts(worklists.review_queue(spark, data_dir)), expected)


def test_model_comparison(spark, data_dir):
    review_counts = Counter(row["modelo_llm"] for row, *_ in queued(data_dir))
    model_totals = Counter(
        row["modelo_llm"] for row in stored(data_dir, "processed_reports")
    )
    expected = []
    for model, total in model_totals.items():
        successful_rows = [
            row for row, *_ in successes(data_dir) if row["modelo_llm"] == model
        ]
        latencies = [
            s
            for row in successful_rows
            if (s := row["tempo_processamento_s"]) is not None
        ]
        mean_latency = fmean(latencies) if latencies else None
        throughput = 60 / mean_latency if mean_latency else None
        reviews_per_10k = review_counts[model] * 10_000 / total
        expected.append(
            (
                model,
                total,
                len(successful_rows),
                mean_latency,
                throughput,
                review_counts[model],
                reviews_per_10k,
            )
        )
    assert_same_rows(statistics.model_comparison(spark, data_dir).collect(), expected)
