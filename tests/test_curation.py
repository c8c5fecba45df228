"""Test document repair, review and grounding checks against plain Python reference implementations.

The inline documents are synthetic.
"""

import json
import re
from collections import Counter
from datetime import UTC, date, datetime
from fractions import Fraction

from laudaria.jobs.curate import apply_reviews, save_repaired, save_reviewed
from laudaria.operators.follow_up import find_due_follow_ups
from laudaria.operators.grounding import find_ungrounded_measurements
from laudaria.operators.mending import repair_documents
from laudaria.plans.workspace import materialize
from laudaria.queries import documents, jobs
from tests.support import plain_documents, plain_rules
from tests.support.compare import assert_same_rows, collect_dicts, stored
from tests.support.fakes import make_document_json
from tests.support.work import collect_stage_metrics

NUMBER_PATTERN = r"[0-9]+(?:[.,][0-9]+)?"
RESULTS_SCHEMA = "cd_atendimento string, processamento_sucesso boolean, ds_laudo_medico string, laudo_estruturado string"


def load_successful_results(data_dir):
    return [
        row
        for row in stored(data_dir, "processed_reports")
        if row["processamento_sucesso"]
    ]


def brute_force_repair(document, fields):
    """Repair the document in place, rolling back any fix that leaves its violation, and return the repaired paths."""
    repaired_paths = []
    for path, rule in plain_documents.template_violations(document, fields):
        parent, subpath = document, path
        while not (isinstance(parent, dict) and subpath in parent) and re.search(
            r".[.\[]", subpath
        ):
            segment, subpath = re.match(
                r"(\[\d+\]|[^.\[]+)\.?(.*)", subpath, re.DOTALL
            ).groups()
            parent = parent[int(segment[1:-1]) if isinstance(parent, list) else segment]
        key = int(subpath[1:-1]) if isinstance(parent, list) else subpath
        snapshot = parent.copy()
        value = parent[key] if isinstance(parent, list) else parent.get(key)
        if rule == "desconhecido":
            del parent[key]
        elif value is None:
            parent[key] = []
        elif type(value) is int:
            parent[key] = str(value)
        elif value in ("4A", "4B", "4C"):
            parent[key] = "4"
        elif isinstance(value, str) and re.fullmatch(r"[-+.eE0-9]+|true|false", value):
            parent[key] = (
                plain_documents.parse_json_object(f'{{"is":{value}}}') or {"is": value}
            )["is"]
        if path in dict(plain_documents.template_violations(document, fields)):
            parent.clear()
            (parent.extend if isinstance(parent, list) else parent.update)(snapshot)
        else:
            repaired_paths.append(path)
    return sorted(repaired_paths)


def test_repair_documents(spark, data_dir):
    fields = stored(data_dir, "template_fields")
    expected = []
    for row in load_successful_results(data_dir):
        document = plain_documents.parse_row_document(row) | {
            "cd_atendimento": row["cd_atendimento"]
        }
        repaired = brute_force_repair(document, fields)
        remaining = sorted(
            path for path, _ in plain_documents.template_violations(document, fields)
        )
        result = {
            "laudo_estruturado": document,
            "corrigidos": repaired,
            "restantes": remaining,
            "valido": not remaining,
        }
        expected.append(
            {name: row[name] for name in ("cd_atendimento", "dt_processamento")}
            | result
        )
    assert_same_rows(
        collect_dicts(jobs.mend_documents(spark, data_dir), "laudo_estruturado"),
        expected,
    )


def test_repair_is_idempotent(spark, template):
    rows = [
        (str(n), True, None, make_document_json(category))
        for n, category in enumerate([4, 4.0, "4B", 9])
    ]
    first_pass_df = repair_documents(
        spark.createDataFrame(rows, RESULTS_SCHEMA), template
    )
    second_pass_rows = repair_documents(
        spark.createDataFrame(first_pass_df.toArrow()), template
    ).collect()

    assessments = [
        json.loads(row["laudo_estruturado"])[plain_documents.ASSESSMENT]
        for row in second_pass_rows
    ]
    assert [repr(assessment["categoria_birads"]) for assessment in assessments] == [
        "'4'",
        "4.0",
        "'4'",
        "9",
    ]
    assert all(
        row["laudo_estruturado"] == row["laudo_original"] and not row["corrigidos"]
        for row in second_pass_rows
    )


def test_save_repaired_rereads_rows_once_without_sorting(spark, small, template, table):
    results_df = small.table("processed_reports")
    (valid_df, invalid_df), stages = collect_stage_metrics(
        spark, lambda: save_repaired(results_df, table, template)
    )

    assert valid_df.count() and invalid_df.count()
    assert (
        sum(stage.inputRecords() for stage in stages)
        <= results_df.count() + valid_df.count() + invalid_df.count()
    )
    assert not any(stage.peakExecutionMemory() for stage in stages)


def test_save_repaired_handles_edge_cases_when_overwriting_source_table(
    spark, small, template, table
):
    valid_json = (
        repair_documents(small.table("processed_reports"), template)
        .filter("valido")
        .first()["laudo_estruturado"]
    )
    cases = [
        (None, valid_json),
        ("a,b", valid_json),
        ("1", valid_json),
        ("1", valid_json),
        ("2", None),
        ("3", ""),
        ("4", "[]"),
    ]
    spark.createDataFrame(
        [(visit_id, True, None, text) for visit_id, text in cases], RESULTS_SCHEMA
    ).write.saveAsTable(table)

    valid_df, invalid_df = save_repaired(spark.table(table), table, template)

    assert Counter(
        valid_df.select("cd_atendimento", "laudo_original").collect()
    ) == Counter(cases[:4])
    assert Counter(
        invalid_df.select("cd_atendimento", "laudo_original").collect()
    ) == Counter(cases[4:])
    assert [df.count() for df in save_repaired(valid_df, table, template)] == [4, 0]
    assert [
        df.count() for df in save_repaired(spark.table(table).limit(0), table, template)
    ] == [0, 0]


def test_reviewed_results(spark, data_dir):
    def dedup_sort_key(row):
        tiebreak_columns = ("modelo_llm", "laudo_estruturado", "erro_processamento")
        tiebreakers = [(row[name] is None, row[name]) for name in tiebreak_columns]
        return (
            not row["processamento_sucesso"],
            -row["dt_processamento"].timestamp(),
            tiebreakers,
        )

    fields = stored(data_dir, "template_fields")
    expected = []
    reviews = sorted(
        stored(data_dir, "doctor_reviews"),
        key=lambda review: (review["dt_revisao"], review["id_revisao"]),
    )
    doctor_birads, doctor_acr = (
        {
            review["cd_atendimento"]: review[name]
            for review in reviews
            if review[name] is not None
        }
        for name in ("birads_medico", "acr_medico")
    )
    review_counts = Counter(review["cd_atendimento"] for review in reviews)
    rows = sorted(
        stored(data_dir, "processed_reports"), key=dedup_sort_key, reverse=True
    )
    for visit_id, row in {row["cd_atendimento"]: row for row in rows}.items():
        document = (
            plain_documents.parse_row_document(row)
            if row["processamento_sucesso"]
            else {}
        )
        extracted = plain_documents.extract_key_fields(document)
        needs_review = (
            extracted["birads"] in ("4", "5")
            or plain_documents.mean_confidence(document) < Fraction("0.7")
            or plain_documents.template_violations(document, fields)
            + plain_documents.inconsistencies(document, fields)
        )
        status = "pendente" if needs_review else "automatico"
        if visit_id in doctor_birads:
            status = (
                "confirmado"
                if doctor_birads[visit_id] == extracted["birads"]
                else "corrigido"
            )
        final_labels = doctor_birads.get(visit_id, extracted["birads"]), doctor_acr.get(
            visit_id, extracted["acr"]
        )
        expected.append(
            (
                visit_id,
                *final_labels,
                extracted["birads"],
                extracted["acr"],
                status,
                review_counts[visit_id],
            )
        )
    assert_same_rows(jobs.reviewed_results(spark, data_dir).collect(), expected)


def test_apply_reviews_shuffles_text_once_without_buffering(spark, small, template):
    num_visits, num_digests = 400, 100
    # Build synthetic text from hashes so that it does not compress.
    text_sql = f"concat_ws('', transform(sequence(1, {num_digests}), n -> sha2(concat(id, ' ', n), 512)))"
    synthetic_df = spark.range(num_visits).selectExpr(
        "string(id) AS cd_atendimento", f"{text_sql} AS ds_laudo_medico"
    )
    other_columns_df = (
        small.table("processed_reports").drop(*synthetic_df.columns).limit(1)
    )
    results_df = materialize(synthetic_df.crossJoin(other_columns_df), "results")
    text_bytes = num_visits * num_digests * 128
    reviewed_df = apply_reviews(results_df, small.table("doctor_reviews"), template)

    _, stages = collect_stage_metrics(
        spark, lambda: reviewed_df.write.save(format="noop", mode="overwrite")
    )

    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.2 * text_bytes
    text_shuffle_stages = [
        stage for stage in stages if stage.shuffleWriteBytes() > text_bytes / 2
    ]
    assert all(
        stage.peakExecutionMemory() < text_bytes / 10 for stage in text_shuffle_stages
    )


def test_apply_reviews_returns_one_row_per_visit_with_ties_duplicates_and_nulls(
    spark, small, template
):
    early = datetime(2025, 3, 1, tzinfo=UTC)
    late = datetime(2025, 3, 2, tzinfo=UTC)
    rows = [
        *[("copies", True, "kept", make_document_json("2"), early, "a", None)] * 3,
        ("copies", False, "later failure", None, late, "a", "erro"),
        ("tie", True, "later model", make_document_json("1"), late, "b", None),
        ("tie", True, "later document", make_document_json("3"), late, "a", None),
        ("tie", True, None, make_document_json("2"), late, "a", None),
        ("tie", True, "kept", make_document_json("2"), late, "a", None),
        *[("old tie", True, "earlier", make_document_json("1"), early, "a", None)] * 2,
        ("old tie", True, "kept", None, late, None, None),
        (None, True, "earlier", make_document_json("1"), early, "a", None),
        (None, True, "kept", "", late, "a", None),
        ("no run", None, "kept", None, None, None, None),
        ("no run", True, "dated", make_document_json("1"), late, "a", None),
    ]
    extra_schema = (
        "dt_processamento timestamp, modelo_llm string, erro_processamento string"
    )
    review_rows = [
        (1, "copies", 1, late, "2", None),
        (2, "copies", 1, late, None, None),
        (3, None, 1, late, "5", "A"),
    ]
    reviews_df = spark.createDataFrame(
        review_rows, small.table("doctor_reviews").schema
    )

    reviewed_df = apply_reviews(
        spark.createDataFrame(rows, f"{RESULTS_SCHEMA}, {extra_schema}"),
        reviews_df,
        template,
    )

    expected = [
        ("copies", "2", 2),
        ("tie", "2", 0),
        ("old tie", None, 0),
        (None, None, 0),
        ("no run", None, 0),
    ]
    actual = reviewed_df.select(
        "ds_laudo_medico", "cd_atendimento", "birads", "revisoes"
    ).collect()
    assert Counter(actual) == Counter(("kept", *row) for row in expected)
    assert reviewed_df.columns[-6:] == [
        "birads_medico",
        "acr_medico",
        "revisoes",
        "birads",
        "acr",
        "situacao",
    ]


def test_unmatched_reviews_are_quarantined(spark, small, template, table):
    reviews_df = small.table("doctor_reviews")
    spark.range(3).write.saveAsTable(f"{table}_sem_atendimento")
    save_reviewed(
        small.table("processed_reports").limit(0), reviews_df, table, template
    )
    assert spark.table(f"{table}_sem_atendimento").count() == reviews_df.count()


def test_ungrounded_measurements(spark, data_dir):
    def flatten_numbers(value, path):
        if isinstance(value, dict):
            return [
                leaf
                for key in value
                if "." not in key
                for leaf in flatten_numbers(value[key], f"{path}.{key}")
            ]
        if isinstance(value, list):
            return [
                leaf
                for index, item in enumerate(value)
                for leaf in flatten_numbers(item, f"{path}[{index}]")
            ]
        return [(path[1:], value)] if type(value) in (int, float) else []

    def parse_numbers(text, factor=1):
        return [
            float(digits.replace(",", ".")) * factor
            for digits in re.findall(NUMBER_PATTERN, text)
        ]

    numeric_paths = {
        row["caminho"]
        for row in stored(data_dir, "template_fields")
        if row["tipo"] in ("int", "float")
    }
    expected = []
    for row in load_successful_results(data_dir):
        text = plain_rules.normalize_text(row["ds_laudo_medico"] or "")
        measurements = re.findall(
            rf"({NUMBER_PATTERN}(?: ?x ?{NUMBER_PATTERN})*) ?([mc])m(?![^\W\d_])", text
        )
        lengths_mm = [
            length
            for dims, unit in measurements
            for length in parse_numbers(dims, 10 if unit == "c" else 1)
        ]
        for path, value in flatten_numbers(plain_documents.parse_row_document(row), ""):
            candidates = (
                lengths_mm
                if path.endswith("_mm")
                else parse_numbers(text)
                + parse_numbers(text, 0.01) * path.endswith(".altura")
            )
            if re.sub(r"\[\d+\]", "[]", path) in numeric_paths and not path.endswith(
                ".confianca"
            ):
                if all(abs(value - number) > 1e-6 for number in candidates):
                    metadata = {
                        name: row[name]
                        for name in ("cd_atendimento", "dt_processamento", "modelo_llm")
                    }
                    expected.append(metadata | {"caminho": path, "valor": float(value)})
    assert_same_rows(
        collect_dicts(documents.unstated_measurements(spark, data_dir)), expected
    )


def test_flags_centimetres_extracted_as_millimetres(spark, template):
    findings = [
        "texto",
        *({"tamanho": {"maior_diametro_mm": size}} for size in (12, 1.2, 8, "7", 70)),
    ]
    document_json = json.dumps(
        {
            "dados_pessoais": {"altura": 1.65, "peso": 70, "imc": 25.7},
            "descricao_achados": findings,
        }
    )
    results_df = spark.createDataFrame(
        [("1", True, "70 kg, altura 165. Nódulo de 1,2 X 0,8\nCM.", document_json)],
        RESULTS_SCHEMA,
    )

    assert find_ungrounded_measurements(results_df, template).select(
        "caminho", "valor"
    ).collect() == [
        ("dados_pessoais.imc", 25.7),
        ("descricao_achados[2].tamanho.maior_diametro_mm", 1.2),
        ("descricao_achados[5].tamanho.maior_diametro_mm", 70),
    ]


def test_follow_ups_include_urgent_visit_with_invalid_exam_date(spark):
    row = (
        "1",
        True,
        None,
        make_document_json("5"),
        datetime(2025, 3, 1, tzinfo=UTC),
        date(2099, 12, 31),
    )
    results_df = spark.createDataFrame(
        [row],
        f"{RESULTS_SCHEMA}, dt_processamento timestamp, dt_procedimento_realizado date",
    )
    assert find_due_follow_ups(results_df, date(2025, 12, 31)).select(
        "birads", "dt_retorno"
    ).collect() == [("5", None)]
