"""Test the extraction queries against the brute-force reference rules."""

from functools import cache

import pytest

from laudaria.queries import extraction, jobs, worklists
from tests.support import plain_documents
from tests.support.compare import assert_same_rows, collect_dicts, stored
from tests.support.plain_rules import ReferenceReport

DETAILS = {
    "mass": "massa",
    "calcifications": "calcificacoes",
    "asymmetry": "assimetrias",
    "distortion": "distorcoes_arquiteturais",
}


@cache
def backlog(data_dir):
    terms = stored(data_dir, "term_map")
    return [
        (
            {"cd_atendimento": row["cd_atendimento"]},
            ReferenceReport(row["ds_laudo_medico"], terms),
        )
        for row in stored(data_dir, "report_backlog")
    ]


def test_sentences(spark, data_dir):
    expected = [
        visit_key | sentence._asdict()
        for visit_key, report in backlog(data_dir)
        for sentence in report.sentences
    ]
    assert_same_rows(
        collect_dicts(extraction.report_sentences(spark, data_dir)), expected
    )


def test_term_matches(spark, data_dir):
    expected = [
        visit_key
        | {name: value for name, value in match._asdict().items() if name != "termo"}
        for visit_key, report in backlog(data_dir)
        for match in report.matches
    ]
    assert_same_rows(collect_dicts(extraction.term_matches(spark, data_dir)), expected)


@pytest.mark.parametrize(
    "part",
    [
        "personal",
        "setting",
        "prior_exam",
        "risk_history",
        "symptoms",
        "technique",
        "density",
        "birads",
        "management",
        "conclusion",
    ],
)
def test_report_fields(spark, data_dir, part):
    expected = [
        visit_key | getattr(report, part)() for visit_key, report in backlog(data_dir)
    ]
    assert_same_rows(
        collect_dicts(getattr(extraction, f"extract_{part}")(spark, data_dir)), expected
    )


@pytest.mark.parametrize(
    "part", ["findings", "location", "size", "associated", *DETAILS]
)
def test_finding_fields(spark, data_dir, part):
    expected = [
        visit_key | {"id_achado": finding.id} | getattr(finding, part)()
        for visit_key, report in backlog(data_dir)
        for finding in report.findings()
        if finding.kind == DETAILS.get(part, finding.kind)
    ]
    assert_same_rows(
        collect_dicts(getattr(extraction, f"extract_{part}")(spark, data_dir)), expected
    )


def test_breast_history(spark, data_dir):
    expected = [
        visit_key | {"procedimento": procedure} | entry
        for visit_key, report in backlog(data_dir)
        for procedure, entry in report.breast_history().items()
    ]
    assert_same_rows(
        collect_dicts(extraction.extract_breast_history(spark, data_dir)), expected
    )


def test_confidence(spark, data_dir):
    expected = [
        visit_key | {"secao": section, "confianca": score, "anotacoes_llm": score < 1}
        for visit_key, report in backlog(data_dir)
        if not report.blank
        for section, score in report.confidence().items()
    ]
    rows = collect_dicts(extraction.extract_confidence(spark, data_dir))
    assert_same_rows(
        [row | {"anotacoes_llm": bool(row["anotacoes_llm"])} for row in rows], expected
    )


def test_missed_suspicious_cases(spark, data_dir):
    passthrough_columns = (
        "cd_atendimento",
        "dt_processamento",
        "modelo_llm",
        "processamento_sucesso",
    )
    expected = []
    for row in stored(data_dir, "processed_reports"):
        report = ReferenceReport(row["ds_laudo_medico"], stored(data_dir, "term_map"))
        text_birads, source = report.birads().values()
        document = (
            plain_documents.parse_row_document(row)
            if row["processamento_sucesso"]
            else {}
        )
        model_birads = plain_documents.birads(document)
        if text_birads in ("4", "5") and model_birads not in ("4", "5"):
            categories = {
                "birads_texto": text_birads,
                "origem": source,
                "birads_modelo": model_birads,
            }
            expected.append(
                {name: row[name] for name in passthrough_columns} | categories
            )
    assert_same_rows(
        collect_dicts(worklists.missed_suspicious(spark, data_dir)), expected
    )


def expected_finding(finding):
    location = finding.location()
    size = finding.size()
    polar_coords = {
        "distancia_mm": location["distancia_mamilo_mm"],
        "posicao_horaria": location.pop("posicao_horaria"),
    }
    details = {
        kind: {
            key: value if finding.kind == kind else None
            for key, value in extracted.items()
        }
        for part, kind in DETAILS.items()
        for extracted in [getattr(finding, part)() | {"confianca": None}]
    }
    return {
        "id_achado": finding.id,
        "tipo_achado": finding.kind,
        "localizacao": location | {"coordenadas_polares_mamilo": polar_coords},
        "tamanho": {
            "maior_diametro_mm": size.pop("maior_diametro_mm"),
            "comparacao_exame_anterior": size,
        },
        "anotacoes_llm": [],
        **finding.associated(),
        **details,
    }


def expected_sections(report, genes):
    risk = report.risk_history()
    management = report.management()
    technique = report.technique()
    technique["dose_radiacao_mGy"] = technique.pop("dose_radiacao_mgy")
    general_history = {
        "terapia_reposicao_hormonal": risk["terapia_reposicao_hormonal"],
        "sobrevivente_linfoma_radioterapia_toracica": risk["radioterapia_toracica"],
        "historia_familiar_cancer_mama": {
            "presente": risk["historia_familiar"],
            "quem": risk["quem"],
            "idade": risk["idade"],
        },
        "mutacoes_geneticas": {gene: gene in risk["mutacoes"] for gene in genes}
        | {"outros_especificar": risk["outros_especificar"]},
        "avaliacao_risco_cancer_mama_opcional": risk["avaliacao_risco"],
    }
    breast_history = report.breast_history() | {
        "outro": None,
        "se_algum_especificar_localizacao": None,
    }
    return {
        "dados_pessoais": report.personal(),
        "setting": report.setting(),
        "comparacao_exames_previos": report.prior_exam(),
        "anamnese_contexto_clinico": report.symptoms()
        | {
            "anamnese": {
                "historia_familiar_clinica_geral": general_history,
                "historia_clinica_mama": breast_history,
            }
        },
        "tecnica": technique,
        "padrao_parenquimatoso": {
            "classificacao_ACR": report.density()["classificacao_acr"],
            "avaliacao_quantitativa_automatica": report.density()[
                "avaliacao_quantitativa"
            ],
        },
        "categorias_diagnosticas_conclusao_laudo": {
            "categoria_birads": management["categoria_birads"],
            "detalhamento": {
                "categoria_0_recursos_adicionais": management["recursos_adicionais"],
                "categoria_1_2_seguimento_meses": management["seguimento_meses"],
                "categoria_3_conduta": management["conduta"],
                "categoria_4_5_biopsia": management["biopsia"],
                "categoria_6_confirmacao_histopatologica": management[
                    "confirmacao_histopatologica"
                ],
            },
        },
        "conclusoes_texto_livre": report.conclusion(),
    }


def test_structure_reports_offline(spark, data_dir):
    genes = {
        term["valor"]
        for term in stored(data_dir, "term_map")
        if term["campo"] == "gene"
    }
    expected = []
    for visit_key, report in backlog(data_dir):
        scores = report.confidence()
        document = visit_key | {
            "descricao_achados": list(map(expected_finding, report.findings()))
        }
        for name, section in expected_sections(report, genes).items():
            document[name] = section | {
                "confianca": scores[name],
                "anotacoes_llm": scores[name] < 1,
            }
        derived = plain_documents.extract_key_fields(document) | {
            "laudo_estruturado": document,
            "setting": document["setting"]["tipo"],
            "confianca_media": sum(scores.values()) / 8,
        }
        outcome = {
            "processamento_sucesso": not report.blank,
            "modelo_llm": "rules",
            "erro_processamento": "Laudo vazio" if report.blank else None,
        }
        expected.append(
            visit_key | outcome | (dict.fromkeys(derived) if report.blank else derived)
        )

    rows = collect_dicts(
        jobs.structure_reports_offline(spark, data_dir), "laudo_estruturado"
    )

    assert len({row.pop("dt_processamento") for row in rows}) <= 1
    for document in filter(None, (row["laudo_estruturado"] for row in rows)):
        for name in plain_documents.SECTIONS:
            document[name]["anotacoes_llm"] = bool(document[name]["anotacoes_llm"])
    assert_same_rows(rows, expected)
