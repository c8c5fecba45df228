"""Tests for rule-based extraction against hand-labeled examples. All reports are synthetic."""

import json

import pytest

from laudaria.operators import extraction
from laudaria.rules import assessment, exam, findings, patient
from laudaria.rules.vocabulary import MAX_TERMS, Term, Vocabulary
from tests.support.fakes import make_reports_df


def group_by_report(df, num_reports, *columns):
    rows = df.select("cd_atendimento", *columns).collect()
    return [
        [row[1:] for row in rows if int(row[0]) == report_id]
        for report_id in range(num_reports)
    ]


def test_extracts_one_row_per_finding(spark, vocabulary):
    cases = {
        "Não se observam nódulos, assimetrias ou microcalcificações.": [],
        "Dois nódulos ovais na mama esquerda.": ["massa", "massa"],
        "Calcificações à direita. Outras calcificações à direita.": ["calcificacoes"],
        "Calcificações à direita. Calcificações à esquerda.": ["calcificacoes"] * 2,
        "Indicação: nódulo palpável.\nAchados: Nódulo.\nConclusão: nódulo benigno.": [
            "massa"
        ],
        "Nódulo com retração cutânea. Adenopatia axilar.": [
            "massa",
            "alteracoes_associadas",
        ],
    }
    findings_df = extraction.findings(make_reports_df(spark, *cases), vocabulary)
    types_by_report = group_by_report(findings_df, len(cases), "tipo_achado")
    assert [
        [finding_type for (finding_type,) in rows] for rows in types_by_report
    ] == list(cases.values())


def test_finding_passage_ends_at_section_boundary(spark, vocabulary):
    cases = {
        "Achados: Nódulo a 40 mm do mamilo. Mede 1,1 x 0,8 cm (media 5 mm).": 11.0,
        "Achados: Nódulo.\nNota: ver abaixo.\nAchados: Linfonodo de 9 mm.": None,
        "Achados: Nódulo.\nNota:\nDescrição: Mede 9 mm.": 9.0,
    }
    sizes_df = extraction.describe_findings(
        make_reports_df(spark, *cases), vocabulary, findings.size
    )
    assert group_by_report(sizes_df, len(cases), "maior_diametro_mm") == [
        [(mm,)] for mm in cases.values()
    ]


def test_extracts_birads_category(spark, vocabulary):
    cases = {
        "Comparação: era BI-RADS 5.\nConclusão: BI-RADS® 2 à direita, BIRADS 4B à esquerda.": "4",
        "Achados: BI-RADS 5.\nOpinião: BI RADS: categoria 3": "3",
        "Conclusão: achado provavelmente\nbenigno.": "3",
        "Conclusão: não suspeito. BI-RADS 45.": None,
    }
    categories_df = extraction.apply_rule(
        make_reports_df(spark, *cases), vocabulary, assessment.category
    )
    assert group_by_report(categories_df, len(cases), "categoria_birads") == [
        [(c,)] for c in cases.values()
    ]


def test_term_matching_handles_overlaps_nesting_and_special_characters(spark):
    phrases = ["a b", "b c", "b", "c++ (x)", "a b", "a b c d"]
    terms = [
        Term(term_id, "topic", phrase, "v", 1, ["livre"])
        for term_id, phrase in enumerate(phrases)
    ]
    terms[-1] = terms[-1]._replace(secoes=["nota"])
    vocabulary = Vocabulary((*terms, Term(9, "other", "b", "v", 1, ["livre"])))

    matches_df = extraction.term_matches(
        make_reports_df(spark, "📞 A b c d, bb C++ (x) b"), vocabulary
    )

    matches = sorted(matches_df.select("inicio", "id_termo").collect())
    assert matches == [(3, 0), (3, 4), (5, 1), (5, 9), (15, 3), (23, 2), (23, 9)]


def test_best_match_is_not_necessarily_the_earliest(spark):
    term_specs = [
        ("acr", "densa", "D", 3),
        ("acr", "acr c", "C", 1),
        ("acr", "acr b", "B", 1),
        ("sintoma", "coceira", "outro", 2),
        ("sintoma", "prurido", "outro", 1),
    ]
    vocabulary = Vocabulary(
        tuple(
            Term(term_id, *spec, ["livre"]) for term_id, spec in enumerate(term_specs)
        )
    )
    reports_df = make_reports_df(
        spark, "Densa, coceira. ACR B, prurido, ACR C.", "Densa.", "Nada.", None
    )

    densities_df = extraction.apply_rule(reports_df, vocabulary, exam.density)
    symptoms_df = extraction.apply_rule(reports_df, vocabulary, patient.symptoms)

    assert group_by_report(densities_df, 4, "classificacao_acr") == [
        [("B",)],
        [("D",)],
        [(None,)],
        [(None,)],
    ]
    symptoms_by_report = group_by_report(
        symptoms_df, 4, "questao_diagnostica", "questao_diagnostica_outro"
    )
    assert symptoms_by_report == [[(["outro"], "coceira")], *[[([], None)]] * 3]


def test_blank_unmatched_and_duplicate_reports_each_produce_a_row(
    spark, vocabulary, template
):
    history_text = "História: sobrepeso 9 kg. Peso: 70 kg, altura 165 cm, cintura fina."
    input_rows = [
        ("1", None),
        ("2", " \n"),
        (None, "xyz"),
        ("3", history_text),
        ("3", history_text),
    ]
    reports_df = spark.createDataFrame(
        input_rows, "cd_atendimento string, ds_laudo_medico string"
    )

    *blanks, unmatched, original, duplicate = extraction.structure_by_rules(
        reports_df, vocabulary, template
    ).collect()

    assert [
        (row["erro_processamento"], row["laudo_estruturado"]) for row in blanks
    ] == [("Laudo vazio", None)] * 2
    assert (
        unmatched["comparacao_disponivel"],
        unmatched["num_achados"],
        unmatched["confianca_media"],
    ) == (False, 0, 0.5625)
    missing_topics = (
        "setting",
        "lateralidade",
        "modalidade",
        "acr",
        "birads",
        "conclusao",
    )
    assert unmatched["anotacoes_llm"] == [
        f"{topic}: não encontrado no texto" for topic in missing_topics
    ]
    personal_data = json.loads(original["laudo_estruturado"])["dados_pessoais"]
    assert [
        personal_data[key]
        for key in ("peso", "altura", "imc", "circunferencia_cintura")
    ] == [70, 1.65, None, None]
    assert original == duplicate


def test_very_long_report_is_not_truncated(spark, vocabulary, template):
    sentences = "Nódulo oval de 5 mm à direita. " * 2000
    long_sentence = "calcificações redondas à esquerda e " * 1000
    text = f"Achados: {sentences}{long_sentence}\nConclusão: BI-RADS 5."

    row = extraction.structure_by_rules(
        make_reports_df(spark, text), vocabulary, template
    ).first()

    last_finding = json.loads(row["laudo_estruturado"])["descricao_achados"][-1]
    assert (row["birads"], row["num_achados"], last_finding["id_achado"]) == (
        "5",
        2001,
        "achado_2001",
    )


def test_rejects_oversized_vocabulary(spark):
    columns = [f"id AS {name}" for name in Term._fields]
    with pytest.raises(ValueError, match="more than"):
        Vocabulary.from_table(spark.range(MAX_TERMS + 1).selectExpr(*columns))


def test_match_offsets_are_correct_in_very_long_sentence(spark, vocabulary):
    matches_df = extraction.term_matches(
        make_reports_df(spark, "nodulo " * 10_000), vocabulary
    )
    start_offsets = {row["inicio"] for row in matches_df.collect()}
    assert start_offsets == set(range(1, 70_000, 7))
