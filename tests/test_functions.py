"""Unit tests for column expressions. All texts and documents are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from laudaria.functions import documents, text
from laudaria.functions.json_values import parse_object
from laudaria.functions.ratios import rounded_percent
from laudaria.functions.replies import extract_json_span
from laudaria.operators import review
from laudaria.operators.fields import with_fields
from laudaria.operators.typed import to_typed_documents
from tests.support import plain_documents, plain_rules

FEW_LARGE_EXAMPLES = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(10**20), 10**20)
    | st.floats(-1e9, 1e9)
    | st.text(),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(st.text(), children, max_size=3),
    max_leaves=6,
)
OBJECTS = st.dictionaries(
    st.just("cd_atendimento") | st.text(), JSON_VALUES, max_size=3
)
JSON_PIECES = [
    '{"a":1}',
    '{"b":[2]}',
    "{",
    "}",
    "[",
    "]",
    ",",
    '"c":',
    '"',
    "null",
    " ",
    "x",
]


def value():
    return F.col("value")


def make_results_df(spark, *json_documents):
    df = spark.createDataFrame(
        list(enumerate(json_documents)),
        "cd_atendimento string, laudo_estruturado string",
    )
    return df.withColumns(
        {
            "processamento_sucesso": F.lit(True),
            "dt_processamento": F.current_timestamp(),
        }
    )


def evaluate_column(spark, values, column):
    df = spark.createDataFrame(list(enumerate(values)), "place int, value string")
    return [row[1] for row in sorted(df.select("place", column).collect())]


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.lists(st.sampled_from(JSON_PIECES), max_size=7).map("".join), min_size=100
    )
)
def test_parse_object_accepts_only_a_single_json_object(spark, texts):
    parsed_flags = F.array(
        parse_object(value()).isNotNull(), parse_object(value(), ["a"]).isNotNull()
    )
    expected = [[plain_documents.parse_json_object(s) is not None] * 2 for s in texts]
    assert evaluate_column(spark, texts, parsed_flags) == expected


@FEW_LARGE_EXAMPLES
@given(st.lists(OBJECTS, min_size=20), st.text(), st.booleans())
def test_with_visit_id_preserves_other_fields_and_is_idempotent(
    spark, objects, visit_id, ensure_ascii
):
    repair_expr = documents.with_visit_id(
        value(), parse_object(value()), F.lit(visit_id)
    )
    first_pass = evaluate_column(
        spark,
        [json.dumps(obj, ensure_ascii=ensure_ascii) for obj in objects],
        repair_expr,
    )
    assert list(map(json.loads, first_pass)) == [
        obj | {"cd_atendimento": visit_id} for obj in objects
    ]
    assert list(
        map(json.loads, evaluate_column(spark, first_pass, repair_expr))
    ) == list(map(json.loads, first_pass))


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.text("aZçÃÉüñỸºª®$\\'\N{COMBINING TILDE}" + text.WHITESPACE), min_size=50
    )
)
def test_normalization_and_whitespace_handling_match_python(spark, texts):
    column = F.struct(
        F.expr(text.normalize_text_sql("value")),
        text.is_blank(value()),
        text.strip(value()),
    )
    expected = [
        (plain_rules.normalize_text(s), not s.strip(), s.strip()) for s in texts
    ]
    assert evaluate_column(spark, texts, column) == expected


def test_sql_string_literal_round_trips(spark):
    special_chars = "it's \\n ${spark.master} %_\n"
    assert (
        spark.sql(f"SELECT {text.sql_string_literal(special_chars)}").first()[0]
        == special_chars
    )


def test_extracts_json_span_from_first_to_last_brace(spark):
    replies = [None, "nada", "} {", '{"a": 1', "é 📞 {a} e {b} fim"]
    assert evaluate_column(spark, replies, extract_json_span(value())) == [
        "",
        "",
        "",
        "",
        "{a} e {b}",
    ]


def test_nan_and_deep_nesting_parse_to_null(spark):
    texts = ['{"a":NaN}', '{"a":' * 5000 + "1" + "}" * 5000, '{"a":1,"a":2,}']
    null_flags = F.array(
        parse_object(value()).isNull(), parse_object(value(), ["b"]).isNull()
    )
    assert evaluate_column(spark, texts, null_flags) == [[True, True]] * 3


@pytest.mark.parametrize("keys", [None, ["a"], ["a", "b"]])
def test_duplicate_keys_parse_consistently_across_projections(spark, keys):
    expected = {
        '{"a":1,"a":2}': "2",
        '{"a":{"c":1,"c":2},"b":3}': None,
        '{"a":{"c":"5"},"b":{"c":1,"c":2}}': '{"c":"5"}',
        '{"a":"{\\"c\\": 5}","b":[{"c":1,"c":2}]}': '"{\\"c\\": 5}"',
    }
    parsed = parse_object(value(), keys)
    actual = evaluate_column(
        spark, list(expected), F.struct(parsed.isNotNull(), F.to_json(parsed["a"]))
    )
    assert actual == [(True, field_json) for field_json in expected.values()]


def test_urgent_category_is_extracted_despite_unrelated_duplicate_key(spark, template):
    document_json = f'{{"dados_pessoais":{{"peso":1,"peso":2}},"{documents.ASSESSMENT}":{{"categoria_birads":"5"}}}}'
    results_df = make_results_df(spark, "{}", document_json)

    assert [row["birads"] for row in with_fields(results_df, "birads").collect()] == [
        None,
        "5",
    ]
    assert [
        row["birads"] for row in review.filter_low_confidence(results_df).collect()
    ] == [None, "5"]
    assert [
        row["birads"]
        for row in review.build_review_queue(results_df, template).collect()
    ] == ["5", None]


def test_mean_confidence_is_exact_and_never_clamped(spark):
    def make_json(*scores):
        return json.dumps(
            {f"s{n}": {"confianca": score} for n, score in enumerate(scores)}
        )

    texts = [
        make_json(0.7, 0.7, 0.7, "0.1", True),
        make_json(0.6, 0.8),
        make_json(85, -1),
        make_json(),
        None,
    ]
    results_df = make_results_df(
        spark,
        *texts,
        make_json(5e9),
        make_json(-1e300),
        make_json(*[0.7] * 7, 0.6999999999999998),
    )
    rows = with_fields(results_df, "confianca_media").collect()

    assert [row["confianca_media"] for row in rows] == [
        0.7,
        0.7,
        42,
        0,
        0,
        5e9,
        -1e300,
        0.7,
    ]
    assert [row["confianca_exata"] for row in rows[:2]] == [Decimal("0.7")] * 2
    assert [
        row["cd_atendimento"]
        for row in review.filter_low_confidence(results_df).collect()
    ] == list("3467")


def test_percentages_round_half_up(spark):
    percentages = [
        rounded_percent(F.lit(a), F.lit(b)) for a, b in [(201, 20000), (1, 32), (0, 0)]
    ]
    assert spark.range(1).select(percentages).first() == (1.01, 3.13, None)


def test_typed_documents_match_template_schema(spark, template):
    finding = {"tamanho": {"maior_diametro_mm": 12}, "massa": "?", "extra": 1}
    document_json = json.dumps(
        {"tecnica": None, "descricao_achados": [finding, "texto"]}
    )
    rows = [(True, document_json), (True, "[]"), (False, None)]
    results_df = spark.createDataFrame(
        rows, "processamento_sucesso boolean, laudo_estruturado string"
    )

    typed_df = to_typed_documents(results_df, template).select(
        "documento.descricao_achados.tamanho.maior_diametro_mm",
        "documento.descricao_achados.alteracoes_associadas",
        "documento.tecnica.anotacoes_llm",
        "documento.tecnica.lateralidade",
    )

    assert sorted(typed_df.collect()) == [([], [], [], None), ([12.0], [[]], [], None)]


def test_typed_documents_discard_incompatible_values(spark, template):
    def make_json(available, clock_position, laterality, dose):
        finding = {
            "localizacao": {
                "coordenadas_polares_mamilo": {"posicao_horaria": clock_position}
            }
        }
        technique = {
            "lateralidade": laterality,
            "dose_radiacao_mGy": dose,
            "anotacoes_llm": ["nota", laterality],
        }
        return json.dumps(
            {
                "comparacao_exames_previos": {"disponivel": available},
                "tecnica": technique,
                "descricao_achados": [finding],
            }
        )

    results_df = make_results_df(
        spark, make_json(0.2, 2.5, {"x": 1}, "1.5"), make_json("true", 2.0, 4, 1)
    )
    typed_df = to_typed_documents(results_df, template).select(
        "documento.comparacao_exames_previos.disponivel",
        "documento.descricao_achados.localizacao.coordenadas_polares_mamilo.posicao_horaria",
        *(
            f"documento.tecnica.{key}"
            for key in ("lateralidade", "dose_radiacao_mGy", "anotacoes_llm")
        ),
    )

    assert typed_df.collect() == [
        (None, [None], None, None, ["nota"]),
        (True, [2], "4", 1.0, ["nota"]),
    ]
