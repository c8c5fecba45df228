"""Tests for validation with custom templates and edge-case documents. All test data is synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from laudaria.operators.fields import PARSED_COLUMN, with_parsed_document
from laudaria.operators.typed import field_completeness
from laudaria.operators.validation import find_template_violations
from laudaria.template import Field, Template
from laudaria.validation.screen import passes_fast_validation
from tests.support import awkward, plain_documents
from tests.support.compare import assert_same_rows

NESTED_TEMPLATE = Template(
    (
        Field("a+b", "float", minimo=0.5, maximo=2.5),
        Field("extra", "object", anulavel=True),
        Field("extra.n", "int", maximo=3),
        Field("rows", "object_array"),
        Field("rows[].cells", "object_array"),
        Field("rows[].cells[].tags", "string_array", valores=["é", 'x"y']),
    )
)


def make_results_df(spark, texts):
    rows = [(row_id, True, text) for row_id, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "n int, processamento_sucesso boolean, laudo_estruturado string"
    )


def template_to_rows(template):
    return [field._asdict() for field in template.fields]


def assert_same_violations(spark, texts, template):
    expected = [
        (row_id, *violation)
        for row_id, text in enumerate(texts)
        for violation in plain_documents.template_violations(
            json.loads(text), template_to_rows(template)
        )
    ]
    violations_df = find_template_violations(make_results_df(spark, texts), template)
    assert_same_rows(violations_df.select("n", "caminho", "regra").collect(), expected)


@pytest.mark.parametrize("which", ["report", "nested"])
def test_detects_any_single_corruption(spark, template, which):
    selected_template = template if which == "report" else NESTED_TEMPLATE
    rng = random.Random(3)
    texts = []
    for _ in range(1500):
        document = awkward.generate_valid_document(
            rng, template_to_rows(selected_template)
        )
        awkward.corrupt_document(rng, document)
        texts.append(json.dumps(document, ensure_ascii=rng.random() < 0.5))
    assert_same_violations(spark, texts, selected_template)


def test_fast_validation_accepts_typical_valid_documents(spark, template):
    rng = random.Random(4)
    texts = [
        json.dumps(
            awkward.generate_valid_document(rng, template_to_rows(template)),
            indent=n or None,
        )
        for n in range(9)
    ]
    is_valid = passes_fast_validation(
        F.col("laudo_estruturado"), F.col(PARSED_COLUMN), template
    )
    assert with_parsed_document(make_results_df(spark, texts)).filter(
        is_valid
    ).count() == len(texts)


def test_large_documents_are_fully_validated(spark):
    valid_doc = {
        "cd_atendimento": '\\"' * 50_000,
        "a+b": 1,
        "rows": [{"cells": [{"tags": ["é"] * 5}]}] * 5_000,
    }
    invalid_doc = valid_doc | {
        "rows": [*valid_doc["rows"], {"cells": [{"tags": ["e"]}]}]
    }
    assert_same_violations(
        spark,
        [json.dumps(doc, ensure_ascii=False) for doc in (valid_doc, invalid_doc)],
        NESTED_TEMPLATE,
    )


def test_completeness_counts_objects_in_each_array(spark):
    texts = [
        '{"a+b": 0, "rows": [{"cells": [{"tags": []}, {"tags": "[]"}, 7]}, {"cells": null}]}',
        "{}",
    ]
    counts_df = field_completeness(make_results_df(spark, texts), NESTED_TEMPLATE).drop(
        "percentual"
    )
    assert sorted(counts_df.collect()) == [
        ("a+b", 2, 1),
        ("extra.n", 2, 0),
        ("rows[].cells[].tags", 2, 1),
    ]
