"""Validate the documents in a result table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions.nested import nested_literal
from laudaria.functions.ratios import percent
from laudaria.operators.fields import (
    PARSED_COLUMN,
    filter_successful,
    with_parsed_document,
)
from laudaria.plans.skew import look_up
from laudaria.plans.workspace import materialize
from laudaria.template import Template
from laudaria.validation.conformance import with_template_violations
from laudaria.validation.consistency import with_inconsistencies

VALIDATION_COLUMNS = ("erros_validacao", "tem_erros_validacao")

_VIOLATIONS_TYPE = "array<struct<caminho: string, regra: string>>"


def with_validation_columns(parsed_df: DataFrame, template: Template) -> DataFrame:
    """Set `VALIDATION_COLUMNS` on results already parsed by `with_parsed_document`.

    Failed rows get a single `falha` violation with an empty path, so they are also flagged for review.
    """
    validated_df = with_template_violations(
        parsed_df, PARSED_COLUMN, template, "_template"
    )
    validated_df = with_inconsistencies(
        validated_df, PARSED_COLUMN, template, "_consistency"
    )
    failure_violations = nested_literal(
        [{"caminho": "", "regra": "falha"}], _VIOLATIONS_TYPE
    )
    document_violations = F.when(
        F.col("processamento_sucesso"), F.concat("_template", "_consistency")
    )
    errors = document_violations.otherwise(failure_violations)
    columns = dict(zip(VALIDATION_COLUMNS, (errors, F.size(errors) > 0)))
    return validated_df.withColumns(columns).drop("_template", "_consistency")


def find_template_violations(results: DataFrame, template: Template) -> DataFrame:
    """Return one row per unknown key, missing value, type mismatch, invalid enum or out-of-range value."""
    validated_df = with_template_violations(
        with_parsed_document(filter_successful(results)),
        PARSED_COLUMN,
        template,
        "_found",
    )
    return validated_df.select(*results.columns, F.inline("_found"))


def find_inconsistencies(results: DataFrame, template: Template) -> DataFrame:
    """Return one row per duplicate finding ID or detail inconsistent with the finding type or category."""
    parsed_df = with_parsed_document(
        filter_successful(results), [documents.ASSESSMENT, documents.FINDINGS]
    )
    validated_df = with_inconsistencies(parsed_df, PARSED_COLUMN, template, "_found")
    return validated_df.select(*results.columns, F.inline("_found"))


def validation_summary(results: DataFrame, template: Template) -> DataFrame:
    """Return the violation count and the count and percentage of affected reports per model, path and rule.

    Array indexes are normalized to `[]` so that the same field is grouped across findings.
    """
    validated_df = filter_successful(results)
    if "erros_validacao" not in validated_df.columns:
        validated_df = with_validation_columns(
            with_parsed_document(validated_df), template
        )
    normalized_errors = F.transform(
        "erros_validacao",
        lambda error: error.withField(
            "caminho", F.regexp_replace(error["caminho"], r"\[\d+\]", "[]")
        ),
    )
    # Distinct violation lists are few, so this aggregate is cheap to materialize and avoids validating twice.
    error_lists_df = materialize(
        validated_df.groupBy("modelo_llm", normalized_errors.alias("errors")).count(),
        "errors",
    )
    occurrences = F.size("errors") - F.size(F.array_remove("errors", F.col("error")))
    counts_df = (
        error_lists_df.withColumn("error", F.explode(F.array_distinct("errors")))
        .groupBy("modelo_llm", "error.caminho", "error.regra")
        .agg(
            F.sum(occurrences * F.col("count")).alias("violacoes"),
            F.sum("count").alias("laudos"),
        )
    )
    totals_df = error_lists_df.groupBy("modelo_llm").agg(F.sum("count").alias("total"))
    return (
        look_up(counts_df, totals_df, ["modelo_llm"])
        .withColumn("percentual", percent(F.col("laudos"), F.col("total")))
        .drop("total")
    )
