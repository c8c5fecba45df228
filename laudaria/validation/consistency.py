"""Cross-field consistency checks for documents.

The rules: `id_repetido` for a finding that duplicates an earlier finding's ID, `detalhe_achado` for
details of another finding type and `detalhe_categoria` for a next step that belongs to another category.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions import json_values as jv
from laudaria.functions.nested import nested_literal, let, make_struct
from laudaria.plans.evaluation import compute_once
from laudaria.template import Template

# Finding types whose details are stored in a nested object named after the type.
_FINDING_TYPES_WITH_DETAILS = (
    "massa",
    "calcificacoes",
    "assimetrias",
    "distorcoes_arquiteturais",
)


def with_inconsistencies(
    df: DataFrame, document_col: str, template: Template, output_col: str
) -> DataFrame:
    """Add `output_col` with the consistency violations of the parsed document in `document_col`."""
    document = F.col(document_col)
    finding_violations = let(
        documents.findings(document),
        lambda findings: F.concat(
            _check_duplicate_ids(findings), _check_finding_details(findings)
        ),
    )
    return compute_once(
        df,
        {
            output_col: F.concat(
                finding_violations, _check_category_details(document, template)
            )
        },
    )


def _build_violations(paths: Column, rule: str) -> Column:
    """Return a violation of `rule` for each non-null path."""
    return F.transform(
        F.array_compact(paths),
        lambda path: make_struct({"caminho": path, "regra": F.lit(rule)}),
    )


def _finding_path(index: Column, key: Column) -> Column:
    return F.format_string(f"{documents.FINDINGS}[%d].%s", index, key)


def _check_duplicate_ids(findings: Column) -> Column:
    def get_duplicate_paths(ids: Column) -> Column:
        return F.transform(
            ids,
            lambda finding_id, index: F.when(
                F.array_position(ids, finding_id) <= index,
                _finding_path(index, F.lit("id_achado")),
            ),
        )

    ids = F.transform(
        findings, lambda finding: jv.as_string(jv.get_path(finding, "id_achado"))
    )
    return _build_violations(let(ids, get_duplicate_paths), "id_repetido")


def _check_finding_details(findings: Column) -> Column:
    def get_violation_paths(finding: Column, index: Column) -> Column:
        def get_path_if_mismatched(finding_type: Column, details: Column) -> Column:
            matches_type = F.try_variant_get(
                finding, "$.tipo_achado", "string"
            ).eqNullSafe(finding_type)
            is_populated = F.exists(
                F.map_values(details), lambda value: value.isNotNull()
            )
            return F.when(
                is_populated & ~matches_type, _finding_path(index, finding_type)
            )

        details = (
            F.try_variant_get(finding, f"$.{k}", "map<string,string>")
            for k in _FINDING_TYPES_WITH_DETAILS
        )
        return F.zip_with(
            F.lit(list(_FINDING_TYPES_WITH_DETAILS)),
            F.array(*details),
            get_path_if_mismatched,
        )

    return _build_violations(
        F.flatten(F.transform(findings, get_violation_paths)), "detalhe_achado"
    )


def _check_category_details(document: Column, template: Template) -> Column:
    # A field's name lists its categories, as in `categoria_4_5_biopsia`.
    step_specs = [
        {
            "path": f.caminho,
            "key": f.key,
            "categories": re.findall(r"(?<!\d)\d(?!\d)", f.key),
        }
        for f in template.children(f"{documents.ASSESSMENT}.detalhamento")
    ]
    step_specs_array = nested_literal(
        step_specs,
        "array<struct<path: string, key: string, categories: array<string>>>",
    )

    def get_violation_paths(details: Column) -> Column:
        def get_path_if_mismatched(step_spec: Column) -> Column:
            value = details[step_spec["key"]]
            is_populated = F.coalesce(
                F.array_size(jv.as_array(value)) > 0,
                value.try_cast("string").isNotNull(),
            )
            matches_category = F.array_contains(
                step_spec["categories"], documents.birads(document)
            )
            return F.when(
                is_populated & ~matches_category.eqNullSafe(True), step_spec["path"]
            )

        return F.transform(step_specs_array, get_path_if_mismatched)

    assessment = document[documents.ASSESSMENT]
    details = F.try_variant_get(assessment, "$.detalhamento", "map<string, variant>")
    return _build_violations(let(details, get_violation_paths), "detalhe_categoria")
