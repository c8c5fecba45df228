"""Validate documents against the template.

Only the first matching rule is reported: `desconhecido` for a key that is not in the template,
`ausente` for a required value that is missing or null, `tipo` for the wrong JSON type,
`valor` for a value outside the enum and `faixa` for one that is out of range.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions.nested import nested_literal
from laudaria.plans.evaluation import compute_once
from laudaria.template import Field, Template
from laudaria.validation.screen import passes_fast_validation

_SPEC_TYPE = (
    "struct<kind: string, if_missing: string, valores: array<string>, minimo: double,"
    " maximo: double, keys: array<string>, children: array<int>>"
)

# A node is either an object or array still to be expanded or, if `regra` is set, a violation.
_NODE_TYPE = "struct<caminho: string, spec: int, value: variant, regra: string>"

# The rule in `_specs[spec]` that `value` violates, or 'open' for an object or array to expand.
_VIOLATED_RULE_SQL = """
    CASE
        WHEN value IS NULL OR is_variant_null(value) THEN _specs[spec].if_missing
        WHEN _specs[spec].kind = 'object'
        THEN if(try_cast(value AS struct<>) IS NULL, 'tipo', 'open')
        WHEN _specs[spec].kind = 'boolean'
        THEN if(schema_of_variant(value) = 'BOOLEAN', NULL, 'tipo')
        WHEN _specs[spec].kind = 'array'
        THEN if(try_cast(value AS array<variant>) IS NULL, 'tipo', 'open')
        WHEN _specs[spec].kind = 'string' THEN CASE
            WHEN schema_of_variant(value) != 'STRING' THEN 'tipo'
            WHEN NOT array_contains(_specs[spec].valores, string(value)) THEN 'valor'
        END
        WHEN _specs[spec].kind != 'any' THEN CASE
            WHEN substring_index(schema_of_variant(value), '(', 1)
                NOT IN ('DECIMAL', 'BIGINT', 'DOUBLE') THEN 'tipo'
            WHEN _specs[spec].kind = 'int' AND double(value) % 1 != 0 THEN 'tipo'
            WHEN _specs[spec].minimo > double(value) THEN 'faixa'
            WHEN _specs[spec].maximo < double(value) THEN 'faixa'
        END
    END"""


def _build_validated_nodes_sql(values: str, specs: str, path: str) -> str:
    """Build SQL that validates `values` against `specs` and returns nodes; `path` may use the index `i`."""
    return f"""
        array_compact(transform(
            zip_with({values}, {specs}, (value, spec) -> {_VIOLATED_RULE_SQL}),
            (verdict, i) -> CASE WHEN verdict IS NOT NULL THEN named_struct(
                'caminho', {path},
                'spec', {specs}[i],
                'value', {values}[i],
                'regra', if(verdict = 'open', NULL, verdict)) END))"""


_KNOWN_MEMBERS_SQL = _build_validated_nodes_sql(
    values="known",
    specs="_specs[node.spec].children",
    path="concat_ws('.', node.caminho, _specs[node.spec].keys[i])",
)

_ARRAY_ITEMS_SQL = _build_validated_nodes_sql(
    values="items",
    specs="array_repeat(_specs[node.spec].children[0], size(items))",
    path="concat(node.caminho, '[', string(i), ']')",
)

# `transform(array(x), name -> ...)[0]` evaluates x once and binds it to a name.
_EXPAND_OBJECT_SQL = f"""
    transform(array(try_cast(node.value AS map<string, variant>)), members -> concat(
        transform(array_except(map_keys(members), _specs[node.spec].keys), key -> named_struct(
            'caminho', concat_ws('.', node.caminho, key),
            'spec', 0,
            'value', cast(NULL AS variant),
            'regra', 'desconhecido')),
        transform(
            array(transform(_specs[node.spec].keys, key -> members[key])),
            known -> {_KNOWN_MEMBERS_SQL})[0]))[0]"""

_EXPAND_ARRAY_SQL = f"transform(array(try_cast(node.value AS array<variant>)), items -> {_ARRAY_ITEMS_SQL})[0]"

# Expand the document breadth first from the root until only violations remain.
_VIOLATIONS_SQL = f"""
    aggregate(
        sequence(1, _levels),
        cast(
            array(struct(NULL, 0, coalesce(to_variant_object(_members), parse_json('{{}}')), NULL))
            AS array<{_NODE_TYPE}>),
        (nodes, level) -> flatten(transform(nodes, node -> CASE
            WHEN node.regra IS NOT NULL THEN array(node)
            WHEN _specs[node.spec].kind = 'object' THEN {_EXPAND_OBJECT_SQL}
            ELSE {_EXPAND_ARRAY_SQL}
        END)),
        nodes -> transform(nodes, node ->
            named_struct('caminho', node.caminho, 'regra', node.regra)))"""


def with_template_violations(
    df: DataFrame,
    document_col: str,
    template: Template,
    output_col: str,
    *,
    cleared: str | None = None,
) -> DataFrame:
    """Add `output_col` with the template violations of `laudo_estruturado`, fully parsed in `document_col`.

    The document is traversed level by level with the template as data, so the query plan does not
    grow with the template. Fields nested under a violation are not reported. Rows where the column
    `cleared` is true are known to be valid and need no value in `document_col`.
    """
    helper_cols = {
        "_specs": nested_literal(_build_specs(template), f"array<{_SPEC_TYPE}>"),
        "_levels": F.lit(max(map(_get_field_depth, template.fields), default=1)),
        "_members": F.col(document_col),
    }
    is_known_valid = passes_fast_validation(
        F.col("laudo_estruturado"), F.col(document_col), template
    )
    if cleared:
        is_known_valid = F.col(cleared) | is_known_valid
    violations = F.when(is_known_valid, F.array()).otherwise(F.expr(_VIOLATIONS_SQL))
    return compute_once(df.withColumns(helper_cols), {output_col: violations}).drop(
        *helper_cols
    )


def _get_field_depth(field: Field) -> int:
    """Return the nesting depth of the field's deepest values, counted from the document root."""
    return (
        1
        + field.caminho.count(".")
        + field.caminho.count("[]")
        + field.tipo.endswith("_array")
    )


def _build_specs(template: Template) -> list[dict]:
    """Flatten the template into a list of validation specs, root first. `children` holds indices into it."""
    specs: list[dict] = []

    def add_spec(field: Field, field_type: str, missing_rule: str | None) -> int:
        index = len(specs)
        spec = {"kind": field_type, "if_missing": missing_rule}
        specs.append(spec)
        if field_type.endswith("_array"):
            spec.update(
                kind="array",
                children=[add_spec(field, field_type.removesuffix("_array"), "tipo")],
            )
        elif field_type == "object":
            members = template.checked_children(field.caminho)
            child_indices = [
                add_spec(m, m.tipo, None if m.anulavel else "ausente") for m in members
            ]
            spec.update(keys=[member.key for member in members], children=child_indices)
        else:
            spec.update(valores=field.allowed, minimo=field.minimo, maximo=field.maximo)
        return index

    add_spec(Field("", "object"), "object", None)
    return specs
