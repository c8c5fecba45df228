"""Convert documents to structs that follow the template schema."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions import json_values as jv
from laudaria.functions.nested import nested_literal, let, make_struct
from laudaria.functions.ratios import percent
from laudaria.operators.fields import filter_successful
from laudaria.plans.evaluation import compute_once
from laudaria.template import Field, Template

_CONVERTERS_BY_TYPE = {
    "string": jv.as_string,
    "boolean": jv.as_flag,
    "int": jv.as_integer,
    "float": jv.as_number,
}


def to_typed_documents(results: DataFrame, template: Template) -> DataFrame:
    """Return successful rows with a typed `documento` struct that can be queried by path in SQL.

    Values of the wrong JSON type become null. As with the extracted key fields, booleans may be
    quoted and enum values may be integers. Keys not in the template and array elements of the wrong
    type are dropped, and missing arrays become empty arrays.
    """

    def convert_struct(value: Column, parent_path: str) -> Column:
        return make_struct(
            {
                field.key: convert_field(value[field.key], field)
                for field in template.children(parent_path)
            }
        )

    def convert_value(value: Column, field: Field) -> Column:
        if not field.is_leaf:
            return convert_struct(value, field.caminho)
        base_type = field.tipo.removesuffix("_array")
        return (
            jv.as_label
            if base_type == "string" and field.valores
            else _CONVERTERS_BY_TYPE[base_type]
        )(value)

    def convert_field(value: Column, field: Field) -> Column:
        if not field.tipo.endswith("_array"):
            return convert_value(value, field)
        items = jv.as_array(value) if field.is_leaf else F.array_compact(value)
        return F.coalesce(
            F.array_compact(
                F.transform(items, lambda item: convert_value(item, field))
            ),
            F.array(),
        )

    documents_df = with_template_struct(
        filter_successful(results), template, "documento"
    )
    return documents_df.withColumn(
        "documento",
        let(F.col("documento"), lambda document: convert_struct(document, "")),
    )


def with_template_struct(
    results: DataFrame, template: Template, output_column: str
) -> DataFrame:
    """Add each document as a struct that follows the template schema, with variant leaf fields."""
    document_variant = F.to_variant_object(jv.parse_object(F.col("laudo_estruturado")))
    return compute_once(
        results,
        {
            output_column: document_variant.try_cast(
                template.spark_type(leaf_type="variant")
            )
        },
    )


def _path_sql(item_sql: str, scope: str, field: Field) -> str:
    """Build SQL to access a field of `item_sql`, which is the document or an element of the `scope` array."""
    segments = field.caminho.removeprefix(f"{scope}[].").split(".")
    return ".".join([item_sql, *(f"`{segment}`" for segment in segments)])


def _iter_scopes(
    template: Template, scope: str, items_sql: str
) -> Iterator[tuple[str, str]]:
    """Yield a scope's path and the SQL for its objects, then recurse into nested object arrays."""
    yield scope, items_sql
    for field in template.below(scope):
        if field.tipo == "object_array":
            arrays_sql = f"array_compact(transform({items_sql}, item -> {_path_sql('item', scope, field)}))"
            yield from _iter_scopes(
                template, field.caminho, f"array_compact(flatten({arrays_sql}))"
            )


def field_completeness(results: DataFrame, template: Template) -> DataFrame:
    """Compute how often each leaf field of the template is populated (not null, `""` or `[]`).

    `base` is the denominator: the document count, or the finding count for fields within a finding.
    """
    # Leaves are keyed by scope index and position within the scope. Each object emits its leaf
    # values in that order, so one scan counts them all and only integers are shuffled.
    leaf_metadata, scope_exprs = [], []
    for scope_index, (scope, items_sql) in enumerate(
        _iter_scopes(template, "", "array(_values)")
    ):
        leaves = [field for field in template.below(scope) if field.is_leaf]
        leaf_metadata += [
            {"scope": scope_index, "leaf": i, "caminho": leaf.caminho}
            for i, leaf in enumerate(leaves)
        ]
        values_sql = ", ".join(_path_sql("item", scope, leaf) for leaf in leaves)
        scope_exprs.append(
            f"transform({items_sql}, item -> struct({scope_index} AS scope, array({values_sql}) AS leaves))"
        )

    value = F.col("value")
    is_populated = F.coalesce(
        F.array_size(jv.as_array(value)) > 0, value.try_cast("string") != ""
    )
    counts_df = (
        with_template_struct(filter_successful(results), template, "_values")
        .selectExpr(f"inline(concat({', '.join(scope_exprs)}))")
        .select("scope", F.posexplode_outer("leaves").alias("leaf", "value"))
        .groupBy("scope", "leaf")
        .agg(F.count("*").alias("base"), F.count_if(is_populated).alias("preenchidos"))
    )
    all_leaves_df = results.sparkSession.tvf.inline(
        nested_literal(
            leaf_metadata, "array<struct<scope: int, leaf: int, caminho: string>>"
        )
    )
    return (
        all_leaves_df.join(counts_df, ["scope", "leaf"], "left")
        .fillna(0, ["base", "preenchidos"])
        .select("caminho", "base", "preenchidos")
        .withColumn("percentual", percent(F.col("preenchidos"), F.col("base")))
    )
