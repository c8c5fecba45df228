"""Find numeric values in a model's document that do not appear in the source report."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.json_values import as_number
from laudaria.functions.nested import make_struct
from laudaria.functions.text import normalize_text_sql
from laudaria.operators.fields import filter_successful
from laudaria.operators.typed import with_template_struct
from laudaria.plans.evaluation import compute_once
from laudaria.rules.numbers import NO_LETTER_LOOKAHEAD, NUMBER_PATTERN, to_number
from laudaria.template import Template

TOLERANCE = 1e-6

_NUMERIC_FIELDS_TYPE = "array<struct<caminho: string, valor: double>>"
# One or more numbers separated by "x", with an optional length unit.
_MEASUREMENT_PATTERN = (
    f"{NUMBER_PATTERN}(?: ?x ?{NUMBER_PATTERN})*+(?: ?[mc]m{NO_LETTER_LOOKAHEAD})?"
)


def find_ungrounded_measurements(results: DataFrame, template: Template) -> DataFrame:
    """Return one row per numeric document value not found anywhere in the report text.

    Confidence scores are excluded. Millimetre fields must match a measurement in mm or cm after
    unit conversion, which catches centimetres extracted as millimetres. Other fields may match any
    number, and a height may also match a number divided by 100.
    """
    documents_df = with_template_struct(
        filter_successful(results), template, "_document"
    )
    numeric_fields = F.filter(
        _extract_numeric_fields(template, "", F.col("_document"), F.lit("")),
        lambda field: field["valor"].isNotNull(),
    )
    numeric_fields_df = (
        compute_once(documents_df, {"_claims": numeric_fields})
        .drop("_document")
        .filter(F.size("_claims") > 0)
    )

    def extract_numbers(measurement: Column) -> Column:
        def parse_number(digits: Column) -> Column:
            value_mm = F.when(
                measurement.endswith("m"),
                to_number(digits, measurement.endswith("cm").cast("int")),
            )
            return make_struct({"plain": to_number(digits), "mm": value_mm})

        return F.transform(
            F.regexp_extract_all(measurement, F.lit(NUMBER_PATTERN), 0), parse_number
        )

    def is_ungrounded(field: Column) -> Column:
        key = F.substring_index(field["caminho"], ".", -1)

        def is_close(number: Column) -> Column:
            return F.coalesce(F.abs(number - field["valor"]) <= TOLERANCE, F.lit(False))

        def matches_field(number: Column) -> Column:
            matches_any_unit = is_close(number["plain"]) | (
                (key == "altura") & is_close(number["plain"] / 100)
            )
            return F.when(key.endswith("_mm"), is_close(number["mm"])).otherwise(
                matches_any_unit
            )

        return ~F.exists("_stated", matches_field)

    measurements = F.regexp_extract_all(
        F.expr(normalize_text_sql("coalesce(ds_laudo_medico, '')")),
        F.lit(_MEASUREMENT_PATTERN),
        0,
    )
    report_numbers_df = compute_once(
        numeric_fields_df,
        {"_stated": F.flatten(F.transform(measurements, extract_numbers))},
    )
    return report_numbers_df.select(
        "*", F.inline(F.filter("_claims", is_ungrounded))
    ).drop("_claims", "_stated")


def _extract_numeric_fields(
    template: Template, parent_path: str, struct: Column, prefix: Column
) -> Column:
    """Recursively collect the path and nullable value of each numeric field in an object."""

    def iter_field_arrays() -> Iterator[Column]:
        for field in template.children(parent_path):
            value = struct[field.key]
            path = F.concat(prefix, F.lit(field.key))
            if field.tipo == "object":
                yield _extract_numeric_fields(
                    template, field.caminho, value, F.concat(path, F.lit("."))
                )
            elif field.tipo == "object_array":
                yield _extract_array_numeric_fields(
                    template, field.caminho, value, path
                )
            elif field.tipo in ("int", "float") and field.key != "confianca":
                yield F.array(make_struct({"caminho": path, "valor": as_number(value)}))

    return F.concat(F.array().cast(_NUMERIC_FIELDS_TYPE), *iter_field_arrays())


def _extract_array_numeric_fields(
    template: Template, parent_path: str, items: Column, path: Column
) -> Column:
    def extract_item_fields(item: Column, index: Column) -> Column:
        return _extract_numeric_fields(
            template,
            parent_path,
            item,
            F.concat(path, F.lit("["), index.cast("string"), F.lit("].")),
        )

    return F.coalesce(F.flatten(F.transform(items, extract_item_fields)), F.array())
