"""Extract columns and rows from the JSON documents in a result table."""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions import json_values as jv
from laudaria.plans.evaluation import compute_once

PARSED_COLUMN = "_document"
# The mean confidence as a decimal, for exact comparison. Always added with `confianca_media`.
EXACT_CONFIDENCE_COLUMN = "confianca_exata"


class _FieldSpec(NamedTuple):
    read: Callable[[Column], Column]
    keys: tuple[str, ...] | None


# The extractor for each derived column and the top-level keys it needs; None means all keys.
_FIELD_SPECS = {
    "birads": _FieldSpec(documents.birads, (documents.ASSESSMENT,)),
    "acr": _FieldSpec(documents.density, (documents.DENSITY,)),
    "lateralidade": _FieldSpec(documents.laterality, (documents.TECHNIQUE,)),
    "setting": _FieldSpec(documents.setting, (documents.SETTING,)),
    "comparacao_disponivel": _FieldSpec(
        documents.has_prior_exam, (documents.PRIOR_EXAM,)
    ),
    "num_achados": _FieldSpec(documents.finding_count, (documents.FINDINGS,)),
    "confianca_media": _FieldSpec(
        lambda document: documents.mean_confidence(
            document, F.col(EXACT_CONFIDENCE_COLUMN)
        ),
        None,
    ),
    "confianca_minima": _FieldSpec(documents.lowest_confidence, None),
    "anotacoes_llm": _FieldSpec(
        documents.notes, (*documents.SECTIONS, documents.FINDINGS)
    ),
}
FIELD_NAMES = tuple(_FIELD_SPECS)


def filter_successful(results: DataFrame) -> DataFrame:
    """Return the successful rows, which have a document."""
    return results.filter(F.col("processamento_sucesso"))


def filter_failed(results: DataFrame) -> DataFrame:
    """Return the failed rows, which have an error instead of a document."""
    return results.filter(~F.col("processamento_sucesso"))


def with_parsed_document(
    results: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Parse each successful row's document once into `PARSED_COLUMN`, optionally limited to `keys`."""
    json_text = F.when(F.col("processamento_sucesso"), F.col("laudo_estruturado"))
    return compute_once(results, {PARSED_COLUMN: jv.parse_object(json_text, keys)})


def extract_fields(parsed_df: DataFrame, *names: str) -> DataFrame:
    """Derive the given `FIELD_NAMES` columns from `PARSED_COLUMN`; they are null on failed rows."""
    if "confianca_media" in names:
        parsed_df = compute_once(
            parsed_df.drop(EXACT_CONFIDENCE_COLUMN),
            {
                EXACT_CONFIDENCE_COLUMN: _cached_field_expression(
                    documents.exact_confidence
                )
            },
        )
    return parsed_df.withColumns(
        {name: _cached_field_expression(_FIELD_SPECS[name].read) for name in names}
    )


@cache
def _cached_field_expression(extractor: Callable[[Column], Column]) -> Column:
    """Build a field expression; cached because building it is slower than evaluating it on a small batch."""
    return F.when(F.col("processamento_sucesso"), extractor(F.col(PARSED_COLUMN)))


def with_fields(results: DataFrame, *names: str) -> DataFrame:
    """Ensure that a result table has the given `FIELD_NAMES` columns.

    Tables written by this library already store them and are returned unchanged. For other tables,
    each document is parsed once, limited to the keys that the missing columns need.
    """
    existing_columns = set(results.columns) - (
        set() if EXACT_CONFIDENCE_COLUMN in results.columns else {"confianca_media"}
    )
    missing_columns = [name for name in names if name not in existing_columns]
    if not missing_columns:
        return results
    keys_per_field = [_FIELD_SPECS[name].keys for name in missing_columns]
    keys = (
        None
        if None in keys_per_field
        else sorted({key for field_keys in keys_per_field for key in field_keys})
    )
    return extract_fields(with_parsed_document(results, keys), *missing_columns).drop(
        PARSED_COLUMN
    )


def compare_confidence(
    compare: Callable[[Column, Column], Column], threshold: Decimal
) -> Column:
    """Compare the mean confidence to `threshold`, as a decimal where representable and otherwise as a double."""
    return F.coalesce(
        *(
            compare(F.col(name), F.lit(threshold))
            for name in (EXACT_CONFIDENCE_COLUMN, "confianca_media")
        )
    )


def repair_ids(results: DataFrame) -> DataFrame:
    """Return the successful rows with the actual visit ID written into each document.

    The model never sees the ID and hallucinates one, which is returned as `id_anterior`. To verify
    the repair, `id_documento` and `chaves` hold the updated document's ID and sorted top-level keys.
    """
    document = F.col(PARSED_COLUMN)
    json_text = F.col("laudo_estruturado")
    keys = F.array_union(
        F.coalesce(F.map_keys(document), F.array()), F.lit([documents.VISIT_KEY])
    )
    repaired_df = with_parsed_document(filter_successful(results)).withColumns(
        {
            "id_anterior": jv.as_string(document[documents.VISIT_KEY]),
            "chaves": F.sort_array(keys),
            "laudo_estruturado": documents.with_visit_id(
                json_text, document, F.col("cd_atendimento")
            ),
        }
    )
    new_id = F.get_json_object(json_text, f"$.{documents.VISIT_KEY}")
    return repaired_df.withColumn("id_documento", new_id).drop(PARSED_COLUMN)


def _filter_reports_with_findings(results: DataFrame) -> DataFrame:
    parsed_df = with_parsed_document(
        filter_successful(results), [documents.ASSESSMENT, documents.FINDINGS]
    )
    return extract_fields(parsed_df, "birads", "num_achados")


def findings_list(results: DataFrame) -> DataFrame:
    """Return the reports that have findings, with the findings array as a JSON string in `achados`."""
    return (
        _filter_reports_with_findings(results)
        .filter(F.col("num_achados") > 0)
        .withColumn(
            "achados", F.get_json_object("laudo_estruturado", f"$.{documents.FINDINGS}")
        )
        .drop(PARSED_COLUMN)
    )


def findings_table(results: DataFrame) -> DataFrame:
    """Flatten findings into one typed row each, with the array index and the report's BI-RADS category."""
    report_columns = ["cd_atendimento", "dt_processamento"]
    exploded_findings = F.posexplode(documents.findings(F.col(PARSED_COLUMN))).alias(
        "indice", "finding"
    )
    finding = F.col("finding")

    def extract_string(path: str) -> Column:
        return jv.as_string(jv.get_path(finding, path)).alias(path.rpartition(".")[2])

    return (
        _filter_reports_with_findings(results)
        .select(*report_columns, "birads", exploded_findings)
        .filter(jv.is_object(finding))
        .select(
            *report_columns,
            "indice",
            "birads",
            extract_string("id_achado"),
            extract_string("tipo_achado"),
            extract_string("localizacao.lateralidade"),
            extract_string("localizacao.quadrante"),
            jv.as_number(jv.get_path(finding, "tamanho.maior_diametro_mm")).alias(
                "maior_diametro_mm"
            ),
            extract_string("tamanho.comparacao_exame_anterior.evolucao"),
        )
    )
