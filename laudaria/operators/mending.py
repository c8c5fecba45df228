"""Repair stored documents without calling the model again."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions.documents import with_visit_id
from laudaria.functions.json_values import parse_object
from laudaria.operators.fields import (
    EXACT_CONFIDENCE_COLUMN,
    FIELD_NAMES,
    PARSED_COLUMN,
    filter_successful,
    with_parsed_document,
)
from laudaria.operators.validation import VALIDATION_COLUMNS
from laudaria.plans.evaluation import compute_once
from laudaria.plans.shipping import ship_library
from laudaria.template import Template
from laudaria.validation.conformance import with_template_violations
from laudaria.validation.repairs import DocumentRepairer
from laudaria.validation.screen import passes_fast_validation

_REPAIR_RESULT_TYPE = pa.struct({"text": pa.string(), "paths": pa.list_(pa.string())})


def repair_documents(results: DataFrame, template: Template) -> DataFrame:
    """Return successful rows with the visit ID and safe repairs applied to their documents.

    `laudo_original` preserves the stored text. `corrigidos` lists the repaired paths and `restantes`
    the paths that still fail validation; `valido` is true if none remain. Columns derived from the
    original document are dropped. Only documents that fail fast validation are sent to the Python
    UDF. Those that pass and are unchanged apart from the ID, which accepts any value, are parsed
    and validated only once.
    """
    repairer = DocumentRepairer(template)
    ship_library(results.sparkSession)

    @F.arrow_udf("text string, paths array<string>")
    def repair_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [repairer(text) if text else (None, []) for text in texts.to_pylist()],
            _REPAIR_RESULT_TYPE,
        )

    text = F.col("laudo_estruturado")
    document = F.col(PARSED_COLUMN)
    stored_df = with_parsed_document(
        filter_successful(results).drop(
            *FIELD_NAMES, EXACT_CONFIDENCE_COLUMN, *VALIDATION_COLUMNS
        )
    )
    prechecked_df = compute_once(
        stored_df,
        {
            "_text": with_visit_id(text, document, F.col("cd_atendimento")),
            "_sound": passes_fast_validation(text, document, template),
        },
    ).drop(PARSED_COLUMN)
    text_after_id = F.substr("_text", F.instr("_text", ","))
    skip_revalidation = F.col("_sound") & text.endswith(text_after_id)
    repaired_df = compute_once(
        prechecked_df, {"_mended": repair_udf(F.when(~F.col("_sound"), F.col("_text")))}
    ).withColumns(
        {
            "laudo_original": text,
            "laudo_estruturado": F.coalesce("_mended.text", "_text"),
            "_cleared": skip_revalidation,
        }
    )
    parsed_df = compute_once(
        repaired_df, {PARSED_COLUMN: F.when(~F.col("_cleared"), parse_object(text))}
    )
    validated_df = with_template_violations(
        parsed_df, PARSED_COLUMN, template, "_left", cleared="_cleared"
    )
    status_columns = {
        "corrigidos": F.col("_mended.paths"),
        "restantes": F.sort_array("_left.caminho"),
        "valido": F.size("_left") == 0,
    }
    return validated_df.withColumns(status_columns).drop(
        PARSED_COLUMN, "_text", "_sound", "_mended", "_cleared", "_left"
    )
