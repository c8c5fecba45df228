"""Convert free-text reports into structured documents using a model."""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.documents import with_visit_id
from laudaria.functions.replies import BLANK_REPORT_ERROR, parse_response
from laudaria.functions.text import is_blank
from laudaria.functions.times import run_timestamp
from laudaria.models.requests import Endpoint, Model, build_chat_request
from laudaria.operators.fields import FIELD_NAMES, PARSED_COLUMN, extract_fields
from laudaria.operators.validation import VALIDATION_COLUMNS, with_validation_columns
from laudaria.plans.evaluation import compute_once
from laudaria.template import Template


def filter_non_blank(reports: DataFrame) -> DataFrame:
    """Return reports whose text is not blank."""
    return reports.filter(~is_blank(F.col("ds_laudo_medico")))


def render_requests(reports: DataFrame, endpoint: Endpoint) -> DataFrame:
    """Build the model's chat request for each non-blank report."""
    request = build_chat_request(F.col("ds_laudo_medico"), endpoint).alias("request")
    return (
        filter_non_blank(reports)
        .select("cd_atendimento", request)
        .select("cd_atendimento", "request.*")
    )


def structure_reports(
    reports: DataFrame,
    model: Model,
    endpoint: Endpoint,
    *,
    run_time: datetime | Column | None = None,
    template: Template | None = None,
) -> DataFrame:
    """Return one row per report with its input columns, document or error, and extracted fields.

    Blank reports, exceptions and unparseable responses become failed rows. If `template` is given,
    the documents are also validated. Every action on the result reads the responses again, so write
    it out first and query the saved table.
    """
    request, response, result_columns = _build_structuring_expressions(endpoint)
    responses_df = model.answer(reports.drop(*VALIDATION_COLUMNS), request)
    parsed_df = compute_once(responses_df, {"_reply": response}).withColumns(
        {"dt_processamento": run_timestamp(run_time)} | result_columns
    )
    results = extract_fields(parsed_df.drop("_call", "_reply"), *FIELD_NAMES)
    return (with_validation_columns(results, template) if template else results).drop(
        PARSED_COLUMN
    )


@cache
def _build_structuring_expressions(
    endpoint: Endpoint,
) -> tuple[Column, Column, dict[str, Column]]:
    """Build the request, the `_reply` parsed from `_call`, and the result columns; cached across batches."""
    text = F.col("ds_laudo_medico")
    response = F.col("_reply")
    success = response["sucesso"]
    document = response["documento"]
    json_with_id = with_visit_id(
        response["laudo_estruturado"], document, F.col("cd_atendimento")
    )
    result_columns = {
        "processamento_sucesso": success,
        "laudo_estruturado": F.when(success, json_with_id),
        "modelo_llm": F.lit(endpoint.modelo),
        "erro_processamento": F.when(is_blank(text), BLANK_REPORT_ERROR).otherwise(
            response["erro"]
        ),
        "tempo_processamento_s": F.col("_call.tempo_s"),
        "tamanho_resposta": response["tamanho_resposta"],
        "resposta_bruta": response["resposta_bruta"],
        PARSED_COLUMN: document,
    }
    return (
        build_chat_request(text, endpoint),
        parse_response(F.col("_call")),
        result_columns,
    )
