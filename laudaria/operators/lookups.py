"""Lookup queries over a result table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.operators.fields import filter_failed, with_fields
from laudaria.operators.inputs import preview
from laudaria.plans.skew import first_per_key, nulls_last
from laudaria.sources.result_table import processed_on


def result_preview(results: DataFrame, size: int = 10) -> DataFrame:
    """Return summary columns for the first `size` results, ordered by visit ID."""
    stored_columns = ["cd_atendimento", "dt_processamento", "processamento_sucesso"]
    derived_columns = ["birads", "acr", "num_achados"]
    # Prefilter on visit ID so that only the candidate rows' documents are parsed.
    max_id_df = preview(results.select("cd_atendimento"), ["cd_atendimento"], size).agg(
        F.max("cd_atendimento")
    )
    candidates_df = results.filter(F.col("cd_atendimento") <= max_id_df.scalar())
    preview_df = preview(
        with_fields(candidates_df, *derived_columns),
        stored_columns + derived_columns,
        size,
    )
    return preview_df.select(
        "cd_atendimento", *derived_columns, "processamento_sucesso"
    )


def result_summary(results: DataFrame) -> DataFrame:
    """Return summary columns for every result; extracted fields and duration are null for failures."""
    success = F.col("processamento_sucesso")
    fields = ["birads", "acr", "num_achados"]
    duration_seconds = F.when(success, F.col("tempo_processamento_s"))
    return with_fields(results, *fields).select(
        "cd_atendimento",
        success.alias("sucesso"),
        *fields,
        duration_seconds.alias("tempo_s")
    )


def get_visit_results(results: DataFrame, visit_id: str) -> DataFrame:
    """Return all rows for the given visit."""
    return results.filter(F.col("cd_atendimento") == visit_id)


def search_text(results: DataFrame, term: str) -> DataFrame:
    """Return rows whose report text contains the exact substring `term`, with their BI-RADS category."""
    return with_fields(
        results.filter(F.col("ds_laudo_medico").contains(term)), "birads"
    )


def get_failures_on_day(results: DataFrame, day: date) -> DataFrame:
    """Return rows that failed on the given UTC day."""
    return filter_failed(results).filter(processed_on(results, day))


def failure_sample(results: DataFrame, size: int = 10) -> DataFrame:
    """Return the first `size` failed rows by visit ID, with their error message and report text."""
    columns = ["cd_atendimento", "erro_processamento", "ds_laudo_medico"]
    return preview(filter_failed(results).select(columns), columns, size)


def current_run_ordering() -> list[Column]:
    """Return sort keys that order a visit's runs by success first, then by most recent."""
    return [~F.col("processamento_sucesso"), -F.unix_micros("dt_processamento")]


def current_result_ordering() -> list[Column]:
    """Return sort keys, including tie-breakers, that put a visit's current result first."""
    return [
        *current_run_ordering(),
        *nulls_last("modelo_llm"),
        *nulls_last("laudo_estruturado"),
        *nulls_last("erro_processamento"),
    ]


def get_current_results(results: DataFrame) -> DataFrame:
    """Return each visit's latest success, or latest failure if none succeeded, with its run count."""
    value_columns = [
        "dt_processamento",
        "processamento_sucesso",
        "modelo_llm",
        "erro_processamento",
        "birads",
    ]
    current_df = first_per_key(
        with_fields(results, "birads"),
        ["cd_atendimento"],
        current_result_ordering(),
        value_columns,
    )
    run_counts_df = results.groupBy("cd_atendimento").agg(
        F.count_distinct("dt_processamento").alias("execucoes")
    )
    return current_df.join(run_counts_df, "cd_atendimento")
