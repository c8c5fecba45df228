"""Retry failed visits in passes, with model fallback, until each succeeds or runs out of attempts."""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions.text import is_blank, sql_name
from laudaria.models.recorded import NO_CALL_MESSAGE, NO_CALL_TYPE
from laudaria.models.requests import Endpoint, Model
from laudaria.operators.calls import judge_calls
from laudaria.operators.structuring import structure_reports, filter_non_blank
from laudaria.plans.skew import look_up, salted_lookup_join, prefilter_by_keys
from laudaria.plans.workspace import materialize
from laudaria.template import Template


def retry_until_done(
    pending: DataFrame, run_pass: Callable[[DataFrame, int], DataFrame]
) -> DataFrame:
    """Call `run_pass(pending, pass_number)` until every row has succeeded or run out of attempts.

    `run_pass` returns one row per pending row, with its columns and an `_again` flag marking the rows
    to retry. Each pass is materialized, so losing an executor does not recompute earlier passes.
    """
    completed_dfs = []
    for pass_number in count(1):
        results = materialize(run_pass(pending, pass_number), "retry")
        completed_dfs.append(results.filter(~F.col("_again")).drop("_again"))
        pending = results.filter("_again").select(*map(sql_name, pending.columns))
        if pending.isEmpty():
            break
    return reduce(DataFrame.unionByName, completed_dfs)


def retry_with_fallback(
    reports: DataFrame,
    model: Model,
    endpoints: Sequence[Endpoint],
    attempts_each: int = 2,
    template: Template | None = None,
) -> DataFrame:
    """Structure the reports, trying each endpoint in order up to `attempts_each` times on failure.

    Returns each report's last result row and its attempt count, `tentativas` (0 for a blank report).
    """
    schedule = [endpoint for endpoint in endpoints for _ in range(attempts_each)]
    if not schedule:
        raise ValueError("At least one endpoint and one attempt are needed")
    has_text = ~is_blank(F.col("ds_laudo_medico"))

    def run_pass(pending: DataFrame, pass_number: int) -> DataFrame:
        should_retry = (
            has_text
            & ~F.col("processamento_sucesso")
            & F.lit(pass_number < len(schedule))
        )
        results = structure_reports(
            pending, model, schedule[pass_number - 1], template=template
        )
        return results.withColumns(
            {
                "tentativas": F.when(has_text, pass_number).otherwise(0),
                "_again": should_retry,
            }
        )

    return retry_until_done(reports, run_pass)


def replay_retries(
    reports: DataFrame, calls: DataFrame, endpoints: Sequence[Endpoint]
) -> DataFrame:
    """Replay the attempts in a call log to get the final outcome of each visit that has text.

    A visit's attempts are its calls to the models of `endpoints`, ordered by `prioridade` and then time.
    Returns the attempt count up to the first success, and the last attempt's outcome. Runs one pass per
    priority, however many calls a visit has, and each pass reads only the responses of still-failing visits.
    """
    priorities = sorted({endpoint.prioridade for endpoint in endpoints})
    null_string = F.lit(None).cast("string")
    default_outcome = {
        "sucesso": F.lit(False),
        "modelo": null_string,
        "erro": F.lit(f"{NO_CALL_TYPE}: {NO_CALL_MESSAGE}"),
        "birads": null_string,
    }
    visits = (
        filter_non_blank(reports)
        .select("cd_atendimento")
        .distinct()
        .withColumns({"tentativas": F.lit(0)} | default_outcome)
    )

    def run_pass(pending: DataFrame, pass_number: int) -> DataFrame:
        models = [
            endpoint.modelo
            for endpoint in endpoints
            if endpoint.prioridade == priorities[pass_number - 1]
        ]
        attempts_df = _summarize_attempts(
            _get_visit_calls(pending, calls.filter(F.col("modelo").isin(models))),
            list(default_outcome),
        )
        last_outcome = F.coalesce("last", F.struct(*default_outcome))
        return pending.join(attempts_df, "cd_atendimento", "left").select(
            "cd_atendimento",
            (F.col("tentativas") + F.zeroifnull("made"))
            .cast("int")
            .alias("tentativas"),
            *(last_outcome[name].alias(name) for name in default_outcome),
            (~last_outcome["sucesso"] & F.lit(pass_number < len(priorities))).alias(
                "_again"
            ),
        )

    return retry_until_done(visits, run_pass) if priorities else visits


def _get_visit_calls(visits: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the calls of the given visits, keeping a hot key's rows spread across tasks."""
    filtered_calls = prefilter_by_keys(calls, visits, "cd_atendimento")
    if filtered_calls is not calls:
        return filtered_calls
    return salted_lookup_join(
        calls, visits.select("cd_atendimento"), ["cd_atendimento"], "semi"
    )


def _summarize_attempts(calls: DataFrame, outcome_columns: Sequence[str]) -> DataFrame:
    """Return each visit's distinct call count up to its first success (`made`) and final outcome (`last`)."""
    call_order = F.col("turn")
    evaluated_calls = judge_calls(calls, [documents.ASSESSMENT]).withColumn(
        "birads", documents.birads(F.col("documento"))
    )
    attempts_df = materialize(
        evaluated_calls.select(
            "cd_atendimento",
            F.struct("dt_chamada", "id_chamada").alias("turn"),
            *outcome_columns,
        ),
        "attempts",
    )
    first_success_df = (
        attempts_df.filter("sucesso")
        .groupBy("cd_atendimento")
        .agg(F.min(call_order).alias("settled"))
    )
    return (
        look_up(attempts_df, first_success_df, ["cd_atendimento"])
        .filter(F.col("settled").isNull() | (call_order <= F.col("settled")))
        .distinct()
        .groupBy("cd_atendimento")
        .agg(
            F.count("*").alias("made"),
            F.max_by(F.struct(*outcome_columns), call_order).alias("last"),
        )
    )
