"""Deduplicate identical requests so that they share one model call."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.replies import parse_response
from laudaria.models.requests import Model
from laudaria.plans.skew import first_per_key, look_up, salted_lookup_join
from laudaria.plans.workspace import materialize

_REQUEST_ID_COLUMNS = ("_request", "cd_atendimento")


@dataclass(frozen=True)
class DeduplicatingModel:
    """Calls `model` once per distinct request and reuses the response for all matching rows.

    Clinics use boilerplate text for normal exams, so this saves calls and keeps identical reports
    from getting different documents. Failures are not reused: the request is retried for its next
    visit and, after `lone_askers` failures, for all its remaining visits at once. Responses are
    materialized after each attempt, so a later failure does not repeat earlier calls.
    """

    model: Model
    lone_askers: int = 2

    def answer(self, df: DataFrame, request: Column) -> DataFrame:
        """See `Model.answer`. A row gets its request's success with the lowest visit ID, else its own failure."""
        keyed_df = df.withColumn("_request", F.unhex(F.sha2(F.to_json(request), 256)))
        pending_df = keyed_df.select(*_REQUEST_ID_COLUMNS, F.struct("*").alias("_row"))
        response_dfs = []
        is_reusable = (
            request["mensagem_usuario"].isNull()
            | parse_response(F.col("_call"), [])["sucesso"]
        )
        for dedup_keys in [["_request"]] * self.lone_askers + [_REQUEST_ID_COLUMNS]:
            deduped_df = first_per_key(
                pending_df, dedup_keys, ["cd_atendimento"], ["_row"]
            ).select("_row.*")
            deduped_df = materialize(deduped_df, "askers")
            if response_dfs and deduped_df.isEmpty():
                break
            response_df = self.model.answer(deduped_df, request).select(
                *_REQUEST_ID_COLUMNS, "_call", is_reusable.alias("_shared")
            )
            response_dfs.append(materialize(response_df, "answers"))
            unresolved_df = look_up(
                pending_df,
                response_dfs[-1].filter("_shared").select("_request"),
                ["_request"],
                "anti",
            )
            pending_df = look_up(
                unresolved_df,
                response_dfs[-1].filter("NOT _shared").select(*_REQUEST_ID_COLUMNS),
                _REQUEST_ID_COLUMNS,
                "anti",
            )

        all_responses_df = reduce(DataFrame.union, response_dfs)
        shared_df = first_per_key(
            all_responses_df.filter("_shared"),
            ["_request"],
            ["cd_atendimento"],
            ["_call"],
        )
        failures_df = all_responses_df.filter("NOT _shared").select(
            *_REQUEST_ID_COLUMNS, F.col("_call").alias("_failure")
        )
        joined_df = look_up(
            salted_lookup_join(keyed_df, shared_df, ["_request"]),
            failures_df,
            _REQUEST_ID_COLUMNS,
        )
        return joined_df.withColumn("_call", F.coalesce("_call", "_failure")).drop(
            "_request", "_failure"
        )
