"""A model that replays responses from a call log."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.replies import INVALID_JSON_ERROR, NO_JSON_ERROR
from laudaria.models.requests import CALL_TYPE, Model
from laudaria.plans.skew import (
    first_per_key,
    salted_lookup_join,
    prefilter_by_keys,
    profile_keys,
)

NO_CALL_TYPE = "LookupError"
NO_CALL_MESSAGE = "sem resposta"
_UNKNOWN_ERROR = "Exception"
_LOGGED_CALL_COLUMN = "_logged_call"


def logged_call_struct() -> Column:
    """Pack a call log row's result columns into a `CALL_TYPE` struct."""
    return F.struct("resposta", "erro_tipo", "erro_mensagem", "tempo_s")


@dataclass(frozen=True)
class RecordedModel:
    """Replays each visit's first logged call to the requested model.

    Use it to rebuild a result table without paying for the calls again, or to run any job offline.
    The log is read through a join, so it can be as large as the reports table. A visit missing
    from the log fails as if its call had raised `LookupError`.
    """

    calls: DataFrame

    @classmethod
    def from_results(cls, results: DataFrame) -> Self:
        """Build a call log from a result table, for runs whose raw responses were not stored.

        Parse failures are replayed as empty responses. Other failures are replayed as the
        exception named in the error message.
        """
        error = F.coalesce("erro_processamento", F.lit(_UNKNOWN_ERROR))
        is_parse_error = (error == NO_JSON_ERROR) | error.startswith(
            INVALID_JSON_ERROR.partition(":")[0]
        )
        exception_parts = F.when(
            ~F.col("processamento_sucesso") & ~is_parse_error, F.split(error, ": ", 2)
        )
        return cls(
            results.select(
                F.xxhash64("laudo_estruturado", "tempo_processamento_s").alias(
                    "id_chamada"
                ),
                "cd_atendimento",
                F.col("modelo_llm").alias("modelo"),
                F.col("dt_processamento").alias("dt_chamada"),
                F.col("tempo_processamento_s").alias("tempo_s"),
                F.when(
                    F.col("processamento_sucesso"), F.col("laudo_estruturado")
                ).alias("resposta"),
                F.get(exception_parts, 0).alias("erro_tipo"),
                F.get(exception_parts, 1).alias("erro_mensagem"),
            )
        )

    def answer(self, df: DataFrame, request: Column) -> DataFrame:
        """See `Model.answer`; `df` must have a `cd_atendimento` column."""
        join_keys = ["cd_atendimento", "_model"]
        key_profile = profile_keys(df, "cd_atendimento")
        calls = prefilter_by_keys(self.calls, df, "cd_atendimento", key_profile)
        call_log = calls.withColumns(
            {"_model": F.col("modelo"), "_call": logged_call_struct()}
        )
        first_calls = first_per_key(
            call_log, join_keys, ["dt_chamada", "id_chamada"], ["_call"]
        )
        missing_call = F.struct(
            *map(F.lit, (None, NO_CALL_TYPE, NO_CALL_MESSAGE, None))
        ).cast(CALL_TYPE)
        call_result = F.when(
            request["mensagem_usuario"].isNotNull(), F.coalesce("_call", missing_call)
        )
        keyed_df = df.withColumn("_model", request["modelo"])
        joined_df = salted_lookup_join(
            keyed_df, first_calls, join_keys, profile=key_profile
        )
        return joined_df.withColumn("_call", call_result).drop("_model")

    def look_ahead(self, df: DataFrame, request: Column) -> tuple[DataFrame, Model]:
        """Return `df` with its logged calls prefetched, and a model that replays them for `request`.

        Each `answer` call scans the whole log. Once the returned rows are materialized, any batch
        of them can be processed without another scan.
        """
        return (
            self.answer(df, request).withColumnRenamed("_call", _LOGGED_CALL_COLUMN),
            _PrefetchedModel(),
        )


class _PrefetchedModel:
    """Replays the calls prefetched by `RecordedModel.look_ahead`."""

    def answer(self, df: DataFrame, request: Column) -> DataFrame:
        return df.withColumnRenamed(_LOGGED_CALL_COLUMN, "_call")
