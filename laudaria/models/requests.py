"""Endpoint configuration, chat request construction and the `Model` protocol."""

from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.nested import make_struct
from laudaria.functions.text import is_blank
from laudaria.plans.evaluation import collect_bounded

MAX_ENDPOINTS = 1_000

# Schema of a call result: the response or the exception raised, and the duration in seconds.
CALL_TYPE = "struct<resposta: string, erro_tipo: string, erro_mensagem: string, tempo_s: double>"


class Endpoint(NamedTuple):
    """A model with its prompt and call settings. A lower `prioridade` is tried first."""

    modelo: str
    sistema: str
    instrucoes: str
    cabecalho: str
    lembrete: str
    temperatura: float = 0.1
    max_tokens: int = 4096
    prioridade: int = 1


def load_endpoints(model_endpoints: DataFrame) -> dict[str, Endpoint]:
    """Load endpoints, keyed by model name in priority order, from a table with a column per field."""
    endpoints_df = model_endpoints.select(*Endpoint._fields)
    rows = collect_bounded(endpoints_df, MAX_ENDPOINTS, "The endpoint table")
    sorted_rows = sorted(rows, key=lambda row: (row["prioridade"], row["modelo"]))
    return {row["modelo"]: Endpoint(*row) for row in sorted_rows}


def build_chat_request(text: Column, endpoint: Endpoint) -> Column:
    """Build the request struct for a report, embedding its text verbatim.

    For a blank report `mensagem_usuario` is null, which tells the model to skip the call.
    """
    prefix = "\n\n".join([endpoint.instrucoes, "---", endpoint.cabecalho, ""])
    suffix = "\n\n".join(["", "---", endpoint.lembrete + "\n"])
    return make_struct(
        {
            "modelo": F.lit(endpoint.modelo),
            "temperatura": F.lit(float(endpoint.temperatura)),
            "max_tokens": F.lit(endpoint.max_tokens),
            "mensagem_sistema": F.lit(endpoint.sistema),
            "mensagem_usuario": F.when(
                ~is_blank(text), F.concat(F.lit(prefix), text, F.lit(suffix))
            ),
        }
    )


class Model(Protocol):
    """Interface for running model requests over a DataFrame."""

    def answer(self, df: DataFrame, request: Column) -> DataFrame:
        """Return each row of `df` exactly once, with an added `_call` column of `CALL_TYPE`.

        `request` is a `build_chat_request` expression over the columns of `df`. Rows with no user
        message are not sent, and their `_call` holds no values. Failed calls are recorded in
        `_call`, never raised.
        """
