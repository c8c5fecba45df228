"""Parse model responses into JSON documents or error messages."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.functions.nested import let, make_struct
from laudaria.functions.json_values import parse_object

# Error messages for failed rows. They are constant so that failures can be grouped by message.
BLANK_REPORT_ERROR = "Laudo vazio"
NO_JSON_ERROR = "JSON não encontrado na resposta"
INVALID_JSON_ERROR = "JSONDecodeError: JSON inválido"


def extract_json_span(response: Column) -> Column:
    """Extract the substring from the first `{` through the last `}`; empty if there is no such span."""
    prefix_length = F.length(F.substring_index(response, "{", 1))
    suffix_length = F.length(F.substring_index(response, "}", -1))
    return F.coalesce(
        response.substr(
            prefix_length + 1, F.length(response) - prefix_length - suffix_length
        ),
        F.lit(""),
    )


def parse_response(call_result: Column, keys: Sequence[str] | None = None) -> Column:
    """Parse the result of a model call, a struct of `resposta`, `erro_tipo` and `erro_mensagem`.

    Returns a struct of `sucesso`, `erro`, the document as text (`laudo_estruturado`) and parsed
    (`documento`, limited to `keys` if given), the response length on success (`tamanho_resposta`)
    and the raw response if its JSON was invalid (`resposta_bruta`). Success means only that the
    response contains a JSON object; template validation is a separate step.
    """
    response = call_result["resposta"]
    has_exception = call_result["erro_tipo"].isNotNull()
    exception_message = F.concat_ws(
        ": ",
        call_result["erro_tipo"],
        F.coalesce(call_result["erro_mensagem"], F.lit("")),
    )

    def build_result(span: Column, document: Column) -> Column:
        success = document.isNotNull()
        is_invalid = ~success & (span != "")
        error = (
            F.when(has_exception, exception_message)
            .when(is_invalid, INVALID_JSON_ERROR)
            .when(~success, NO_JSON_ERROR)
        )
        return make_struct(
            {
                "sucesso": success,
                "erro": error,
                "laudo_estruturado": F.when(success, span),
                "documento": document,
                "tamanho_resposta": F.when(success, F.length(response)),
                "resposta_bruta": F.when(is_invalid, response),
            }
        )

    return let(
        extract_json_span(F.when(~has_exception, response)),
        lambda span: let(
            parse_object(F.when(span != "", span), keys),
            lambda document: build_result(span, document),
        ),
    )
