"""Row-by-row reference implementation of reply parsing and document validation, using `json`."""

import json
import re
from fractions import Fraction

ASSESSMENT = "categorias_diagnosticas_conclusao_laudo"
SECTIONS = (
    "dados_pessoais",
    "setting",
    "comparacao_exames_previos",
    "anamnese_contexto_clinico",
    "tecnica",
    "padrao_parenquimatoso",
    ASSESSMENT,
    "conclusoes_texto_livre",
)
KEY_FIELDS = ("birads", "acr", "lateralidade", "comparacao_disponivel", "num_achados")


def _reject_constant(constant):
    raise ValueError(constant)


def parse_json_object(text):
    """Parse `text` as a JSON object, returning None if it is malformed or not an object."""
    try:
        value = json.loads(text or "", parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_row_document(row):
    return parse_json_object(row["laudo_estruturado"]) or {}


def get_path(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def as_list(value):
    return value if isinstance(value, list) else []


def as_label(value):
    return str(value) if type(value) in (str, int) else None


def birads(document):
    category = as_label(get_path(document, f"{ASSESSMENT}.categoria_birads"))
    return "4" if category in ("4A", "4B", "4C") else category


def extract_key_fields(document):
    has_comparison = get_path(document, "comparacao_exames_previos.disponivel")
    bool_literals = {"true": True, "false": False}
    return {
        "birads": birads(document),
        "acr": as_label(get_path(document, "padrao_parenquimatoso.classificacao_ACR")),
        "lateralidade": as_label(get_path(document, "tecnica.lateralidade")),
        "comparacao_disponivel": (
            has_comparison
            if type(has_comparison) is bool
            else bool_literals.get(str(has_comparison))
        ),
        "num_achados": len(as_list(document.get("descricao_achados"))),
    }


def mean_confidence(document):
    scores = [get_path(section, "confianca") for section in document.values()]
    exact_scores = [
        Fraction(str(score)) for score in scores if type(score) in (int, float)
    ]
    return sum(exact_scores) / len(exact_scores) if exact_scores else Fraction(0)


def extract_notes(document):
    nodes = [*map(document.get, SECTIONS), *as_list(document.get("descricao_achados"))]
    return [
        note
        for node in nodes
        for note in as_list(get_path(node, "anotacoes_llm"))
        if isinstance(note, str)
    ]


def template_violations(document, template_rows):
    fields = {row["caminho"]: row for row in template_rows}

    def validate_object(obj, template_prefix, document_prefix):
        child_fields = {
            path.removeprefix(template_prefix): field
            for path, field in fields.items()
            if path.startswith(template_prefix)
            and "." not in path.removeprefix(template_prefix)
        }
        for key in {*obj, *child_fields} - (
            {"cd_atendimento"} if not template_prefix else set()
        ):
            if key not in child_fields:
                yield document_prefix + key, "desconhecido"
            elif obj.get(key) is not None:
                yield from validate_value(
                    obj[key],
                    child_fields[key],
                    child_fields[key]["tipo"],
                    document_prefix + key,
                )
            elif not child_fields[key]["anulavel"]:
                yield document_prefix + key, "ausente"

    def validate_value(value, field, expected_type, path):
        is_numeric = type(value) in (int, float)
        type_checks = {
            "object": type(value) is dict,
            "string": type(value) is str,
            "boolean": type(value) is bool,
            "float": is_numeric,
            "int": is_numeric and value % 1 == 0,
        }
        if not type_checks.get(expected_type, type(value) is list):
            yield path, "tipo"
        elif expected_type.endswith("_array"):
            for index, item in enumerate(value):
                yield from validate_value(
                    item,
                    field,
                    expected_type.removesuffix("_array"),
                    f"{path}[{index}]",
                )
        elif expected_type == "object":
            separator = "[]." if field["tipo"] == "object_array" else "."
            yield from validate_object(value, field["caminho"] + separator, path + ".")
        elif field["valores"] is not None and value not in field["valores"]:
            yield path, "valor"
        elif field["minimo"] is not None and value < field["minimo"]:
            yield path, "faixa"
        elif field["maximo"] is not None and value > field["maximo"]:
            yield path, "faixa"

    return list(validate_object(document, "", ""))


def inconsistencies(document, template_rows):
    violations, seen_ids = [], set()
    for index, finding in enumerate(as_list(document.get("descricao_achados"))):
        if isinstance(finding_id := get_path(finding, "id_achado"), str):
            if finding_id in seen_ids:
                violations.append(
                    (f"descricao_achados[{index}].id_achado", "id_repetido")
                )
            seen_ids.add(finding_id)
        for finding_type in (
            "massa",
            "calcificacoes",
            "assimetrias",
            "distorcoes_arquiteturais",
        ):
            details = get_path(finding, finding_type)
            has_details = isinstance(details, dict) and any(
                v is not None for v in details.values()
            )
            if has_details and finding.get("tipo_achado") != finding_type:
                violations.append(
                    (f"descricao_achados[{index}].{finding_type}", "detalhe_achado")
                )
    for path in (row["caminho"] for row in template_rows):
        if path.startswith(f"{ASSESSMENT}.detalhamento.") and get_path(
            document, path
        ) not in (None, []):
            if birads(document) not in re.findall(r"\d", path):
                violations.append((path, "detalhe_categoria"))
    return violations


def expected_outcomes(reports, calls, model="modelo-grande"):
    """Yield each report's expected result columns, using its visit's earliest logged call to `model`."""
    first_calls = {}
    for call in sorted(calls, key=lambda row: (row["dt_chamada"], row["id_chamada"])):
        if call["modelo"] == model:
            first_calls.setdefault(call["cd_atendimento"], call)
    for report in reports:
        call = first_calls.get(report["cd_atendimento"])
        document = None
        if not (report["ds_laudo_medico"] or "").strip():
            error = "Laudo vazio"
        elif call is None:
            error = "LookupError: sem resposta"
        elif call["erro_tipo"] is not None:
            error = f"{call['erro_tipo']}: {call['erro_mensagem'] or ''}"
        elif not (
            json_match := re.search(r"\{.*\}", call["resposta"] or "", re.DOTALL)
        ):
            error = "JSON não encontrado na resposta"
        else:
            document = parse_json_object(json_match[0])
            error = "JSONDecodeError: JSON inválido" if document is None else None
        visit_key = {"cd_atendimento": report["cd_atendimento"]}
        yield visit_key | {
            "processamento_sucesso": error is None,
            "laudo_estruturado": None if error else document | visit_key,
            "modelo_llm": model,
            "erro_processamento": error,
            **(dict.fromkeys(KEY_FIELDS) if error else extract_key_fields(document)),
        }
