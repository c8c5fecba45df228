"""Repair template violations that have an unambiguous fix.

This runs in Python because repairs depend on a number's original text, which a variant does not preserve.
"""

import json
import re
from typing import NamedTuple

from laudaria.template import Field, Template

_NUMBER_PATTERN = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_SUBCATEGORIES = ("4A", "4B", "4C")


class _NumberLiteral(NamedTuple):
    written: str


class DocumentRepairer:
    """Drops unknown keys, fills in missing required arrays, and coerces a value where that makes it valid."""

    def __init__(self, template: Template):
        parent_paths = [
            "",
            *(field.caminho for field in template.fields if not field.is_leaf),
        ]
        self._fields = {
            path: {field.key: field for field in template.checked_children(path)}
            for path in parent_paths
        }

    def __call__(self, text: str) -> tuple[str, list[str]]:
        """Return the repaired text of a JSON object and the sorted paths that were repaired."""
        repaired_paths: list[str] = []
        document = self._object(
            json.loads(text, parse_int=_NumberLiteral, parse_float=_NumberLiteral),
            "",
            "",
            repaired_paths,
        )
        return (_to_json(document) if repaired_paths else text), sorted(repaired_paths)

    def _object(
        self, members: dict, parent_path: str, prefix: str, repaired_paths: list[str]
    ) -> dict:
        fields = self._fields[parent_path]
        repaired_paths += [prefix + key for key in members if key not in fields]
        result = {key: value for key, value in members.items() if key in fields}
        for key, field in fields.items():
            value, is_array = result.get(key), field.tipo.endswith("_array")
            if is_array and value is None and not field.anulavel:
                result[key] = []
                repaired_paths.append(prefix + key)
            elif is_array and isinstance(value, list):
                result[key] = [
                    self._value(item, field, f"{prefix}{key}[{i}]", repaired_paths)
                    for i, item in enumerate(value)
                ]
            elif not is_array and value is not None:
                result[key] = self._value(value, field, prefix + key, repaired_paths)
        return result

    def _value(
        self, value: object, field: Field, path: str, repaired_paths: list[str]
    ) -> object:
        if not field.is_leaf:
            return (
                self._object(value, field.caminho, f"{path}.", repaired_paths)
                if isinstance(value, dict)
                else value
            )
        if not _is_valid(value, field) and _is_valid(_toggle_quoting(value), field):
            repaired_paths.append(path)
            return _toggle_quoting(value)
        return value


def _toggle_quoting(value: object) -> object:
    match value:
        case "true" | "false":
            return value == "true"
        case str() if value in _SUBCATEGORIES:
            return "4"
        case str() if _NUMBER_PATTERN.fullmatch(value):
            return _NumberLiteral(value)
        case _NumberLiteral(literal) if literal.lstrip("-").isdigit():
            return literal
    return None


def _is_valid(value: object, field: Field) -> bool:
    match field.tipo.removesuffix("_array"), value:
        case "boolean", bool():
            return True
        case "string", str():
            return field.allowed is None or value in field.allowed
        case ("int" | "float") as numeric_type, _NumberLiteral(literal):
            number = float(literal)
            in_range = (field.minimo is None or number >= field.minimo) and (
                field.maximo is None or number <= field.maximo
            )
            return in_range and (numeric_type == "float" or number.is_integer())
    return False


def _to_json(value: object) -> str:
    match value:
        case _NumberLiteral(literal):
            return literal
        case dict():
            return (
                "{"
                + ",".join(
                    f"{_to_json(key)}:{_to_json(item)}" for key, item in value.items()
                )
                + "}"
            )
        case list():
            return "[" + ",".join(map(_to_json, value)) + "]"
    # Re-escape lone surrogates, which cannot be encoded as UTF-8.
    return (
        json.dumps(value, ensure_ascii=False).encode(errors="backslashreplace").decode()
    )
