"""Fast-path validation that accepts most valid documents without traversing them.

A single regular expression, built from the template, matches the common serializations of a valid
document. It never accepts an invalid one, and anything it rejects falls back to full validation.
"""

import json
import math
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.template import Field, Template

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEVER_MATCH_PATTERN = "(?!)"
_MAX_ENUMERATED_NUMBER = 100


def passes_fast_validation(
    text: Column, document: Column, template: Template
) -> Column:
    """Return true only if the JSON `text`, fully parsed as `document`, conforms to the template."""
    # The pattern counts an object's members, which proves all keys present only if there are no duplicates.
    # A top-level duplicate shows up here as a missing key, and a nested one as a null member.
    required_keys = [
        field.key for field in template.checked_children() if not field.anulavel
    ]
    has_required_keys = (
        F.size(
            F.array_except(
                F.lit(required_keys).cast("array<string>"), F.map_keys(document)
            )
        )
        == 0
    )
    all_members_parsed = F.forall(
        F.map_values(document), lambda member: member.isNotNull()
    )
    return (
        document.isNotNull()
        & has_required_keys
        & all_members_parsed
        & text.rlike(rf"^\s*+{_object(template, '')}\s*+\z")
    )


def _object(template: Template, path: str) -> str:
    """Build a regex for an object with all its required members and any optional ones, in any order."""

    def build_member_pattern(fields: list[Field]) -> str:
        alternatives = "|".join(
            rf"{_build_literal_pattern(f.key)}:\s*+(?:{_value(template, f)})"
            for f in fields
        )
        return rf"(?:\s*+(?:{alternatives or _NEVER_MATCH_PATTERN})\s*+(?:,|(?=\}})))"

    fields = template.checked_children(path)
    required_fields = [field for field in fields if not field.anulavel]
    optional_pattern = (
        build_member_pattern([field for field in fields if field.anulavel]) + "*+"
    )
    return rf"\{{(?:{optional_pattern}{build_member_pattern(required_fields)}){{{len(required_fields)}}}+{optional_pattern}\}}"


def _value(template: Template, field: Field) -> str:
    base_type = field.tipo.removesuffix("_array")
    if base_type == "object":
        pattern = _object(template, field.caminho)
    elif field.allowed is not None:
        pattern = (
            "|".join(map(_build_literal_pattern, field.allowed))
            if base_type == "string"
            else ""
        )
    elif base_type in ("string", "any"):
        pattern = _JSON_STRING_PATTERN
    else:
        pattern = (
            "true|false" if base_type == "boolean" else _build_number_pattern(field)
        )
    pattern = pattern or _NEVER_MATCH_PATTERN
    if field.tipo.endswith("_array"):
        pattern = rf"\[(?:\s*+(?:{pattern})\s*+(?:,|(?=\])))*+\]"
    return f"null|{pattern}" if field.anulavel else pattern


def _build_number_pattern(field: Field) -> str:
    """Build a regex for numbers of the field's type; with a range, only small non-negative values in it match."""
    zero_fraction = r"(?:\.0++)?"
    any_fraction = r"(?:\.\d++)?"
    if field.minimo is None and field.maximo is None:
        return rf"-?\d{{1,15}}{zero_fraction if field.tipo == 'int' else any_fraction}"
    lower_bound = -math.inf if field.minimo is None else field.minimo
    upper_bound = math.inf if field.maximo is None else field.maximo
    return "|".join(
        f"{integer_part}{any_fraction if field.tipo == 'float' and integer_part + 1 <= upper_bound else zero_fraction}"
        for integer_part in range(_MAX_ENUMERATED_NUMBER + 1)
        if lower_bound <= integer_part <= upper_bound
    )


def _build_literal_pattern(text: str) -> str:
    return re.escape(json.dumps(text, ensure_ascii=False))
