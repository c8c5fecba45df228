"""Strict JSON parsing, and accessors that return a value only if it has the expected JSON type.

Values stay variants until they are accessed, because a typed `from_json` or a cast would hide type
errors in model output: `"0.9"` would be coerced to a number and `4` to a string.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.functions.nested import let, make_struct

_END_SENTINEL = "fim_do_texto_5f0c9a1e"
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_object(text: Column, keys: Sequence[str] | None = None) -> Column:
    """Parse `text` as exactly one JSON object; return null if it is anything else.

    `result[key]` gives a field as a variant. With `keys`, the result is a struct of only those
    fields and the rest is just validated, which takes about half the time. Otherwise it is a map
    of all fields. For duplicate top-level keys the last value wins. A field with duplicate keys
    nested inside it is null, and the other fields are unaffected.
    """
    if keys is None:
        fast_path = let(
            _parse_single_object(text, "map<string, variant>"),
            lambda parsed: F.when(
                F.size(F.array_distinct(F.map_keys(parsed))) == F.size(parsed), parsed
            ),
        )
        return F.coalesce(fast_path, _parse_with_duplicate_keys(text))
    field_names = (*keys, _END_SENTINEL)
    fast_path = _parse_single_object(
        text, "struct<" + ", ".join(f"`{name}`: variant" for name in field_names) + ">"
    )

    def select_fields(parsed: Column) -> Column:
        return F.when(
            parsed.isNotNull(),
            make_struct({name: parsed[name] for name in field_names}),
        )

    return F.coalesce(fast_path, let(_parse_with_duplicate_keys(text), select_fields))


def _parse_single_object(text: Column, schema: str) -> Column:
    # Spark stops after the first value and ignores trailing content. Wrap the text as the first of
    # two array elements, so the sentinel is found only if nothing follows the object.
    wrapped = F.concat(F.lit('{"items":['), text, F.lit(f',{{"{_END_SENTINEL}":0}}]}}'))

    def unwrap_if_valid(parsed: Column) -> Column:
        sentinel = F.get(parsed["items"], 1)[_END_SENTINEL]
        return F.when(
            parsed["malformed"].isNull() & sentinel.isNotNull(),
            F.get(parsed["items"], 0),
        )

    return let(
        F.from_json(
            wrapped, f"items array<{schema}>, malformed string", _STRICT_JSON_OPTIONS
        ),
        unwrap_if_valid,
    )


def _parse_with_duplicate_keys(text: Column) -> Column:
    """Parse an object with duplicate keys, which variants cannot represent. This is the slow path.

    Values are extracted as raw text, which strips the quotes from strings. A second parse, with all
    string values masked as empty, identifies which values were strings.
    """
    masked_text = F.regexp_replace(
        text, rf'("{_STRING_BODY_PATTERN}"\s*+:)|("){_STRING_BODY_PATTERN}(")', "$1$2$3"
    )
    parsed_maps = F.transform(
        F.array(text, masked_text),
        lambda x: _parse_single_object(x, "map<string, string>"),
    )

    def build_variant_map(maps: Column) -> Column:
        def get_last_value(key: Column) -> Column:
            last_index = -F.array_position(F.reverse(F.map_keys(maps[0])), key).cast(
                "int"
            )
            raw_value, masked_value = (
                F.try_element_at(F.map_values(maps[i]), last_index) for i in (0, 1)
            )
            return F.when(masked_value == "", raw_value.cast("variant")).otherwise(
                F.try_parse_json(raw_value)
            )

        distinct_keys = F.array_distinct(F.map_keys(maps[0]))
        return F.map_from_arrays(
            distinct_keys, F.transform(distinct_keys, get_last_value)
        )

    return let(parsed_maps, build_variant_map)


def get_path(value: Column, path: str) -> Column:
    """Return the variant at a dotted path; null if a segment is missing or its parent is not an object."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def is_object(value: Column) -> Column:
    """Return true for a JSON object, without materialising its fields; never null."""
    return value.try_cast("struct<>").isNotNull()


def is_string(value: Column) -> Column:
    """Return true for a JSON string."""
    return F.schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Return true for an unquoted number."""
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "DECIMAL", "BIGINT", "DOUBLE"
    )


def as_string(value: Column) -> Column:
    """Cast a JSON string to a string; null for other values."""
    return F.when(is_string(value), value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to a double; null for other values."""
    return F.when(is_number(value), value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Cast a whole JSON number to an int; null on overflow and for other values."""
    return let(
        as_number(value), lambda number: F.when(number % 1 == 0, number.try_cast("int"))
    )


def as_label(value: Column) -> Column:
    """Cast a JSON string or integer to a string; null for other values."""
    # Integers beyond 64 bits are decimals of 19 digits or more.
    type_pattern = r"^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))"
    return F.when(
        F.schema_of_variant(value).rlike(type_pattern), value.try_cast("string")
    )


def as_flag(value: Column) -> Column:
    """Cast exactly `true` or `false`, quoted or not, to a boolean; null for other values."""
    text = value.try_cast("string")
    return F.when(text.isin("true", "false"), text == "true")


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants; null for other values."""
    return value.try_cast("array<variant>")


def array_or_empty(value: Column) -> Column:
    """Cast a JSON array to an array of variants; empty for other values."""
    return F.coalesce(as_array(value), F.array())
