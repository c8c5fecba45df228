"""The template that defines the schema of a structured report."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from laudaria.functions.documents import VISIT_KEY
from laudaria.plans.evaluation import collect_bounded

MAX_FIELDS = 2_000

_SPARK_TYPES = {
    "string": "string",
    "string_array": "array<string>",
    "boolean": "boolean",
    "int": "int",
    "float": "double",
}

_TYPED_LEAF_PATTERN = re.compile(
    r"(string|boolean|int|float)(?:\[([\d.]+)-([\d.]+)\])?"
)


class Field(NamedTuple):
    """A field definition in the template.

    `caminho` is its dotted path, with `[]` after an array of objects. `tipo` is `object`,
    `object_array`, `string`, `string_array`, `boolean`, `int` or `float`. An `anulavel` field may be
    null or missing. `valores`, `minimo` and `maximo` are optional constraints on its values.
    """

    caminho: str
    tipo: str
    anulavel: bool = False
    valores: list[str] | None = None
    minimo: float | None = None
    maximo: float | None = None

    @property
    def key(self) -> str:
        """The last segment of the path."""
        return self.caminho.rpartition(".")[2]

    @property
    def parent(self) -> str:
        """The path of the parent field; empty for top-level fields."""
        return self.caminho.rpartition(".")[0].removesuffix("[]")

    @property
    def allowed(self) -> list[str] | None:
        """The allowed values, or None if the field is not an enum."""
        return (
            None if self.valores is None else [v for v in self.valores if v is not None]
        )

    @property
    def is_leaf(self) -> bool:
        """Whether the field holds values rather than nested fields."""
        return self.tipo not in ("object", "object_array")


@dataclass(frozen=True)
class Template:
    """An ordered collection of field definitions."""

    fields: tuple[Field, ...]

    @classmethod
    def from_table(cls, fields_df: DataFrame) -> Self:
        """Load a template from a table with one column per `Field` attribute, ordered by `posicao`."""
        selected_df = fields_df.select("posicao", *Field._fields)
        rows = sorted(
            collect_bounded(selected_df, MAX_FIELDS, "The template"),
            key=lambda row: row[:2],
        )
        return cls(tuple(Field(*row[1:]) for row in rows))

    @classmethod
    def from_notation(cls, sample: Mapping) -> Self:
        """Parse a template written as a sample document whose values describe their types.

        A leaf is `"float|null"`, `"int[1-12]"` or an enum such as `"A|B|null"`. An array is `[]`
        for free text, `["enum: a|b"]` for enum values, or contains one sample object.
        """
        return cls(tuple(_parse_fields(sample, "")))

    def children(self, parent_path: str = "") -> list[Field]:
        """Return the direct child fields of the object, or array of objects, at `parent_path`."""
        return [field for field in self.fields if field.parent == parent_path]

    def checked_children(self, parent_path: str = "") -> list[Field]:
        """Return `children` for validation. The document ID accepts any value, since no model knows it."""
        non_id_fields = [
            field for field in self.children(parent_path) if field.caminho != VISIT_KEY
        ]
        return (
            non_id_fields
            if parent_path
            else [Field(VISIT_KEY, "any", anulavel=True), *non_id_fields]
        )

    def below(self, parent_path: str = "") -> Iterator[Field]:
        """Yield the descendants of `parent_path` depth first, without entering nested arrays of objects."""
        for field in self.children(parent_path):
            yield field
            if field.tipo == "object":
                yield from self.below(field.caminho)

    def spark_type(self, parent_path: str = "", leaf_type: str | None = None) -> str:
        """Return the DDL struct type of a document or nested object. `leaf_type` overrides all leaf types."""

        def get_field_type(field: Field) -> str:
            if field.is_leaf:
                return leaf_type or _SPARK_TYPES[field.tipo]
            struct_type = self.spark_type(field.caminho, leaf_type)
            return struct_type if field.tipo == "object" else f"array<{struct_type}>"

        field_ddls = (
            f"`{field.key}`: {get_field_type(field)}"
            for field in self.children(parent_path)
        )
        return f"struct<{', '.join(field_ddls)}>"


def _parse_fields(sample: Mapping, prefix: str) -> Iterator[Field]:
    for key, value in sample.items():
        path = prefix + key
        match value:
            case {**members}:
                yield Field(path, "object")
                yield from _parse_fields(members, f"{path}.")
            case [{**members}]:
                yield Field(path, "object_array")
                yield from _parse_fields(members, f"{path}[].")
            case []:
                yield Field(path, "string_array")
            case [str(enum_spec)]:
                values = enum_spec.removeprefix("enum:").strip().split("|")
                yield Field(path, "string_array", valores=values)
            case str(type_spec):
                yield _parse_leaf_field(path, type_spec)
            case _:
                raise ValueError(f"Cannot read the type of {path}: {value!r}")


def _parse_leaf_field(path: str, type_spec: str) -> Field:
    choices = [choice for choice in type_spec.split("|") if choice != "null"]
    nullable = "null" in type_spec.split("|")
    type_match = _TYPED_LEAF_PATTERN.fullmatch("|".join(choices))
    if not type_match:
        return Field(path, "string", nullable, choices)
    field_type, *bounds = type_match.groups()
    return Field(
        path, field_type, nullable, None, *(bound and float(bound) for bound in bounds)
    )
