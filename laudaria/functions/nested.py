"""Helpers for row-level expressions over structs, arrays and maps."""

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches, so an
    expensive value referenced twice there would be computed twice.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_struct(fields: Mapping[str, Column]) -> Column:
    """Build a struct with the given fields, in order."""
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def nested_literal(value: list | dict, schema: str) -> Column:
    """Convert a nested Python value to a single literal, avoiding one expression node per element."""
    return F.from_json(F.lit(json.dumps(value)), schema)


def bucketed_map(mapping: Mapping[str, object], value_type: str) -> Column:
    """Split a mapping into an array of hash buckets, indexed by the key's CRC-32 modulo the array length.

    Map lookups in Spark are linear scans, so a single map is slow with hundreds of keys.
    """
    buckets: list[dict] = [{} for _ in range(len(mapping) + 1)]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return nested_literal(buckets, f"array<map<string, {value_type}>>")
