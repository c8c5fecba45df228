"""Unicode-aware predicates and normalisation for report text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word boundaries: zero-width assertions that match where there is no adjacent letter or digit.
WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

# The characters with Unicode's White_Space property.
_UNICODE_SPACE_CODEPOINTS = (
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = " \t\n\v\f\r\x85\xa0" + "".join(map(chr, _UNICODE_SPACE_CODEPOINTS))

_COMBINING_MARKS = "".join(map(chr, range(0x300, 0x370)))


def _build_unaccent_map() -> dict[str, str]:
    """Map each accented lowercase Latin, Greek or Cyrillic letter to its base letter."""
    letters = (letter for letter in map(chr, range(0xC0, 0x2000)) if letter.islower())
    decompositions = (
        (letter, unicodedata.normalize("NFD", letter)) for letter in letters
    )
    return {
        letter: nfd[0]
        for letter, nfd in decompositions
        if nfd[1:] and nfd[1] in _COMBINING_MARKS
    }


_NORMALIZATION_MAP = _build_unaccent_map() | dict.fromkeys(WHITESPACE, " ")


def is_blank(text: Column) -> Column:
    """Return true for null, empty and whitespace-only text; never null."""
    return text.isNull() | ~text.rlike(r"(?U)\S")


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def sql_string_literal(text: str) -> str:
    """Escape and quote a Python string as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def sql_name(name: str) -> str:
    """Quote a column name so that Spark treats it as one identifier, even with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def normalize_text_sql(text_expr: str) -> str:
    """Build SQL that normalises the SQL expression `text_expr` for matching.

    The SQL lowercases the text, strips precomposed and combining accents, and trims and collapses whitespace.
    """
    # `translate` deletes characters that have no replacement, which removes the combining marks.
    from_chars = sql_string_literal("".join(_NORMALIZATION_MAP) + _COMBINING_MARKS)
    to_chars = sql_string_literal("".join(_NORMALIZATION_MAP.values()))
    return f"trim(regexp_replace(translate(lower({text_expr}), {from_chars}, {to_chars}), '  +', ' '))"
