"""Parse numbers, lengths and dates from report text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.functions.nested import let
from laudaria.functions.times import parse_iso_date

NUMBER_PATTERN = r"(?<!\d)\d++(?:[.,]\d++)?"
NO_LETTER_LOOKAHEAD = r"(?!\p{L})"


def to_number(number_text: Column, exponent: Column | None = None) -> Column:
    """Parse a number with a decimal comma or point as a double, or return null for an empty string.

    The base-10 exponent is appended before casting to avoid floating-point error, so 1,1 cm is
    11.0 mm rather than 11.000000000000002.
    """
    normalized = F.replace(number_text, F.lit(","), F.lit("."))
    if exponent is not None:
        normalized = F.concat(normalized, F.lit("e"), exponent.cast("string"))
    return F.when(number_text != "", normalized.try_cast("double"))


def first_number(text: Column, pattern: str) -> Column:
    """Extract the number in group 1 of the pattern's first match, or null if there is no match."""
    return let(F.regexp_extract(text, pattern, 1), to_number)


def extract_first_integer(text: Column, pattern: str) -> Column:
    """Return the result of `first_number` cast to int."""
    return first_number(text, pattern).try_cast("int")


def first_length(text: Column, pattern: str, centimetre_power: int) -> Column:
    """Extract the largest dimension of the measurement in group 1 of the pattern's first match.

    The measurement must end with its unit. Centimetre values are scaled by `10 ** centimetre_power`.
    """

    def max_dimension(measurement: Column) -> Column:
        exponent = F.when(measurement.endswith("cm"), centimetre_power).otherwise(0)
        dimensions = F.regexp_extract_all(measurement, F.lit(NUMBER_PATTERN), 0)
        return F.array_max(
            F.transform(dimensions, lambda dimension: to_number(dimension, exponent))
        )

    return let(F.regexp_extract(text, pattern, 1), max_dimension)


def extract_first_date(text: Column) -> Column:
    """Extract the first dd/mm/yyyy date as a yyyy-mm-dd string, or null if it is missing or invalid."""
    raw_date = F.regexp_extract(text, r"(?<!\d)\d{2}/\d{2}/\d{4}(?!\d)", 0)
    return let(
        F.array_join(F.reverse(F.split(raw_date, "/")), "-"),
        lambda iso_date: F.when(parse_iso_date(iso_date).isNotNull(), iso_date),
    )
