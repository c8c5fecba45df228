"""Column expressions for text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Return all matches of a regular expression as an array."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)
