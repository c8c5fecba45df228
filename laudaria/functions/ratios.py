"""Percentage expressions for counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(count: Column, total: Column) -> Column:
    """Return `count` as an unrounded percentage of `total`; null if `total` is 0."""
    return F.try_divide(count * 100, total)


def rounded_percent(count: Column, total: Column) -> Column:
    """Return `percent` rounded half up to two places, using decimals to avoid floating-point error on ties."""
    return F.round(percent(count.cast("decimal(19,0)"), total), 2).cast("double")
