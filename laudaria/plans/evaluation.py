"""Control where and how often Spark evaluates expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from laudaria.functions.nested import make_struct


def unpack_once(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once per row.

    Predicate pushdown inlines projected expressions into downstream filters, so a document would be
    parsed again for every reference. A generator acts as an optimizer barrier that prevents this.
    Filters on other columns are still pushed down to the scan.
    """
    return df.select("*", F.inline(F.array(struct)))


def compute_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns, evaluating each once per row; see `unpack_once`."""
    return unpack_once(df, make_struct(columns))


def compute_compiled(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `compute_once`, for many small expressions with a few higher-order functions.

    A single lambda makes the whole generator fall back to interpreted evaluation. A projection uses
    codegen for everything except higher-order functions and their arguments, and eliminates common
    subexpressions.
    """
    return unpack_once(
        df.withColumn("_computed", make_struct(columns)), F.col("_computed")
    ).drop("_computed")


def explode_once(df: DataFrame, array_column: str) -> DataFrame:
    """Explode an expensive array column into `_element` and a zero-based `_index`.

    With a plain explode, Spark infers a non-empty filter that evaluates the array a second time.
    """
    exploded_df = df.select(
        "*", F.posexplode_outer(array_column).alias("_index", "_element")
    )
    return exploded_df.filter(F.col("_index").isNotNull()).drop(array_column)


def with_derived_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace one column per SQL expression, in order, so each can reference earlier ones."""
    for name, expression in expressions.items():
        df = df.withColumn(name, F.expr(expression))
    return df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has too few partitions to use half the cores.

    Intended for plain file scans that feed CPU-heavy work. Large inputs are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def collect_bounded(table: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small table for inlining into query plans; raise `ValueError` if it exceeds `limit` rows."""
    rows = table.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{description} has more than {limit} rows")
    return rows
