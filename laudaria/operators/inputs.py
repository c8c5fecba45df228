"""Profile input reports before incurring the cost of model calls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.nested import nested_literal
from laudaria.functions.text import is_blank
from laudaria.operators.structuring import filter_non_blank

# 2^14 registers give a standard error of 0.8% in at most 16 KB per group.
_SKETCH_BITS = 14
_DIGEST_LENGTH = 64


def preview(table: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """Return the first `size` rows by `order_by`, nulls last. Each task keeps only its local top N."""
    return table.orderBy(*map(F.asc_nulls_last, order_by)).limit(size)


def profile_columns(table: DataFrame) -> DataFrame:
    """Return the position, type, row count, null count and distinct count of each column.

    All columns are profiled in one scan. Long values are hashed with SHA-256 before the shuffle.
    """

    def to_grouping_key(name: str, dtype: str) -> Column:
        # Distinct timestamps can cast to the same string when DST ends in the session time zone.
        value = F.unix_micros(table[name]) if dtype == "timestamp" else table[name]
        text = value.cast("string")
        return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
            F.sha2(text, 256)
        )

    values = F.array(*(to_grouping_key(name, dtype) for name, dtype in table.dtypes))
    counts_df = (
        table.select(F.posexplode(values).alias("index", "value"))
        .groupBy("index", "value")
        .count()
        .groupBy((F.col("index") + 1).alias("posicao"))
        .agg(
            F.sum("count").alias("linhas"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("nulos"),
            F.count("value").alias("distintos"),
        )
    )
    column_metadata = [
        {"coluna": name, "posicao": position, "tipo": dtype}
        for position, (name, dtype) in enumerate(table.dtypes, 1)
    ]
    metadata_literal = nested_literal(
        column_metadata, "array<struct<coluna: string, posicao: int, tipo: string>>"
    )
    return (
        table.sparkSession.tvf.inline(metadata_literal)
        .join(counts_df, "posicao", "left")
        .fillna(0, ["linhas", "nulos", "distintos"])
        .select("coluna", "posicao", "tipo", "linhas", "nulos", "distintos")
    )


def find_duplicate_or_blank_visits(reports: DataFrame) -> DataFrame:
    """Return visits that have duplicate rows or a blank report.

    `conflito` flags visits with more than one distinct non-blank report text.
    """
    text = F.col("ds_laudo_medico")
    digests_df = reports.select(
        "cd_atendimento", F.when(~is_blank(text), F.sha2(text, 256)).alias("text")
    )
    return (
        digests_df.groupBy("cd_atendimento")
        .agg(
            F.count("*").alias("linhas"),
            F.count_if(F.col("text").isNull()).alias("vazios"),
            F.count_distinct("text").alias("textos"),
        )
        .filter((F.col("linhas") > 1) | (F.col("vazios") > 0))
        .withColumn("conflito", F.col("textos") > 1)
    )


def estimate_distinct_texts(reports: DataFrame) -> DataFrame:
    """Count reports and approximate distinct texts, per procedure and overall (`geral`).

    Duplicate texts need only one model call, so this bounds the cost of processing a backlog.
    """
    sketches_df = (
        filter_non_blank(reports)
        .groupBy("cd_procedimento")
        .agg(
            F.count("*").alias("laudos"),
            F.hll_sketch_agg(F.xxhash64("ds_laudo_medico"), _SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    overall_df = sketches_df.agg(
        F.sum("laudos").alias("laudos"), F.hll_union_agg("sketch").alias("sketch")
    )
    return (
        sketches_df.withColumn("geral", F.lit(False))
        .unionByName(
            overall_df.withColumn("geral", F.lit(True)), allowMissingColumns=True
        )
        .select(
            "geral",
            "cd_procedimento",
            "laudos",
            F.hll_sketch_estimate("sketch").alias("textos"),
        )
        .fillna(0, ["laudos", "textos"])
    )
