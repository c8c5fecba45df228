"""Reporting jobs: the end-of-run report and the exports."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from laudaria.models.requests import Endpoint, Model
from laudaria.operators import distributions, quality, review
from laudaria.operators.structuring import structure_reports
from laudaria.sources.json_export import read_json_export, write_json_export


class ClosingReport(NamedTuple):
    """The summary, totals and suspicious cases of an end-of-run report."""

    resumo: DataFrame
    totais: DataFrame
    suspeitos: DataFrame


class PairExport(NamedTuple):
    """One summary row per exported pair, plus a totals row (successes, total and mean seconds)."""

    laudos: DataFrame
    totais: DataFrame


def build_closing_report(spark: SparkSession, table: str) -> ClosingReport:
    """Build the end-of-run report from a saved result table, without calling a model.

    Overwrites `<table>_resumo` with the distributions and errors, `<table>_totais` with the totals
    and distinct counts, and `<table>_suspeitos` with the top suspicious cases.
    """
    results = spark.table(table)
    report = ClosingReport(
        distributions.run_summary(results),
        quality.run_stats(results),
        review.get_top_suspicious_cases(results),
    )
    for name, section_df in report._asdict().items():
        section_df.write.saveAsTable(f"{table}_{name}", mode="overwrite")
    return ClosingReport(*(spark.table(f"{table}_{name}") for name in report._fields))


def export_pairs(
    spark: SparkSession,
    pairs: DataFrame | Iterable[tuple[str, str | None]],
    output_dir: str,
    model: Model,
    endpoint: Endpoint,
) -> PairExport:
    """Structure (id, text) pairs and export all results as JSON, including failures.

    `pairs` is a two-column DataFrame or, to try out a few reports, a list. Records are written to
    `<output_dir>/laudos` and totals to `<output_dir>/totais`; neither path may already exist.
    """
    if not isinstance(pairs, DataFrame):
        pairs = spark.createDataFrame(list(pairs), "id string, text string")
    reports = pairs.toDF("cd_atendimento", "ds_laudo_medico")
    write_json_export(
        structure_reports(reports, model, endpoint), f"{output_dir}/laudos"
    )

    exported_df = read_json_export(spark, f"{output_dir}/laudos")
    column_mapping = {
        "sucesso": "processamento_sucesso",
        "tempo_s": "tempo_processamento_s",
    }
    totals_df = quality.latency(exported_df.withColumnsRenamed(column_mapping))
    totals_df.write.json(f"{output_dir}/totais")
    return PairExport(
        exported_df, spark.read.json(f"{output_dir}/totais", totals_df.schema)
    )


def export_for_review(
    results: DataFrame, output_dir: str, sample_size: int = 50, seed: str = "42"
) -> DataFrame:
    """Export all rows of the suspicious, failed and sampled visits, with the reasons for review.

    Writes to `<output_dir>/revisao_medica`, overwriting any previous export.
    """
    review_df = review.select_rows_for_review(results, sample_size, seed)
    export_path = f"{output_dir}/revisao_medica"
    review_df.write.parquet(export_path, mode="overwrite")
    return results.sparkSession.read.schema(review_df.schema).parquet(export_path)
