"""Jobs that populate the result table."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.models.requests import Endpoint, Model
from laudaria.operators.extraction import structure_by_rules
from laudaria.operators.fields import filter_failed
from laudaria.operators.structuring import structure_reports
from laudaria.plans.workspace import materialize
from laudaria.rules.vocabulary import Vocabulary
from laudaria.sources import csv_exports, result_table
from laudaria.template import Template


def ingest_csv(spark: SparkSession, csv_path: str, rejects_table: str) -> DataFrame:
    """Return the valid CSV records at `csv_path`, and overwrite `rejects_table` with the rest."""
    records_df = materialize(csv_exports.read_exports(spark, csv_path), "csv-records")
    csv_exports.rejected(records_df).write.saveAsTable(rejects_table, mode="overwrite")
    return csv_exports.filter_accepted_records(records_df)


def structure_to_table(
    reports: DataFrame,
    table: str,
    model: Model,
    endpoint: Endpoint,
    *,
    template: Template | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Structure every report with a model and overwrite the result table."""
    results = structure_reports(reports, model, endpoint, template=template)
    result_table.save_results(results, table, table_format=table_format)
    return reports.sparkSession.table(table)


def structure_csv_files(
    spark: SparkSession,
    csv_path: str,
    table: str,
    model: Model,
    endpoint: Endpoint,
    *,
    template: Template | None = None,
    table_format: str = "parquet",
) -> DataFrame:
    """Structure the reports in CSV exports and overwrite the result table.

    Malformed records and files without the two required columns are not sent to the model. They
    are written to `<table>_rejeitados` with the rejection reason.
    """
    reports = csv_exports.with_extra_columns(
        ingest_csv(spark, csv_path, f"{table}_rejeitados")
    )
    return structure_to_table(
        reports, table, model, endpoint, template=template, table_format=table_format
    )


def structure_offline(
    reports: DataFrame,
    table: str,
    vocabulary: Vocabulary,
    template: Template,
    *,
    table_format: str = "parquet",
) -> DataFrame:
    """Structure every report with rule-based extraction only and overwrite the result table."""
    results = structure_by_rules(reports, vocabulary, template)
    result_table.save_results(results, table, table_format=table_format)
    return reports.sparkSession.table(table)


def append_run(
    reports: DataFrame,
    table: str,
    model: Model,
    endpoint: Endpoint,
    *,
    run_time: datetime | None = None,
    template: Template | None = None,
) -> DataFrame:
    """Structure the reports and append them to the result table, leaving existing rows unchanged."""
    result_table.prepare_append(
        reports.sparkSession, table, validated=template is not None
    )
    results = structure_reports(
        reports, model, endpoint, run_time=run_time, template=template
    )
    result_table.append_results(results, table)
    return reports.sparkSession.table(table)


def reprocess_failures(
    spark: SparkSession,
    table: str,
    model: Model,
    endpoint: Endpoint,
    *,
    day: date | None = None,
    run_time: datetime | None = None,
    template: Template | None = None,
) -> DataFrame:
    """Resend the table's failed rows, optionally for one `day`, and store the new results.

    Successful rows are neither resent nor rewritten. Interrupting the job never loses a row.
    """
    result_table.prepare_append(spark, table, validated=template is not None)
    existing_df = spark.table(table)
    day_filter = (
        F.lit(True) if day is None else result_table.processed_on(existing_df, day)
    )
    results = structure_reports(
        filter_failed(existing_df).filter(day_filter),
        model,
        endpoint,
        run_time=run_time,
        template=template,
    )
    result_table.replace_failures(results, table, day_filter)
    return spark.table(table)
