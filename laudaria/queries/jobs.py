"""Batch job queries that replay the call log instead of calling a model.

Only `live_model_extraction` and `prompt_variant_trial` call a service, if the session configures one.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.jobs import curate, deliver, retry, structure, trial
from laudaria.models.hosted import configured_service
from laudaria.models.recorded import RecordedModel
from laudaria.models.sharing import DeduplicatingModel
from laudaria.operators.fields import with_fields
from laudaria.operators.review import REVIEW_REASONS
from laudaria.plans.workspace import create_temp_database, new_temp_path
from laudaria.queries.folder import DataFolder
from laudaria.sources.csv_exports import write_files
from laudaria.sources.result_table import query_results, save_results
from laudaria.sources.tables import EXPORT_COLUMNS

APPEND_TIME = datetime(2025, 7, 15, tzinfo=UTC)
REPROCESS_TIME = datetime(2025, 7, 1, 6, tzinfo=UTC)

_STATUS_COLUMNS = ("dt_processamento", "processamento_sucesso")
_OUTCOME_COLUMNS = (
    *_STATUS_COLUMNS,
    "laudo_estruturado",
    "modelo_llm",
    "erro_processamento",
)
_HISTORY_COLUMNS = (
    "cd_atendimento",
    *_STATUS_COLUMNS,
    "modelo_llm",
    "erro_processamento",
)
_KEY_FIELDS = ("birads", "acr", "lateralidade", "comparacao_disponivel", "num_achados")

_CATEGORY_BY_DENSITY_SQL = """
    SELECT birads, acr, count(*) AS quantidade, count_if(num_achados > 0) AS com_achados
    FROM IDENTIFIER(:results)
    WHERE processamento_sucesso
    GROUP BY birads, acr"""


def _new_table_name(spark: SparkSession) -> str:
    return f"{create_temp_database(spark)}.resultados"


def _write_csv_folder(data: DataFolder) -> str:
    csv_dir = new_temp_path(data.spark, "exports")
    write_files(data.spread_table("report_files"), csv_dir)
    return csv_dir


def _create_structured_table(data: DataFolder) -> str:
    table_name = _new_table_name(data.spark)
    reports_df = data.spread_table("reports")
    structure.structure_to_table(
        reports_df, table_name, data.recorded_model(), data.endpoint()
    )
    return table_name


def _create_history_table(data: DataFolder) -> str:
    table_name = _new_table_name(data.spark)
    save_results(data.spread_table("processed_reports"), table_name, by_day=False)
    return table_name


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered CSV exports and return the valid records with typed columns."""
    csv_dir = _write_csv_folder(DataFolder(spark, data_dir))
    records_df = structure.ingest_csv(
        spark, csv_dir, f"{create_temp_database(spark)}.rejeitados"
    )
    return records_df.select("id_arquivo", *EXPORT_COLUMNS)


def structure_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result table from the delivered CSV exports."""
    data = DataFolder(spark, data_dir)
    results_df = structure.structure_csv_files(
        spark,
        _write_csv_folder(data),
        _new_table_name(spark),
        data.recorded_model(),
        data.endpoint(),
    )
    return results_df.select(
        "id_arquivo", "cd_atendimento", *_OUTCOME_COLUMNS, *_KEY_FIELDS
    )


def structure_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result table from the pending reports."""
    results_df = spark.table(_create_structured_table(DataFolder(spark, data_dir)))
    report_columns = ("cd_atendimento", "ds_laudo_medico", "dt_recebimento")
    return results_df.select(*report_columns, *_OUTCOME_COLUMNS, *_KEY_FIELDS)


def structure_distinct_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result table from the pending reports, with one model call per distinct text."""
    data = DataFolder(spark, data_dir)
    model = DeduplicatingModel(data.recorded_model())
    reports_df = data.spread_table("reports")
    results_df = structure.structure_to_table(
        reports_df, _new_table_name(spark), model, data.endpoint()
    )
    return results_df.select(
        "cd_atendimento", "ds_laudo_medico", *_OUTCOME_COLUMNS, *_KEY_FIELDS
    )


def live_model_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structure the pending reports with a hosted model and validate them against the template.

    `spark.laudaria.model.url` sets the service and `spark.laudaria.model.requestsPerMinute` its rate
    limit. Without a service, this is a dry run that replays the call log and sets `reproduzido`.
    """
    data = DataFolder(spark, data_dir)
    service = configured_service(spark)
    results_df = structure.structure_to_table(
        data.spread_table("reports"),
        _new_table_name(spark),
        service or data.recorded_model(),
        data.endpoint(),
        template=data.template(),
    )
    is_replayed = F.lit(service is None).alias("reproduzido")
    return results_df.select(
        "cd_atendimento",
        *_OUTCOME_COLUMNS,
        *_KEY_FIELDS,
        "confianca_media",
        "tem_erros_validacao",
        is_replayed,
    )


def structure_reports_offline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the result table from the backlog using rule-based extraction."""
    data = DataFolder(spark, data_dir)
    results_df = structure.structure_offline(
        data.spread_table("report_backlog"),
        _new_table_name(spark),
        data.vocabulary(),
        data.template(),
    )
    return results_df.select(
        "cd_atendimento", *_OUTCOME_COLUMNS, *_KEY_FIELDS, "setting", "confianca_media"
    )


def batch_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-run summary for a run over the pending reports."""
    return deliver.build_closing_report(
        spark, _create_structured_table(DataFolder(spark, data_dir))
    ).resumo


def table_sql(
    spark: SparkSession, data_dir: str, sql: str = _CATEGORY_BY_DENSITY_SQL
) -> DataFrame:
    """Run SQL on the pending reports' result table. Defaults to counts by category and density."""
    return query_results(
        spark, _create_structured_table(DataFolder(spark, data_dir)), sql
    )


def inline_batch_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the pending reports as JSON and return the export summary."""
    data = DataFolder(spark, data_dir)
    reports_df = data.spread_table("reports").select(
        "cd_atendimento", "ds_laudo_medico"
    )
    output_dir = new_temp_path(spark, "json-export")
    return deliver.export_pairs(
        spark, reports_df, output_dir, data.recorded_model(), data.endpoint()
    ).laudos


def table_append(
    spark: SparkSession, data_dir: str, run_time: datetime = APPEND_TIME
) -> DataFrame:
    """Append a run over the pending reports to the history table and return the updated table."""
    data = DataFolder(spark, data_dir)
    history_df = structure.append_run(
        data.spread_table("reports"),
        _create_history_table(data),
        data.recorded_model(),
        data.endpoint(),
        run_time=run_time,
    )
    return with_fields(history_df, "birads").select(
        *_HISTORY_COLUMNS, "tempo_processamento_s", "birads"
    )


def reprocess_failures(
    spark: SparkSession, data_dir: str, run_time: datetime = REPROCESS_TIME
) -> DataFrame:
    """Resend all failed rows of the history table to the model and return the updated table."""
    data = DataFolder(spark, data_dir)
    history_df = structure.reprocess_failures(
        spark,
        _create_history_table(data),
        data.recorded_model(),
        data.endpoint(),
        run_time=run_time,
    )
    return with_fields(history_df, "birads", "num_achados").select(
        *_HISTORY_COLUMNS, "birads", "num_achados"
    )


def medical_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export visits for medical review and return each one's review reasons and row count."""
    results_df = DataFolder(spark, data_dir).table("processed_reports")
    exported_df = deliver.export_for_review(
        results_df, new_temp_path(spark, "review-export")
    )
    return exported_df.groupBy("cd_atendimento", *REVIEW_REASONS).agg(
        F.count("*").alias("linhas")
    )


def mend_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply safe repairs to the stored documents and return them with their fixed and remaining violations."""
    data = DataFolder(spark, data_dir)
    valid_df, invalid_df = curate.save_repaired(
        data.spread_table("processed_reports"), _new_table_name(spark), data.template()
    )
    columns = (
        "cd_atendimento",
        "dt_processamento",
        "laudo_estruturado",
        "corrigidos",
        "restantes",
        "valido",
    )
    return valid_df.union(invalid_df).select(*columns)


def reviewed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the doctors' reviews and return each visit's final category, density and review status."""
    data = DataFolder(spark, data_dir)
    results_df = data.table("processed_reports")
    reviews_df = data.table("doctor_reviews")
    reviewed_df = curate.save_reviewed(
        results_df, reviews_df, _new_table_name(spark), data.template()
    )
    return reviewed_df.select(
        "cd_atendimento",
        "birads",
        "acr",
        "birads_modelo",
        "acr_modelo",
        "situacao",
        "revisoes",
    )


def retry_until_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending visit's final outcome after retrying failures across all models."""
    data = DataFolder(spark, data_dir)
    calls_df = data.spread_table("model_replies")
    return retry.replay_retries(
        data.table("reports"), calls_df, list(data.endpoints().values())
    )


def prompt_variant_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank variants of model, temperature and prompt by their agreement with doctors' reviews.

    New variants require the service set by `spark.laudaria.model.url`. Without it, only each model's
    current configuration is scored, using its recorded responses.
    """
    data = DataFolder(spark, data_dir)
    results_df = data.table("processed_reports")
    reviews_df = data.table("doctor_reviews")
    endpoints = data.endpoints()
    if service := configured_service(spark):
        return trial.evaluate_variants(
            results_df,
            reviews_df,
            service,
            trial.build_default_variants(endpoints.values()),
        )
    return trial.evaluate_variants(
        results_df,
        reviews_df,
        RecordedModel.from_results(results_df),
        endpoints,
        replayed=True,
    )
