"""Streaming job queries that replay the stored tables in micro-batches, with restarts in between."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from laudaria.plans.workspace import create_temp_database
from laudaria.queries.folder import DataFolder
from laudaria.sources.tables import read_table
from laudaria.streaming import intake, monitoring
from laudaria.streaming.runner import backfill
from laudaria.streaming.structuring import structure_arrivals

REPORTS_PER_BATCH = 2_000


def chunked_run(
    spark: SparkSession, data_dir: str, batch_rows: int = REPORTS_PER_BATCH
) -> DataFrame:
    """Build the result table from the pending reports, writing batches of at most `batch_rows` rows."""
    data = DataFolder(spark, data_dir)
    job = partial(
        structure_arrivals,
        table=f"{create_temp_database(spark)}.resultados",
        model=data.recorded_model(),
        endpoint=data.endpoint(),
        batch_rows=batch_rows,
    )
    return backfill(job, data.table("reports")).select(
        "cd_atendimento",
        "dt_recebimento",
        "dt_processamento",
        "processamento_sucesso",
        "erro_processamento",
        "birads",
        "acr",
        "num_achados",
    )


def stream_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the volume, failures and latency of logged calls per model and hour."""
    return backfill(
        monitoring.watch_call_health, read_table(spark, data_dir, "model_replies")
    )


def stream_suspicious_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per suspicious visit and category in the stored results."""
    results_df = read_table(spark, data_dir, "processed_reports")
    columns = ("cd_atendimento", "processamento_sucesso", "laudo_estruturado")
    return backfill(monitoring.raise_alerts, results_df.select(*columns))


def stream_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending reports and return the current report for each visit."""
    current_df = backfill(
        intake.keep_current_reports, read_table(spark, data_dir, "reports")
    )
    return current_df.select("cd_atendimento", "ds_laudo_medico", "dt_recebimento")


def stream_reply_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each incoming report was sent to a model within an hour, and its wait time."""
    calls_df = read_table(spark, data_dir, "model_replies")
    return backfill(
        intake.track_reply_waits,
        read_table(spark, data_dir, "reports"),
        calls_df.select("id_chamada", "cd_atendimento", "dt_chamada"),
    )
