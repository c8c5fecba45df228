"""Streaming monitoring of logged calls and results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions.documents import is_suspicious
from laudaria.functions.times import utc_hour
from laudaria.operators.calls import judge_calls
from laudaria.operators.fields import filter_successful, with_fields
from laudaria.streaming.runner import (
    deduplicate_stream,
    read_stream_output,
    run_batches,
    write_batch,
)


def raise_alerts(results: DataFrame, folder: str) -> DataFrame:
    """Append an alert to `<folder>/alertas` for each new pair of visit and suspicious category."""
    suspicious_df = with_fields(filter_successful(results), "birads").filter(
        is_suspicious(F.col("birads"))
    )
    alerts_df = deduplicate_stream(suspicious_df.select("cd_atendimento", "birads"))
    output_path = f"{folder}/alertas"
    run_batches(
        alerts_df,
        lambda batch_df, batch_id: write_batch(batch_df, output_path, batch_id),
        f"{folder}/checkpoint",
        "update",
    )
    return read_stream_output(results.sparkSession, output_path, alerts_df.schema)


def watch_call_health(calls: DataFrame, folder: str) -> DataFrame:
    """Aggregate deduplicated calls into call, success, exception and latency metrics per model and UTC hour.

    Each micro-batch writes partial aggregates of its new calls to `<folder>/somas`; the result merges them.
    """
    outcomes_df = judge_calls(calls).select(
        "id_chamada",
        "modelo",
        utc_hour(F.col("dt_chamada")).alias("hora"),
        "sucesso",
        F.col("erro_tipo").isNotNull().alias("raised"),
        "tempo_s",
    )
    output_path = f"{folder}/somas"
    run_batches(
        deduplicate_stream(outcomes_df),
        lambda batch_df, batch_id: write_batch(
            _aggregate_hourly(batch_df), output_path, batch_id
        ),
        f"{folder}/checkpoint",
        "update",
    )
    return (
        read_stream_output(
            calls.sparkSession, output_path, _aggregate_hourly(outcomes_df).schema
        )
        .groupBy("modelo", "hora")
        .agg(
            *(
                F.sum(col_name).alias(col_name)
                for col_name in ("chamadas", "sucessos", "excecoes")
            ),
            F.try_divide(F.sum("tempo_total_s"), F.sum("cronometradas")).alias(
                "tempo_medio_s"
            ),
            F.max("tempo_maximo_s").alias("tempo_maximo_s"),
        )
    )


def _aggregate_hourly(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.groupBy("modelo", "hora").agg(
        F.count("*").alias("chamadas"),
        F.count_if("sucesso").alias("sucessos"),
        F.count_if("raised").alias("excecoes"),
        F.count("tempo_s").alias("cronometradas"),
        F.sum("tempo_s").alias("tempo_total_s"),
        F.max("tempo_s").alias("tempo_maximo_s"),
    )
