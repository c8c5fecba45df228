"""Analyze a model call log. Rows with the same `id_chamada` are duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions.replies import parse_response
from laudaria.models.recorded import logged_call_struct
from laudaria.plans.evaluation import unpack_once
from laudaria.plans.skew import first_per_key

# Accuracy for `percentile_approx`; the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def judge_calls(calls: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the fields of `parse_response` to each row, parsing only the given document `keys`."""
    return unpack_once(calls, parse_response(logged_call_struct(), keys))


def parse_replies(calls: DataFrame) -> DataFrame:
    """Return the JSON object extracted from each call's response, or the error."""
    columns = ["id_chamada", "cd_atendimento", "sucesso", "laudo_estruturado", "erro"]
    return judge_calls(calls).select(columns).dropDuplicates(["id_chamada"])


def call_telemetry(calls: DataFrame) -> DataFrame:
    """Return each call's duration and response length, plus the raw response if parsing failed."""
    duration = F.col("tempo_s").alias("tempo_processamento_s")
    return (
        judge_calls(calls)
        .select(
            "id_chamada",
            "modelo",
            "sucesso",
            duration,
            "tamanho_resposta",
            "resposta_bruta",
        )
        .distinct()
    )


def latency_percentiles(calls: DataFrame) -> DataFrame:
    """Compute the number of timed calls and approximate p50, p95 and p99 latency per model."""
    probabilities = {"p50_s": 0.5, "p95_s": 0.95, "p99_s": 0.99}
    quantiles = F.percentile_approx(
        "tempo_s", list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        calls.select("id_chamada", "modelo", "tempo_s")
        .filter(F.col("tempo_s").isNotNull())
        .distinct()
        .groupBy("modelo")
        .agg(
            F.count("*").alias("chamadas"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )


def model_agreement(calls: DataFrame) -> DataFrame:
    """Cross-tabulate BI-RADS categories per model pair, using each model's first success per visit."""
    document = F.col("documento")
    prediction = F.struct(
        "modelo",
        documents.birads(document).alias("birads"),
        documents.density(document).alias("acr"),
    )
    successful_df = judge_calls(
        calls, [documents.ASSESSMENT, documents.DENSITY]
    ).filter("sucesso")
    first_predictions_df = first_per_key(
        successful_df.withColumn("answer", prediction),
        ["cd_atendimento", "modelo"],
        ["dt_chamada", "id_chamada"],
        ["answer"],
    )
    # After deduplication a visit has at most one row per model, however often it was sent.
    per_visit_df = first_predictions_df.groupBy("cd_atendimento").agg(
        F.collect_list("answer").alias("answers")
    )
    return (
        per_visit_df.withColumn("a", F.explode("answers"))
        .withColumn("b", F.explode("answers"))
        .filter(F.col("a.modelo") < F.col("b.modelo"))
        .groupBy(
            *(
                F.col(f"{side}.{name}").alias(f"{name}_{side}")
                for name in ("modelo", "birads")
                for side in "ab"
            )
        )
        .agg(
            F.count("*").alias("atendimentos"),
            F.count_if(F.col("a.acr") == F.col("b.acr")).alias("mesmo_acr"),
        )
    )
