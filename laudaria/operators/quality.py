"""Quality metrics for the runs recorded in a result table."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.ratios import percent, rounded_percent
from laudaria.functions.times import utc_day
from laudaria.operators.fields import (
    EXACT_CONFIDENCE_COLUMN,
    filter_failed,
    filter_successful,
    with_fields,
)
from laudaria.operators.review import needs_review, with_review_fields
from laudaria.plans.evaluation import explode_once
from laudaria.plans.skew import find_frequent_values, look_up, prefilter_by_keys
from laudaria.plans.workspace import materialize
from laudaria.template import Template

# A run meets its targets when both metrics are strictly above these thresholds.
SUCCESS_TARGET_PCT = 95
CONFIDENCE_TARGET = Decimal("0.85")

TREND_DAYS = 7


def _success_count() -> Column:
    return F.count_if("processamento_sucesso")


def _mean_seconds() -> Column:
    return F.avg(F.when(F.col("processamento_sucesso"), F.col("tempo_processamento_s")))


def _mean_confidence() -> Column:
    # Per-row means such as 1/3 are limited to 20 decimal places; round so that error cannot flip a comparison.
    exact_mean = F.round(F.avg(EXACT_CONFIDENCE_COLUMN), 18).cast("double")
    return F.when(
        F.count(EXACT_CONFIDENCE_COLUMN) == F.count("confianca_media"), exact_mean
    ).otherwise(F.avg("confianca_media"))


def _exceeds_target(metric: Column, target: int | Decimal) -> Column:
    return F.coalesce(metric > F.lit(target), F.lit(False))


def run_stats(results: DataFrame) -> DataFrame:
    """Return one row with report and success counts, success rate, and distinct category and density counts."""
    return with_fields(results, "birads", "acr").agg(
        F.count("*").alias("total_laudos"),
        _success_count().alias("sucessos"),
        rounded_percent(_success_count(), F.count("*")).alias("taxa_sucesso_pct"),
        F.count_distinct("birads").alias("birads_distintos"),
        F.count_distinct("acr").alias("acr_distintos"),
    )


def error_breakdown(results: DataFrame) -> DataFrame:
    """Count failed rows per error message, most frequent first."""
    counts_df = (
        filter_failed(results)
        .groupBy("erro_processamento")
        .agg(F.count("*").alias("quantidade"))
    )
    return counts_df.orderBy(F.desc("quantidade"))


def latency(results: DataFrame, *group_columns: str) -> DataFrame:
    """Return row count, success count and mean latency of successes in seconds, overall or per group."""
    return results.groupBy(*group_columns).agg(
        F.count("*").alias("total"),
        _success_count().alias("sucessos"),
        _mean_seconds().alias("tempo_medio_s"),
    )


def quality_gates(results: DataFrame) -> DataFrame:
    """Return one row with success rate, mean confidence, and per-metric and overall pass flags."""
    success_rate = percent(_success_count(), F.count("*"))
    confidence = _mean_confidence()
    success_rate_ok = _exceeds_target(success_rate, SUCCESS_TARGET_PCT)
    confidence_ok = _exceeds_target(confidence, CONFIDENCE_TARGET)
    return with_fields(results, "confianca_media").agg(
        success_rate.alias("taxa_sucesso_pct"),
        confidence.alias("confianca_media"),
        success_rate_ok.alias("sucesso_ok"),
        confidence_ok.alias("confianca_ok"),
        (success_rate_ok & confidence_ok).alias("aprovado"),
    )


def daily_trend(results: DataFrame) -> DataFrame:
    """Return daily and rolling 7-day success rates, mean confidence and a below-target flag per UTC day."""
    daily_df = (
        with_fields(results, "confianca_media")
        .groupBy(utc_day(F.col("dt_processamento")).alias("day"))
        .agg(
            F.count("*").alias("rows"),
            _success_count().alias("successes"),
            _mean_confidence().alias("confidence"),
        )
    )

    def get_daily_value(name: str) -> Column:
        return F.max(F.when(F.col("ahead") == 0, F.col(name)))

    success_rate = percent(get_daily_value("successes"), get_daily_value("rows"))
    meets_targets = _exceeds_target(success_rate, SUCCESS_TARGET_PCT) & _exceeds_target(
        get_daily_value("confidence"), CONFIDENCE_TARGET
    )
    # Each day contributes to its own rolling window and those of the next six days.
    return (
        daily_df.withColumn("ahead", F.explode(F.lit(list(range(TREND_DAYS)))))
        .groupBy(F.date_add("day", "ahead").alias("dia"))
        .agg(
            get_daily_value("rows").alias("laudos"),
            success_rate.alias("taxa_sucesso_pct"),
            percent(F.sum("successes"), F.sum("rows")).alias("taxa_7_dias_pct"),
            get_daily_value("confidence").alias("confianca_media"),
            (~meets_targets).alias("abaixo_da_meta"),
        )
        .filter(F.col("laudos").isNotNull())
    )


def model_comparison(results: DataFrame, template: Template) -> DataFrame:
    """Return success count, latency, throughput and review volume per model."""
    review_count = F.count_if(needs_review())
    return (
        with_review_fields(results, template)
        .groupBy("modelo_llm")
        .agg(
            F.count("*").alias("laudos"),
            _success_count().alias("sucessos"),
            _mean_seconds().alias("tempo_medio_s"),
            F.try_divide(F.lit(60), _mean_seconds()).alias("laudos_por_minuto"),
            review_count.alias("revisoes"),
            (review_count * 10_000 / F.count("*")).alias("revisoes_por_10mil"),
        )
    )


def frequent_notes(results: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return notes that make up roughly `min_share` or more of all notes, with estimated counts.

    A frequent-items sketch keeps the long tail of one-off notes out of the shuffle.
    """
    note_arrays_df = with_fields(filter_successful(results), "anotacoes_llm").select(
        "anotacoes_llm"
    )
    notes_df = explode_once(note_arrays_df, "anotacoes_llm")
    return find_frequent_values(notes_df, F.col("_element"), min_share).toDF(
        "nota", "quantidade"
    )


def repeated_text_consistency(results: DataFrame) -> DataFrame:
    """Measure BI-RADS category consistency per model and report text shared by multiple visits.

    Aggregations are keyed on the text's digest so that only repeated texts are shuffled.
    """
    hashed_df = (
        filter_successful(results)
        .filter(F.col("ds_laudo_medico").isNotNull())
        .withColumn("digest", F.unhex(F.sha2("ds_laudo_medico", 256)))
    )
    group_keys = ["digest", "modelo_llm"]
    category_count = F.when(F.col("birads").isNotNull(), F.col("count")).otherwise(0)
    agreement_df = (
        with_fields(hashed_df, "birads")
        .groupBy(*group_keys, "birads")
        .count()
        .groupBy(group_keys)
        .agg(
            F.sum("count").alias("linhas"),
            F.count("birads").alias("categorias"),
            F.min_by("birads", F.struct(-category_count, "birads")).alias(
                "birads_comum"
            ),
            (F.max(category_count) / F.sum("count")).alias("concordancia"),
        )
    )
    visit_counts_df = hashed_df.groupBy(group_keys).agg(
        F.count_distinct("cd_atendimento").alias("atendimentos")
    )
    repeated_df = look_up(
        agreement_df,
        visit_counts_df.filter(F.col("atendimentos") > 1),
        group_keys,
        "inner",
    )
    repeated_df = materialize(repeated_df, "repeated-texts")
    candidates_df = prefilter_by_keys(hashed_df, repeated_df, "digest")
    texts_df = candidates_df.groupBy("digest").agg(
        F.first("ds_laudo_medico").alias("ds_laudo_medico")
    )
    metric_columns = (
        "linhas",
        "atendimentos",
        "categorias",
        "birads_comum",
        "concordancia",
    )
    return texts_df.join(repeated_df, "digest").select(
        "ds_laudo_medico", "modelo_llm", *metric_columns
    )
