"""Select and prioritize results for doctors to review after a run."""

from datetime import date
from decimal import Decimal
from operator import lt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laudaria.functions.documents import is_suspicious
from laudaria.operators.fields import (
    EXACT_CONFIDENCE_COLUMN,
    PARSED_COLUMN,
    compare_confidence,
    extract_fields,
    filter_successful,
    with_fields,
    with_parsed_document,
)
from laudaria.operators.validation import with_validation_columns
from laudaria.plans.skew import look_up, with_exclusive_running_sum
from laudaria.plans.workspace import materialize
from laudaria.sources.result_table import processed_on
from laudaria.template import Template

# Reports with a mean confidence strictly below this threshold need review.
REVIEW_THRESHOLD = Decimal("0.7")

REVIEW_REASONS = ("suspeito", "com_erro", "amostra")


def get_suspicious_cases(results: DataFrame) -> DataFrame:
    """Return all BI-RADS 4 and 5 reports, with their density and finding count."""
    successful_df = with_fields(
        filter_successful(results), "birads", "acr", "num_achados"
    )
    return successful_df.filter(is_suspicious(F.col("birads")))


def get_suspicious_cases_on_day(results: DataFrame, day: date) -> DataFrame:
    """Return suspicious cases processed on the given UTC day, with their mean confidence."""
    return with_fields(
        get_suspicious_cases(results.filter(processed_on(results, day))),
        "confianca_media",
    )


def get_top_suspicious_cases(results: DataFrame, size: int = 20) -> DataFrame:
    """Return the top `size` suspicious cases, ranked BI-RADS 5 before 4, then newest first."""
    sort_keys = [
        F.desc("birads"),
        F.desc("dt_processamento"),
        F.asc("cd_atendimento"),
        F.asc_nulls_last("acr"),
        F.asc("num_achados"),
    ]
    columns = ["cd_atendimento", "birads", "acr", "num_achados", "dt_processamento"]
    top_df = (
        get_suspicious_cases(results).select(columns).orderBy(sort_keys).limit(size)
    )
    return top_df.select(
        F.row_number().over(Window.orderBy(sort_keys)).alias("posicao"), *columns
    )


def filter_low_confidence(
    results: DataFrame, threshold: Decimal = REVIEW_THRESHOLD
) -> DataFrame:
    """Return successful reports whose mean confidence is strictly below `threshold`."""
    successful_df = with_fields(
        filter_successful(results), "birads", "confianca_media", "confianca_minima"
    )
    return successful_df.filter(compare_confidence(lt, threshold))


def with_review_fields(results: DataFrame, template: Template) -> DataFrame:
    """Ensure that a result table has the columns required by `needs_review`."""
    fields = ("birads", "confianca_media")
    if "tem_erros_validacao" in results.columns:
        return with_fields(results, *fields)
    return with_validation_columns(
        extract_fields(with_parsed_document(results), *fields), template
    ).drop(PARSED_COLUMN)


def needs_review() -> Column:
    """Return a predicate matching suspicious categories, low confidence, validation errors and failures."""
    return (
        F.col("tem_erros_validacao")
        | is_suspicious(F.col("birads"))
        | compare_confidence(lt, REVIEW_THRESHOLD)
    )


def build_review_queue(results: DataFrame, template: Template) -> DataFrame:
    """Rank the reports that need review by highest BI-RADS category, then lowest confidence.

    Tied rows share the same `posicao`. Ranks are computed once per distinct category and confidence
    and joined back, which avoids sorting the queue in a single partition.
    """
    columns = [
        "cd_atendimento",
        "dt_processamento",
        "birads",
        "confianca_media",
        "tem_erros_validacao",
    ]
    flagged_df = with_review_fields(results, template).filter(needs_review())
    queue_df = materialize(
        flagged_df.select(*columns, EXACT_CONFIDENCE_COLUMN), "review-queue"
    )
    rank_keys = ["birads", "confianca_media", EXACT_CONFIDENCE_COLUMN]
    ranks_df = with_exclusive_running_sum(
        queue_df.groupBy(rank_keys)
        .count()
        .withColumn("band", F.rint(F.col("confianca_media") * 100)),
        "ahead",
        F.col("count"),
        blocks={
            "birads": F.desc_nulls_last("birads"),
            "band": F.asc_nulls_first("band"),
        },
        order=rank_keys[1:],
    ).select(*rank_keys, (F.col("ahead") + 1).alias("posicao"))
    return (
        look_up(queue_df, ranks_df, rank_keys)
        .select("posicao", *columns)
        .orderBy("posicao", *columns[:2])
    )


def audit_sample(results: DataFrame, size: int = 50, seed: str = "42") -> DataFrame:
    """Return a deterministic sample of successful visits, deduplicated so repeated rows do not bias it."""
    visits_df = (
        filter_successful(results)
        .groupBy("cd_atendimento")
        .agg(F.max("dt_processamento").alias("dt_processamento"))
    )
    return _sample_visits(visits_df, size, seed).select(
        "cd_atendimento", "sorteio", "dt_processamento"
    )


def select_rows_for_review(
    results: DataFrame, sample_size: int = 50, seed: str = "42"
) -> DataFrame:
    """Return all rows of visits that are suspicious, ever failed or are in `audit_sample`, with reason flags.

    The results are scanned twice: to materialize per-visit flags, then to fetch the selected visits' rows.
    """
    visit_key = "cd_atendimento"
    success = F.col("processamento_sucesso")
    flags = {
        "suspeito": is_suspicious(F.col("birads")),
        "com_erro": ~success,
        "estruturado": success,
    }
    flag_aggs = (
        F.bool_or(flag.eqNullSafe(True)).alias(name) for name, flag in flags.items()
    )
    visit_flags_df = materialize(
        with_fields(results, "birads").groupBy(visit_key).agg(*flag_aggs), "visit-flags"
    )
    sampled_df = _sample_visits(
        visit_flags_df.filter("estruturado").select(visit_key), sample_size, seed
    )
    reasons_df = (
        visit_flags_df.join(sampled_df, visit_key, "left")
        .withColumn("amostra", F.col("sorteio").isNotNull())
        .filter(" OR ".join(REVIEW_REASONS))
        .select(visit_key, *REVIEW_REASONS)
    )
    return look_up(results, reasons_df, [visit_key], "inner")


def _sample_visits(visits: DataFrame, size: int, seed: str) -> DataFrame:
    """Return the `size` visits with the lowest `sorteio`, a hash of the seed and visit ID."""
    sample_hash = F.md5(F.concat(F.lit(seed), "cd_atendimento"))
    return (
        visits.withColumn("sorteio", sample_hash)
        .orderBy("sorteio", "cd_atendimento")
        .limit(size)
    )
