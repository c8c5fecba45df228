"""Worklist queries over stored results, for doctors and operators."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from laudaria.operators import follow_up, lookups, review, safety
from laudaria.queries.folder import DataFolder

DEFAULT_DAY = date(2025, 3, 14)
FOLLOW_UP_HORIZON = date(2025, 12, 31)


def _load_processed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("processed_reports")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).spread_table("processed_reports")


def result_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten results for a quick check after a run."""
    return lookups.result_preview(_load_processed_reports(spark, data_dir))


def result_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's status, category, density, finding count and duration in seconds."""
    return lookups.result_summary(_results(spark, data_dir))


def current_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate results across runs and retries, keeping the current one for each visit."""
    return lookups.get_current_results(_results(spark, data_dir))


def report_lookup(
    spark: SparkSession, data_dir: str, visit_id: str = "000000000042"
) -> DataFrame:
    """Return the stored documents for a visit."""
    visit_df = lookups.get_visit_results(
        _load_processed_reports(spark, data_dir), visit_id
    )
    return visit_df.select("cd_atendimento", "dt_processamento", "laudo_estruturado")


def text_search(
    spark: SparkSession, data_dir: str, term: str = "calcificações"
) -> DataFrame:
    """Return the reports whose original text contains the search term."""
    matched_df = lookups.search_text(_load_processed_reports(spark, data_dir), term)
    return matched_df.select("cd_atendimento", "ds_laudo_medico", "birads")


def failures_on_day(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the visit ID and text of the reports that failed on a given day, for reprocessing."""
    failures_df = lookups.get_failures_on_day(
        _load_processed_reports(spark, data_dir), day
    )
    return failures_df.select("cd_atendimento", "ds_laudo_medico")


def failure_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten failed rows with their error and report text."""
    return lookups.failure_sample(_load_processed_reports(spark, data_dir))


def suspicious_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all BI-RADS 4 and 5 reports, with all columns."""
    return review.get_suspicious_cases(_results(spark, data_dir))


def suspicious_on_day(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Return the BI-RADS 4 and 5 reports processed on a given day, with confidence and document."""
    suspicious_df = review.get_suspicious_cases_on_day(
        _load_processed_reports(spark, data_dir), day
    )
    return suspicious_df.select(
        "cd_atendimento",
        "birads",
        "acr",
        "num_achados",
        "confianca_media",
        "laudo_estruturado",
    )


def top_suspicious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most urgent suspicious reports."""
    return review.get_top_suspicious_cases(_results(spark, data_dir))


def missed_suspicious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows whose text indicates BI-RADS 4 or 5 but whose result is not flagged as suspicious."""
    vocabulary = DataFolder(spark, data_dir).vocabulary()
    return safety.find_missed_suspicious_cases(
        _results(spark, data_dir), vocabulary
    ).select(
        "cd_atendimento",
        "dt_processamento",
        "modelo_llm",
        "processamento_sucesso",
        "birads_texto",
        "origem",
        "birads_modelo",
    )


def low_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports whose mean confidence is below the review threshold."""
    return review.filter_low_confidence(_results(spark, data_dir)).select(
        "cd_atendimento",
        "dt_processamento",
        "modelo_llm",
        "birads",
        "confianca_media",
        "confianca_minima",
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranked queue for medical review."""
    template = DataFolder(spark, data_dir).template()
    return review.build_review_queue(_results(spark, data_dir), template)


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 50, seed: str = "42"
) -> DataFrame:
    """Return a deterministic sample of visits with structured reports for doctors to audit."""
    return review.audit_sample(_load_processed_reports(spark, data_dir), size, seed)


def follow_up_due(
    spark: SparkSession, data_dir: str, until: date = FOLLOW_UP_HORIZON
) -> DataFrame:
    """Return the visits whose latest result recommends a follow-up due by `until`."""
    return follow_up.find_due_follow_ups(_results(spark, data_dir), until)
