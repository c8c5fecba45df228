"""Machine learning queries. `max_features` is the number of features that a model retains."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from laudaria.learning import predictions
from laudaria.learning.naive_bayes import MAX_FEATURES
from laudaria.queries.folder import DataFolder

# Visits labelled before this timestamp form the training set; later ones are held out.
CUTOFF = datetime(2025, 5, 15, tzinfo=UTC)


def birads_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Return the doctor's category and the category predicted from the text for each held-out visit."""
    data = DataFolder(spark, data_dir)
    results_df = data.table("processed_reports")
    reviews_df = data.table("doctor_reviews")
    return predictions.predict_categories(results_df, reviews_df, cutoff, max_features)


def extraction_error_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Return each held-out visit's predicted error risk and whether a doctor overrode the result."""
    data = DataFolder(spark, data_dir)
    results_df = data.spread_table("processed_reports")
    reviews_df = data.table("doctor_reviews")
    return predictions.predict_errors(results_df, reviews_df, cutoff, max_features)


def backlog_triage(
    spark: SparkSession, data_dir: str, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Assign each backlog report a priority, higher for those likely to be suspicious."""
    input_dfs = map(
        DataFolder(spark, data_dir).spread_table,
        ("report_backlog", "processed_reports"),
    )
    return predictions.triage(*input_dfs, max_features).select(
        "cd_atendimento", "prioridade"
    )
