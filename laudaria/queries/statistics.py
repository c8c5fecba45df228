"""Distributions and quality metrics for the stored results."""

from pyspark.sql import DataFrame, SparkSession

from laudaria.operators import agreement, distributions, quality, safety
from laudaria.queries.folder import DataFolder
from laudaria.sources.tables import read_table


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).spread_table("processed_reports")


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, success rate and distinct counts of categories and densities."""
    return quality.run_stats(_results(spark, data_dir))


def birads_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful reports per BI-RADS category, for charting."""
    return distributions.birads_counts(_results(spark, data_dir))


def birads_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of successful reports per BI-RADS category."""
    return distributions.birads_distribution(_results(spark, data_dir))


def acr_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of successful reports per breast density."""
    return distributions.density_distribution(_results(spark, data_dir))


def finding_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of successful reports by number of findings."""
    return distributions.finding_distribution(_results(spark, data_dir))


def finding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize findings and their sizes by report category, finding type, side and quadrant."""
    return distributions.finding_profile(_results(spark, data_dir))


def procedure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare procedure codes by volume, results and days from exam to structured result."""
    return distributions.procedure_profile(_results(spark, data_dir))


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed rows per error message."""
    return quality.error_breakdown(read_table(spark, data_dir, "processed_reports"))


def batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's total count, success count and mean seconds per successful report."""
    return quality.latency(
        read_table(spark, data_dir, "processed_reports"), "dt_processamento"
    )


def quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether success rate and mean confidence meet their targets."""
    return quality.quality_gates(_results(spark, data_dir))


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily success rate and confidence, flagging days that miss the targets."""
    return quality.daily_trend(_results(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models by success rate, latency, reports per minute and reviews triggered."""
    template = DataFolder(spark, data_dir).template()
    return quality.model_comparison(_results(spark, data_dir), template)


def frequent_model_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the models' most frequent uncertainty notes."""
    return quality.frequent_notes(_results(spark, data_dir))


def repeated_text_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how consistently each model responds to identical report texts."""
    return quality.repeated_text_consistency(_results(spark, data_dir))


def doctor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, kappa and sensitivity against doctors' reviews."""
    reviews_df = read_table(spark, data_dir, "doctor_reviews")
    return agreement.doctor_agreement(_results(spark, data_dir), reviews_df)


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error rate against doctors' reviews, per confidence bucket."""
    reviews_df = read_table(spark, data_dir, "doctor_reviews")
    return agreement.confidence_calibration(_results(spark, data_dir), reviews_df)


def density_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy on breast density and its sensitivity for dense breasts."""
    reviews_df = read_table(spark, data_dir, "doctor_reviews")
    return agreement.density_agreement(_results(spark, data_dir), reviews_df)


def rules_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offline rules' accuracy, kappa and sensitivity against doctors' reviews."""
    data = DataFolder(spark, data_dir)
    reports_df = data.table("processed_reports")
    reviews_df = data.table("doctor_reviews")
    return safety.rules_agreement(reports_df, reviews_df, data.vocabulary())
