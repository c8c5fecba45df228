"""Input data quality checks and call log queries."""

from pyspark.sql import DataFrame, SparkSession

from laudaria.operators import calls, inputs
from laudaria.operators.structuring import render_requests
from laudaria.queries.folder import DataFolder
from laudaria.sources.csv_exports import audit_files
from laudaria.sources.tables import read_table


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered CSV file is usable and how many of its records would be dropped."""
    return audit_files(read_table(spark, data_dir, "report_files"))


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type and completeness of each column of the pending reports."""
    return inputs.profile_columns(read_table(spark, data_dir, "reports"))


def input_preview(spark: SparkSession, data_dir: str, size: int = 3) -> DataFrame:
    """Preview the first pending reports by visit, to check that the input loaded correctly."""
    reports_df = read_table(spark, data_dir, "reports")
    return inputs.preview(reports_df, reports_df.columns, size)


def input_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending visits that are duplicated or have a blank report."""
    return inputs.find_duplicate_or_blank_visits(read_table(spark, data_dir, "reports"))


def backlog_volume_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count backlog reports and estimate distinct texts, per procedure and overall."""
    return inputs.estimate_distinct_texts(read_table(spark, data_dir, "report_backlog"))


def prompt_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the default model's request for each pending report."""
    data = DataFolder(spark, data_dir)
    return render_requests(data.table("reports"), data.endpoint())


def reply_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged call's response into a document or an error."""
    return calls.parse_replies(
        DataFolder(spark, data_dir).spread_table("model_replies")
    )


def call_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged call's duration and response length, plus the raw response if unparseable."""
    return calls.call_telemetry(
        DataFolder(spark, data_dir).spread_table("model_replies")
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency per model from the call log."""
    return calls.latency_percentiles(read_table(spark, data_dir, "model_replies"))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the categories that different models assigned to the same visits."""
    return calls.model_agreement(
        DataFolder(spark, data_dir).spread_table("model_replies")
    )
