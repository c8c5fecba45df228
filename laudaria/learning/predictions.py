"""Train classifiers on doctors' labels and processed reports, and score other reports.

`max_features` is the number of features that a model retains after all of them have been counted.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions.documents import is_suspicious
from laudaria.functions.text import is_blank
from laudaria.learning.features import (
    RESULT_FEATURE_FIELDS,
    extract_report_words,
    extract_result_features,
)
from laudaria.learning.naive_bayes import MAX_FEATURES, NaiveBayes
from laudaria.operators.agreement import get_latest_doctor_labels, get_labelled_texts
from laudaria.operators.fields import filter_successful, with_fields
from laudaria.operators.structuring import filter_non_blank
from laudaria.plans.skew import greatest_per_key, prefilter_by_keys
from laudaria.plans.workspace import materialize


def _split(visits: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split visits into a training set (labelled before `cutoff`) and a holdout set (at or after it)."""
    materialized_df = materialize(visits, "labelled-visits")
    is_before_cutoff = F.col("dt_revisao") < F.lit(cutoff)
    return materialized_df.filter(is_before_cutoff), materialized_df.filter(
        ~is_before_cutoff
    )


def predict_categories(
    results: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Train a text-only category classifier and return each holdout visit's label and prediction."""
    visits = get_labelled_texts(results, reviews).withColumn(
        "words", extract_report_words()
    )
    train_df, holdout_df = _split(visits.drop("ds_laudo_medico"), cutoff)
    model = NaiveBayes.fit(
        train_df, F.col("words"), F.col("birads_medico"), max_features
    )
    prediction = model.predict(F.col("words")).alias("birads_previsto")
    return holdout_df.select("cd_atendimento", "birads_medico", prediction)


def predict_errors(
    results: DataFrame,
    reviews: DataFrame,
    cutoff: datetime,
    max_features: int = MAX_FEATURES,
) -> DataFrame:
    """Predict which results doctors overrule, returning each holdout visit's error flag and risk.

    A visit's result is its latest successful row. Its own reviews never leak into its risk score.
    """
    order_columns = ["dt_processamento", "laudo_estruturado"]
    other_columns = ["processamento_sucesso", "modelo_llm", "ds_laudo_medico"]
    reviewed_df = prefilter_by_keys(
        filter_successful(results), reviews, "cd_atendimento"
    )
    latest_df = greatest_per_key(
        reviewed_df, ["cd_atendimento"], order_columns + other_columns
    )
    visits = with_fields(
        latest_df.join(get_latest_doctor_labels(reviews), "cd_atendimento"),
        *RESULT_FEATURE_FIELDS
    )
    is_misclassified = ~F.col("birads").eqNullSafe(F.col("birads_medico"))
    examples = visits.select(
        "cd_atendimento",
        "dt_revisao",
        is_misclassified.alias("errado"),
        extract_result_features().alias("traits"),
    )
    train_df, holdout_df = _split(examples, cutoff)
    model = NaiveBayes.fit(
        train_df, F.col("traits"), F.col("errado").cast("string"), max_features
    )
    risk = model.probability(F.col("traits"), "true").alias("risco")
    return holdout_df.select("cd_atendimento", "errado", risk)


def triage(
    backlog: DataFrame, results: DataFrame, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Add `prioridade` to unprocessed reports: the probability that the LLM finds them suspicious.

    The classifier is trained on the texts of `results`. The priority is null for blank reports.
    """
    examples = with_fields(
        filter_non_blank(filter_successful(results)), "birads"
    ).filter(F.col("birads").isin(*"0123456"))
    words = extract_report_words()
    model = NaiveBayes.fit(
        examples, words, is_suspicious(F.col("birads")).cast("string"), max_features
    )
    has_text = ~is_blank(F.col("ds_laudo_medico"))
    return backlog.withColumn(
        "prioridade", F.when(has_text, model.probability(words, "true"))
    )
