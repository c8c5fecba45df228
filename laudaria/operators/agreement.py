"""Evaluate results against doctors' reviews."""

from operator import gt, lt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions.documents import is_suspicious
from laudaria.operators.fields import compare_confidence, filter_successful, with_fields
from laudaria.operators.quality import CONFIDENCE_TARGET
from laudaria.operators.review import REVIEW_THRESHOLD
from laudaria.plans.skew import greatest_per_key, look_up, prefilter_by_keys


def get_latest_doctor_labels(
    reviews: DataFrame, label_column: str = "birads_medico"
) -> DataFrame:
    """Return each visit's latest non-null `label_column` value and its review timestamp."""
    labelled_df = reviews.filter(F.col(label_column).isNotNull())
    latest_df = greatest_per_key(
        labelled_df, ["cd_atendimento"], ["dt_revisao", "id_revisao", label_column]
    )
    return latest_df.drop("id_revisao")


def get_labelled_texts(reports: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the label and lexicographically greatest text (empty if none) per labelled visit in `reports`."""
    max_text = F.coalesce(F.max("ds_laudo_medico"), F.lit("")).alias("ds_laudo_medico")
    texts_df = (
        prefilter_by_keys(reports, reviews, "cd_atendimento")
        .groupBy("cd_atendimento")
        .agg(max_text)
    )
    return texts_df.join(get_latest_doctor_labels(reviews), "cd_atendimento")


def _join_doctor_labels(
    results: DataFrame, reviews: DataFrame, label_column: str, *fields: str
) -> DataFrame:
    """Join each successful row's `fields` to its visit's label without shuffling the documents."""
    reviewed_df = prefilter_by_keys(
        filter_successful(results), reviews, "cd_atendimento"
    )
    return look_up(
        with_fields(reviewed_df, *fields),
        get_latest_doctor_labels(reviews, label_column),
        ["cd_atendimento"],
        "inner",
    )


def compute_agreement_scores(pairs: DataFrame, group_column: str) -> DataFrame:
    """Compute agreement between `birads` and `birads_medico`, grouped by `group_column`.

    Returns the pair count, accuracy, Cohen's kappa and sensitivity to suspicious categories.
    """
    prediction = F.col("birads")
    label = F.col("birads_medico")
    category = F.col("category")
    is_label = F.col("side") == 1
    # Count each pair under both the model's and the doctor's category to get both marginal totals.
    marginals_df = (
        pairs.select(
            "*", F.posexplode(F.array(prediction, label)).alias("side", "category")
        )
        .groupBy(group_column, "category")
        .agg(
            F.count_if(~is_label).alias("given"),
            F.count_if(is_label).alias("labelled"),
            F.count_if(is_label & (prediction == label)).alias("agreed"),
            F.count_if(is_label & is_suspicious(prediction)).alias("caught"),
        )
    )
    total = F.sum("labelled")
    accuracy = F.sum("agreed") / total
    chance_agreement = F.sum(F.col("given").cast("double") * F.col("labelled")) / F.pow(
        total, 2
    )
    true_positives = F.sum(F.when(is_suspicious(category), F.col("caught")))
    actual_positives = F.sum(F.when(is_suspicious(category), F.col("labelled")))
    return marginals_df.groupBy(group_column).agg(
        total.alias("pares"),
        accuracy.alias("acuracia"),
        F.try_divide(accuracy - chance_agreement, 1 - chance_agreement).alias("kappa"),
        F.try_divide(true_positives, actual_positives).alias("sensibilidade"),
    )


def doctor_agreement(results: DataFrame, reviews: DataFrame) -> DataFrame:
    """Apply `compute_agreement_scores` per model to the successful rows that a doctor labelled."""
    return compute_agreement_scores(
        _join_doctor_labels(results, reviews, "birads_medico", "birads"), "modelo_llm"
    )


def density_agreement(results: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute each model's density accuracy and sensitivity to dense breasts against doctors' labels."""
    prediction = F.col("acr")
    label = F.col("acr_medico")
    is_dense = label.isin("C", "D")
    sensitivity = F.try_divide(
        F.count_if(is_dense & prediction.isin("C", "D")), F.count_if(is_dense)
    )
    return (
        _join_doctor_labels(results, reviews, "acr_medico", "acr")
        .groupBy("modelo_llm")
        .agg(
            F.count("*").alias("pares"),
            (F.count_if(prediction == label) / F.count("*")).alias("acuracia"),
            sensitivity.alias("sensibilidade_densas"),
        )
    )


def confidence_calibration(results: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute the BI-RADS error rate against doctors' labels per model and confidence band."""
    confidence_band = (
        F.when(compare_confidence(lt, REVIEW_THRESHOLD), "baixa")
        .when(compare_confidence(gt, CONFIDENCE_TARGET), "alta")
        .otherwise("media")
    )
    error_count = F.count_if(~F.col("birads").eqNullSafe(F.col("birads_medico")))
    return (
        _join_doctor_labels(
            results, reviews, "birads_medico", "birads", "confianca_media"
        )
        .groupBy("modelo_llm", confidence_band.alias("faixa"))
        .agg(
            F.count("*").alias("pares"),
            error_count.alias("erros"),
            (error_count / F.count("*")).alias("taxa_erro"),
        )
    )
