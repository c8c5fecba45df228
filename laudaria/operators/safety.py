"""Cross-check model results with rule-based extraction, and evaluate the rules against doctors' labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions.documents import is_suspicious
from laudaria.operators.agreement import compute_agreement_scores, get_labelled_texts
from laudaria.operators.extraction import apply_rule
from laudaria.operators.fields import with_fields
from laudaria.rules.assessment import category
from laudaria.rules.vocabulary import Vocabulary


def find_missed_suspicious_cases(
    results: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return rows where the report text indicates BI-RADS 4 or 5 but the model's result does not.

    Failed rows are included. Adds the rule-based category (`birads_texto`), its source (`origem`)
    and the model's category (`birads_modelo`).
    """
    extracted_df = apply_rule(results, vocabulary, category)
    suspicious_df = extracted_df.filter(is_suspicious(F.col("categoria_birads")))
    return (
        with_fields(suspicious_df, "birads")
        .filter(~is_suspicious(F.col("birads")).eqNullSafe(True))
        .withColumnsRenamed(
            {"categoria_birads": "birads_texto", "birads": "birads_modelo"}
        )
    )


def rules_agreement(
    reports: DataFrame, reviews: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Score rule-based categories against doctors' labels, grouped by source (stated, inferred or not found)."""
    extracted_df = apply_rule(
        get_labelled_texts(reports, reviews), vocabulary, category
    )
    return compute_agreement_scores(
        extracted_df.withColumnRenamed("categoria_birads", "birads"), "origem"
    )
