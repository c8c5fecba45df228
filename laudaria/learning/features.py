"""Feature extraction from reports and results for the classifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.functions.nested import let
from laudaria.functions.text import normalize_text_sql
from laudaria.operators.fields import EXACT_CONFIDENCE_COLUMN
from laudaria.rules.assessment import (
    CATEGORY_MENTION_PATTERN,
    extract_mentioned_categories,
)

# The columns of `fields.FIELD_NAMES` that `extract_result_features` reads.
RESULT_FEATURE_FIELDS = ("birads", "num_achados", "confianca_media")


def _normalized_text() -> Column:
    return F.expr(normalize_text_sql("coalesce(ds_laudo_medico, '')"))


def extract_report_words() -> Column:
    """Return the distinct normalized words of `ds_laudo_medico`, with categories as tokens like `birads4`."""
    text = F.regexp_replace(_normalized_text(), CATEGORY_MENTION_PATTERN, "birads$1")
    return F.array_distinct(F.regexp_extract_all(text, F.lit("[a-z][a-z0-9]*+"), 0))


def extract_result_features() -> Column:
    """Return features that flag a doubtful result, such as low confidence or a category not in the text."""
    category = F.col("birads")

    def classify_text_support(mentioned_categories: Column) -> Column:
        return (
            F.when(category.isNull(), "no category")
            .when(F.size(mentioned_categories) == 0, "text states none")
            .when(
                ~F.array_contains(mentioned_categories, category), "text states another"
            )
            .when(
                F.size(F.array_distinct(mentioned_categories)) > 1,
                "text states several",
            )
            .otherwise("text agrees")
        )

    features = {
        "support": let(
            extract_mentioned_categories(_normalized_text()), classify_text_support
        ),
        "model": F.col("modelo_llm"),
        "confidence": F.floor(F.col(EXACT_CONFIDENCE_COLUMN) * 20),
        "category": F.concat_ws(
            "/", category, (F.col("num_achados") > 0).cast("string")
        ),
    }
    return F.array(
        *(
            F.concat_ws("=", F.lit(name), value.cast("string"))
            for name, value in features.items()
        )
    )
