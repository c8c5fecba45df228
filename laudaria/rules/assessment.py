"""Extraction rules for the assessment: BI-RADS category, recommended management and impression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.functions.text import WORD_END, strip
from laudaria.rules.reading import Fields, Report, rule

CATEGORY_MENTION_PATTERN = f"bi[- ]?rads(?:[ ®:]|categoria)*+([0-6])[abc]?{WORD_END}"
_FALLBACK_SECTIONS = ("achados", "conduta", "livre")


def extract_mentioned_categories(normalized_text: Column) -> Column:
    """Extract the digit of each BI-RADS category mentioned in normalized text, in order."""
    return F.regexp_extract_all(normalized_text, F.lit(CATEGORY_MENTION_PATTERN), 1)


@rule(topics=["birads"], sections=["conclusao", *_FALLBACK_SECTIONS])
def category(report: Report) -> Fields:
    """Extract the highest explicit BI-RADS category, falling back to one inferred from the wording.

    The conclusion takes precedence over the fallback sections. Categories in any other section,
    such as the prior exam section, are ignored.
    """

    def max_category(*sections: str) -> Column:
        text = F.array_join(report.sentences_in(*sections)["frase"], "\n")
        return F.array_max(extract_mentioned_categories(text))

    explicit = F.coalesce(max_category("conclusao"), max_category(*_FALLBACK_SECTIONS))
    inferred = report.matches.best_value("birads")
    return {
        "categoria_birads": F.coalesce(explicit, inferred),
        "origem": F.when(explicit.isNotNull(), "explicita").when(
            inferred.isNotNull(), "inferida"
        ),
    }


@rule(
    topics=["recurso", "seguimento", "conduta_3", "biopsia", "histologia"],
    uses=[category],
)
def management(report: Report) -> Fields:
    """Extract the recommended management, populating only the fields that apply to the category."""
    birads = category["categoria_birads"]

    def value_for_categories(topic: str, *categories: str) -> Column:
        return F.when(birads.isin(*categories), report.matches.best_value(topic))

    additional_imaging = F.when(birads == "0", report.matches.values("recurso"))
    return {
        "categoria_birads": birads,
        "recursos_adicionais": additional_imaging.otherwise(F.array()),
        "seguimento_meses": value_for_categories("seguimento", "1", "2"),
        "conduta": value_for_categories("conduta_3", "3"),
        "biopsia": value_for_categories("biopsia", "4", "5"),
        "confirmacao_histopatologica": value_for_categories("histologia", "6"),
    }


@rule(sections=["conclusao"])
def conclusion(report: Report) -> Fields:
    """Extract the original text of the impression."""
    return {"texto": F.nullif(strip(report.original_text("conclusao")), F.lit(""))}
