"""Field extractors for structured reports, the JSON documents derived from report text.

`document` is always a result of `json_values.parse_object`. Model output often violates the template,
so every extractor tolerates missing and mistyped fields, and a null document is treated as `{}`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.functions import json_values as jv
from laudaria.functions.nested import let

VISIT_KEY = "cd_atendimento"
PERSONAL_DATA = "dados_pessoais"
SETTING = "setting"
PRIOR_EXAM = "comparacao_exames_previos"
HISTORY = "anamnese_contexto_clinico"
TECHNIQUE = "tecnica"
DENSITY = "padrao_parenquimatoso"
FINDINGS = "descricao_achados"
ASSESSMENT = "categorias_diagnosticas_conclusao_laudo"
CONCLUSION = "conclusoes_texto_livre"

# The top-level objects of a document, in template order. Each has a confidence score and notes.
SECTIONS = (
    PERSONAL_DATA,
    SETTING,
    PRIOR_EXAM,
    HISTORY,
    TECHNIQUE,
    DENSITY,
    ASSESSMENT,
    CONCLUSION,
)

# Average scores as decimals to avoid floating-point error: as doubles, three 0.7s average just under 0.7.
SCORE_TYPE = "decimal(29,20)"
_SCORE_SUM_TYPE = "decimal(36,20)"


def is_suspicious(category: Column) -> Column:
    """Return true for BI-RADS 4 and 5, the categories that call for a biopsy; null for null input."""
    return category.isin("4", "5")


def birads(document: Column) -> Column:
    """Extract the BI-RADS category, normalising 4A, 4B and 4C to 4 so they still count as suspicious."""
    raw_category = jv.as_label(jv.get_path(document[ASSESSMENT], "categoria_birads"))
    return F.regexp_replace(raw_category, r"^4[ABC]\z", "4")


def density(document: Column) -> Column:
    """Extract the ACR breast density."""
    return jv.as_label(jv.get_path(document[DENSITY], "classificacao_ACR"))


def laterality(document: Column) -> Column:
    """Extract the laterality (which breasts were imaged)."""
    return jv.as_label(jv.get_path(document[TECHNIQUE], "lateralidade"))


def setting(document: Column) -> Column:
    """Extract the clinical setting (the reason for the exam)."""
    return jv.as_label(jv.get_path(document[SETTING], "tipo"))


def has_prior_exam(document: Column) -> Column:
    """Return whether a prior exam was available for comparison."""
    return jv.as_flag(jv.get_path(document[PRIOR_EXAM], "disponivel"))


def findings(document: Column) -> Column:
    """Extract the findings array; empty if the field is missing or not an array."""
    return jv.array_or_empty(document[FINDINGS])


def finding_count(document: Column) -> Column:
    """Return the number of findings."""
    return F.size(findings(document))


def finding_bucket(count: Column) -> Column:
    """Map a finding count to its bucket label for reporting."""
    return (
        F.when(count == 0, "Sem achados")
        .when(count == 1, "1 achado")
        .when(count <= 3, "2-3 achados")
        .when(count > 3, "4+ achados")
    )


def _scores(document: Column) -> Column:
    """Collect the numeric `confianca` values directly inside any top-level object, as variants."""
    scores = F.transform(
        F.map_values(document), lambda section: jv.get_path(section, "confianca")
    )
    return F.filter(scores, jv.is_number)


def exact_confidence(document: Column) -> Column:
    """Return the decimal mean of the section scores, or 0 if there are none.

    Requires a fully parsed document. Scores outside 0 to 1 are not clamped. The result is null if
    any score overflows `SCORE_TYPE`.
    """

    def add_score(acc: Column, score: Column) -> Column:
        return (acc + score.try_cast(SCORE_TYPE)).cast(_SCORE_SUM_TYPE)

    def mean(scores: Column) -> Column:
        total = F.aggregate(scores, F.lit(0).cast(_SCORE_SUM_TYPE), add_score)
        return (total / F.greatest(F.size(scores), F.lit(1))).cast(SCORE_TYPE)

    return let(F.coalesce(_scores(document), F.array()), mean)


def mean_confidence(document: Column, exact_mean: Column) -> Column:
    """Return the `exact_confidence` result as a double, falling back to a floating-point mean if it is null."""

    def mean(scores: Column) -> Column:
        return F.aggregate(
            scores,
            F.lit(0.0),
            lambda acc, score: acc + score.try_cast("double") / F.size(scores),
        )

    return F.coalesce(exact_mean.cast("double"), let(_scores(document), mean))


def lowest_confidence(document: Column) -> Column:
    """Return the lowest section score, or 0 if there are none. Requires a fully parsed document."""
    scores = F.transform(_scores(document), lambda score: score.try_cast("double"))
    return F.coalesce(F.array_min(scores), F.lit(0.0))


def notes(document: Column) -> Column:
    """Collect the model's notes from the sections, in template order, and then from the findings."""
    objects = F.concat(
        F.array(*(document[name] for name in SECTIONS)), findings(document)
    )
    raw_notes = F.flatten(
        F.transform(
            objects, lambda obj: jv.array_or_empty(jv.get_path(obj, "anotacoes_llm"))
        )
    )
    return F.transform(
        F.filter(raw_notes, jv.is_string), lambda note: note.try_cast("string")
    )


def _to_json_string(text: Column) -> Column:
    """Encode text as a JSON string literal."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def with_visit_id(json_text: Column, document: Column, visit_id: Column) -> Column:
    """Set the visit ID as the first field of `json_text`, preserving all other fields.

    `document` is the fully parsed `json_text`. Model output usually starts with a hallucinated ID. In
    that case only the prefix is replaced, which is much cheaper than reserialising every field.
    """
    id_prefix_pattern = (
        rf'^\s*\{{\s*"{VISIT_KEY}"\s*:\s*(?:"[^"\\]*+"|null|\d++)\s*(?=[,}}])'
    )
    # Parse values as strings so that non-string values keep their JSON form and 1.0 does not become 1.
    raw_entries = F.map_entries(F.from_json(json_text, "map<string, string>"))

    def serialize_entry(entry: Column) -> Column:
        key, value = entry["key"], entry["value"]
        json_value = F.when(
            jv.is_string(document[key]), _to_json_string(value)
        ).otherwise(value)
        return F.concat(
            F.lit(","),
            _to_json_string(key),
            F.lit(":"),
            F.coalesce(json_value, F.lit("null")),
        )

    other_fields = F.transform(
        F.filter(raw_entries, lambda entry: entry["key"] != VISIT_KEY), serialize_entry
    )
    suffix = (
        F.when(document.isNull(), "}")
        .when(
            json_text.rlike(id_prefix_pattern),
            F.regexp_replace(json_text, id_prefix_pattern, ""),
        )
        .otherwise(F.concat(F.array_join(other_fields, ""), F.lit("}")))
    )
    return F.concat(F.lit(f'{{"{VISIT_KEY}":'), _to_json_string(visit_id), suffix)
