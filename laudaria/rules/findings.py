"""Rules that extract a finding's attributes from its passage."""

from pyspark.sql import functions as F

from laudaria.functions.nested import let
from laudaria.functions.text import WORD_START
from laudaria.rules.exam import prior_exam
from laudaria.rules.numbers import (
    NO_LETTER_LOOKAHEAD,
    NUMBER_PATTERN,
    extract_first_integer,
    first_length,
)
from laudaria.rules.passages import Finding
from laudaria.rules.reading import Fields, rule

# Calcification morphologies that BI-RADS classifies as suspicious.
SUSPICIOUS_MORPHOLOGIES = (
    "heterogeneamente_grosseiras",
    "amorfas",
    "finamente_pleomorficas",
    "lineares_finas",
    "ramificadas",
)

_FROM_NIPPLE_PATTERN = "(?: do mamilo| da papila)"


@rule(topics=["lado", "quadrante", "profundidade", "correlacao"])
def location(finding: Finding) -> Fields:
    """Extract laterality, quadrant, clock position, nipple distance, depth and clinical correlate."""
    clock_position = extract_first_integer(
        finding.text, rf"{WORD_START}as? (\d++) ?h(?:oras?)?{NO_LETTER_LOOKAHEAD}"
    )
    return {
        "lateralidade": finding.matches.best_value("lado"),
        "quadrante": finding.matches.best_value("quadrante"),
        "posicao_horaria": let(
            clock_position, lambda hour: F.when(hour.between(1, 12), hour)
        ),
        "distancia_mamilo_mm": first_length(
            finding.text, f"({NUMBER_PATTERN} ?[mc]m){_FROM_NIPPLE_PATTERN}", 1
        ),
        "profundidade": finding.matches.best_value("profundidade"),
        "correspondencia_achado_clinico": finding.matches.best_value("correlacao"),
    }


@rule(topics=["forma", "margens", "densidade"])
def mass(finding: Finding) -> Fields:
    """Extract the shape, margins and density of a mass."""
    return {
        topic: finding.matches.best_value(topic)
        for topic in ("forma", "margens", "densidade")
    }


@rule(topics=["morfologia", "distribuicao"])
def calcifications(finding: Finding) -> Fields:
    """Extract calcification morphology, its benign or suspicious class, and distribution."""
    morphology = finding.matches.best_value("morfologia")
    suspicious_label = F.when(
        morphology.isin(*SUSPICIOUS_MORPHOLOGIES), "morfologia_suspeita"
    )
    return {
        "morfologia_tipo": suspicious_label.when(
            morphology.isNotNull(), "tipicamente_benigna"
        ),
        "morfologia_descricao": morphology,
        "padrao_distribuicao": finding.matches.best_value("distribuicao"),
    }


@rule(topics=["assimetria"])
def asymmetry(finding: Finding) -> Fields:
    """Extract the asymmetry type: global or focal."""
    return {"tipo": finding.matches.best_value("assimetria")}


@rule(topics=["distorcao"])
def distortion(finding: Finding) -> Fields:
    """Extract the architectural distortion type: lucent or opaque centre."""
    return {"tipo": finding.matches.best_value("distorcao")}


@rule(topics=["evolucao"], uses=[prior_exam])
def size(finding: Finding) -> Fields:
    """Extract the largest diameter in mm and the change since the prior exam.

    Uses the first measurement that is not a distance from the nipple; later ones are prior sizes.
    """
    size_pattern = f"({NUMBER_PATTERN}(?: ?x ?{NUMBER_PATTERN})*+ ?[mc]m){NO_LETTER_LOOKAHEAD}(?!{_FROM_NIPPLE_PATTERN})"
    evolution = finding.matches.best_value("evolucao")
    is_comparable = F.coalesce(evolution != "nao_comparavel", F.lit(False))
    return {
        "maior_diametro_mm": first_length(finding.text, size_pattern, 1),
        "comparavel": is_comparable,
        "data_exame_anterior": F.when(is_comparable, prior_exam["exame_data"]),
        "evolucao": evolution,
    }


@rule(topics=["associada"])
def associated_changes(finding: Finding) -> Fields:
    """Extract the skin, nipple and lymph node changes associated with a finding."""
    return {"alteracoes_associadas": finding.matches.values("associada")}


# Maps each finding type that has type-specific fields to the rule that extracts them.
DETAIL_RULES = {
    "massa": mass,
    "calcificacoes": calcifications,
    "assimetrias": asymmetry,
    "distorcoes_arquiteturais": distortion,
}
