"""Extraction rules for the exam: indication, prior exam, technique and breast density."""

from pyspark.sql import functions as F

from laudaria.rules.numbers import NUMBER_PATTERN, extract_first_date, first_number
from laudaria.rules.patient import has_complaint
from laudaria.rules.reading import Fields, Report, join_affirmed_text, rule


@rule(topics=["setting", "sintoma"], sections=["indicacao"])
def setting(report: Report) -> Fields:
    """Extract the reason for the exam. A symptom takes precedence over any mention of screening."""
    indication = F.get(report.sentences_in("indicacao"), 0)["frase"]
    setting_type = F.coalesce(
        F.when(has_complaint(report), "mamografia_diagnostica_mulher_sintomatica"),
        report.matches.best_value("setting"),
        F.when(indication.isNotNull(), "outro"),
    )
    return {
        "tipo": setting_type,
        "outro_especificar": F.when(setting_type == "outro", indication),
    }


@rule(topics=["exame_previo"])
def prior_exam(report: Report) -> Fields:
    """Extract the prior exam's availability, its date, and whether images or only reports were seen."""
    has_prior_exam = report.matches.has("exame_previo")
    has_images = report.matches.has("exame_previo", "imagens")
    return {
        "disponivel": has_prior_exam,
        "exame_data": F.when(
            has_prior_exam,
            extract_first_date(
                join_affirmed_text(report.sentences_with("exame_previo"))
            ),
        ),
        "imagens_disponiveis": has_images,
        "laudos_disponiveis": report.matches.has("exame_previo", "laudos")
        & ~has_images,
    }


@rule(topics=["lateralidade", "modalidade"], sections=["tecnica", "livre"])
def technique(report: Report) -> Fields:
    """Extract laterality, modality and radiation dose. Laterality never defaults to bilateral."""
    modality = report.matches.best("modalidade")
    text = join_affirmed_text(report.sentences_in("tecnica", "livre"))
    return {
        "lateralidade": report.matches.best_value("lateralidade"),
        "tipo_mamografia": modality["valor"],
        "outro_especificar": F.when(modality["valor"] == "outro", modality["termo"]),
        "dose_radiacao_mgy": first_number(text, f"({NUMBER_PATTERN}) ?mgy"),
    }


@rule(topics=["acr"], sections=["composicao"])
def density(report: Report) -> Fields:
    """Extract ACR density and the measured percentage, preferring an explicit letter to a description."""
    best_match = report.matches.best("acr")
    text = join_affirmed_text(report.sentences_in("composicao"))
    return {
        "classificacao_acr": best_match["valor"],
        "nivel": best_match["nivel"],
        "avaliacao_quantitativa": first_number(text, f"({NUMBER_PATTERN}) ?%"),
    }
