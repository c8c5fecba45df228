"""Extraction rules for the patient: body measurements, risk factors, prior procedures and symptoms."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.functions.nested import make_struct
from laudaria.functions.text import WORD_END, WORD_START
from laudaria.rules.numbers import (
    NO_LETTER_LOOKAHEAD,
    NUMBER_PATTERN,
    extract_first_integer,
    first_length,
    first_number,
)
from laudaria.rules.reading import Fields, Report, join_affirmed_text, rule

# Prior breast procedures defined in the template.
PROCEDURES = (
    "biopsia_percutanea_previa",
    "cirurgia_previa_lesoes_benignas",
    "mastoplastia_aditiva_previa",
    "mastoplastia_redutora_previa",
)

_MEASURE_SECTIONS = ("historia", "indicacao", "livre")


def _label(word: str) -> str:
    return f"{WORD_START}{word}{WORD_END} ?:? ?"


@rule(topics=["patologia"], sections=_MEASURE_SECTIONS)
def personal(report: Report) -> Fields:
    """Extract weight (kg), height (m), BMI, waist circumference (cm) and diseases, where stated."""
    text = join_affirmed_text(report.sentences_in(*_MEASURE_SECTIONS))
    diseases = report.matches.values("patologia")

    def extract_labeled_value(
        label: str,
        value_pattern: str,
        extractor: Callable[[Column, str], Column] = first_number,
    ) -> Column:
        # Check for the substring first, which is much cheaper than the regex.
        return F.when(
            text.contains(label), extractor(text, _label(label) + value_pattern)
        )

    return {
        "peso": extract_labeled_value(
            "peso", f"({NUMBER_PATTERN}) ?kg{NO_LETTER_LOOKAHEAD}"
        ),
        "altura": extract_labeled_value(
            "altura",
            f"({NUMBER_PATTERN} ?c?m){NO_LETTER_LOOKAHEAD}",
            partial(first_length, centimetre_power=-2),
        ),
        "imc": extract_labeled_value("imc", f"({NUMBER_PATTERN})"),
        "circunferencia_cintura": extract_labeled_value(
            "cintura", f"({NUMBER_PATTERN}) ?cm{NO_LETTER_LOOKAHEAD}"
        ),
        "patologias": F.when(F.size(diseases) > 0, F.array_join(diseases, ", ")),
    }


@rule(topics=["risco", "parente", "gene", "outro_gene"])
def risk_history(report: Report) -> Fields:
    """Extract hormone therapy, chest radiotherapy, family history, gene variants and risk assessment."""
    family_sentence, family_matches = report.first_sentence_with("risco", "familiar")
    risk_sentence, _ = report.first_sentence_with("risco", "avaliacao")
    return {
        "terapia_reposicao_hormonal": report.matches.has("risco", "hormonal"),
        "radioterapia_toracica": report.matches.has("risco", "radioterapia"),
        "historia_familiar": family_sentence.isNotNull(),
        "quem": family_matches.best_value("parente"),
        "idade": extract_first_integer(
            family_sentence["afirmado"], r"(?<!\d)(\d{1,3}) anos"
        ),
        "mutacoes": report.matches.values("gene"),
        "outros_especificar": report.matches.best_value("outro_gene"),
        "avaliacao_risco": risk_sentence["frase"],
    }


@rule(topics=["procedimento_previo", "local_previo"])
def breast_history(report: Report) -> Fields:
    """Extract whether each prior procedure was performed and the site mentioned in the same sentence."""

    def build_procedure_struct(procedure: str) -> Column:
        sentence, matches = report.first_sentence_with("procedimento_previo", procedure)
        return make_struct(
            {
                "realizada": sentence.isNotNull(),
                "localizacao": matches.best_value("local_previo"),
            }
        )

    return {procedure: build_procedure_struct(procedure) for procedure in PROCEDURES}


@rule(topics=["sintoma"])
def symptoms(report: Report) -> Fields:
    """Extract the presenting symptoms. An empty array means none were mentioned, not asymptomatic."""
    return {
        "questao_diagnostica": report.matches.values("sintoma"),
        "questao_diagnostica_outro": report.matches.earliest("sintoma", "outro")[
            "termo"
        ],
    }


def has_complaint(report: Report) -> Column:
    """Return whether the report mentions any symptom. Requires the `sintoma` topic."""
    return F.exists(
        report.matches.values("sintoma"),
        lambda symptom: symptom != "paciente_assintomatica",
    )
