"""Per-section confidence scores for rule-based extraction, with notes explaining reduced scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions.nested import nested_literal, make_struct
from laudaria.rules import assessment
from laudaria.rules.patient import has_complaint
from laudaria.rules.reading import Fields, Report, rule

EXPLICIT, SYNONYM, AMBIGUOUS, INFERRED, UNSTATED = range(1, 6)

# (score, note) for each evidence grade, ordered from EXPLICIT to UNSTATED.
_CONFIDENCE_GRADES = (
    (1.0, None),
    (0.9, "lido por sinônimo"),
    (0.6, "redação ambígua"),
    (0.5, "inferido, sem menção explícita"),
    (0.3, "não encontrado no texto"),
)

_HISTORY_TOPICS = ("risco", "gene", "procedimento_previo", "sintoma")
_TECHNIQUE_TOPICS = ("lateralidade", "modalidade")


def _grade_topic(level: Column, default_grade: int) -> Column:
    """Map the `nivel` of a topic's best match to a grade, or `default_grade` if there is no match."""
    grade_by_level = nested_literal(
        {"1": EXPLICIT, "2": SYNONYM, "3": AMBIGUOUS, "none": default_grade},
        "map<string, int>",
    )
    return F.coalesce(
        grade_by_level[F.coalesce(level.cast("string"), F.lit("none"))], F.lit(INFERRED)
    )


def _score_section(grades: dict[str, Column]) -> Column:
    """Build a struct with the section's minimum score and a note for each non-explicit topic."""
    scores = nested_literal([score for score, _ in _CONFIDENCE_GRADES], "array<double>")

    def build_notes(topic: str, grade: Column) -> Column:
        notes_by_grade = [
            [f"{topic}: {reason}"] if reason else [] for _, reason in _CONFIDENCE_GRADES
        ]
        return F.element_at(
            nested_literal(notes_by_grade, "array<array<string>>"), grade
        )

    min_score = F.element_at(scores, F.array_max(F.array(*grades.values())))
    return make_struct(
        {
            "confianca": min_score,
            "anotacoes_llm": F.concat(*(build_notes(*item) for item in grades.items())),
        }
    )


@rule(
    topics=[
        "patologia",
        "setting",
        "exame_previo",
        "acr",
        *_HISTORY_TOPICS,
        *_TECHNIQUE_TOPICS,
    ],
    uses=[assessment.category, assessment.conclusion],
)
def section_confidence(report: Report) -> Fields:
    """Return a struct of `confianca` and `anotacoes_llm` for each document section.

    A missing topic lowers the score only if every report is expected to state it.
    """

    def grade_topics(default_grade: int, *topics: str) -> dict[str, Column]:
        levels = (report.matches.best(topic)["nivel"] for topic in topics)
        return {
            topic: _grade_topic(level, default_grade)
            for topic, level in zip(topics, levels)
        }

    category_source = assessment.category["origem"]
    impression = assessment.conclusion["texto"]
    setting_grade = F.when(has_complaint(report), EXPLICIT)
    category_grade = F.when(category_source == "explicita", EXPLICIT).when(
        category_source == "inferida", INFERRED
    )
    grades_by_section = {
        documents.PERSONAL_DATA: grade_topics(EXPLICIT, "patologia"),
        documents.SETTING: {
            "setting": setting_grade.otherwise(
                grade_topics(UNSTATED, "setting")["setting"]
            )
        },
        documents.PRIOR_EXAM: grade_topics(EXPLICIT, "exame_previo"),
        documents.HISTORY: grade_topics(EXPLICIT, *_HISTORY_TOPICS),
        documents.TECHNIQUE: grade_topics(UNSTATED, *_TECHNIQUE_TOPICS),
        documents.DENSITY: grade_topics(UNSTATED, "acr"),
        documents.ASSESSMENT: {"birads": category_grade.otherwise(UNSTATED)},
        documents.CONCLUSION: {
            "conclusao": F.when(impression.isNotNull(), EXPLICIT).otherwise(UNSTATED)
        },
    }
    return {name: _score_section(grades) for name, grades in grades_by_section.items()}
