"""Rule-based extraction queries over the backlog, one per field group."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from laudaria.operators import extraction
from laudaria.operators.structuring import filter_non_blank
from laudaria.queries.folder import DataFolder
from laudaria.rules import assessment, exam, findings, patient
from laudaria.rules.confidence import section_confidence


def _apply_to_backlog(
    spark: SparkSession,
    data_dir: str,
    operator: Callable[..., DataFrame],
    *args: object
) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return operator(_load_backlog_texts(data), data.vocabulary(), *args).drop(
        "ds_laudo_medico"
    )


def _load_backlog_texts(data: DataFolder) -> DataFrame:
    return data.spread_table("report_backlog").select(
        "cd_atendimento", "ds_laudo_medico"
    )


def _extract_finding_details(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    return _apply_to_backlog(
        spark, data_dir, extraction.describe_findings, findings.DETAIL_RULES[kind], kind
    )


def report_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each report into normalized sentences, with their section and the text before any negation."""
    return _apply_to_backlog(spark, data_dir, extraction.sentences)


def term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-negated vocabulary term in each report, with its canonical value."""
    matches_df = _apply_to_backlog(spark, data_dir, extraction.term_matches)
    return matches_df.select(
        "cd_atendimento", "posicao", "inicio", "id_termo", "campo", "valor", "nivel"
    )


def extract_personal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's weight, height, body mass index, waist size and diseases, where stated."""
    return _apply_to_backlog(spark, data_dir, extraction.apply_rule, patient.personal)


def extract_setting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the reason for each exam: organised or opportunistic screening, symptoms or other."""
    return _apply_to_backlog(spark, data_dir, extraction.apply_rule, exam.setting)


def extract_prior_exam(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract whether each report compares to a prior exam, its date, and what material was available."""
    return _apply_to_backlog(spark, data_dir, extraction.apply_rule, exam.prior_exam)


def extract_risk_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's hormone therapy, radiotherapy, family history, gene variants and risk note."""
    return _apply_to_backlog(
        spark, data_dir, extraction.apply_rule, patient.risk_history
    )


def extract_breast_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract four rows per report: prior biopsy, benign surgery, augmentation and reduction."""
    return _apply_to_backlog(
        spark,
        data_dir,
        extraction.apply_rule_by_entry,
        patient.breast_history,
        "procedimento",
    )


def extract_symptoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the symptoms that prompted each exam."""
    return _apply_to_backlog(spark, data_dir, extraction.apply_rule, patient.symptoms)


def extract_technique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each exam's laterality, modality and radiation dose."""
    return _apply_to_backlog(spark, data_dir, extraction.apply_rule, exam.technique)


def extract_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's breast density from an explicit letter grade or descriptive wording."""
    return _apply_to_backlog(spark, data_dir, extraction.apply_rule, exam.density)


def extract_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed, numbered row per finding."""
    return _apply_to_backlog(spark, data_dir, extraction.findings)


def extract_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the location of each finding."""
    return _apply_to_backlog(
        spark, data_dir, extraction.describe_findings, findings.location
    )


def extract_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the shape, margins and density of each mass."""
    return _extract_finding_details(spark, data_dir, "massa")


def extract_calcifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the morphology, morphology class and distribution of each calcification group."""
    return _extract_finding_details(spark, data_dir, "calcificacoes")


def extract_asymmetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract whether each asymmetry is global or focal."""
    return _extract_finding_details(spark, data_dir, "assimetrias")


def extract_distortion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract whether each architectural distortion has a lucent or an opaque centre."""
    return _extract_finding_details(spark, data_dir, "distorcoes_arquiteturais")


def extract_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each finding's largest diameter and its change since the prior exam."""
    return _apply_to_backlog(
        spark, data_dir, extraction.describe_findings, findings.size
    )


def extract_associated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the skin, nipple and lymph node changes associated with each finding."""
    return _apply_to_backlog(
        spark, data_dir, extraction.describe_findings, findings.associated_changes
    )


def extract_birads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's stated or inferred BI-RADS category."""
    return _apply_to_backlog(
        spark, data_dir, extraction.apply_rule, assessment.category
    )


def extract_management(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's management recommendation."""
    return _apply_to_backlog(
        spark, data_dir, extraction.apply_rule, assessment.management
    )


def extract_conclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each report's impression in its original wording."""
    return _apply_to_backlog(
        spark, data_dir, extraction.apply_rule, assessment.conclusion
    )


def extract_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight rows per non-blank report, with each section's confidence and uncertainty notes."""
    data = DataFolder(spark, data_dir)
    scores_df = extraction.apply_rule_by_entry(
        filter_non_blank(_load_backlog_texts(data)),
        data.vocabulary(),
        section_confidence,
        "secao",
    )
    return scores_df.drop("ds_laudo_medico")
