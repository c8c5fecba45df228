"""Queries over the stored documents: fields, findings and template violations."""

from pyspark.sql import DataFrame, SparkSession

from laudaria.operators import fields, grounding, typed, validation
from laudaria.queries.folder import DataFolder

_ROW_KEY_COLUMNS = ("cd_atendimento", "dt_processamento")


def _results(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).spread_table("processed_reports")


def key_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each row's category, density, laterality, setting, prior comparison and finding count."""
    field_names = (
        "birads",
        "acr",
        "lateralidade",
        "setting",
        "comparacao_disponivel",
        "num_achados",
    )
    fields_df = fields.with_fields(_results(spark, data_dir), *field_names)
    return fields_df.select(*_ROW_KEY_COLUMNS, "processamento_sucesso", *field_names)


def confidence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's mean and minimum section confidence."""
    fields_df = fields.with_fields(
        _results(spark, data_dir), "confianca_media", "confianca_minima"
    )
    return fields_df.select(*_ROW_KEY_COLUMNS, "confianca_media", "confianca_minima")


def model_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the model's uncertainty notes from all parts of each row's document."""
    fields_df = fields.with_fields(_results(spark, data_dir), "anotacoes_llm")
    return fields_df.select(*_ROW_KEY_COLUMNS, "anotacoes_llm")


def id_inject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored documents with the actual visit ID injected into each."""
    repaired_df = fields.repair_ids(_results(spark, data_dir))
    return repaired_df.select(
        *_ROW_KEY_COLUMNS, "id_anterior", "id_documento", "chaves", "laudo_estruturado"
    )


def findings_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings array of every report that has findings."""
    findings_df = fields.findings_list(_results(spark, data_dir))
    return findings_df.select(*_ROW_KEY_COLUMNS, "birads", "num_achados", "achados")


def findings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per stored finding."""
    return fields.findings_table(_results(spark, data_dir))


def typed_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each stored document into a struct that follows the template schema."""
    template = DataFolder(spark, data_dir).template()
    return typed.to_typed_documents(_results(spark, data_dir), template).select(
        *_ROW_KEY_COLUMNS, "documento"
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each leaf field of the template is populated."""
    template = DataFolder(spark, data_dir).template()
    return typed.field_completeness(_results(spark, data_dir), template)


def template_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every template violation in the stored documents."""
    template = DataFolder(spark, data_dir).template()
    violations_df = validation.find_template_violations(
        _results(spark, data_dir), template
    )
    return violations_df.select(*_ROW_KEY_COLUMNS, "caminho", "regra")


def consistency_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every cross-field inconsistency in the stored documents."""
    template = DataFolder(spark, data_dir).template()
    inconsistencies_df = validation.find_inconsistencies(
        _results(spark, data_dir), template
    )
    return inconsistencies_df.select(*_ROW_KEY_COLUMNS, "caminho", "regra")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize validation errors by model and field."""
    template = DataFolder(spark, data_dir).template()
    return validation.validation_summary(_results(spark, data_dir), template)


def unstated_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every number in a stored document that does not appear in its source report."""
    template = DataFolder(spark, data_dir).template()
    ungrounded_df = grounding.find_ungrounded_measurements(
        _results(spark, data_dir), template
    )
    return ungrounded_df.select(*_ROW_KEY_COLUMNS, "modelo_llm", "caminho", "valor")
