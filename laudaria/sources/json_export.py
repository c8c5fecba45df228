"""Write and read results as JSON Lines, with each document as a nested object."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions.json_values import as_string

_SUMMARY_KEYS = (
    documents.VISIT_KEY,
    documents.ASSESSMENT,
    documents.DENSITY,
    documents.FINDINGS,
)


def write_json_export(results: DataFrame, folder: str) -> None:
    """Write one UTF-8 JSON record per result to a new folder.

    Each record has the visit id, `sucesso`, and either `laudo_estruturado` with `tempo_s`, or `erro`.
    """
    is_success = F.col("processamento_sucesso")
    results.select(
        "cd_atendimento",
        is_success.alias("sucesso"),
        F.try_parse_json("laudo_estruturado").alias("laudo_estruturado"),
        F.when(is_success, F.col("tempo_processamento_s")).alias("tempo_s"),
        F.col("erro_processamento").alias("erro"),
    ).write.json(folder, encoding="UTF-8", ignoreNullFields=True)


def read_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export into one summary row per record, with the main fields of its document."""
    document_fields = ", ".join(f"{key}: variant" for key in _SUMMARY_KEYS)
    schema = (
        f"cd_atendimento string, sucesso boolean, laudo_estruturado struct<{document_fields}>,"
        " tempo_s double, erro string"
    )
    document = F.col("laudo_estruturado")
    return spark.read.json(folder, schema).select(
        "cd_atendimento",
        "sucesso",
        as_string(document[documents.VISIT_KEY]).alias("id_documento"),
        documents.birads(document).alias("birads"),
        documents.density(document).alias("acr"),
        F.when(F.col("sucesso"), documents.finding_count(document)).alias(
            "num_achados"
        ),
        "tempo_s",
        "erro",
    )
