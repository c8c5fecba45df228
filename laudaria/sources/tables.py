"""Schemas and readers for the input tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Column names and data types of a hospital export.
EXPORT_COLUMNS = {
    "cd_atendimento": "string",
    "ds_laudo_medico": "string",
    "nm_procedimento": "string",
    "cd_ocorrencia": "bigint",
    "cd_ordem": "bigint",
    "cd_procedimento": "bigint",
    "dt_procedimento_realizado": "date",
}

_EXPORT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in EXPORT_COLUMNS.items()
)

SCHEMAS = {
    "reports": f"{_EXPORT_SCHEMA}, dt_recebimento timestamp",
    "report_backlog": _EXPORT_SCHEMA,
    "report_files": (
        "id_arquivo bigint, nm_arquivo string, conteudo string, dt_recebimento timestamp"
    ),
    "processed_reports": (
        f"{_EXPORT_SCHEMA}, dt_processamento timestamp, processamento_sucesso boolean,"
        " laudo_estruturado string, modelo_llm string, erro_processamento string,"
        " tempo_processamento_s double"
    ),
    "model_replies": (
        "id_chamada bigint, cd_atendimento string, modelo string, dt_chamada timestamp,"
        " tempo_s double, resposta string, erro_tipo string, erro_mensagem string"
    ),
    "doctor_reviews": (
        "id_revisao bigint, cd_atendimento string, cd_medico bigint, dt_revisao timestamp,"
        " birads_medico string, acr_medico string"
    ),
    "model_endpoints": (
        "modelo string, prioridade int, temperatura double, max_tokens int, sistema string,"
        " instrucoes string, cabecalho string, lembrete string"
    ),
    "template_fields": (
        "caminho string, posicao int, tipo string, anulavel boolean, valores array<string>,"
        " minimo double, maximo double"
    ),
    "term_map": (
        "id_termo bigint, campo string, termo string, valor string, nivel int, secoes array<string>"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType | str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, regardless of file age."""
    return _create_stream_reader(spark).load(
        folder, "parquet", schema, maxFilesPerTrigger=files_per_batch
    )


def read_file_metadata_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the metadata of files arriving in a folder or its subfolders, without reading their content.

    Each row has the file's `path`, its URI (`arquivo`) and its `modificationTime`.
    """
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = _create_stream_reader(spark).load(
        folder, "binaryFile", schema, recursiveFileLookup=True
    )
    return files.selectExpr(
        "path", "_metadata.file_path AS arquivo", "modificationTime"
    )


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, the file source ignores files more than a week older than the newest file.
    return spark.readStream.options(maxFileAge="36500d")
