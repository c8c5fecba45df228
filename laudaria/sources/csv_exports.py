"""Read CSV report exports into typed rows.

Exports vary in schema and contain malformed records. Each file is parsed with its own header, and
invalid files and records are retained with a rejection reason.
"""

import gzip
import uuid
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from laudaria.functions.text import is_blank
from laudaria.functions.times import parse_iso_date
from laudaria.plans.evaluation import collect_bounded, compute_once
from laudaria.plans.workspace import locate
from laudaria.sources.csv_records import (
    split_into_records,
    read_records,
    parse_record_values,
)
from laudaria.sources.result_table import RESULT_COLUMNS
from laudaria.sources.tables import EXPORT_COLUMNS

REQUIRED_COLUMNS = ("cd_atendimento", "ds_laudo_medico")
# Fail the job above this many distinct names: the headers must be malformed, and no table could be that wide.
MAX_EXTRA_COLUMNS = 10_000

_SOURCE_METADATA_COLUMNS = (
    "id_arquivo",
    "arquivo",
    "numero",
    "registro",
    "lote",
    "colunas_extras",
)
# Internal columns start with an underscore, and renamed columns end in `__<number>`.
_RESERVED_NAME_PATTERN = r"\A_|__\d+\z|\A\z"
_EXTENSIONS = {"none": "csv", "gzip": "csv.gz"}


def write_files(files: DataFrame, folder: str, compression: str = "none") -> None:
    """Write each `conteudo` as a newline-terminated UTF-8 file under `<folder>/id_arquivo=<id>`.

    On a mounted filesystem, tasks write directly because Hadoop would spawn several processes per file.
    """
    contents_df = files.select("id_arquivo", "conteudo")
    uri = locate(files.sparkSession, folder)[1].toUri()
    if uri.getScheme() != "file" or compression not in _EXTENSIONS:
        contents_df.write.mode("append").partitionBy("id_arquivo").text(
            folder, compression=compression
        )
        return
    root = Path(uri.getPath())
    suffix = f"{uuid.uuid4().hex}.{_EXTENSIONS[compression]}"
    root.mkdir(parents=True, exist_ok=True)

    def write_partition(rows: Iterable[Row]) -> None:
        task, file_counts = TaskContext.get(), Counter()
        for file_id, content in rows:
            file_counts[file_id] += 1
            # Task retries produce the same names, and the atomic rename hides partial files from readers.
            target = (
                root
                / f"id_arquivo={file_id}"
                / f"part-{task.partitionId()}-{file_counts[file_id]}-{suffix}"
            )
            temp_path = target.with_name(f".{task.taskAttemptId()}-{suffix}")
            data = (content or b"") + b"\n"
            target.parent.mkdir(exist_ok=True)
            temp_path.write_bytes(
                gzip.compress(data, 6) if compression == "gzip" else data
            )
            temp_path.replace(target)

    contents_df.withColumn(
        "conteudo", F.col("conteudo").cast("binary")
    ).foreachPartition(write_partition)


def read_exports(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read the CSV files at `path` into one typed row per record, plus one row per rejected file.

    In addition to the export columns, each row has its source file (`arquivo`, and `id_arquivo` if
    present in the path), its record number (`numero`) and any extra columns as JSON (`colunas_extras`).
    Rejected rows have the rejection reason in `motivo` and the raw record in `registro`.
    """
    return _to_typed_rows(read_records(spark, path))


def filter_accepted_records(df: DataFrame) -> DataFrame:
    """Return the valid records from the output of `read_exports`."""
    return df.filter(F.col("motivo").isNull()).drop("motivo", "registro")


def with_extra_columns(reports: DataFrame) -> DataFrame:
    """Expand `colunas_extras` into one string column per extra column, null where a file lacks it.

    Names are lowercased and keep their accents and spaces. Empty, duplicate or reserved names are
    suffixed with `__` and their occurrence number in the header, as in `birads__1`.
    """
    names_df = reports.select(
        F.explode(F.json_object_keys("colunas_extras"))
    ).distinct()
    names = sorted(
        name
        for (name,) in collect_bounded(
            names_df, MAX_EXTRA_COLUMNS, "The list of further columns"
        )
    )
    if not names:
        return reports
    parsed_df = compute_once(
        reports, {"_extras": F.from_json("colunas_extras", "map<string, string>")}
    )
    return parsed_df.select(
        "*", *(F.col("_extras")[name].alias(name) for name in names)
    ).drop("_extras")


def get_extra_columns(results: DataFrame) -> list[str]:
    """Return the names of the result table columns that came from extra CSV columns."""
    return [
        name
        for name in results.columns
        if name not in (*EXPORT_COLUMNS, *_SOURCE_METADATA_COLUMNS, *RESULT_COLUMNS)
    ]


def rejected(df: DataFrame) -> DataFrame:
    """Return the rejected files and records from the output of `read_exports`, with the reason."""
    columns = ("arquivo", "id_arquivo", "numero", "motivo", "registro")
    return df.filter(F.col("motivo").isNotNull()).select(*columns)


def audit_files(files: DataFrame) -> DataFrame:
    """Validate each file (`id_arquivo`, `conteudo`) and count its accepted, rejected and blank records."""
    is_record = F.col("numero") > 0
    is_valid = F.col("motivo").isNull()
    is_usable = F.size("colunas_ausentes") == 0
    conditions = {
        "aceitos": is_record & is_valid,
        "rejeitados": is_record & ~is_valid,
        "vazios": is_record & is_valid & is_blank(F.col("ds_laudo_medico")),
    }
    return (
        _parse_records(split_into_records(files.select("id_arquivo", "conteudo")))
        .groupBy("id_arquivo", is_usable.alias("aceito"), "colunas_ausentes")
        .agg(
            *(
                F.when(is_usable, F.count_if(condition)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def _to_typed_rows(records: DataFrame) -> DataFrame:
    file_id = F.regexp_extract("arquivo", r"/id_arquivo=(-?\d+)/", 1).try_cast("bigint")
    is_rejected = F.col("motivo").isNotNull()
    return (
        _parse_records(records)
        .filter((F.col("numero") > 0) | is_rejected)
        .select(
            file_id.alias("id_arquivo"),
            *EXPORT_COLUMNS,
            "colunas_extras",
            "arquivo",
            "numero",
            "motivo",
            F.when(is_rejected, F.col("registro")).alias("registro"),
        )
    )


def _parse_records(records: DataFrame) -> DataFrame:
    """Add the typed columns and `motivo`. Keep only the header of files missing a required column."""
    header = F.col("_header")
    values = F.col("_values")
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), header)

    def get_value(name: str) -> Column:
        return F.get(values, (F.array_position(header, name) - 1).cast("int"))

    rejection_reason = (
        F.when(
            F.size(missing_columns) > 0,
            F.concat(F.lit("Arquivo sem "), F.array_join(missing_columns, " e ")),
        )
        .when(~F.col("_whole"), "Aspas sem fechamento ou registro longo demais")
        .when(
            F.size(values) != F.size(header), "Número de valores diferente do cabeçalho"
        )
        .when(get_value("cd_atendimento").isNull(), "Atendimento vazio")
    )

    def to_extra_entry(name: Column, index: Column) -> Column:
        preceding_names = F.slice(header, 1, index)
        occurrence = index + 1 - F.size(F.array_remove(preceding_names, name))
        has_conflict = (
            (occurrence > 1)
            | name.isin(*_SOURCE_METADATA_COLUMNS, *RESULT_COLUMNS)
            | name.rlike(_RESERVED_NAME_PATTERN)
        )
        unique_name = F.when(
            has_conflict, F.concat_ws("__", name, occurrence)
        ).otherwise(name)
        is_extra = ~name.isin(*EXPORT_COLUMNS) | F.array_contains(preceding_names, name)
        return F.when(is_extra, F.struct(unique_name, F.get(values, index)))

    extras_json = F.to_json(
        F.map_from_entries(F.array_compact(F.transform(header, to_extra_entry)))
    )
    filtered_df = records.filter(
        (F.size(missing_columns) == 0) | (F.col("numero") == 0)
    )
    return compute_once(
        filtered_df, {"_values": parse_record_values(F.col("registro"))}
    ).withColumns(
        {
            **{
                name: _cast_value(get_value(name), data_type)
                for name, data_type in EXPORT_COLUMNS.items()
            },
            "colunas_extras": F.nullif(extras_json, F.lit("{}")),
            "colunas_ausentes": missing_columns,
            "motivo": rejection_reason,
        }
    )


def _cast_value(text: Column, data_type: str) -> Column:
    if data_type == "bigint":
        return F.when(text.rlike(r"^[+-]?\d+\z"), text.try_cast(data_type))
    return parse_iso_date(text) if data_type == "date" else text
