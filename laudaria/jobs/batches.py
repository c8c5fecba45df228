"""Process one large CSV export in small, resumable batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.jobs.batching import BATCH_COLUMN, structure_batches
from laudaria.jobs.structure import ingest_csv
from laudaria.models.requests import Endpoint, Model
from laudaria.plans.skew import with_exclusive_running_sum
from laudaria.plans.workspace import new_temp_path
from laudaria.sources import result_table
from laudaria.sources.csv_exports import with_extra_columns
from laudaria.template import Template

BATCH_SIZE = 100
MAX_CONCURRENT_BATCHES = 100

_RECORDS_PER_BLOCK = 100_000
# Appended to the result table's name for the staging table that holds a partially processed file's records.
_RECORDS_SUFFIX = "__laudaria_registros"


def structure_in_batches(
    spark: SparkSession,
    csv_file: str,
    table: str,
    model: Model,
    endpoint: Endpoint,
    *,
    batch_size: int = BATCH_SIZE,
    batches_at_once: int = MAX_CONCURRENT_BATCHES,
    max_batches: int | None = None,
    template: Template | None = None,
) -> DataFrame:
    """Structure the file's records that are not yet in `table`, and return the table.

    `registro` is the 1-based number of each accepted record in file order, and `lote` is its batch number.
    Up to `batches_at_once` batches are processed together and committed atomically, so an interruption
    wastes only their model calls; the next run resumes after the last saved record of this file.
    `max_batches` limits the batches per run, to stay within a budget of model calls.
    """
    if batch_size < 1 or batches_at_once < 1:
        raise ValueError("batch_size and batches_at_once must be positive")
    record_number = F.col("registro")
    records = with_extra_columns(_load_numbered_records(spark, csv_file, table))
    record_count, first_file, last_file = records.agg(
        F.count("*"), F.min("arquivo"), F.max("arquivo")
    ).first()
    if first_file != last_file:
        raise ValueError(f"{csv_file} is more than one file")

    result_table.prepare_append(spark, table, validated=template is not None)
    start_offset = _get_last_saved_record_number(spark, table, first_file)
    end_offset = (
        record_count
        if max_batches is None
        else min(record_count, start_offset + max_batches * batch_size)
    )
    if start_offset < end_offset or not spark.catalog.tableExists(table):
        commit_group = F.ceil(
            (record_number - start_offset) / (batches_at_once * batch_size)
        )
        pending_df = records.filter(record_number.between(start_offset + 1, end_offset))
        batched_df = pending_df.withColumns(
            {"lote": F.ceil(record_number / batch_size), BATCH_COLUMN: commit_group}
        )
        structure_batches(
            batched_df,
            model,
            endpoint,
            partial(result_table.append_whole, table=table),
            template=template,
        )
    if end_offset == record_count:
        _drop_records_table(spark, table)
    return spark.table(table)


def _load_numbered_records(spark: SparkSession, csv_file: str, table: str) -> DataFrame:
    """Load the accepted records, numbered by `registro`.

    Reuses an earlier run's staging table if the file fingerprint and the staged row count still match.
    """
    staging_table = table + _RECORDS_SUFFIX
    fingerprint = _get_file_fingerprint(spark, csv_file)
    if spark.catalog.tableExists(staging_table):
        spark.catalog.refreshTable(staging_table)
        if (
            spark.catalog.getTable(staging_table).description
            == f"{fingerprint} {spark.table(staging_table).count()}"
        ):
            return spark.table(staging_table)
        _drop_records_table(spark, table)
    numbered_df = _add_record_numbers(
        ingest_csv(spark, csv_file, f"{table}_rejeitados")
    )
    path = new_temp_path(spark, "records")
    numbered_df.write.parquet(path)
    staged_df = spark.read.schema(numbered_df.schema).parquet(path)
    return spark.catalog.createTable(
        staging_table,
        path,
        "parquet",
        staged_df.schema,
        description=f"{fingerprint} {staged_df.count()}",
    )


def _get_file_fingerprint(spark: SparkSession, csv_file: str) -> int | None:
    """Hash the file's path, size and modification time."""
    files_df = spark.read.load(csv_file, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _drop_records_table(spark: SparkSession, table: str) -> None:
    """Drop the staging table. It is external, so this removes the catalog entry but not the data files."""
    spark.sql("DROP TABLE IDENTIFIER(:kept)", args={"kept": table + _RECORDS_SUFFIX})


def _add_record_numbers(records: DataFrame) -> DataFrame:
    blocked_df = records.withColumn(
        "_block", F.floor(F.col("numero") / _RECORDS_PER_BLOCK)
    )
    indexed_df = with_exclusive_running_sum(
        blocked_df,
        "registro",
        F.lit(1),
        blocks={"_block": F.asc("_block")},
        order=["numero"],
    )
    return indexed_df.withColumn("registro", F.col("registro") + 1).drop("_block")


def _get_last_saved_record_number(
    spark: SparkSession, table: str, source_file: str | None
) -> int:
    if (
        not spark.catalog.tableExists(table)
        or "registro" not in spark.table(table).columns
    ):
        return 0
    return (
        spark.table(table)
        .filter(F.col("arquivo") == source_file)
        .agg(F.max("registro"))
        .first()[0]
        or 0
    )
