"""Query and write the result table, a catalog table with one row per processed report.

It is partitioned by success flag, so failed rows can be replaced without rewriting the rest, and
by processing day, so daily queries can prune partitions.
"""

import secrets
from contextlib import suppress
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.functions.text import sql_name, sql_string_literal
from laudaria.functions.times import utc_day, within_day
from laudaria.plans.workspace import new_temp_path
from laudaria.session import unless_set

SUCCESS_COLUMN = "processamento_sucesso"
DAY_COLUMN = "dia_processamento"
_VALIDATION_FLAG_COLUMN = "tem_erros_validacao"

# Columns that the structuring step adds to the input reports.
RESULT_COLUMNS = (
    *(
        "dt_processamento",
        DAY_COLUMN,
        SUCCESS_COLUMN,
        "laudo_estruturado",
        "modelo_llm",
        "erro_processamento",
    ),
    *("tempo_processamento_s", "tamanho_resposta", "resposta_bruta", "tentativas"),
    *(
        "birads",
        "acr",
        "lateralidade",
        "setting",
        "comparacao_disponivel",
        "num_achados",
    ),
    *(
        "confianca_media",
        "confianca_exata",
        "confianca_minima",
        "anotacoes_llm",
        "erros_validacao",
        _VALIDATION_FLAG_COLUMN,
    ),
)

# Rows produced by paid model calls are written to a staging table before the target is modified.
# The suffix identifies the operation: replace failed rows, overwrite all rows, or append.
PENDING_SUFFIX = "__laudaria_pendente"
_OVERWRITE_SUFFIX = "__laudaria_nova"
_APPEND_SUFFIX = "__laudaria_lote"


def processed_on(results: DataFrame, day: date) -> Column:
    """Return a predicate for rows processed on a UTC day, pruning daily partitions if present."""
    is_within_day = within_day(F.col("dt_processamento"), day)
    return (
        is_within_day & (F.col(DAY_COLUMN) == F.lit(day))
        if DAY_COLUMN in results.columns
        else is_within_day
    )


def query_results(
    spark: SparkSession, table: str, sql: str, **parameters: object
) -> DataFrame:
    """Run a SQL query that references the table as `IDENTIFIER(:results)` and parameters as `:name`."""
    return spark.sql(sql, args={**parameters, "results": table})


def save_results(
    results: DataFrame,
    table: str,
    *,
    table_format: str = "parquet",
    by_day: bool = True,
) -> None:
    """Create the table or overwrite its data and schema.

    An existing table is left intact until all new rows are staged, which may take hours of model
    calls. If interrupted after that, `recover_pending_writes` completes the write without new calls.
    Disable `by_day` when daily volume is too low to justify separate partitions.
    """
    spark = results.sparkSession
    write_options = {
        "format": table_format,
        "partitionBy": [SUCCESS_COLUMN, DAY_COLUMN] if by_day else [SUCCESS_COLUMN],
    }
    rows = _with_processing_day(results) if by_day else results
    recover_pending_writes(spark, table)
    if spark.catalog.tableExists(table):
        _stage_rows(
            rows.withMetadata(SUCCESS_COLUMN, write_options), table + _OVERWRITE_SUFFIX
        )
        _commit_overwrite(spark, table)
    else:
        _overwrite(rows, table, write_options)


def prepare_append(spark: SparkSession, table: str, *, validated: bool) -> None:
    """Recover pending writes and check that the table accepts the rows. Run before any paid model call."""
    recover_pending_writes(spark, table)
    if (
        not validated
        and spark.catalog.tableExists(table)
        and _VALIDATION_FLAG_COLUMN in spark.table(table).columns
    ):
        raise ValueError(
            f"{table} holds validated results; structure new ones with a template"
        )


def append_results(results: DataFrame, table: str, *, widen: bool = False) -> None:
    """Append rows aligned to the table schema by column name, creating the table if needed.

    With `widen`, new input columns are first added to the schema and are null for existing rows.
    """
    _append(_align_for_append(results, table, widen), table)


def append_whole(results: DataFrame, table: str) -> None:
    """Append one run's rows with schema evolution; if interrupted, recovery leaves all or none of them."""
    _stage_rows(_align_for_append(results, table, widen=True), table + _APPEND_SUFFIX)
    _commit_append(results.sparkSession, table, resumed=False)


def exclude_stored_rows(rows: DataFrame, table: str) -> DataFrame:
    """Return the rows of one run that an interrupted write did not store, matching duplicates one-to-one."""
    (run_micros,) = rows.agg(F.unix_micros(F.max("dt_processamento"))).first()
    return exclude_rows_stored_since(
        rows, table, F.timestamp_micros(F.lit(run_micros).cast("long"))
    )


def exclude_rows_stored_since(rows: DataFrame, table: str, start: Column) -> DataFrame:
    """Exclude rows already stored with a processing time at or after `start`, matching duplicates one-to-one."""
    spark = rows.sparkSession
    # The write may have been interrupted between moving the files and registering their partition.
    # Unpartitioned and transactional tables reject partition recovery and do not need it.
    with suppress(AnalysisException):
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)
    stored_df = spark.table(table)
    pruned_df = (
        stored_df.filter(F.col(DAY_COLUMN) >= utc_day(start))
        if DAY_COLUMN in stored_df.columns
        else stored_df
    )
    recent_df = pruned_df.filter(F.col("dt_processamento") >= start)
    return (
        rows
        if recent_df.isEmpty()
        else rows.exceptAll(recent_df.to(rows.schema.toNullable()))
    )


def replace_failures(results: DataFrame, table: str, condition: Column) -> None:
    """Replace the failed rows matching `condition` with `results`, the rows of one run.

    All rows to be written are first saved to the shared folder and registered as a staging table.
    An interruption before that leaves the result table unchanged. After that, the next writer
    completes the change from the staged rows. Concurrent writers are not supported.
    """
    spark = results.sparkSession
    is_success = F.col(SUCCESS_COLUMN)
    partition_columns = _get_partition_columns(spark, table)
    retained_df = spark.table(table).filter(is_success | ~condition)
    if partition_columns[:1] == [SUCCESS_COLUMN]:
        retained_df = retained_df.filter(~is_success)
    pending_df = _align_to_table_schema(results, table).unionByName(retained_df)
    _stage_rows(pending_df, _pending_table_name(table))
    _publish(spark, table, partition_columns, resumed=False)


def recover_pending_writes(spark: SparkSession, table: str) -> None:
    """Complete any write to the table that was interrupted after its rows were staged."""
    if spark.catalog.tableExists(table + _OVERWRITE_SUFFIX):
        _commit_overwrite(spark, table)
    if spark.catalog.tableExists(table + _APPEND_SUFFIX):
        _commit_append(spark, table, resumed=True)
    if spark.catalog.tableExists(_pending_table_name(table)):
        _publish(spark, table, _get_partition_columns(spark, table), resumed=True)


def _stage_rows(rows: DataFrame, name: str) -> None:
    rows.write.saveAsTable(
        name, format="parquet", path=new_temp_path(rows.sparkSession, "pending")
    )


def _commit_overwrite(spark: SparkSession, table: str) -> None:
    staged_df = spark.table(table + _OVERWRITE_SUFFIX)
    rows = staged_df.withMetadata(SUCCESS_COLUMN, {})
    # Create the table empty first, so an interrupted load leaves a table that the next attempt can overwrite.
    _overwrite(rows.limit(0), table, staged_df.schema[SUCCESS_COLUMN].metadata)
    _append(rows.to(spark.table(table).schema), table)
    _drop_staging_table(spark, table + _OVERWRITE_SUFFIX)


def _overwrite(rows: DataFrame, table: str, write_options: dict) -> None:
    rows.write.saveAsTable(
        table,
        mode="overwrite",
        overwriteSchema="true",
        partitionOverwriteMode="static",
        **write_options,
    )


def _commit_append(spark: SparkSession, table: str, *, resumed: bool) -> None:
    staged_df = spark.table(table + _APPEND_SUFFIX)
    _append(exclude_stored_rows(staged_df, table) if resumed else staged_df, table)
    _drop_staging_table(spark, table + _APPEND_SUFFIX)


def _align_for_append(results: DataFrame, table: str, widen: bool) -> DataFrame:
    spark = results.sparkSession
    prepare_append(spark, table, validated=_VALIDATION_FLAG_COLUMN in results.columns)
    if not spark.catalog.tableExists(table):
        save_results(results.limit(0), table)
    known_columns = {*RESULT_COLUMNS, *map(str.lower, spark.table(table).columns)}
    new_columns = [
        f"{sql_name(name)} {data_type}"
        for name, data_type in results.dtypes
        if name.lower() not in known_columns
    ]
    if widen and new_columns:
        # Column names come from the input data, so they must not undergo variable substitution.
        with unless_set(spark, {"spark.sql.variable.substitute": "false"}):
            spark.sql(
                f"ALTER TABLE IDENTIFIER({sql_string_literal(table)}) ADD COLUMNS ({', '.join(new_columns)})"
            )
    return _align_to_table_schema(results, table)


def _publish(
    spark: SparkSession, table: str, partition_columns: list[str], *, resumed: bool
) -> None:
    pending_df = spark.table(_pending_table_name(table))
    if partition_columns[:1] == [SUCCESS_COLUMN]:
        succeeded_df = pending_df.filter(SUCCESS_COLUMN)
        _append(
            exclude_stored_rows(succeeded_df, table) if resumed else succeeded_df, table
        )
        partition_spec = ", ".join(
            [
                f"{SUCCESS_COLUMN} = false",
                *(f"`{name}`" for name in partition_columns[1:]),
            ]
        )
        spark.sql(
            f"INSERT OVERWRITE IDENTIFIER(:results) PARTITION ({partition_spec})"
            f" SELECT * EXCEPT ({SUCCESS_COLUMN}) FROM IDENTIFIER(:pending) WHERE NOT {SUCCESS_COLUMN}",
            args={"results": table, "pending": _pending_table_name(table)},
        )
    else:
        pending_df.write.insertInto(table, overwrite=True)
    _drop_staging_table(spark, _pending_table_name(table))


def _append(rows: DataFrame, table: str) -> None:
    """Insert with a random attempt id; the default of 0 would also commit a killed job's leftover files."""
    attempt_settings = {
        "mapreduce.job.application.attempt.id": str(secrets.randbelow(2**31))
    }
    with unless_set(rows.sparkSession, attempt_settings):
        rows.write.insertInto(table)


def _pending_table_name(table: str) -> str:
    return table + PENDING_SUFFIX


def _drop_staging_table(spark: SparkSession, registered: str) -> None:
    """Drop a staging table from the catalog. It is an external table, so its files are not deleted."""
    spark.sql("DROP TABLE IDENTIFIER(:registered)", args={"registered": registered})


def _get_partition_columns(spark: SparkSession, table: str) -> list[str]:
    return [
        column.name for column in spark.catalog.listColumns(table) if column.isPartition
    ]


def _with_processing_day(results: DataFrame) -> DataFrame:
    return results.withColumn(DAY_COLUMN, utc_day(F.col("dt_processamento")))


def _align_to_table_schema(results: DataFrame, table: str) -> DataFrame:
    """Reorder and cast `results` to the table schema, filling missing columns with null."""
    return _with_processing_day(results).to(results.sparkSession.table(table).schema)
