"""Structure large inputs incrementally, saving the results after each batch."""

import re
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.jobs.batching import BATCH_COLUMN, structure_batches
from laudaria.models.requests import Endpoint, Model
from laudaria.operators.structuring import structure_reports
from laudaria.plans.skew import look_up, with_exclusive_running_sum
from laudaria.plans.workspace import materialize
from laudaria.sources import csv_exports
from laudaria.sources.csv_records import tune_for_small_files
from laudaria.sources.result_table import (
    append_results,
    exclude_rows_stored_since,
    exclude_stored_rows,
    prepare_append,
)
from laudaria.sources.tables import read_file_metadata_stream
from laudaria.streaming.runner import run_batches, write_batch
from laudaria.template import Template

_EPOCH = datetime.fromtimestamp(0, UTC)


def structure_arrivals(
    reports: DataFrame,
    checkpoint_path: str,
    *,
    table: str,
    model: Model,
    endpoint: Endpoint,
    template: Template | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Structure a stream of reports and append each micro-batch to the result table exactly once.

    The micro-batch timestamp is stored as `dt_processamento` and does not change when the batch is
    replayed after a restart. Rows already stored with that timestamp are skipped without calling the model.

    A micro-batch larger than `batch_rows` is split into batches of that size, each saved with its
    own timestamp. After a restart, only the unsaved rows are structured.
    """
    if batch_rows is not None and batch_rows < 1:
        raise ValueError("batch_rows must be positive")
    spark = reports.sparkSession
    save_batch = _make_batch_writer(spark, table, model, endpoint, template)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        save_batch(
            batch_df,
            (
                partial(_batch_by_rows, batch_rows)
                if batch_rows and batch_df.count() > batch_rows
                else None
            ),
        )

    timestamped_df = reports.withColumn("dt_processamento", F.current_timestamp())
    run_batches(timestamped_df, process_batch, checkpoint_path)
    if not spark.catalog.tableExists(table):
        save_batch(spark.createDataFrame([], timestamped_df.schema))
    spark.catalog.refreshTable(table)
    return spark.table(table)


def structure_csv_arrivals(
    spark: SparkSession,
    csv_folder: str,
    folder: str,
    files_per_batch: int,
    *,
    table: str,
    model: Model,
    endpoint: Endpoint,
    template: Template | None = None,
) -> DataFrame:
    """Incrementally structure a folder of CSV exports, like `structure_arrivals`.

    Files may be plain or compressed. The table schema evolves to include any new columns in a file.
    All new files are read together. Their records are then structured and saved `files_per_batch`
    files at a time, oldest first.
    `folder` holds the checkpoint and, under `rejeitados`, the rejected files and records.
    """
    if files_per_batch < 1:
        raise ValueError("files_per_batch must be positive")
    save_batch = _make_batch_writer(spark, table, model, endpoint, template)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        if files := sorted(
            files_df.select(
                F.unix_micros("modificationTime"), "path", "arquivo", "micros"
            ).collect()
        ):
            # Escape glob characters, since Spark treats paths as glob patterns.
            paths = [
                re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file["path"]) for file in files
            ]
            records_df = materialize(
                csv_exports.read_exports(files_df.sparkSession, paths), "csv-records"
            )
            write_batch(
                csv_exports.rejected(records_df), f"{folder}/rejeitados", batch_id
            )
            batch_time = F.timestamp_micros(F.lit(files[0]["micros"]))
            reports = csv_exports.with_extra_columns(
                csv_exports.filter_accepted_records(records_df)
            )
            assign_batches = partial(
                _batch_by_files, [file["arquivo"] for file in files], files_per_batch
            )
            save_batch(
                reports.withColumn("dt_processamento", batch_time),
                assign_batches if len(files) > files_per_batch else None,
            )

    with tune_for_small_files(spark):
        timestamped_df = read_file_metadata_stream(spark, csv_folder).withColumn(
            "micros", F.unix_micros(F.current_timestamp())
        )
        run_batches(timestamped_df, process_batch, f"{folder}/checkpoint")
    if not spark.catalog.tableExists(table):
        empty_df = csv_exports.filter_accepted_records(
            csv_exports.read_exports(spark, csv_folder)
        ).limit(0)
        save_batch(empty_df.withColumn("dt_processamento", F.current_timestamp()))
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _batch_by_rows(batch_rows: int, reports: DataFrame) -> DataFrame:
    position_cols = {
        "_task": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(reports.withColumns(position_cols), "arrivals")
    numbered_df = with_exclusive_running_sum(
        indexed_df,
        BATCH_COLUMN,
        F.lit(1),
        blocks={"_task": F.asc("_task")},
        order=["_place"],
    )
    return materialize(
        numbered_df.withColumn(
            BATCH_COLUMN, F.floor(F.col(BATCH_COLUMN) / batch_rows)
        ).drop(*position_cols),
        "arrivals",
    )


def _batch_by_files(
    file_names: list[str], files_per_batch: int, reports: DataFrame
) -> DataFrame:
    batch_lookup = pa.table(
        {
            "arquivo": file_names,
            BATCH_COLUMN: [i // files_per_batch for i in range(len(file_names))],
        }
    )
    return materialize(
        look_up(
            reports, reports.sparkSession.createDataFrame(batch_lookup), ["arquivo"]
        ),
        "arrivals",
    )


def _make_batch_writer(
    spark: SparkSession,
    table: str,
    model: Model,
    endpoint: Endpoint,
    template: Template | None,
) -> Callable[..., None]:
    """Return a function that structures and appends a micro-batch timestamped with `dt_processamento`.

    The rows are saved as one batch unless `assign_batches` is given to add `BATCH_COLUMN`. Only the
    first micro-batch after a start can be a replay.
    """
    prepare_append(spark, table, validated=template is not None)
    may_be_replay = spark.catalog.tableExists(table)

    def append_to_table(results_df: DataFrame) -> None:
        append_results(results_df, table, widen=True)

    def save_batch(
        batch_df: DataFrame,
        assign_batches: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        nonlocal may_be_replay
        if assign_batches and (
            first_row := batch_df.select(F.unix_micros("dt_processamento")).first()
        ):
            reports, batch_time = batch_df.drop("dt_processamento"), _EPOCH + timedelta(
                microseconds=first_row[0]
            )
            pending_df = (
                exclude_rows_stored_since(reports, table, F.lit(batch_time))
                if may_be_replay
                else reports
            )
            structure_batches(
                assign_batches(pending_df),
                model,
                endpoint,
                append_to_table,
                not_before=batch_time,
                overlap_replays=True,
                template=template,
            )
        else:
            pending_df = (
                exclude_stored_rows(batch_df, table) if may_be_replay else batch_df
            )
            append_to_table(
                structure_reports(
                    pending_df,
                    model,
                    endpoint,
                    run_time=F.col("dt_processamento"),
                    template=template,
                )
            )
        may_be_replay = False

    return save_batch
