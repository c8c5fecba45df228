"""Utilities for running and backfilling Structured Streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laudaria.plans.workspace import new_temp_path, path_exists
from laudaria.session import unless_set
from laudaria.sources.tables import read_parquet_stream

BATCH_ROWS = 10_000_000

# The state never expires, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    output_mode: str = "append",
) -> None:
    """Call `process_batch(batch_df, batch_id)` on each available micro-batch, resuming from `checkpoint_path`.

    An interrupted micro-batch is replayed on restart with the same batch ID and rows.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(output_mode)
    with unless_set(
        stream_df.sparkSession, _get_state_store_settings(stream_df.sparkSession)
    ):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return the state store settings, matching shuffle partitions to the parallelism in local mode.

    Each shuffle partition gets a state store, so the default of 200 is too many for one machine.
    """
    sc = spark.sparkContext
    shuffle_settings = {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}
    return (
        _STATE_STORE_SETTINGS | shuffle_settings
        if sc.master.startswith("local")
        else _STATE_STORE_SETTINGS
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not skew a single task.
    """
    return (
        stream_df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def write_batch(batch_df: DataFrame, output_path: str, batch_id: int) -> None:
    """Write a micro-batch to its `lote` partition of a Parquet table, overwriting it on replay."""
    batch_df.write.parquet(f"{output_path}/lote={batch_id}", mode="overwrite")


def read_stream_output(
    spark: SparkSession, output_path: str, schema: StructType
) -> DataFrame:
    """Read a streaming job's Parquet output with the given schema; empty before the first micro-batch."""
    if not path_exists(spark, output_path):
        return spark.range(0).select().to(schema.toNullable())
    return spark.read.schema(schema).parquet(output_path).select(schema.names)


def backfill(
    job: Callable[..., DataFrame], *source_dfs: DataFrame, batch_rows: int = BATCH_ROWS
) -> DataFrame:
    """Replay stored tables as streams through `job(*streams, folder)` and return its final result.

    The rows arrive unchanged but out of order, in two increments. The job stops after the first and
    restarts for the second, simulating consecutive scheduled runs. Each micro-batch reads at most
    `batch_rows` rows per table, and at most half of the table, split into one file per core.
    """
    if batch_rows < 1:
        raise ValueError("batch_rows must be positive")
    spark = source_dfs[0].sparkSession
    job_dir = new_temp_path(spark, "stream")
    sources_by_path = {new_temp_path(spark, "inbox"): df for df in source_dfs}
    files_per_batch = min(spark.sparkContext.defaultParallelism, batch_rows)
    rows_per_file = {
        path: max(min(batch_rows, df.count() // 2) // files_per_batch, 1)
        for path, df in sources_by_path.items()
    }
    for is_first_run in (True, False):
        for path, df in sources_by_path.items():
            # Split by row hash so the two increments cover the table exactly, however each read is partitioned.
            increment_df = df.filter(
                (F.pmod(F.xxhash64(*df.columns), F.lit(3)) == 0) == is_first_run
            )
            increment_df.write.option("maxRecordsPerFile", rows_per_file[path]).parquet(
                path, mode="append"
            )
        result_df = job(
            *(
                read_parquet_stream(spark, path, df.schema, files_per_batch)
                for path, df in sources_by_path.items()
            ),
            job_dir,
        )
    return result_df
