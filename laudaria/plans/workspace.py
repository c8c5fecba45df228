"""Durable intermediate data in the shared folder named by `spark.checkpoint.dir`.

What is written there outlives any executor. Nothing is removed afterwards, because returned
DataFrames still read from it: expire the folder's content with the storage's own retention rules.
"""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from laudaria.session import unless_set

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Spark sorts a partitioned write unless it may open more files than there are partitions. With half
# the default row group size, two open files buffer no more data than one normally would.
_CONCURRENT_WRITER_OPTIONS = {
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "parquet.block.size": str(64 * 1024 * 1024),
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="laudaria-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_temp_database(spark: SparkSession) -> str:
    """Create an empty database located in the shared folder and return its name."""
    name = f"laudaria_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {{folder}}",
        folder=new_temp_path(spark, "database"),
    )
    return name


def materialize(
    df: DataFrame, prefix: str, *, split_by: str | None = None
) -> DataFrame:
    """Write `df` to the shared folder and read it back, truncating its lineage.

    If given, the boolean column `split_by` partitions the output, so filters on it benefit from
    partition pruning. It becomes the last column of the result.
    """
    path = new_temp_path(df.sparkSession, prefix)
    with unless_set(df.sparkSession, _CONCURRENT_WRITER_OPTIONS if split_by else {}):
        df.write.parquet(path, partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_partitions(
    df: DataFrame, partition_column: str, max_records_per_file: int, prefix: str
) -> Callable[[int], DataFrame]:
    """Materialize `df` by the integer `partition_column`; return a reader that lists and loads only one partition."""
    path = new_temp_path(df.sparkSession, prefix)
    schema = df.drop(partition_column).schema
    # Unlike a repartition, a rebalance splits a large partition across tasks.
    df.hint("rebalance", partition_column).write.option(
        "maxRecordsPerFile", max_records_per_file
    ).parquet(path, partitionBy=partition_column)
    return lambda partition_value: df.sparkSession.read.schema(schema).parquet(
        f"{path}/{partition_column}={partition_value}"
    )


def locate(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop file system that Spark uses for `path`, and the fully qualified path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists, on any file system that Spark can access."""
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)
