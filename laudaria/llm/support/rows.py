"""Materialize intermediate tables, and filter documents by key while avoiding a shuffle where possible."""

from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.plans.workspace import locate, materialize, new_temp_path
from laudaria.session import unless_set

# Maximum row count for broadcasting a table with a few numeric columns (about 30 MB).
BROADCAST_ROWS = 500_000


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which writes delete their shuffle files immediately instead of on garbage collection."""
    return unless_set(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def save(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` in the shared folder and clean up the resulting shuffle files."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, purpose)


@contextmanager
def temporary_copy(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` like `save`, and delete the temporary directory when the context exits."""
    spark = rows.sparkSession
    temp_path = new_temp_path(spark, purpose)
    try:
        with eager_shuffle_cleanup(spark):
            rows.write.parquet(temp_path)
        yield spark.read.schema(rows.schema).parquet(temp_path)
    finally:
        fs, hadoop_path = locate(spark, temp_path)
        fs.delete(hadoop_path, True)


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most `BROADCAST_ROWS` rows; larger ones are shuffled."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def row_hash(columns: Sequence[str] = ("text",)) -> Column:
    """Hash the columns a filter decision depends on, to distinguish documents with a duplicate or null `doc_id`."""
    return F.xxhash64(*columns).alias("row_hash")


def filter_by_keys(
    docs_df: DataFrame,
    keys: DataFrame,
    how: str,
    hash_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Keep (`semi`) or drop (`anti`) the documents that match `keys` on `doc_id` and `row_hash`."""
    keys = broadcast_if_small(keys.select("doc_id", "row_hash"))
    same_id = docs_df["doc_id"].eqNullSafe(keys["doc_id"])
    same_content = (
        F.xxhash64(*(docs_df[name] for name in hash_columns)) == keys["row_hash"]
    )
    return docs_df.join(keys, same_id & same_content, how)
