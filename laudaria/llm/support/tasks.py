"""Run vectorised Python inside Spark tasks on size-bounded chunks of text."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laudaria.llm.support.arrays import bounded_slices
from laudaria.plans.evaluation import unpack_once
from laudaria.plans.shipping import ship_library
from laudaria.plans.workspace import locate

CHUNK_BYTES = 4 << 20
# Added to each row's text size to limit the number of short rows in a chunk.
_ROW_OVERHEAD_BYTES = 64


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Qualify `path` with the file system Spark would use, so that tasks resolve the same location."""
    return locate(spark, path)[1].toUri().toASCIIString()


def open_uri(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI from `resolve_uri`, for use inside a task."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def iter_text_slices(
    texts: pa.Array,
    max_bytes: int = CHUNK_BYTES,
    row_overhead_bytes: int = _ROW_OVERHEAD_BYTES,
) -> Iterator[slice]:
    """Yield slices of whole texts totalling about `max_bytes`. An oversized text gets its own slice."""
    return bounded_slices(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy() + row_overhead_bytes,
        max_bytes,
    )


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the size of their `text` column; see `iter_text_slices`."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this package to the executors, then apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def add_columns_from_text(
    df: DataFrame,
    text_column: str,
    compute_columns: Callable[[pa.Array], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in `schema`, which `compute_columns` returns by name for each chunk of texts.

    Only the text column is sent to Python; the other columns stay in the JVM.
    """
    ship_library(df.sparkSession)

    @F.arrow_udf(StructType.fromDDL(schema))
    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, chunk_bytes):
                yield pa.record_batch(
                    compute_columns(texts[row_slice])
                ).to_struct_array()

    return unpack_once(df, measure_texts(text_column))
