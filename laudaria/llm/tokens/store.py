"""Store a tokenized corpus as a directory of Simple-8b shard files, sorted by ascending doc_id.

`shards/` holds the files (see `shard_file`) and `manifest/` is a Parquet table that lists them.
Each task attempt writes to unique file names and Spark commits only one attempt's manifest rows,
so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laudaria.llm.support.arrays import binary_array, bounded_slices
from laudaria.llm.support.tasks import (
    resolve_uri,
    map_batches,
    open_uri,
    iter_text_chunks,
)
from laudaria.llm.tokens.encoding import (
    END_ID,
    ID_TYPE,
    broadcast_tokenizer,
    worker_encoder,
)
from laudaria.llm.tokens.shard_file import ShardReader, ShardWriter

FILE_TOKENS = 64_000_000

_MANIFEST_SCHEMA = (
    "part long, number long, file string, n_documents long, n_tokens long"
)
_TOKENS_PER_BATCH = 1 << 20


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Tokenize each document, append `end_id`, and write the ids to a new directory on shared storage.

    A task rolls over to a new file once the current one reaches `file_tokens`. A null or empty text
    yields only the end id. Null doc_ids sort first. Rows with the same doc_id are all written, ordered
    by text hash. Empty input produces an empty manifest, and writing to an existing store fails.
    A document is never split across files, whatever its length. Extra columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    shards_uri = resolve_uri(spark, f"{store_dir}/shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_uri(shards_uri)
        partition_id = TaskContext.get().partitionId()
        chunks = iter_text_chunks(batches)
        for file_index, first_chunk in enumerate(chunks):
            fs.create_dir(path)
            file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.s8b"
            with fs.open_output_stream(f"{path}/{file_name}") as stream:
                writer = ShardWriter(stream)
                for chunk in chain([first_chunk], chunks):
                    writer.add(
                        chunk["doc_id"],
                        *worker_encoder(tokenizer_bc.value).encode(
                            chunk["text"], end_id
                        ),
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            totals = {"n_documents": writer.n_documents, "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "part": partition_id,
                        "number": file_index,
                        "file": file_name,
                        **totals,
                    }
                ]
            )

    # Salt with the input partition id, or exact duplicates would all land in one range partition.
    sort_keys = {
        "doc_id": F.col("doc_id").cast("long"),
        "content": F.xxhash64("text"),
        "origin": F.spark_partition_id(),
    }
    partitioned_docs = (
        docs.select("doc_id", "text")
        .withColumns(sort_keys)
        .repartitionByRange(*sort_keys)
    )
    sorted_docs = partitioned_docs.sortWithinPartitions(*sort_keys).select(
        "doc_id", "text"
    )
    map_batches(sorted_docs, write_shards, _MANIFEST_SCHEMA).write.parquet(
        f"{store_dir}/manifest"
    )


def read_token_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read a store with one task per file, returning doc_id, `start` (the total tokens in all preceding
    documents), `n_tokens` and `ids` (little-endian uint32, including the end id) for each document.
    """
    shards_uri = resolve_uri(spark, f"{store_dir}/shards")

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_uri(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{path}/{entry['file']}") as file:
                yield from _iter_document_batches(ShardReader(file), entry["start"])

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{store_dir}/manifest")
    shard_offset = F.sum("n_tokens").over(Window.orderBy("part", "number")) - F.col(
        "n_tokens"
    )
    shard_files = manifest.select("file", shard_offset.alias("start")).repartition(
        max(manifest.count(), 1)
    )
    return map_batches(
        shard_files, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def _iter_document_batches(
    reader: ShardReader, shard_offset: int
) -> Iterator[pa.RecordBatch]:
    lengths = np.diff(reader.bounds)
    for rows in bounded_slices(lengths, _TOKENS_PER_BATCH):
        offsets = reader.bounds[rows.start : rows.stop + 1]
        ids = binary_array(
            reader.ids(offsets[0], offsets[-1]),
            (offsets - offsets[0]) * ID_TYPE.itemsize,
        )
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids[rows],
                "start": shard_offset + offsets[:-1],
                "n_tokens": lengths[rows],
                "ids": ids,
            }
        )
