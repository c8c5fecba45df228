"""Serialize tables of small integers into compressed blocks, which are shuffled instead of rows.

An n-gram takes about 4 bytes this way, versus about 30 as a Spark row. Tables are column-major:
either a 2-D array indexed by column first, or a list of columns where stacking would only add a copy.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from laudaria.llm.support.arrays import is_run_start, stable_argsort
from laudaria.llm.support.rows import eager_shuffle_cleanup
from laudaria.llm.support.tasks import resolve_uri, map_batches, open_uri
from laudaria.plans.workspace import new_temp_path

BLOCK_SCHEMA = "shard long, salt long, kind long, origin long, payload binary"

Table = np.ndarray | Sequence[np.ndarray]

_BLOCKS_PER_BATCH = 256
_ROWS_BETWEEN_MERGES = 2_000_000


class Block(NamedTuple):
    """A payload shuffled by (shard, salt). The receiving task reads blocks in ascending order of kind."""

    shard: int
    salt: int
    kind: int
    origin: int
    payload: bytes


def pack_table(table: Table) -> bytes:
    """Compress a table one byte plane at a time, since low and high bytes have different distributions."""
    return _compress(*_split_byte_planes(table))


def _split_byte_planes(
    table: Table, order: np.ndarray | slice = slice(None)
) -> tuple[np.ndarray, np.ndarray]:
    """Return each column's base value and byte width, and the byte planes of all columns with rows in `order`."""
    bases = [int(column.min(initial=0)) for column in table]
    spans = [int(column.max(initial=0)) - base for column, base in zip(table, bases)]
    widths = [(span.bit_length() + 7) // 8 for span in spans]
    planes = np.empty((sum(widths), len(table[0])), np.uint8)
    plane_iter = iter(planes)
    for column, base, span, width in zip(table, bases, spans, widths):
        # Downcast before reordering so that the column fits in the CPU cache.
        downcast = (column - base if base else column).astype(np.min_scalar_type(span))[
            order
        ]
        for byte in range(width):
            next(plane_iter)[:] = downcast >> 8 * byte
    return np.array([bases, widths], "<i8"), planes


def _compress(layout: np.ndarray, planes: np.ndarray) -> bytes:
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    parts = [
        np.array([layout.shape[1], planes.shape[1]], "<i8").tobytes(),
        layout.tobytes(),
    ]
    for plane in planes:
        parts += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def unpack_table(*payloads: bytes) -> np.ndarray:
    """Decompress one or more `pack_table` payloads and concatenate their rows into a single table."""
    shapes = [np.frombuffer(payload, "<i8", 2).tolist() for payload in payloads]
    table = np.empty((shapes[0][0], sum(num_rows for _, num_rows in shapes)), np.int64)
    start = 0
    for payload, (num_cols, num_rows) in zip(payloads, shapes):
        bases, widths = (
            np.frombuffer(payload, "<i8", 2 * num_cols, 16)
            .reshape(2, num_cols)
            .tolist()
        )
        decompressed = zstandard.decompress(payload[16 * (num_cols + 1) :])
        planes = iter(
            np.frombuffer(decompressed, np.uint8).reshape(sum(widths), num_rows)
        )
        for column, base, width in zip(
            table[:, start : start + num_rows], bases, widths
        ):
            values = next(planes) if width else 0
            for byte in range(1, width):
                values = (
                    next(planes).astype(np.min_scalar_type(255 << 8 * byte)) << 8 * byte
                    | values
                )
            column[:] = values
            if base:
                column += base
        start += num_rows
    return table


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch of any schema to an Arrow IPC payload."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_batch(payload: bytes) -> pa.RecordBatch:
    """Deserialize a payload produced by `serialize_batch`."""
    return pa.ipc.open_stream(payload).read_next_batch()


def argsort_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Stably argsort rows of non-negative 64-bit columns. Each pass sorts by as many columns as fit in one key."""
    max_key_bits = 63 - len(columns[0]).bit_length()
    keys, used_bits = [], 0
    for column in reversed(columns):
        width = int(column.max(initial=0)).bit_length()
        if keys and used_bits + width <= max_key_bits:
            keys[-1], used_bits = column << used_bits | keys[-1], used_bits + width
        else:
            keys, used_bits = [*keys, column], width
    order = stable_argsort(keys[0])
    for key in keys[1:]:
        order = order[stable_argsort(key[order])]
    return order


def distinct_rows(
    *columns: np.ndarray,
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the sorted distinct rows, each input row's index into them, and the count of each distinct row."""
    order = argsort_rows(columns)
    sorted_columns = [column[order] for column in columns]
    is_start = is_run_start(*sorted_columns)
    run_starts = np.flatnonzero(is_start)
    inverse = np.empty_like(order)
    inverse[order] = np.cumsum(is_start) - 1
    return (
        [column[run_starts] for column in sorted_columns],
        inverse,
        np.diff(run_starts, append=len(order)),
    )


def sort_rows(table: Table, num_key_cols: int) -> list[np.ndarray]:
    """Sort a table of non-negative 64-bit integers by its first `num_key_cols` columns and return all columns.

    Rows that fit in one integer are bit-packed and sorted directly, which takes one pass and no random access.
    """
    widths = [int(column.max(initial=0)).bit_length() for column in table]
    if sum(widths) > 63:
        order = argsort_rows(table[:num_key_cols])
        return [column[order] for column in table]
    packed, columns = table[0].copy(), []
    for column, width in zip(table[1:], widths[1:]):
        packed <<= width
        packed |= column
    packed.sort()
    for width in reversed(widths[1:]):
        columns.append(packed & ((1 << width) - 1))
        packed >>= width
    return [packed, *reversed(columns)]


def sum_by_key(table: Table, num_key_cols: int) -> np.ndarray:
    """Group by the first `num_key_cols` columns and sum the remaining ones. The result is sorted by key."""
    columns = sort_rows(table, num_key_cols)
    run_starts = np.flatnonzero(is_run_start(*columns[:num_key_cols]))
    sums = np.empty((len(columns), len(run_starts)), np.int64)
    for i, column in enumerate(columns):
        sums[i] = (
            column[run_starts]
            if i < num_key_cols
            else np.add.reduceat(column, run_starts)
        )
    return sums


def merge_counts(tables: Iterable[np.ndarray], num_key_cols: int) -> np.ndarray:
    """Apply `sum_by_key` to a stream of tables, keeping little more than the distinct keys in memory."""
    buffer, unmerged_rows = [], 0
    for table in tables:
        buffer.append(table)
        unmerged_rows += table.shape[1]
        if unmerged_rows > _ROWS_BETWEEN_MERGES:
            buffer = [sum_by_key(np.hstack(buffer), num_key_cols)]
            unmerged_rows = 0
    return sum_by_key(np.hstack(buffer), num_key_cols)


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash each 64-bit key to a shard id."""
    hashes = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> 32
    return ((hashes * num_shards) >> 32).view(np.int64)


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard in `shard_ids` with the ascending indices at which it occurs."""
    order = stable_argsort(shard_ids)
    run_starts = np.flatnonzero(is_run_start(shard_ids[order]))
    return zip(shard_ids[order[run_starts]].tolist(), np.split(order, run_starts[1:]))


def partition_by_shard(
    table: Table, shard_ids: np.ndarray
) -> Iterator[tuple[int, bytes]]:
    """Yield each non-empty shard with its packed rows, preserving row order."""
    order = stable_argsort(shard_ids)
    sorted_ids, (layout, planes) = shard_ids[order], _split_byte_planes(table, order)
    run_starts = np.flatnonzero(is_run_start(sorted_ids))
    for shard, shard_planes in zip(
        sorted_ids[run_starts].tolist(), np.hsplit(planes, run_starts[1:])
    ):
        yield shard, _compress(layout, shard_planes)


def blocks_to_batches(blocks: Iterable[Block]) -> Iterator[pa.RecordBatch]:
    """Convert blocks to record batches that match `BLOCK_SCHEMA`."""
    for block_batch in batched(blocks, _BLOCKS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*block_batch)],
            names=list(Block._fields),
        )


def iter_row_values(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Yield the values of one row at a time, so that only the current row's payloads are copied."""
    return (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )


def reduce_blocks(
    blocks: DataFrame,
    reducer: Callable[[Iterator[Block]], Iterable[pa.RecordBatch]],
    schema: StructType | str = BLOCK_SCHEMA,
) -> DataFrame:
    """Shuffle blocks by (shard, salt) and stream each group through `reducer`, sorted by kind."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = map(Block._make, iter_row_values(batches))
        for _, group in groupby(rows, lambda block: (block.shard, block.salt)):
            yield from reducer(group)

    shuffled_df = blocks.repartition("shard", "salt").sortWithinPartitions(
        "shard", "salt", "kind"
    )
    return map_batches(shuffled_df, reduce_partition, schema)


def write_shards(
    blocks: DataFrame,
    purpose: str,
    num_shards: int,
    empty_payloads: Mapping[int, bytes],
) -> str:
    """Write blocks to a new shared folder, partitioned by shard, and return its fully qualified URI.

    Every shard gets an empty payload of each kind, so missing data raises an error instead of reading as empty.
    """
    spark = blocks.sparkSession
    placeholders = blocks_to_batches(
        Block(shard, 0, kind, 0, empty_payloads[kind])
        for shard in range(num_shards)
        for kind in empty_payloads
    )
    folder = new_temp_path(spark, purpose)
    with eager_shuffle_cleanup(spark):
        sharded_df = blocks.union(
            spark.createDataFrame(pa.Table.from_batches(placeholders))
        ).repartition("shard")
        sharded_df.write.parquet(folder, partitionBy="shard", compression="none")
    return resolve_uri(spark, folder)


def read_shard(uri: str, shard: int) -> dict[int, list[bytes]]:
    """Read the payloads that `write_shards` wrote for a shard, grouped by kind. Runs inside a task."""
    payloads = defaultdict(list)
    for kind, payload in stream_shard(uri, shard):
        payloads[kind].append(payload)
    return dict(payloads)


def stream_shard(uri: str, shard: int) -> Iterator[tuple[int, bytes]]:
    """Yield a shard's (kind, payload) pairs. Unlike `read_shard`, this keeps only one batch in memory."""
    fs, folder = open_uri(uri)
    for file_info in fs.get_file_info(FileSelector(f"{folder}/shard={shard}")):
        if file_info.extension == "parquet":
            with pq.ParquetFile(file_info.path, filesystem=fs) as reader:
                for batch in reader.iter_batches(
                    _BLOCKS_PER_BATCH, columns=["kind", "payload"], use_threads=False
                ):
                    yield from zip(
                        batch["kind"].to_pylist(), batch["payload"].to_pylist()
                    )
