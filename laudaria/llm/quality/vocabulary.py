"""A sharded vocabulary stored in the shared folder, and the distributed join that maps words to ids.

No process loads the full vocabulary. Each chunk of texts sends its distinct words to their shards
and receives their ids in response. Words are matched exactly; the hash only selects the shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laudaria.llm.quality.count_blocks import (
    BLOCK_SCHEMA,
    Block,
    blocks_to_batches,
    assign_shards,
    pack_table,
    serialize_batch,
    read_shard,
    reduce_blocks,
    iter_row_values,
    group_indices_by_shard,
    unpack_table,
    deserialize_batch,
    write_shards,
)
from laudaria.llm.quality.trigrams import FIRST_WORD, ID_BITS, UNKNOWN, tokenize_texts
from laudaria.llm.support.arrays import (
    is_run_start,
    binary_array,
    expand_ranges,
    concat_text_bytes,
    lengths_to_offsets,
    stable_argsort,
)
from laudaria.llm.support.tasks import map_batches, iter_text_chunks

MIN_COUNT = 2

_BLOCKS_PER_LOOKUP = 256
_CHUNK_SCHEMA = "fold long, origin long, rows binary, sizes binary, codes binary, words binary, counts binary"

_ROWS, _SIZES, _CODES, _HOMES, _WORDS = range(5)


@dataclass(frozen=True)
class Vocabulary:
    """`size` words sharded under `folder`, excluding `unknown_types` rare words. An id's shard is `id % shards`."""

    folder: str
    shards: int
    size: int
    unknown_types: int


class Chunk(NamedTuple):
    """A batch of rows and their tokenized distinct texts. The `text` column is an index into those texts."""

    origin: int
    rows: pa.RecordBatch
    sizes: np.ndarray  # word count of each distinct text
    codes: np.ndarray  # each word's column index in `answers`
    answers: (
        np.ndarray
    )  # ids of the distinct words, with a second row of costs if requested


def tokenize_into_chunks(texts_df: DataFrame, fold: Column) -> DataFrame:
    """Tokenize texts into one packed row per single-`fold` chunk. Saved chunks are reusable with any vocabulary."""
    column_names = StructType.fromDDL(_CHUNK_SCHEMA).names

    def split_by_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold_starts = np.flatnonzero(
                is_run_start(batch["fold"].to_numpy())
            ).tolist()
            yield from (
                batch[start:stop]
                for start, stop in pairwise([*fold_starts, len(batch)])
            )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for origin, chunk in _enumerate_chunks(split_by_fold(batches)):
            rows, sizes, codes, words = _split(chunk.select(["text"]))
            counts = np.bincount(
                codes, np.repeat(np.bincount(rows["text"].to_numpy()), sizes)
            ).astype(np.int64)
            payloads = (
                serialize_batch(rows),
                pack_table([sizes]),
                pack_table([codes]),
                _pack_words(words),
                pack_table([counts]),
            )
            yield pa.record_batch(
                [[value] for value in (chunk["fold"][0].as_py(), origin, *payloads)],
                names=column_names,
            )

    # Sort by hash so that duplicate texts share a chunk and are tokenized once.
    sorted_df = texts_df.select(fold.alias("fold"), "text").sortWithinPartitions(
        "fold", F.xxhash64("text")
    )
    return map_batches(sorted_df, tokenize_partition, _CHUNK_SCHEMA)


def count_words(chunks_df: DataFrame) -> DataFrame:
    """Return `fold`, `word` and `count` for each chunk of `tokenize_into_chunks`, not yet aggregated by word."""

    def unpack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, words, counts in iter_row_values(batches):
            (counts,) = unpack_table(counts)
            yield pa.record_batch(
                {
                    "fold": np.full(len(counts), fold),
                    "word": _unpack_words(words),
                    "count": counts,
                }
            )

    return map_batches(
        chunks_df.select("fold", "words", "counts"),
        unpack_counts,
        "fold long, word binary, count long",
    )


def build_vocabulary(word_counts_df: DataFrame, words_per_shard: int) -> Vocabulary:
    """Build a vocabulary of words with a total `count` of at least `MIN_COUNT`, one shard per `words_per_shard` occurrences."""
    is_known = F.col("count") >= MIN_COUNT
    num_types, vocab_size, total_words = word_counts_df.agg(
        F.count("*"), F.count_if(is_known), F.sum("count")
    ).first()
    num_shards = max(
        math.ceil((total_words or 0) / words_per_shard),
        word_counts_df.sparkSession.sparkContext.defaultParallelism,
    )

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_groups = group_indices_by_shard(
                _assign_word_shards(batch["word"], num_shards)
            )
            yield from blocks_to_batches(
                Block(shard, 0, _WORDS, 0, serialize_batch(batch.take(indices)))
                for shard, indices in shard_groups
            )

    def rank_words(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        blocks = list(blocks)
        words = pa.Table.from_batches(
            deserialize_batch(block.payload) for block in blocks
        )
        if (FIRST_WORD + len(words)) * num_shards > 1 << ID_BITS:
            raise OverflowError(
                f"The ids of {vocab_size} words do not fit in {ID_BITS} bits"
            )
        # Assign low ids to frequent words for better compression.
        ranked_words = words.sort_by([("count", "descending"), ("word", "ascending")])[
            "word"
        ].combine_chunks()
        return blocks_to_batches(
            [blocks[0]._replace(payload=_pack_words(ranked_words))]
        )

    ranked_df = reduce_blocks(
        map_batches(word_counts_df.filter(is_known), partition_words, BLOCK_SCHEMA),
        rank_words,
    )
    folder = write_shards(
        ranked_df,
        "vocabulary",
        num_shards,
        {_WORDS: _pack_words(pa.array([], pa.binary()))},
    )
    return Vocabulary(folder, num_shards, vocab_size, num_types - vocab_size)


def build_text_requests(df: DataFrame, num_shards: int, num_salts: int) -> DataFrame:
    """Build id lookup request blocks for the words in `text`, salting each shard across `num_salts` tasks."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for origin, chunk in _enumerate_chunks(batches):
            rows, sizes, codes, words = _split(chunk)
            payloads = serialize_batch(rows), pack_table([sizes]), pack_table([codes])
            yield from blocks_to_batches(
                _build_lookup_requests(origin, payloads, words, num_shards, num_salts)
            )

    # Chunking must be deterministic: a retried task's responses may be combined with those of the first attempt.
    sorted_df = df.sortWithinPartitions(F.xxhash64("text"), *df.drop("text").columns)
    return map_batches(sorted_df, emit_requests, BLOCK_SCHEMA)


def build_chunk_requests(chunks_df: DataFrame, num_shards: int) -> DataFrame:
    """Build id lookup request blocks for the words in saved `tokenize_into_chunks` output."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for origin, *payloads, words in iter_row_values(batches):
            yield from blocks_to_batches(
                _build_lookup_requests(
                    origin, payloads, _unpack_words(words), num_shards, 1
                )
            )

    return map_batches(
        chunks_df.select("origin", "rows", "sizes", "codes", "words"),
        emit_requests,
        BLOCK_SCHEMA,
    )


def map_chunks(
    requests_df: DataFrame,
    vocabulary: Vocabulary,
    process_chunk: Callable[[Chunk], Iterable[pa.RecordBatch]],
    cost_fn_factory: Callable[[int], Callable[[np.ndarray], np.ndarray]] | None = None,
) -> DataFrame:
    """Resolve the word ids in `requests_df` and return the blocks that `process_chunk` emits for each chunk.

    `cost_fn_factory` takes a shard and returns a function that maps its word ids to integer costs.
    """

    def serve_requests(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
        for (shard, kind), group in groupby(
            blocks, lambda block: (block.shard, block.kind)
        ):
            if kind == _WORDS:
                yield from blocks_to_batches(
                    _serve_lookup_requests(
                        group,
                        vocabulary,
                        shard,
                        cost_fn_factory and cost_fn_factory(shard),
                    )
                )
                continue
            for block in group:
                yield from blocks_to_batches(
                    [block._replace(shard=block.origin, salt=0)]
                )

    return reduce_blocks(
        reduce_blocks(requests_df, serve_requests),
        lambda blocks: process_chunk(_assemble_chunk(blocks)),
    )


def assign_chunk_partition(
    origin: int, num_shards: int, num_salts: int
) -> tuple[int, int]:
    """Return the shard that a chunk's own data is routed through before rejoining its responses, and its salt."""
    round_robin_index = sum(divmod(origin, 1 << 32))
    return round_robin_index % num_shards, round_robin_index % num_salts


def _enumerate_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Pair each chunk from `iter_text_chunks` with an origin id that is unique across the stage's tasks."""
    return enumerate(iter_text_chunks(batches), TaskContext.get().partitionId() << 32)


def _split(
    chunk: pa.RecordBatch,
) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray, pa.Array]:
    """Tokenize a batch into the `rows`, `sizes` and `codes` of a `Chunk`, plus its distinct words."""
    texts = pc.fill_null(chunk["text"], "").dictionary_encode()
    tokenized = tokenize_texts(texts.dictionary)
    rows = chunk.drop_columns("text").append_column("text", texts.indices)
    return rows, np.diff(tokenized.bounds), tokenized.codes, tokenized.vocabulary


def _build_lookup_requests(
    origin: int,
    payloads: Iterable[bytes],
    words: pa.Array,
    num_shards: int,
    num_salts: int,
) -> Iterator[Block]:
    word_shards = _assign_word_shards(words, num_shards)
    chunk_shard, salt = assign_chunk_partition(origin, num_shards, num_salts)
    for kind, payload in zip(
        (_ROWS, _SIZES, _CODES, _HOMES), (*payloads, pack_table([word_shards]))
    ):
        yield Block(chunk_shard, salt, kind, origin, payload)
    for shard, indices in group_indices_by_shard(word_shards):
        yield Block(shard, salt, _WORDS, origin, _pack_words(words.take(indices)))


def _serve_lookup_requests(
    blocks: Iterator[Block],
    vocabulary: Vocabulary,
    shard: int,
    cost_fn: Callable | None,
) -> Iterator[Block]:
    known_words = pa.concat_arrays(
        [
            _unpack_words(payload)
            for payload in read_shard(vocabulary.folder, shard)[_WORDS]
        ]
    )
    for requests in batched(blocks, _BLOCKS_PER_LOOKUP):
        requested_words = [_unpack_words(block.payload) for block in requests]
        ranks = (
            pc.fill_null(
                pc.index_in(pa.chunked_array(requested_words), known_words), -1
            )
            .to_numpy()
            .astype(np.int64)
        )
        ids = np.where(
            ranks < 0, UNKNOWN, (FIRST_WORD + ranks) * vocabulary.shards + shard
        )
        table = np.vstack([ids, cost_fn(ids)] if cost_fn else [ids])
        for block, response in zip(
            requests,
            np.hsplit(
                table,
                np.cumsum([len(words) for words in requested_words[:-1]], dtype=int),
            ),
        ):
            yield Block(block.origin, 0, _WORDS, shard, pack_table(response))


def _assemble_chunk(blocks: Iterator[Block]) -> Chunk:
    rows, sizes, codes, word_shards, *responses = blocks
    sizes, codes, word_shards = (
        unpack_table(block.payload)[0] for block in (sizes, codes, word_shards)
    )
    payloads = [
        block.payload for block in sorted(responses, key=lambda block: block.origin)
    ]
    results_by_shard = (
        unpack_table(*payloads) if payloads else np.zeros((2, 0), np.int64)
    )
    results = np.empty_like(results_by_shard)
    results[:, stable_argsort(word_shards)] = results_by_shard
    return Chunk(rows.origin, deserialize_batch(rows.payload), sizes, codes, results)


def _assign_word_shards(words: pa.Array, num_shards: int) -> np.ndarray:
    data, offsets = concat_text_bytes(words)
    lengths = np.diff(offsets)
    _, byte_positions = expand_ranges(np.zeros_like(lengths), lengths)
    powers = np.cumprod(np.full(lengths.max(initial=0), 0x100000001B3, np.uint64))
    return assign_shards(
        np.add.reduceat(
            powers[byte_positions] * np.frombuffer(data, np.uint8), offsets[:-1]
        ),
        num_shards,
    )


def _pack_words(words: pa.Array) -> bytes:
    """Serialize word lengths and bytes separately, because Arrow offsets compress poorly."""
    data, offsets = concat_text_bytes(words)
    packed_lengths = pack_table(np.diff(offsets)[None])
    return (
        len(packed_lengths).to_bytes(8)
        + packed_lengths
        + pack_table(np.frombuffer(data, np.uint8)[None])
    )


def _unpack_words(payload: bytes) -> pa.Array:
    data_start = 8 + int.from_bytes(payload[:8])
    return binary_array(
        unpack_table(payload[data_start:])[0].astype(np.uint8),
        lengths_to_offsets(unpack_table(payload[8:data_start])[0]),
    )
