"""Train a Kneser-Ney trigram model and score documents with it, using sharded count joins.

The vocabulary and counts grow with the trusted corpus, so they are never collected or broadcast. They are
stored in the shared folder, sharded by word and by word pair. Each document's words, and then its trigrams,
are shuffled to the tasks that own their shards, which return ids and partial sums; the counts themselves
are never shuffled again.
A pair has at most one trigram per vocabulary word, so the model has no hot shards. Requests are
pre-aggregated within each chunk, and each shard's requests are salted across as many tasks as needed.
See the `trigrams` module for the formulas.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from laudaria.llm.quality.count_blocks import (
    BLOCK_SCHEMA,
    Block,
    Table,
    blocks_to_batches,
    partition_by_shard,
    distinct_rows,
    assign_shards,
    merge_counts,
    pack_table,
    serialize_batch,
    read_shard,
    reduce_blocks,
    sort_rows,
    stream_shard,
    sum_by_key,
    unpack_table,
    deserialize_batch,
    write_shards,
)
from laudaria.llm.quality.trigrams import (
    BOUNDARY,
    FIRST_WORD,
    SUMMARY_COLUMNS,
    UNKNOWN,
    CountShard,
    LookupTable,
    Smoothing,
    combine_ids,
    frequency_spectrum,
    summarize_trigrams,
    tally,
    extract_trigrams,
)
from laudaria.llm.quality.vocabulary import (
    Chunk,
    Vocabulary,
    build_chunk_requests,
    build_text_requests,
    build_vocabulary,
    count_words,
    assign_chunk_partition,
    map_chunks,
    tokenize_into_chunks,
)
from laudaria.llm.support.arrays import is_run_start, lengths_to_offsets
from laudaria.llm.support.rows import save, temporary_copy
from laudaria.llm.support.tasks import map_batches, open_uri

TRIGRAMS_PER_SHARD = 800_000
SCORING_PASSES = 2

_REQUESTS_PER_TASK = 4_000_000
# Costs are quantized to integer multiples of this unit, so totals do not depend on summation order.
_COST_UNIT = 2.0**-16

_TRIGRAMS, _CONTEXTS, _OWN_WORDS, _PAIR_WORDS, _DOCUMENTS, _WORD_COSTS, _PARTIAL = (
    range(7)
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` and `summaries` are the folders of sharded trigram counts and per-word statistics."""

    vocabulary: Vocabulary
    counts: str
    summaries: str
    smoothing: Smoothing

    @property
    def shards(self) -> int:
        return self.vocabulary.shards


def train_language_model(
    trusted: DataFrame,
    shard_trigrams: int = TRIGRAMS_PER_SHARD,
    word_counts: DataFrame | None = None,
) -> LanguageModel:
    """Train a model on all trigrams in `text`. Null and empty texts are ignored; duplicate rows each count.

    The vocabulary contains every word that occurs at least twice. All others map to a single unknown token.
    Pass saved `word_counts` (word, count) for the same texts to skip the word count aggregation.
    """
    with temporary_copy(
        tokenize_into_chunks(trusted, F.lit(0)), "trusted-words"
    ) as chunks:
        if word_counts is None:
            word_counts = save(
                count_words(chunks).groupBy("word").agg(F.sum("count").alias("count")),
                "word-counts",
            )
        return _train(chunks, word_counts, shard_trigrams)


@contextmanager
def temporary_model(
    chunks: DataFrame, word_counts: DataFrame
) -> Iterator[LanguageModel]:
    """Train a model and delete its three folders when the context exits.

    Takes saved `chunks` from `tokenize_into_chunks` and their `word_counts`, which several models can share.
    """
    model = _train(chunks, word_counts, TRIGRAMS_PER_SHARD)
    try:
        yield model
    finally:
        for uri in (model.vocabulary.folder, model.counts, model.summaries):
            fs, folder = open_uri(uri)
            fs.delete_dir(folder)


def score_perplexity(
    rows: DataFrame,
    model: LanguageModel,
    waves: int = SCORING_PASSES,
    text_bytes: int | None = None,
) -> DataFrame:
    """Replace `text` with `n_words` and `perplexity`. Perplexity is null for texts with no words.

    Other columns pass through the shuffles, so keep them few. Rows are split across `waves` sequential
    passes: only one pass's shuffle data is on disk at a time, and a lost task recomputes only that pass.
    Scores are saved, so they outlive the model. Pass an estimate of the total `text_bytes` to skip a scan.
    """
    rows = rows.drop("n_words", "perplexity")
    if text_bytes is None:
        (text_bytes,) = rows.agg(F.sum(F.octet_length("text"))).first()
    # Assume about six bytes per word. The estimate only affects how many tasks each shard is split across.
    num_salts = math.ceil(
        (text_bytes or 1) / 6 / (waves * model.shards * _REQUESTS_PER_TASK)
    )
    wave = F.pmod(F.xxhash64("text"), F.lit(waves))
    scored_dfs = (
        save(_score_documents(rows.filter(wave == i), model, num_salts), "perplexities")
        for i in range(waves)
    )
    return reduce(DataFrame.union, scored_dfs)


def _train(
    chunks: DataFrame, word_counts: DataFrame, shard_trigrams: int
) -> LanguageModel:
    spark = chunks.sparkSession
    vocabulary = build_vocabulary(word_counts, shard_trigrams)
    counts_uri = _count_trigrams(chunks, vocabulary)
    summaries_uri = _summarize_words(spark, counts_uri, vocabulary.shards)
    word_stats = _aggregate_word_stats(spark, summaries_uri, vocabulary.shards)
    smoothing = Smoothing.from_tally(
        word_stats, vocabulary.size, vocabulary.unknown_types
    )
    return LanguageModel(vocabulary, counts_uri, summaries_uri, smoothing)


def _count_trigrams(chunks: DataFrame, vocabulary: Vocabulary) -> str:
    """Aggregate trigram counts sharded by the first two words, then write them sharded by the last two.

    Per-chunk counts are materialized in between, which frees their shuffles before the largest one is written.
    """
    spark = chunks.sparkSession
    num_shards = vocabulary.shards

    def count_chunk(chunk: Chunk) -> Iterator[pa.RecordBatch]:
        ids, trigrams = _ranked_trigrams(chunk)
        weights = np.repeat(np.bincount(chunk.rows["text"].to_numpy()), chunk.sizes + 2)
        # Skip the first row: the all-boundary trigram starts every text and predicts nothing.
        u, v, w, counts = sum_by_key([*trigrams, weights], 3)[:, 1:]
        table = [ids[u], ids[v], ids[w], counts]
        return _partition_into_batches(
            _PARTIAL, table, _assign_pair_shards(table[:2], num_shards)
        )

    def aggregate_contexts(shard: int) -> Iterator[pa.RecordBatch]:
        u, v, w, counts = merge_counts(
            (unpack_table(payload) for _, payload in stream_shard(partial_uri, shard)),
            3,
        )
        is_start = is_run_start(u, v)
        run_starts = np.flatnonzero(is_start)
        context_ids = np.cumsum(is_start) - 1
        spectrum = frequency_spectrum(context_ids, counts, len(run_starts), levels=3)
        contexts = [
            u[run_starts],
            v[run_starts],
            np.add.reduceat(counts, run_starts),
            *spectrum,
        ]
        trigrams = [u, v, w, counts, *(column[context_ids] for column in spectrum)]
        yield from _partition_into_batches(
            _CONTEXTS, contexts, _assign_pair_shards(contexts[:2], num_shards)
        )
        yield from _partition_into_batches(
            _TRIGRAMS, trigrams, _assign_pair_shards(trigrams[1:3], num_shards)
        )

    def aggregate_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_ids(batches):
            yield from aggregate_contexts(shard)

    chunk_counts_df = map_chunks(
        build_chunk_requests(chunks, num_shards), vocabulary, count_chunk
    )
    partial_uri = _write_tables(
        chunk_counts_df, "chunk-counts", num_shards, {_PARTIAL: 4}
    )
    try:
        counts_df = map_batches(
            spark.range(num_shards, numPartitions=math.ceil(num_shards / 2)),
            aggregate_shards,
            BLOCK_SCHEMA,
        )
        return _write_tables(
            counts_df, "trigram-counts", num_shards, {_TRIGRAMS: 7, _CONTEXTS: 6}
        )
    finally:
        fs, folder = open_uri(partial_uri)
        fs.delete_dir(folder)


def _summarize_words(spark: SparkSession, counts_uri: str, num_shards: int) -> str:
    """Sum each word's statistics and write the totals to its own shard and every shard that has it in a pair."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_ids(batches):
            summary = summarize_trigrams(*_read_tables(counts_uri, shard, _TRIGRAMS))
            yield from _partition_into_batches(
                _PARTIAL, summary, summary[0] % num_shards, origin=shard
            )

    def merge_summaries(blocks: Iterator[Block]) -> Iterator[Block]:
        blocks = list(blocks)
        totals = merge_counts((unpack_table(block.payload) for block in blocks), 1)
        yield Block(blocks[0].shard, 0, _OWN_WORDS, 0, pack_table(totals))
        for block in blocks:
            indices = np.searchsorted(totals[0], unpack_table(block.payload)[0])
            yield Block(
                block.origin,
                0,
                _PAIR_WORDS,
                0,
                pack_table(totals.take(indices, axis=1)),
            )

    partials_df = map_batches(
        spark.range(num_shards, numPartitions=num_shards),
        summarize_shards,
        BLOCK_SCHEMA,
    )
    totals_df = reduce_blocks(
        partials_df, lambda blocks: blocks_to_batches(merge_summaries(blocks))
    )
    return _write_tables(
        totals_df,
        "word-summaries",
        num_shards,
        {_OWN_WORDS: SUMMARY_COLUMNS, _PAIR_WORDS: SUMMARY_COLUMNS},
    )


def _aggregate_word_stats(
    spark: SparkSession, summaries_uri: str, num_shards: int
) -> np.ndarray:
    """Compute the `tally` over all words, collecting only a few dozen numbers per shard."""

    def tally_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_ids(batches):
            yield pa.record_batch(
                {"tally": [tally(*_read_tables(summaries_uri, shard, _OWN_WORDS))]}
            )

    tallies = map_batches(
        spark.range(num_shards), tally_shards, "tally array<long>"
    ).collect()
    return np.sum([row.tally for row in tallies], axis=0)


def _score_documents(
    rows: DataFrame, model: LanguageModel, num_salts: int
) -> DataFrame:
    smoothing = model.smoothing
    special_costs = _quantize_costs(smoothing.word_costs(smoothing.special))

    def load_word_costs(shard: int) -> LookupTable:
        (summary,) = _read_tables(model.summaries, shard, _OWN_WORDS)
        known_words = summary[:, summary[0] >= FIRST_WORD]
        return LookupTable(
            np.append(known_words[0], UNKNOWN),
            np.append(
                _quantize_costs(smoothing.word_costs(known_words)),
                special_costs[UNKNOWN],
            ),
        )

    def emit_requests(chunk: Chunk) -> Iterator[pa.RecordBatch]:
        word_costs = chunk.answers[1][chunk.codes]
        # A text's start and end boundaries together are scored as one word.
        text_costs = (
            np.diff(lengths_to_offsets(word_costs)[lengths_to_offsets(chunk.sizes)])
            + special_costs[BOUNDARY]
        )
        documents = chunk.rows.append_column(
            "n_words", pa.array(chunk.sizes).take(chunk.rows["text"])
        )
        chunk_payloads = {
            _DOCUMENTS: serialize_batch(documents),
            _WORD_COSTS: pack_table(
                np.vstack([np.arange(len(text_costs)), text_costs])
            ),
        }
        chunk_shard, salt = assign_chunk_partition(
            chunk.origin, model.shards, num_salts
        )
        yield from blocks_to_batches(
            Block(chunk_shard, salt, kind, chunk.origin, payload)
            for kind, payload in chunk_payloads.items()
        )
        requests = _build_requests(chunk)
        yield from _partition_into_batches(
            _PARTIAL,
            requests,
            _assign_pair_shards(requests[1:3], model.shards),
            salt,
            chunk.origin,
        )

    def handle_requests(blocks: Iterator[Block]) -> Iterator[Block]:
        count_shard = None
        for block in blocks:
            if block.kind != _PARTIAL:
                yield block._replace(shard=block.origin, salt=0)
                continue
            count_shard = count_shard or _load_count_shard(model, block.shard)
            yield Block(
                block.origin,
                0,
                _PARTIAL,
                block.origin,
                pack_table(
                    _compute_request_costs(unpack_table(block.payload), count_shard)
                ),
            )

    requests_df = map_chunks(
        build_text_requests(rows, model.shards, num_salts),
        model.vocabulary,
        emit_requests,
        load_word_costs,
    )
    responses_df = reduce_blocks(
        requests_df, lambda blocks: blocks_to_batches(handle_requests(blocks))
    )
    schema = (
        StructType(list(rows.drop("text").schema))
        .add("n_words", "long")
        .add("perplexity", "double")
    )
    return reduce_blocks(responses_df, _compute_chunk_perplexity, schema)


def _load_count_shard(model: LanguageModel, shard: int) -> CountShard:
    (summary,) = _read_tables(model.summaries, shard, _PAIR_WORDS)
    return CountShard(
        *_read_tables(model.counts, shard, _TRIGRAMS, _CONTEXTS),
        summary,
        model.smoothing,
    )


def _ranked_trigrams(chunk: Chunk) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the chunk's sorted distinct word ids, and its trigrams encoded as ranks among those ids.

    Ranks sort like the ids but need few bits regardless of vocabulary size. The rank of BOUNDARY equals its id.
    """
    (ids,), ranks, _ = distinct_rows(np.append(chunk.answers[0], BOUNDARY))
    return ids, extract_trigrams(ranks[chunk.codes], chunk.sizes)


def _build_requests(chunk: Chunk) -> Table:
    """Build the chunk's trigram lookup requests, with columns (u, v, w, text index, occurrences)."""
    ids, (u, v, w) = _ranked_trigrams(chunk)
    v, w, u, text_indices = sort_rows(
        [v, w, u, np.repeat(np.arange(len(chunk.sizes)), chunk.sizes + 2)], 3
    )
    run_starts = np.flatnonzero(is_run_start(u, v, w, text_indices))
    return [
        *(ids[column[run_starts]] for column in (u, v, w)),
        text_indices[run_starts],
        np.diff(run_starts, append=len(text_indices)),
    ]


def _compute_request_costs(requests: np.ndarray, shard: CountShard) -> np.ndarray:
    """Sum the costs of this shard's requests per text, returning columns (text index, cost)."""
    u, v, w, text_indices, occurrences = requests
    totals = np.bincount(
        text_indices, _quantize_costs(shard.costs(u, v, w)) * occurrences
    ).astype(np.int64)
    nonzero_indices = np.flatnonzero(totals)
    return np.vstack([nonzero_indices, totals[nonzero_indices]])


def _compute_chunk_perplexity(blocks: Iterator[Block]) -> Iterator[pa.RecordBatch]:
    documents = deserialize_batch(next(blocks).payload)
    totals = np.zeros(len(documents), np.int64)
    for block in blocks:
        text_indices, costs = unpack_table(block.payload)
        totals[text_indices] += costs
    n_words = documents["n_words"].to_numpy()
    perplexity = np.exp(
        totals[documents["text"].to_numpy()] * _COST_UNIT / (n_words + 1)
    )
    yield documents.drop_columns("text").append_column(
        "perplexity", pa.array(perplexity, mask=n_words == 0)
    )


def _quantize_costs(costs: np.ndarray) -> np.ndarray:
    return np.rint(costs / _COST_UNIT).astype(np.int64)


def _assign_pair_shards(pairs: Table, num_shards: int) -> np.ndarray:
    return assign_shards(combine_ids(*pairs), num_shards)


def _partition_into_batches(
    kind: int, table: Table, shard_ids: np.ndarray, salt: int = 0, origin: int = 0
) -> Iterator[pa.RecordBatch]:
    return blocks_to_batches(
        Block(shard, salt, kind, origin, payload)
        for shard, payload in partition_by_shard(table, shard_ids)
    )


def _iter_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[int]:
    return (shard for batch in batches for shard in batch["id"].to_pylist())


def _write_tables(
    blocks: DataFrame, purpose: str, num_shards: int, num_cols_by_kind: dict[int, int]
) -> str:
    """Write packed tables with `write_shards`, given the number of columns for each kind."""
    return write_shards(
        blocks,
        purpose,
        num_shards,
        {
            kind: pack_table(np.zeros((num_cols_by_kind[kind], 0), int))
            for kind in num_cols_by_kind
        },
    )


def _read_tables(folder: str, shard: int, *kinds: int) -> list[np.ndarray]:
    payloads = read_shard(folder, shard)
    return [unpack_table(*payloads[kind]) for kind in kinds]
