"""Find and remove benchmark passages in documents.

Each task indexes its documents one shard at a time and searches the shard for every benchmark n-gram, so
the corpus is read once and never shuffled, and duplicates or common passages create no hot keys.
"""

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.nested import let
from laudaria.llm.decontamination.shard import (
    MATCHES_SCHEMA,
    CLEANED_TEXT_SCHEMA,
    WORD_PATTERN,
    ShardIndex,
    NgramSource,
    strip_passages,
)
from laudaria.llm.support.tasks import (
    CHUNK_BYTES,
    add_columns_from_text,
    resolve_uri,
    open_uri,
)
from laudaria.llm.support.text import ascii_lower, matches
from laudaria.plans.workspace import new_temp_path

NGRAM_WORDS = 10
BROADCAST_BYTES = 64 << 20

_NGRAMS_PER_BATCH = 100_000


def benchmark_windows(benchmark: DataFrame, window: int = NGRAM_WORDS) -> DataFrame:
    """Return (item_id, words) for each n-gram of `window` words; a shorter item is a single n-gram."""
    if window < 1:
        raise ValueError("window must be at least 1")

    def build_ngrams(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.when(
            F.size(words) > 0,
            F.transform(starts, lambda start: F.slice(words, start, window)),
        )

    ngrams = let(matches(ascii_lower(F.col("text")), WORD_PATTERN), build_ngrams)
    return benchmark.select(
        F.col("item_id").cast("string"), F.explode(ngrams).alias("words")
    )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_WORDS,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Find the n-grams of the benchmark's (item_id, text) rows in each document's full text.

    Matching ignores ASCII case and the separators between words. Returns doc_id, `n_words`,
    `n_hit` (words covered by any match), `item_ids` (sorted, distinct strings) and `spans`:
    the merged runs of matched words, as zero-based, end-exclusive code point offsets.

    A null or empty text has no words, in either table. An item with a null id matches words but is not
    listed. Duplicate documents each get a row. A text larger than `shard_bytes` gets its own shard.
    Extra columns are ignored, whatever their names, and an empty `docs` produces no rows.
    An empty benchmark matches nothing.
    """
    read_ngrams = _distribute_ngrams(benchmark_windows(benchmark, window))
    texts_df = docs.select("doc_id", "text")
    return add_columns_from_text(
        texts_df,
        "text",
        lambda texts: ShardIndex(texts).find(read_ngrams()),
        MATCHES_SCHEMA,
        shard_bytes,
    ).drop("text")


def remove_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_WORDS,
    shard_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Remove the spans found by `find_passages` from the documents, preserving all columns.

    Documents without a match, including null and empty ones, are unchanged. A modified document has its
    `n_chars` updated, if that column exists, and is dropped if no words remain. If the words on both
    sides of a removed span join to form another benchmark n-gram, that is removed too.
    """
    read_ngrams = _distribute_ngrams(benchmark_windows(benchmark, window))
    nested_df = docs.select(F.struct("*").alias("row"))
    cleaned_df = add_columns_from_text(
        nested_df,
        "row.text",
        lambda texts: strip_passages(texts, read_ngrams),
        CLEANED_TEXT_SCHEMA,
        shard_bytes,
    )
    row = F.col("row")
    for name, value in {"text": F.col("rest"), "n_chars": F.length("rest")}.items():
        if name in docs.columns:
            row = row.withField(
                name,
                F.coalesce(value.cast(docs.schema[name].dataType), F.col("row")[name]),
            )
    return cleaned_df.filter(~F.col("emptied")).select(row.alias("row")).select("row.*")


def _distribute_ngrams(ngrams_df: DataFrame) -> NgramSource:
    """Make the n-grams available to tasks: broadcast if small, otherwise streamed from shared storage."""
    spark = ngrams_df.sparkSession
    row_bytes = F.octet_length(F.concat_ws("", "item_id", "words")) + 4 * (
        F.size("words") + 2
    )
    (total_bytes,) = ngrams_df.agg(F.sum(row_bytes)).first()
    if (total_bytes or 0) <= BROADCAST_BYTES:
        broadcast_table = spark.sparkContext.broadcast(
            ngrams_df.toArrow().combine_chunks()
        )
        return lambda: broadcast_table.value.to_batches(_NGRAMS_PER_BATCH)

    temp_path = new_temp_path(spark, "benchmark-windows")
    ngrams_df.write.parquet(temp_path)
    uri = resolve_uri(spark, temp_path)

    def read_batches() -> Iterable[pa.RecordBatch]:
        filesystem, path = open_uri(uri)
        return ds.dataset(path, filesystem=filesystem).to_batches(
            batch_size=_NGRAMS_PER_BATCH,
            batch_readahead=1,
            fragment_readahead=1,
            use_threads=False,
        )

    return read_batches
