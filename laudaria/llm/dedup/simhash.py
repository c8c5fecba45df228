"""Near-duplicate detection by Hamming distance between SimHash fingerprints (Charikar, 2002).

Fingerprints are deduplicated before the search. Two fingerprints within distance k differ in at most
k bit blocks, so they share a bucket in at least one of a few hash tables (Manku et al., 2007).
Comparisons within a bucket are bit-sliced, and each task emits a spanning forest instead of all pairs.
"""

import math
from collections.abc import Iterator
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from laudaria.llm.dedup.bit_planes import BITS, unpack_bits, find_close_pairs, pack_bits
from laudaria.llm.dedup.components import connected_components, union_sets
from laudaria.llm.support.rows import filter_by_keys, row_hash, save
from laudaria.llm.support.tasks import add_columns_from_text, map_batches
from laudaria.plans.skew import look_up

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# Larger buckets are split into parts of about this size, and every pair of parts is compared in some task.
ROWS_PER_PART = 4096

_SEED = 42
_MAX_TABLES = 64
# Largest batch that cannot overflow the uint16 per-bit counters.
_HASHES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> np.uint64:
    """Compute the SimHash of UTF-8 text: the bits set in more than half of its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), _HASHES_PER_BATCH
    ):
        bit_counts += unpack_bits(np.fromiter(hashes, np.uint64, len(hashes))).sum(
            axis=0, dtype=np.uint16
        )
        num_shingles += len(hashes)
    return pack_bits(2 * bit_counts > num_shingles)[0]


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within `max_distance` bits.

    Returns doc_id, `row_hash`, `fingerprint` (a signed long), `component_id` (the group's lowest doc_id)
    and `root` (its lowest fingerprint, which identifies the group even with duplicate or null ids).

    Text is split on ASCII whitespace and only A-Z is lowercased. Text shorter than `shingle_words` forms
    a single shingle. Null or blank text has fingerprint zero and is linked as usual. Tied bits are 0.
    Duplicate rows are preserved, and rows that share only a doc_id are not linked.
    Text is never truncated, extra columns are ignored, and empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS:
        raise ValueError(
            f"Shingles need a word, and the distance must be between 0 and {BITS - 1}"
        )

    def compute_fingerprints(texts: pa.Array) -> dict:
        fingerprints = [
            fingerprint(text or b"", shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return {"fingerprint": np.array(fingerprints, np.uint64).view(np.int64)}

    fingerprinted = add_columns_from_text(
        docs.select("doc_id", row_hash(), "text"),
        "text",
        compute_fingerprints,
        "fingerprint long",
    )
    doc_fingerprints = save(fingerprinted.drop("text"), "fingerprints")
    distinct_fingerprints = save(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-fingerprints",
    )
    roots = connected_components(
        link_fingerprints(
            distinct_fingerprints.select("fingerprint"), max_distance, rows_per_part
        )
    )

    def with_root(df: DataFrame) -> DataFrame:
        joined = look_up(
            df, roots.withColumnRenamed("node", "fingerprint"), ["fingerprint"]
        )
        return joined.withColumn("root", F.coalesce("root", "fingerprint"))

    components = (
        with_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("first_id").alias("component_id"))
    )
    grouped = look_up(with_root(doc_fingerprints), components, ["root"])
    return grouped.select("doc_id", "row_hash", "fingerprint", "component_id", "root")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `near_duplicate_groups`.

    The row with the lowest doc_id is kept, with nulls ordered last. Ties are broken by the lowest text
    hash, then by the row's JSON representation. Null and blank texts all fall into one group.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = save(
        groups.groupBy("root", "component_id", "doc_id", "row_hash").count(), "groups"
    )
    has_min_id = F.col("doc_id").eqNullSafe(F.col("component_id"))
    canonical_hashes = (
        key_counts.filter(has_min_id)
        .groupBy("root")
        .agg(F.min("row_hash").alias("winner"))
    )
    flagged_keys = look_up(key_counts, canonical_hashes, ["root"]).withColumn(
        "stays", has_min_id & F.expr("row_hash = winner")
    )
    duplicate_keys = save(
        flagged_keys.filter(~F.col("stays") | (F.col("count") > 1)), "surplus"
    )

    unique_docs = filter_by_keys(docs, duplicate_keys, "anti")
    if duplicate_keys.filter("stays").isEmpty():
        return unique_docs
    tied_docs = filter_by_keys(docs, duplicate_keys.filter("stays"), "semi").select(
        "doc_id", row_hash(), F.struct("*").alias("row")
    )
    deduplicated = tied_docs.groupBy("doc_id", "row_hash").agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def link_fingerprints(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `max_distance`."""
    fingerprint_col = F.col("fingerprint")
    masks = (
        np.array(
            build_table_masks(max_distance, distinct_fingerprints.count()), np.uint64
        )
        .view(np.int64)
        .tolist()
    )
    bucket_keys = [
        F.xxhash64(F.lit(table_index), fingerprint_col.bitwiseAND(mask))
        for table_index, mask in enumerate(masks)
    ]
    bucketed = distinct_fingerprints.select(
        fingerprint_col, F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    part_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / rows_per_part).alias("parts")
    )
    num_parts = F.coalesce("parts", F.lit(1))
    own_part = F.pmod(F.xxhash64(fingerprint_col), num_parts)
    other_part = F.col("other")
    tiles = (
        look_up(
            bucketed,
            save(part_counts.filter(F.col("parts") > 1), "large-buckets"),
            ["bucket"],
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_parts - 1)))
        .select(
            F.xxhash64(
                "bucket",
                F.least(own_part, other_part),
                F.greatest(own_part, other_part),
            ).alias("tile"),
            fingerprint_col,
        )
    )

    def build_spanning_forest(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_ids, fingerprints in _rebatch_by_tile(batches):
            roots = np.arange(len(fingerprints))
            for pairs in find_close_pairs(
                fingerprints.view(np.uint64),
                np.searchsorted(tile_ids, tile_ids, "right"),
                max_distance,
            ):
                union_sets(roots, *pairs)
            has_parent = roots != np.arange(len(fingerprints))
            yield pa.record_batch(
                {"a": fingerprints[has_parent], "b": fingerprints[roots[has_parent]]}
            )

    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        build_spanning_forest,
        "a long, b long",
    )


def build_table_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build bit masks such that any two fingerprints within `max_distance` match under at least one.

    Larger inputs use more blocks and therefore longer bucket keys, which keeps a typical bucket at a
    few hundred rows. The block count does not affect which pairs are found.
    """
    target_key_bits = num_fingerprints.bit_length() - 9
    num_blocks = max_distance + 1
    while (
        BITS * (num_blocks - max_distance) // num_blocks < target_key_bits
        and num_blocks < BITS
        and math.comb(num_blocks + 1, max_distance) <= _MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        (1 << BITS * (block + 1) // num_blocks) - (1 << BITS * block // num_blocks)
        for block in range(num_blocks)
    ]
    return [
        sum(key_blocks)
        for key_blocks in combinations(block_masks, num_blocks - max_distance)
    ]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by tile into (tiles, fingerprints) arrays that never split a tile."""
    pending = np.zeros((2, 0), np.int64)
    for batch in filter(len, batches):
        pending = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_tile_start = np.searchsorted(pending[0], pending[0, -1])
        yield pending[:, :last_tile_start]
        pending = pending[:, last_tile_start:]
    yield pending
