"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) over 64-bit hashes.

Each key sets one bit in each of the eight words of a single 64-byte block, so a lookup reads one
cache line. The filter has no false negatives.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.llm.support.arrays import lengths_to_offsets
from laudaria.plans.shipping import ship_library

BITS_PER_KEY = 16
MAX_BYTES = 32 << 20

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK
# Number of hash bits needed to address a bit within a word.
_POSITION_BITS = 6


class BlockedBloomFilter:
    """A Bloom filter built with one distributed aggregation over a hash column, then broadcast.

    Its size is capped at `max_bytes`. Adding more keys than fit only raises the false positive rate.
    """

    def __init__(self, rows: DataFrame, key_hash: Column, max_bytes: int = MAX_BYTES):
        target_blocks = min(rows.count() * BITS_PER_KEY // 8, max_bytes) // _BLOCK_BYTES
        # Use an odd block count so that the block index depends on all bits of the hash.
        blocks = np.zeros((max(target_blocks - 1, 0) | 1, _WORDS_PER_BLOCK), np.int64)
        word_aggs = (
            F.expr(
                f"bit_or(shiftleft(1L, int(shiftright(hash, {word * _POSITION_BITS}) & 63)))"
            )
            for word in range(_WORDS_PER_BLOCK)
        )
        blocks_df = (
            rows.select(key_hash.alias("hash"))
            .groupBy(F.pmod("hash", F.lit(len(blocks))))
            .agg(*word_aggs)
        )
        block_indices, *word_columns = (
            column.to_numpy() for column in blocks_df.toArrow().columns
        )
        blocks[block_indices] = np.column_stack(word_columns)
        ship_library(rows.sparkSession)
        self._blocks = rows.sparkSession.sparkContext.broadcast(blocks)

    def might_contain(self, hashes: Column) -> Column:
        """Map an array of hashes to an array of booleans, where false means definitely not added."""
        blocks_bc = self._blocks

        @F.arrow_udf("array<boolean>")
        def probe_bloom_filter(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                values = batch.flatten().to_numpy()
                bit_positions = (
                    values[:, None] >> np.arange(_WORDS_PER_BLOCK) * _POSITION_BITS
                ) & 63
                hits = (
                    blocks_bc.value[values % len(blocks_bc.value)] >> bit_positions & 1
                ).all(axis=1)
                offsets = lengths_to_offsets(
                    batch.value_lengths().fill_null(0).to_numpy()
                )
                yield pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), pa.array(hits)
                )

        return probe_bloom_filter(hashes)
