"""Bulk-synchronous best-fit bin packing of pieces into fixed-capacity sequences.

A piece longer than half the capacity starts its own sequence. The rest are assigned in rounds,
where a gap is the free space left in a sequence:

1. Open new sequences, using a lower bound on how many the pending pieces need.
2. Range-partition and sort the pending pieces and the gaps together by descending size.
3. Sweep the sorted rows. Each gap is pushed onto a stack and each piece pops the top one, which is
   the smallest free gap it fits in. Pieces competing for a gap take it and the following gaps in
   rank order.
4. Subtract the assigned sizes from the gaps. Unmatched pieces carry over to the next round.

No single task runs the whole sweep. The stack height at a row is a prefix sum over the range
partitions, and a piece matches the gap that last raised the stack to its height, so matching is a
window function partitioned by height. A gap that fits the longest pending piece several times is
split into that many slots, which keeps the number of rounds low even for very short pieces.
"""

from bisect import bisect_left
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laudaria.functions.text import sql_name
from laudaria.llm.support.rows import save

SEQUENCE_TOKENS = 2048

_ROWS_PER_RANGE = 2_000_000


class _RoundDemand(NamedTuple):
    shortest: int
    longest: int
    new_sequences: int
    slots_per_gap: int
    rows: int


def pack_best_fit(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack rows by `length`, adding a `sequence_id` and an `offset` (contiguous from 0 per sequence).

    Existing columns with those two names are replaced; all others are preserved. Only row ids and
    lengths go through the packing rounds. Duplicate rows are packed separately, and pieces of equal
    length are interchangeable. A row whose length is null or not between 1 and `capacity` is kept
    with null in both columns. Empty input returns no rows.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    indexed = save(
        pieces.select(
            F.monotonically_increasing_id().alias("piece"),
            F.col("length").cast("long").alias("size"),
            F.struct(*map(sql_name, passthrough_cols)).alias("row"),
        ),
        "pieces",
    )
    assigned = _place(
        indexed.select("piece", "size").filter(F.col("size").between(1, capacity)),
        capacity,
    )
    window = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "piece")
    offsets = assigned.select(
        "piece",
        "sequence_id",
        (F.sum("size").over(window) - F.col("size")).alias("offset"),
    )
    return indexed.join(offsets, "piece", "left").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with concatenated `ids` and piece offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each (piece, size) row to a sequence.

    Sequences started by long pieces get even ids, and those opened during the rounds get odd ids.
    """
    is_long = 2 * F.col("size") > capacity
    assignments = [pieces.filter(is_long).withColumn("sequence_id", 2 * F.col("piece"))]
    gaps = assignments[0].select(
        "sequence_id", (capacity - F.col("size")).alias("room")
    )
    pending, num_opened = pieces.filter(~is_long), 0
    while demand := _compute_round_demand(pending, gaps, capacity):
        new_sequences = pieces.sparkSession.range(
            num_opened, num_opened + demand.new_sequences
        )
        num_opened += demand.new_sequences
        gaps = gaps.union(new_sequences.select(2 * F.col("id") + 1, F.lit(capacity)))
        round_result = _sweep(
            pending, _split_gaps_into_slots(gaps, demand), demand.rows
        )
        slot_rows = round_result.filter(F.col("sequence_id").isNotNull())
        assignments.append(slot_rows.filter(F.col("piece").isNotNull()).drop("room"))
        remaining_capacity = F.max("room") - F.coalesce(F.sum("size"), F.lit(0))
        gaps = slot_rows.groupBy("sequence_id").agg(remaining_capacity.alias("room"))
        pending = round_result.filter(F.col("sequence_id").isNull()).select(
            "piece", "size"
        )
    return reduce(DataFrame.unionByName, assignments)


def _compute_round_demand(
    pending: DataFrame, gaps: DataFrame, capacity: int
) -> _RoundDemand | None:
    """Compute the next round's requirements from a size histogram, or None if no pieces are pending."""
    sizes = pending.select(
        "size", F.lit(1).alias("pieces"), F.lit(0).alias("gaps")
    ).union(gaps.select("room", F.lit(0), F.lit(1)))
    histogram = sorted(
        sizes.groupBy("size").sum("pieces", "gaps").collect(), reverse=True
    )
    lengths = [size for size, n_pieces, _ in histogram if n_pieces]
    if not lengths:
        return None
    new_sequences = _min_new_sequences(histogram, capacity)
    gap_counts = [
        (capacity, new_sequences),
        *((size, n_gaps) for size, _, n_gaps in histogram),
    ]

    def count_slots(max_per_gap: int) -> int:
        return sum(
            n_gaps * min(gap_size // lengths[0], max_per_gap)
            for gap_size, n_gaps in gap_counts
        )

    slots_per_gap = bisect_left(
        range(capacity), sum(n_pieces for _, n_pieces, _ in histogram), key=count_slots
    )
    estimated_rows = sum(
        2 * n_pieces + n_gaps
        for size, n_pieces, n_gaps in histogram
        if size >= lengths[-1]
    )
    return _RoundDemand(
        lengths[-1], lengths[0], new_sequences, slots_per_gap, estimated_rows
    )


def _min_new_sequences(histogram: list[tuple[int, int, int]], capacity: int) -> int:
    """Return a lower bound on the number of new sequences needed.

    `histogram` holds (size, piece count, gap count) in descending size order. Pieces of at least a
    given size only fit gaps of at least that size, which gives a bound by volume. Further bounds come
    from how many pieces larger than 1/3, 1/4 or 1/5 of the capacity fit in each gap or sequence.
    """
    excess = max(
        accumulate(
            (size * (n_pieces - n_gaps) for size, n_pieces, n_gaps in histogram),
            initial=0,
        )
    )
    lower_bounds = [-(-excess // capacity)]
    for min_size in (capacity // divisor + 1 for divisor in (3, 4, 5)):
        surplus = sum(
            n_pieces - n_gaps * (size // min_size)
            for size, n_pieces, n_gaps in histogram
            if size >= min_size
        )
        lower_bounds.append(-(-surplus // (capacity // min_size)))
    return max(lower_bounds)


def _split_gaps_into_slots(gaps: DataFrame, demand: _RoundDemand) -> DataFrame:
    """Explode usable gaps into single-piece slots, capped at what the pending pieces could fill."""
    slot_count = F.greatest(F.floor(F.col("room") / demand.longest), F.lit(1))
    slot_size = F.least("room", F.lit(demand.longest))
    slots = F.array_repeat(
        slot_size, F.least(slot_count, F.lit(demand.slots_per_gap)).cast("int")
    )
    return gaps.filter(F.col("room") >= demand.shortest).withColumn(
        "size", F.explode(slots)
    )


def _sweep(pending: DataFrame, slots: DataFrame, rows: int) -> DataFrame:
    """Materialize and return every slot with its matched piece, if any, plus all unmatched pieces."""
    num_partitions = max(
        pending.sparkSession.sparkContext.defaultParallelism, rows // _ROWS_PER_RANGE
    )
    sort_keys = [F.desc("size"), F.desc("step"), F.desc("room"), "sequence_id", "piece"]
    # Caching pins the range boundaries. The ordering is total, so a lost partition is recomputed with the same ranks.
    ranked = (
        slots.withColumn("step", F.lit(1))
        .unionByName(pending.withColumn("step", F.lit(-1)), allowMissingColumns=True)
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"range": F.spark_partition_id(), "rank": F.monotonically_increasing_id()}
        )
        .persist()
    )
    try:
        return save(
            _match_pieces_to_slots(ranked).coalesce(num_partitions), "placements"
        )
    finally:
        ranked.unpersist()


def _match_pieces_to_slots(ranked: DataFrame) -> DataFrame:
    # A run is the slots or the pieces of one size within a range partition. There are at most two runs
    # per size, plus one per partition.
    run_keys = ["range", "size", "step"]
    base_height = F.sum("rise").over(Window.orderBy("first")) - F.col("rise")
    runs = (
        ranked.groupBy(*run_keys)
        .agg(F.min("rank").alias("first"), F.sum("step").alias("rise"))
        .withColumn("base", base_height)
    )
    is_slot = F.col("step") == 1
    height = (
        F.col("base")
        + F.col("step") * (F.col("rank") - F.col("first"))
        + is_slot.cast("int")
    )
    # Slots and pieces alternate at each stack height, and each size contributes at most two rows per height.
    height_window = Window.partitionBy(height).orderBy("rank")
    return (
        ranked.join(F.broadcast(runs), run_keys)
        .select(
            *(
                F.when(is_slot, F.lead(name).over(height_window))
                .otherwise(F.col(name))
                .alias(name)
                for name in ("piece", "size")
            ),
            "sequence_id",
            "room",
            (is_slot | F.lag("step").over(height_window).isNull()).alias("reported"),
        )
        .filter("reported")
        .drop("reported")
    )
