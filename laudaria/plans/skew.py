"""Skew-resistant joins, per-key row selection and running totals."""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laudaria.functions.text import sql_name

# A key is hot if it reaches both this row count and this share of all rows, so there are at most 200.
HOT_KEY_ROWS = 10_000
HOT_KEY_SHARE = 0.005

# Maximum size of a broadcast key set, counting each key's bytes plus its hash table entry.
BROADCAST_KEY_BYTES = 64 * 1024 * 1024
_ENTRY_BYTES = 64

_SKETCH_GROUPS = 512


def look_up(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe join of `rows` to the lookup `table`, which must have one row per key.

    AQE splits a skewed partition only if both join sides come directly from a shuffle. `table` is
    usually aggregated by `keys`, so a plain join would reuse its partitioning and leave the hot key
    in a single task. Null-safe keys hash differently, which forces a shuffle on both sides and lets
    the skew optimization apply. Spark still broadcasts the table if it is small enough.
    """
    right_keys = {key: f"_other_{key}" for key in keys}
    join_condition = [F.col(key).eqNullSafe(F.col(right_keys[key])) for key in keys]
    return rows.join(table.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


class KeyProfile(NamedTuple):
    """Join key statistics: the estimated broadcast size in bytes and the hashes of the hot keys."""

    size: int
    hot: list[int]


def profile_keys(rows: DataFrame, key: str) -> KeyProfile:
    """Profile the string or binary column `key` in a single pass."""
    stats = _sketch_frequent_items(
        rows, F.xxhash64(key), HOT_KEY_SHARE, F.octet_length(key) + _ENTRY_BYTES
    ).first()
    if not stats:
        return KeyProfile(0, [])
    return KeyProfile(
        stats["weight"] or 0,
        [key_hash for key_hash, count in stats["top"] if count >= HOT_KEY_ROWS],
    )


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Run a salted `look_up`, for rows that are cheap to scan but expensive to process after the join.

    AQE detects skew from join input size and cannot account for downstream cost. The hot values of
    the first key are therefore detected up front, unless `profile` is given. Their rows are salted,
    and the matching rows of `table` are replicated for each salt.
    """
    if profile is None and rows.count() >= HOT_KEY_ROWS:
        profile = profile_keys(rows, keys[0])
    if not (profile and profile.hot):
        return look_up(rows, table, keys, how)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_salts = F.when(
        F.xxhash64(keys[0]).isin(profile.hot), 8 * parallelism
    ).otherwise(1)
    # Hashing the partition ID spreads even exact duplicates and is stable across task retries.
    string_columns = [
        sql_name(name) for name, dtype in rows.dtypes if dtype == "string"
    ]
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *string_columns), num_salts)
    )
    replicated_df = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return look_up(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    large_df: DataFrame,
    filter_df: DataFrame,
    key: str,
    profile: KeyProfile | None = None,
) -> DataFrame:
    """Drop rows of `large_df` with no match in `filter_df`, ahead of a join on the string column `key`.

    Uses a broadcast semi join to avoid a shuffle. The size of the keys comes from `profile` or is
    computed here. If they are too large to broadcast, `large_df` is returned unchanged and the
    filtering is left to the later join.
    """
    keys_df = filter_df.select(key)
    size_bytes = (
        profile.size
        if profile
        else keys_df.agg(F.sum(F.octet_length(key) + _ENTRY_BYTES)).first()[0]
    )
    return (
        large_df.join(F.broadcast(keys_df), key, "semi")
        if (size_bytes or 0) <= BROADCAST_KEY_BYTES
        else large_df
    )


def find_frequent_values(rows: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return each `value` found in roughly `min_share` of the rows or more, with its estimated `count`.

    Makes one pass with a frequent-items sketch, whose error stays below a fifth of `min_share`. The
    per-partition sketches are merged in groups first, so no single task has to read them all.
    """
    return _sketch_frequent_items(rows, value, min_share, F.lit(1)).select(
        F.inline("top").alias("value", "count")
    )


def _sketch_frequent_items(
    rows: DataFrame, value: Column, min_share: float, weight: Column
) -> DataFrame:
    """Return one row with the frequent values (`top`) and total `weight`, or no rows for empty input."""
    if not 0.0001 <= min_share <= 1:
        raise ValueError("min_share must be between 0.0001 and 1")
    top_k = math.ceil(1 / min_share)
    max_items_tracked = 20 * top_k
    total_weight = F.sum("weight").alias("weight")
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        rows.select(value, weight, F.spark_partition_id() % _SKETCH_GROUPS)
        .toDF("value", "weight", "group")
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            F.count("*").alias("rows"),
            total_weight,
        )
        # Group by a constant: a global aggregate starts with an empty sketch, which Spark cannot combine.
        .groupBy(F.lit("all"))
        .agg(F.expr(top_k_sql).alias("top"), F.sum("rows").alias("total"), total_weight)
        .select(
            F.filter(
                "top", lambda item: item["count"] >= F.col("total") * min_share
            ).alias("top"),
            "weight",
        )
    )


def nulls_last(name: str) -> list[Column]:
    """Return sort expressions that order a column's nulls last in an ascending struct comparison."""
    return [F.col(name).isNull(), F.col(name)]


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: Sequence[str],
) -> DataFrame:
    """Return the `values` of the first row per key, sorted ascending by `order` with nulls first.

    Uses an aggregate instead of a window so that rows are partially aggregated before the shuffle.
    """
    first_row = F.min_by(F.struct(*values), F.struct(*order))
    return rows.groupBy(*keys).agg(first_row.alias("chosen")).select(*keys, "chosen.*")


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the `columns` of the maximum row per key, comparing them in order. See `first_per_key`."""
    return (
        rows.groupBy(*keys)
        .agg(F.max(F.struct(*columns)).alias("chosen"))
        .select(*keys, "chosen.*")
    )


def with_exclusive_running_sum(
    rows: DataFrame,
    name: str,
    weight: Column,
    *,
    keys: Sequence[str] = (),
    blocks: Mapping[str, Column],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add column `name` with the sum of `weight` over all preceding rows with the same `keys`.

    `blocks` maps the columns that split the ordering into coarse blocks to their sort direction, and
    `order` sorts within a block. Each block is summed independently and then offset by the totals
    of the preceding blocks. No task sorts an entire key; only its block totals go to a single task.
    """

    def sum_preceding(
        value: Column, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    block_keys = [*keys, *blocks]
    offsets_df = (
        rows.groupBy(*block_keys)
        .agg(F.sum(weight).alias("_total"))
        .select(
            *block_keys,
            sum_preceding(F.col("_total"), keys, list(blocks.values())).alias(
                "_offset"
            ),
        )
    )
    running_sum = F.col("_offset") + sum_preceding(weight, block_keys, order)
    return (
        look_up(rows, offsets_df, block_keys)
        .withColumn(name, running_sum)
        .drop("_offset")
    )
