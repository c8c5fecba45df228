"""Track incoming reports: the current version of each, and the latency until its first model call."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laudaria.functions.text import is_blank
from laudaria.functions.times import SECONDS_PER_HOUR, utc_hour
from laudaria.operators.structuring import filter_non_blank
from laudaria.plans.skew import greatest_per_key, look_up
from laudaria.streaming.merging import MergedTable
from laudaria.streaming.runner import run_batches

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = SECONDS_PER_HOUR * _MICROS_PER_SECOND

# Each group holds a visit's arrivals in one clock hour, plus its calls in that hour and the next.
_GROUP_KEYS = ("cd_atendimento", "hora")


def keep_current_reports(reports: DataFrame, folder: str) -> DataFrame:
    """Upsert the latest report per visit into the `MergedTable` at `<folder>/laudos`, preferring
    non-blank reports. The amount written per batch does not grow with the table."""
    # Break ties on the remaining columns so the result does not depend on arrival order.
    priority_columns = ["dt_recebimento", "ds_laudo_medico"]
    order_columns = priority_columns + [
        name
        for name in reports.columns
        if name not in ("cd_atendimento", *priority_columns)
    ]

    def get_latest_reports(df: DataFrame) -> DataFrame:
        flagged_df = df.withColumn("_has_text", ~is_blank(F.col("ds_laudo_medico")))
        return greatest_per_key(
            flagged_df, ["cd_atendimento"], ["_has_text", *order_columns]
        ).select(reports.columns)

    table = MergedTable(
        reports.sparkSession, f"{folder}/laudos", reports.schema, get_latest_reports
    )
    run_batches(reports, table.add, f"{folder}/checkpoint")
    return table.read()


def track_reply_waits(reports: DataFrame, calls: DataFrame, folder: str) -> DataFrame:
    """For each non-blank arrival, count its visit's calls in the following hour and the latency to the first.

    Each batch appends its arrivals and calls to `<folder>/eventos`, recomputes latencies for the affected
    visits and hours, and upserts them into `<folder>/esperas`. A stream-stream join would need a
    watermark to emit unmatched arrivals, and would pair every arrival of a hot visit key with every call.
    """
    arrivals = filter_non_blank(reports).select(
        "cd_atendimento",
        F.unix_micros("dt_recebimento").alias("instante"),
        F.lit(None).cast("bigint").alias("id_chamada"),
        F.unix_micros(utc_hour(F.col("dt_recebimento"))).alias("hora"),
    )
    call_hour = F.unix_micros(utc_hour(F.col("dt_chamada")))
    hour_buckets = F.explode(F.array(call_hour, call_hour - _MICROS_PER_HOUR))
    stream = arrivals.union(
        calls.select(
            "cd_atendimento", F.unix_micros("dt_chamada"), "id_chamada", hour_buckets
        )
    )

    spark = reports.sparkSession
    events = MergedTable(
        spark, f"{folder}/eventos", stream.schema, lambda df: df.distinct()
    )
    latencies = MergedTable(
        spark,
        f"{folder}/esperas",
        compute_reply_latencies(events.changes()).schema,
        _get_latest_latencies,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events.add(batch_df, batch_id)
        affected_keys = batch_df.select(*_GROUP_KEYS)
        # The range filter lets the scan skip files outside the affected hours.
        pruned_df = events.changes().filter(
            F.col("hora").between(
                *affected_keys.agg(F.min("hora"), F.max("hora")).first()
            )
        )
        latencies.add(
            compute_reply_latencies(
                look_up(pruned_df, affected_keys.distinct(), _GROUP_KEYS, "semi")
            ),
            batch_id,
        )

    run_batches(stream, process_batch, f"{folder}/checkpoint")
    return latencies.read()


def compute_reply_latencies(events: DataFrame) -> DataFrame:
    """Compute the call count and latency for each arrival. `events` must contain complete groups.

    The hour after an arrival is the rest of its clock hour plus the next one up to the same minute
    and second. Both parts are running totals over the offset within the hour, which avoids a range join.
    They are computed within each second and then across seconds, to spread bursts over many tasks.
    """
    event_time = F.col("instante")
    is_call = F.col("id_chamada").isNotNull()
    in_same_hour = event_time < F.col("hora") + _MICROS_PER_HOUR
    call_filters = {"own": is_call & in_same_hour, "next": is_call & ~in_same_hour}
    bucket_keys = [*_GROUP_KEYS, "second"]
    per_offset_df = (
        events.distinct()
        .groupBy(
            *_GROUP_KEYS, F.pmod(event_time, F.lit(_MICROS_PER_HOUR)).alias("past")
        )
        .agg(
            F.bool_or(~is_call).alias("arrived"),
            *(
                F.count_if(condition).alias(hour)
                for hour, condition in call_filters.items()
            ),
            *(
                F.min(F.when(condition, event_time)).alias(f"first_{hour}")
                for hour, condition in call_filters.items()
            ),
        )
        .withColumn("second", F.floor(F.col("past") / _MICROS_PER_SECOND))
    )
    per_second_df = per_offset_df.groupBy(bucket_keys).agg(
        *(F.sum(hour).alias(hour) for hour in call_filters),
        *(F.min(f"first_{hour}").alias(f"first_{hour}") for hour in call_filters),
    )
    within_second_df = per_offset_df.select(
        *bucket_keys,
        "past",
        "arrived",
        _summarize_calls_in_window(bucket_keys, "past", itself=True).alias("near"),
    )
    across_seconds_df = per_second_df.select(
        *bucket_keys,
        _summarize_calls_in_window(_GROUP_KEYS, "second", itself=False).alias("far"),
    )
    arrival_time = F.col("hora") + F.col("past")
    return (
        within_second_df.filter("arrived")
        .join(across_seconds_df, bucket_keys)
        .select(
            "cd_atendimento",
            F.timestamp_micros(arrival_time).alias("dt_recebimento"),
            (F.col("near.calls") + F.col("far.calls")).alias("chamadas"),
            (
                (F.least("near.first", "far.first") - arrival_time) / _MICROS_PER_SECOND
            ).alias("espera_s"),
        )
    )


def _summarize_calls_in_window(
    partition_keys: Sequence[str], offset_column: str, *, itself: bool
) -> Column:
    """Return the count and earliest time of calls at later offsets in this hour or earlier ones in the next."""
    windows = {
        hour: Window.partitionBy(*partition_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0 if itself else -1)
        for hour, order in {
            "own": F.desc(offset_column),
            "next": F.asc(offset_column),
        }.items()
    }
    return F.struct(
        sum(
            F.zeroifnull(F.sum(hour).over(window)) for hour, window in windows.items()
        ).alias("calls"),
        F.least(
            *(F.min(f"first_{hour}").over(window) for hour, window in windows.items())
        ).alias("first"),
    )


def _get_latest_latencies(latencies: DataFrame) -> DataFrame:
    """Return the latest values per arrival; new calls can only raise the count and lower the latency."""
    aggregations = F.max("chamadas").alias("chamadas"), F.min("espera_s").alias(
        "espera_s"
    )
    return latencies.groupBy("cd_atendimento", "dt_recebimento").agg(*aggregations)
