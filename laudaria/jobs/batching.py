"""Structure reports in batches, with a per-batch cost proportional to batch size rather than input size."""

import math
from collections import deque
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from functools import partial, reduce
from itertools import islice

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.models.recorded import RecordedModel
from laudaria.models.requests import Endpoint, Model, build_chat_request
from laudaria.operators.structuring import structure_reports
from laudaria.plans.workspace import materialize, materialize_partitions
from laudaria.template import Template

BATCH_COLUMN = "_batch"

_MAX_ROWS_PER_FILE = 10_000
_MAX_THREADS = 32


def structure_batches(
    reports: DataFrame,
    model: Model,
    endpoint: Endpoint,
    save: Callable[[DataFrame], None],
    *,
    not_before: datetime | None = None,
    overlap_replays: bool = False,
    template: Template | None = None,
) -> None:
    """Structure the reports in `BATCH_COLUMN` order and pass each batch's results to `save`.

    The reports are first materialised, partitioned by batch, so each batch reads only its own partition.
    When replaying, the call log is joined once for all batches in that step. Each batch gets a distinct
    `dt_processamento`.

    Each batch is saved before the next one calls the model. A replay makes no calls that an interruption
    could waste, so with `overlap_replays` its batches run concurrently, up to one per core.
    """
    batch_sizes = dict(reports.groupBy(BATCH_COLUMN).count().collect())
    timestamps = _monotonic_timestamps(not_before)
    if len(batch_sizes) <= 1:
        save(
            structure_reports(
                reports.drop(BATCH_COLUMN),
                model,
                endpoint,
                run_time=next(timestamps),
                template=template,
            )
        )
        return

    num_cores = reports.sparkSession.sparkContext.defaultParallelism
    concurrency = 1
    if isinstance(model, RecordedModel):
        reports, model = model.look_ahead(
            reports, build_chat_request(F.col("ds_laudo_medico"), endpoint)
        )
        concurrency = (
            min(num_cores, len(batch_sizes), _MAX_THREADS) if overlap_replays else 1
        )
    rows_per_file = min(
        math.ceil(max(batch_sizes.values()) / (num_cores // concurrency)),
        _MAX_ROWS_PER_FILE,
    )
    read_batch = materialize_partitions(reports, BATCH_COLUMN, rows_per_file, "batches")

    def structure_batch(batch_id: int, run_time: datetime) -> DataFrame:
        return structure_reports(
            read_batch(batch_id), model, endpoint, run_time=run_time, template=template
        )

    tasks = (
        partial(structure_batch, batch_id, run_time)
        for batch_id, run_time in zip(sorted(batch_sizes), timestamps)
    )
    if concurrency > 1:
        _run_batches_concurrently(reports.sparkSession, tasks, concurrency, save)
    else:
        for task in tasks:
            save(task())


def _run_batches_concurrently(
    spark: SparkSession,
    tasks: Iterator[Callable[[], DataFrame]],
    concurrency: int,
    save: Callable[[DataFrame], None],
) -> None:
    """Compute up to `concurrency` batches at a time and save them in order.

    Consecutive batches that complete during a save are unioned into the next save.
    """

    def materialize_batch(task: Callable[[], DataFrame]) -> DataFrame:
        return materialize(task(), "batch-results")

    pool = ThreadPoolExecutor(concurrency)
    try:
        futures = (
            pool.submit(inheritable_thread_target(spark)(materialize_batch), task)
            for task in tasks
        )
        in_flight = deque(islice(futures, 2 * concurrency))
        while in_flight:
            completed = [in_flight.popleft().result()]
            while in_flight and in_flight[0].done():
                completed.append(in_flight.popleft().result())
            in_flight.extend(islice(futures, len(completed)))
            save(reduce(DataFrame.union, completed))
    finally:
        pool.shutdown(cancel_futures=True)


def _monotonic_timestamps(lower_bound: datetime | None) -> Iterator[datetime]:
    """Yield the current time, adjusted to be strictly increasing even if the system clock moves backwards."""
    lower_bound = lower_bound or datetime.now(UTC)
    while True:
        timestamp = max(datetime.now(UTC), lower_bound)
        lower_bound = timestamp + timedelta.resolution
        yield timestamp
