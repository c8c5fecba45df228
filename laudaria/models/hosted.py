"""Call a hosted model from the executors while respecting the service's rate limit."""

import math
import threading
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.models.chat_client import ChatClient, ServiceBusy
from laudaria.models.requests import CALL_TYPE
from laudaria.plans.evaluation import repartition_small_scan
from laudaria.plans.shipping import ship_library
from laudaria.plans.workspace import new_temp_path

# Takes keyword arguments `messages`, `model`, `temperature` and `max_tokens`; returns the response.
Client = Callable[..., str | None]

# If the service requests a longer retry delay than this, the row fails and is reprocessed later.
_MAX_WAIT_SECONDS = 600

_CALL_ARROW_TYPE = pa.struct(
    {
        "resposta": pa.string(),
        "erro_tipo": pa.string(),
        "erro_mensagem": pa.string(),
        "tempo_s": pa.float64(),
    }
)


@dataclass(frozen=True)
class HostedModel:
    """Sends requests to a hosted model using one client per task, created by `connect`.

    Calls are bound by network latency rather than data size, so rows are processed in sequential
    batches of `tasks` tasks, each with `threads` threads and about `calls_per_task` rows. Each task
    gets an equal share of `requests_per_minute`, which enforces the limit without coordination.
    When the service is busy, the request is retried after each backoff delay in `pauses` (seconds),
    or after the delay the service specifies. Retries count against the rate limit.

    Raw responses are checkpointed per batch, so a lost task repeats only its own calls and
    downstream parallelism is independent of `tasks`. Calls are made at least once and results are
    stored exactly once. Keep speculative execution disabled.
    """

    connect: Callable[[], Client]
    requests_per_minute: float | None = None
    tasks: int = 8
    threads: int = 4
    calls_per_task: int = 2_000
    pauses: tuple[float, ...] = (1.0, 4.0, 16.0)

    def __post_init__(self) -> None:
        rate_limit = self.requests_per_minute
        if min(self.tasks, self.threads, self.calls_per_task) < 1 or (
            rate_limit is not None and rate_limit <= 0
        ):
            raise ValueError(
                "tasks, threads, calls_per_task and requests_per_minute must be positive"
            )

    def answer(self, df: DataFrame, request: Column) -> DataFrame:
        """See `Model.answer`. Runs eagerly: all calls complete before this returns."""

        @F.arrow_udf(CALL_TYPE)
        def call_model(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            caller = RateLimitedCaller(self)
            with ThreadPoolExecutor(self.threads) as pool:
                for requests in arrow_batches:
                    yield pa.array(
                        list(pool.map(caller, requests.to_pylist())), _CALL_ARROW_TYPE
                    )
            # Wait out this task's last rate-limit interval so the next batch does not start early.
            caller.wait_for_turn()

        spark = df.sparkSession
        ship_library(spark)
        temp_path = new_temp_path(spark, "calls")
        num_batches = max(math.ceil(df.count() / (self.tasks * self.calls_per_task)), 1)
        partitioned_df = df.repartition(num_batches).withColumn(
            "_wave", F.spark_partition_id()
        )
        partitioned_df.write.parquet(f"{temp_path}/asked", partitionBy="_wave")
        staged_df = spark.read.schema(partitioned_df.schema).parquet(
            f"{temp_path}/asked"
        )
        # Spark may evaluate a deterministic UDF more than once, and every call is billed.
        nondeterministic_udf = call_model.asNondeterministic()
        for batch_id in range(num_batches):
            batch_df = (
                staged_df.filter(F.col("_wave") == batch_id)
                .drop("_wave")
                .repartition(self.tasks)
            )
            batch_df.withColumn("_call", nondeterministic_udf(request)).write.parquet(
                f"{temp_path}/answered/_wave={batch_id}"
            )
        return repartition_small_scan(
            spark.read.parquet(f"{temp_path}/answered").drop("_wave")
        )


def configured_service(spark: SparkSession) -> HostedModel | None:
    """The service that the session's `spark.laudaria.model.*` settings name, if they name one."""

    def get_conf(name: str) -> str | None:
        return spark.conf.get(f"spark.laudaria.model.{name}", None)

    url = get_conf("url")
    rate_limit = get_conf("requestsPerMinute")
    if not url:
        return None
    return HostedModel(
        partial(ChatClient, url),
        float(rate_limit) if rate_limit else None,
        int(get_conf("tasks") or HostedModel.tasks),
        int(get_conf("threads") or HostedModel.threads),
        int(get_conf("callsPerTask") or HostedModel.calls_per_task),
    )


class RateLimitedCaller:
    """Thread-safe caller that throttles one task's requests to its share of the rate limit."""

    def __init__(self, model: HostedModel) -> None:
        rate_limit = model.requests_per_minute
        self._model, self._client = model, None
        self._interval = 60 * model.tasks / rate_limit if rate_limit else 0.0
        self._next_start = time.monotonic()
        self._lock = threading.Lock()

    def __call__(self, request: dict) -> dict:
        if request["mensagem_usuario"] is None:
            return {}
        self.wait_for_turn()
        start_time = time.monotonic()
        try:
            response = self._ask_patiently(request)
            result = {
                "resposta": None if response is None else _sanitize_utf8(response)
            }
        except Exception as error:
            result = {
                "erro_tipo": type(error).__name__,
                "erro_mensagem": _sanitize_utf8(str(error)),
            }
        return result | {"tempo_s": time.monotonic() - start_time}

    def wait_for_turn(self, min_delay: float = 0.0) -> None:
        """Block until the next free slot at least `min_delay` seconds away; later requests queue behind it."""
        with self._lock:
            start_time = max(self._next_start, time.monotonic() + min_delay)
            self._next_start = start_time + self._interval
        time.sleep(max(0.0, start_time - time.monotonic()))

    def _ask_patiently(self, request: dict) -> str | None:
        for backoff in self._model.pauses:
            try:
                return self._ask(request)
            except ServiceBusy as error:
                if (error.retry_after or 0) > _MAX_WAIT_SECONDS:
                    raise
                self.wait_for_turn(
                    backoff if error.retry_after is None else error.retry_after
                )
        return self._ask(request)

    def _ask(self, request: dict) -> str | None:
        # Connect lazily, so a connection error fails only this row and the next row tries again.
        with self._lock:
            self._client = self._client or self._model.connect()
        return self._client(
            messages=[
                {"role": "system", "content": request["mensagem_sistema"]},
                {"role": "user", "content": request["mensagem_usuario"]},
            ],
            model=request["modelo"],
            temperature=request["temperatura"],
            max_tokens=request["max_tokens"],
        )


def _sanitize_utf8(text: str) -> str:
    """Replace characters UTF-8 cannot encode; a response truncated at the token limit may end in a lone surrogate."""
    return text.encode(errors="replace").decode()
