"""Tests for mid-batch failure recovery and late-arriving data. All test data is synthetic."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from laudaria.queries import streams
from laudaria.queries.folder import DataFolder
from laudaria.session import unless_set
from laudaria.sources.tables import SCHEMAS, read_parquet_stream
from laudaria.streaming import intake, merging, monitoring, structuring
from tests.support.compare import assert_same_rows, collect_dicts
from tests.support.fakes import make_counting_replay, make_document_json

NOON = datetime(2025, 7, 1, 12, tzinfo=UTC)
REPORTS_SCHEMA = (
    "cd_atendimento string, ds_laudo_medico string, dt_recebimento timestamp"
)
RESULTS_SCHEMA = (
    "cd_atendimento string, processamento_sucesso boolean, laudo_estruturado string"
)


class StreamInputFolder:
    """A streaming file source where each `deliver` call writes one file, read as one micro-batch."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.spark = spark
        self.folder = str(folder)
        self.schema = schema
        self.stream = read_parquet_stream(spark, self.folder, schema, files_per_batch=1)

    def deliver(self, *rows):
        self.spark.createDataFrame(rows, self.schema).coalesce(1).write.parquet(
            self.folder, "append"
        )


def crash_after_call(monkeypatch, target, attr_name, run_job, when=lambda *_: True):
    """Run the job and inject a failure after `target.attr_name` returns, before the batch commits."""
    original = getattr(target, attr_name)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        if when(*args):
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(target, attr_name, call_then_raise)
        run_job()


def make_call_row(call_id, called_at, visit_id="a", reply="{}"):
    return (call_id, visit_id, "m", called_at, 2.0, reply, None, None)


def test_restart_does_not_repeat_model_calls_or_writes_for_saved_batch(
    spark, service, endpoint, table, tmp_path, monkeypatch
):
    source = StreamInputFolder(spark, tmp_path / "in", REPORTS_SCHEMA)
    source.deliver(("a", "1", NOON), ("a", "1", NOON), ("b", "falha", NOON))
    source.deliver(("a", "1", NOON), ("c", "5", NOON - timedelta(days=400)))

    def run_job():
        return structuring.structure_arrivals(
            source.stream,
            str(tmp_path / "job"),
            table=table,
            model=service.model(),
            endpoint=endpoint,
        )

    crash_after_call(monkeypatch, structuring, "append_results", run_job)
    run_job()
    results_df = run_job()

    assert sorted(row["cd_atendimento"] for row in results_df.collect()) == list(
        "aaabc"
    )
    assert results_df.select("dt_processamento").distinct().count() == 2
    assert service.texts() == ["1", "1", "1", "5", "falha"]


def test_each_alert_is_written_once_in_its_first_batch(spark, tmp_path, monkeypatch):
    source = StreamInputFolder(spark, tmp_path / "in", RESULTS_SCHEMA)
    job_dir = str(tmp_path / "job")
    source.deliver(
        ("a", True, make_document_json("4")),
        ("a", True, make_document_json("4B")),
        ("b", False, make_document_json("5")),
    )
    source.deliver(
        ("a", True, make_document_json(4)),
        ("a", True, make_document_json("5")),
        ("c", True, make_document_json("6")),
    )

    def run_job():
        return monitoring.raise_alerts(source.stream, job_dir)

    crash_after_call(monkeypatch, monitoring, "write_batch", run_job)
    run_job()

    assert sorted(spark.read.parquet(f"{job_dir}/alertas").collect()) == [
        ("a", "4", 0),
        ("a", "5", 1),
    ]


def test_calls_are_deduplicated_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    source = StreamInputFolder(spark, tmp_path / "in", SCHEMAS["model_replies"])
    source.deliver(make_call_row(1, NOON), make_call_row(2, NOON + timedelta(days=300)))
    source.deliver(
        make_call_row(1, NOON),
        make_call_row(3, NOON + timedelta(minutes=59), reply="não"),
    )

    def run_job():
        return monitoring.watch_call_health(source.stream, str(tmp_path / "job"))

    crash_after_call(
        monkeypatch, monitoring, "write_batch", run_job, when=lambda *args: args[2] == 1
    )

    assert [row[2:] for row in run_job().orderBy("hora").collect()] == [
        (2, 1, 0, 2, 2),
        (1, 1, 0, 2, 2),
    ]


@pytest.mark.parametrize("completed", [True, False])
def test_interrupted_merge_loses_no_updates(spark, tmp_path, monkeypatch, completed):
    source = StreamInputFolder(spark, tmp_path / "in", REPORTS_SCHEMA)
    job_dir = tmp_path / "job"
    later = NOON + timedelta(hours=1)
    earlier = NOON - timedelta(hours=1)

    def run_job():
        return intake.keep_current_reports(source.stream, str(job_dir))

    def write_truncated_file(_, path, **kwargs):
        Path(path).mkdir()
        Path(path, "part-0.parquet").write_text("cut off")

    source.deliver(*((visit_id, "original", NOON) for visit_id in "abcd"))
    run_job()
    source.deliver(
        ("a", "novo", later),
        ("b", " ", later),
        ("c", "velho", earlier),
        ("e", "", NOON),
    )
    with monkeypatch.context() as patch:
        if not completed:
            patch.setattr(DataFrameWriter, "parquet", write_truncated_file)
        crash_after_call(monkeypatch, DataFrameWriter, "parquet", run_job)

    texts = [
        row["ds_laudo_medico"] for row in run_job().orderBy("cd_atendimento").collect()
    ]
    assert texts == ["novo", "original", "original", "original", ""]


def test_single_row_batch_does_not_rewrite_large_tables(spark, tmp_path):
    reports_source = StreamInputFolder(spark, tmp_path / "reports", REPORTS_SCHEMA)
    calls_source = StreamInputFolder(
        spark, tmp_path / "calls", SCHEMAS["model_replies"]
    )

    def run_jobs_and_count_rows():
        current_reports_df = intake.keep_current_reports(
            reports_source.stream, str(tmp_path / "jobs/current")
        )
        latencies_df = intake.track_reply_waits(
            reports_source.stream, calls_source.stream, str(tmp_path / "jobs/waits")
        )
        rows_written = sum(
            pq.read_metadata(file).num_rows
            for file in tmp_path.glob("jobs/*/*/lotes-*/*.parquet")
        )
        return current_reports_df.count(), latencies_df.count(), rows_written

    reports_source.deliver(*((str(visit_id), "x", NOON) for visit_id in range(5000)))
    assert run_jobs_and_count_rows() == (5000, 5000, 3 * 5000)
    reports_source.deliver(("novo", "x", NOON))
    assert run_jobs_and_count_rows() == (5001, 5001, 3 * 5001)


def test_compaction_merges_small_segments_and_skips_large_segment(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merging, "FAN_IN", 3)

    def open_table():
        return merging.MergedTable(
            spark, str(tmp_path), spark.range(0).schema, lambda df: df.distinct()
        )

    open_table().add(spark.range(50_000), 0)
    for batch_id in [1, 2, 3, 3, 4]:
        open_table().add(spark.range(-batch_id, 1), batch_id)

    assert {Path(file).parent.name for file in open_table().changes().inputFiles()} == {
        "lotes-0-0",
        "lotes-1-3",
        "lotes-4-4",
    }
    assert open_table().read().count() == 50_004


def test_skewed_visit_and_hour_key_is_spread_across_partitions(spark):
    events_df = spark.range(7200).selectExpr(
        "'a' AS cd_atendimento",
        "id * 500000 AS instante",
        "if(id % 2 = 1, id, NULL) AS id_chamada",
        "0L AS hora",
    )
    large_input_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with unless_set(spark, large_input_conf):
        latencies = (
            intake.compute_reply_latencies(events_df)
            .withColumn("task", F.spark_partition_id())
            .collect()
        )

    assert sorted((row["chamadas"], row["espera_s"]) for row in latencies) == [
        (n, 0.5) for n in range(1, 3601)
    ]
    assert max(Counter(row["task"] for row in latencies).values()) < len(latencies) / 3


def test_batch_size_changes_only_the_number_of_batches(spark, small):
    small_batches_df, large_batches_df = (
        streams.chunked_run(spark, small.path, size) for size in (12, 1000)
    )

    batch_sizes = [
        [count for _, count in df.groupBy("dt_processamento").count().collect()]
        for df in (small_batches_df, large_batches_df)
    ]
    assert max(batch_sizes[0]) <= 12 < max(batch_sizes[1]) and len(
        batch_sizes[0]
    ) > len(batch_sizes[1])
    assert_same_rows(
        *(
            collect_dicts(df.drop("dt_processamento"))
            for df in (small_batches_df, large_batches_df)
        )
    )


def test_smaller_batches_do_not_rescan_call_log(spark, endpoint, tmp_path, monkeypatch):
    categories = {f"{visit_id:03}": str(visit_id % 6) for visit_id in range(24)}
    reports_df = spark.createDataFrame(
        [(visit_id, "laudo", NOON) for visit_id in categories], REPORTS_SCHEMA
    )
    reports_df.coalesce(1).write.parquet(str(tmp_path / "reports.parquet"))
    monkeypatch.setattr(DataFolder, "endpoint", lambda _: endpoint)

    def count_log_rows_read(batch_rows):
        model, rows_read = make_counting_replay(spark, endpoint, categories)
        monkeypatch.setattr(DataFolder, "recorded_model", lambda _: model)
        results_df = streams.chunked_run(spark, str(tmp_path), batch_rows)
        assert sorted(results_df.select("cd_atendimento", "birads").collect()) == list(
            categories.items()
        )
        return rows_read.value

    assert count_log_rows_read(2) == count_log_rows_read(1000)


def test_restart_midway_through_input_file_does_not_repeat_saved_calls(
    spark, service, endpoint, table, tmp_path, monkeypatch
):
    source = StreamInputFolder(spark, tmp_path / "in", REPORTS_SCHEMA)
    source.deliver(*[("a", "1", NOON)] * 3, ("b", "2", None), ("c", "3", NOON))

    def run_job():
        settings = {
            "table": table,
            "model": service.model(),
            "endpoint": endpoint,
            "batch_rows": 2,
        }
        return structuring.structure_arrivals(
            source.stream, str(tmp_path / "job"), **settings
        )

    crash_after_call(monkeypatch, structuring, "append_results", run_job)
    assert service.texts() == list("11")
    results_df = run_job()

    assert sorted(row["cd_atendimento"] for row in results_df.collect()) == list(
        "aaabc"
    )
    assert [
        count
        for _, count in sorted(results_df.groupBy("dt_processamento").count().collect())
    ] == [2, 2, 1]
    assert service.texts() == list("11123")


def test_reply_latency_window_spans_midnight_with_inclusive_bounds(spark, tmp_path):
    reports_source = StreamInputFolder(spark, tmp_path / "reports", REPORTS_SCHEMA)
    calls_source = StreamInputFolder(
        spark, tmp_path / "calls", SCHEMAS["model_replies"]
    )
    received_at = NOON + timedelta(hours=11.5)
    hour = timedelta(hours=1)
    microsecond = timedelta.resolution

    def run_job():
        latencies_df = intake.track_reply_waits(
            reports_source.stream, calls_source.stream, str(tmp_path / "job")
        )
        return sorted(latencies_df.drop("dt_recebimento").collect())

    reports_source.deliver(
        ("a", "x", received_at), ("b", "x", received_at), ("c", "", received_at)
    )
    calls_source.deliver(
        make_call_row(1, received_at + hour),
        make_call_row(2, received_at + hour + microsecond),
        make_call_row(3, received_at - microsecond),
    )
    assert run_job() == [("a", 1, 3600.0), ("b", 0, None)]

    calls_source.deliver(
        make_call_row(1, received_at + hour),
        make_call_row(4, received_at),
        make_call_row(5, received_at + microsecond, "b"),
    )
    assert run_job() == [("a", 2, 0.0), ("b", 1, 1e-6)]
