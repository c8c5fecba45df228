"""Tests for saving, appending and reprocessing results. All reports are synthetic."""

import json
from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from laudaria.jobs.deliver import build_closing_report, export_for_review, export_pairs
from laudaria.jobs.structure import append_run, reprocess_failures, structure_to_table
from laudaria.operators.lookups import get_failures_on_day
from laudaria.operators.structuring import structure_reports
from laudaria.sources import result_table
from tests.support.fakes import make_reports_df

MONDAY, TUESDAY, FRIDAY = (datetime(2025, 3, day, tzinfo=UTC) for day in (10, 11, 14))


class SimulatedCrash(Exception):
    pass


def collect_outcomes(results_df):
    day_col = F.dayofmonth(
        F.date_from_unix_date((F.unix_seconds("dt_processamento") / 86400).cast("int"))
    )
    return sorted(
        map(
            tuple,
            results_df.select(
                "ds_laudo_medico", day_col, "processamento_sucesso"
            ).collect(),
        )
    )


@pytest.fixture
def history(spark, service, endpoint, table):
    """Write two daily runs, each with a success and a transient failure; the first also has a permanent failure."""
    monday_df = make_reports_df(spark, "1", "falha", "prosa")
    tuesday_df = make_reports_df(spark, "5", "falha")
    append_run(monday_df, table, service.model(), endpoint, run_time=MONDAY)
    append_run(tuesday_df, table, service.model(), endpoint, run_time=TUESDAY)
    return table


REPROCESSED_OUTCOMES = [
    ("1", 10, True),
    ("5", 11, True),
    ("falha", 14, True),
    ("falha", 14, True),
    ("prosa", 14, False),
]


def test_save_overwrites_data_and_schema(spark, service, endpoint, table):
    spark.range(5).withColumn("antiga", F.lit(1)).write.saveAsTable(table)

    for _ in range(2):
        saved_df = structure_to_table(
            make_reports_df(spark, "1", "falha"), table, service.model(), endpoint
        )

    assert saved_df.count() == 2
    assert "antiga" not in saved_df.columns
    sql = (
        "SELECT cd_atendimento FROM IDENTIFIER(:results) WHERE confianca_media > :least"
    )
    assert result_table.query_results(spark, table, sql, least=0.85).collect() == [
        ("000",)
    ]


def test_failed_save_preserves_existing_table(spark, history):
    failing_df = spark.table(history).withColumn(
        "birads", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        result_table.save_results(failing_df, history)
    assert spark.table(history).count() == 5


def test_recovers_interrupted_overwrite_without_model_calls(
    spark, service, endpoint, history, monkeypatch
):
    def drop_table_and_crash(_, table, layout):
        spark.sql(f"DROP TABLE {table}")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(result_table, "_overwrite", drop_table_and_crash)
        structure_to_table(
            make_reports_df(spark, "3", "4"), history, service.model(), endpoint
        )
    calls_before = service.texts()

    result_table.recover_pending_writes(spark, history)

    assert sorted(row["birads"] for row in spark.table(history).collect()) == ["3", "4"]
    assert all(
        "dia_processamento=" in file for file in spark.table(history).inputFiles()
    )
    assert service.texts() == calls_before


def test_reserved_columns_match_columns_added_by_structuring(
    spark, small, endpoint, template
):
    reports_df = make_reports_df(spark, "1")
    output_cols = set(
        structure_reports(
            reports_df, small.recorded_model(), endpoint, template=template
        ).columns
    )
    assert output_cols - set(reports_df.columns) | {
        result_table.DAY_COLUMN,
        "tentativas",
    } == set(result_table.RESULT_COLUMNS)


def test_append_matches_columns_by_name(spark, service, endpoint, table):
    schema = "birads string, setor string, CD_ATENDIMENTO string"
    spark.createDataFrame([("2", "mama", "antigo")], schema).write.saveAsTable(table)

    saved_df = append_run(make_reports_df(spark, "4"), table, service.model(), endpoint)

    assert sorted(saved_df.collect()) == [("2", "mama", "antigo"), ("4", None, "000")]


def test_validated_table_rejects_unvalidated_rows(
    spark, service, endpoint, template, table
):
    reports_df = make_reports_df(spark, "4")
    structure_to_table(reports_df, table, service.model(), endpoint, template=template)
    with pytest.raises(ValueError, match="template"):
        append_run(reports_df, table, service.model(), endpoint)
    assert service.texts() == ["4"]


def test_reprocessing_retries_failures_without_rewriting_successes(
    spark, service, endpoint, history
):
    success_files = {
        path for path in spark.table(history).inputFiles() if "sucesso=true" in path
    }
    calls_before = service.texts()
    model = service.model(outage=False)

    saved_df = reprocess_failures(spark, history, model, endpoint, run_time=FRIDAY)

    assert collect_outcomes(saved_df) == REPROCESSED_OUTCOMES
    assert service.texts() == sorted([*calls_before, "falha", "falha", "prosa"])
    assert success_files and success_files <= set(saved_df.inputFiles())
    rerun_df = reprocess_failures(spark, history, model, endpoint, run_time=FRIDAY)
    assert collect_outcomes(rerun_df) == REPROCESSED_OUTCOMES


def test_reprocesses_single_day(spark, service, endpoint, history):
    day = date(2025, 3, 11)
    assert get_failures_on_day(spark.table(history), day).count() == 1
    # In dynamic mode, a plain overwrite would leave a stale failure partition once all of that day's rows succeed.
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        model = service.model(outage=False)
        saved_df = reprocess_failures(
            spark, history, model, endpoint, day=day, run_time=FRIDAY
        )
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")

    assert collect_outcomes(saved_df)[2:] == [
        ("falha", 10, False),
        ("falha", 14, True),
        ("prosa", 10, False),
    ]


@pytest.mark.parametrize(
    "written", ["nothing", "one success", "successes and half an overwrite"]
)
def test_crash_during_publish_loses_no_data(
    spark, service, endpoint, history, monkeypatch, written
):
    def crash_during_publish(*_, **__):
        recovered_df = spark.table(history + result_table.PENDING_SUFFIX).filter(
            "processamento_sucesso"
        )
        if written != "nothing":
            recovered_df.limit(1 if written == "one success" else 2).write.insertInto(
                history
            )
        if "overwrite" in written:
            spark.sql(
                f"TRUNCATE TABLE {history} PARTITION (processamento_sucesso = false)"
            )
        raise SimulatedCrash

    model = service.model(outage=False)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(result_table, "_publish", crash_during_publish)
        reprocess_failures(spark, history, model, endpoint, run_time=FRIDAY)

    saved_df = reprocess_failures(spark, history, model, endpoint, run_time=FRIDAY)

    assert collect_outcomes(saved_df) == REPROCESSED_OUTCOMES
    assert service.texts().count("falha") == 4
    assert not spark.catalog.tableExists(history + result_table.PENDING_SUFFIX)


def get_table_location(spark, table):
    return spark.table(table).inputFiles()[0].partition("/processamento_sucesso=")[0]


def test_append_does_not_commit_stale_task_output_from_killed_job(spark, history):
    successes_df = spark.table(history).filter("processamento_sucesso")
    stale_task_dir = f"{get_table_location(spark, history)}/_temporary/0/task_202503100000_0001_m_000000"
    successes_df.write.partitionBy(
        "processamento_sucesso", "dia_processamento"
    ).parquet(stale_task_dir)

    result_table.append_results(successes_df, history)

    assert spark.table(history).count() == 5 + 2


def test_rows_in_unregistered_partitions_count_as_stored(spark, history):
    run_df = (
        spark.table(history)
        .filter("birads = '5'")
        .withColumn("dt_processamento", F.lit(FRIDAY))
    )
    run_df = spark.createDataFrame(
        run_df.drop("processamento_sucesso", "dia_processamento").toArrow()
    )
    partition_path = "processamento_sucesso=true/dia_processamento=2025-03-14"
    run_df.write.parquet(f"{get_table_location(spark, history)}/{partition_path}")

    assert result_table.exclude_stored_rows(run_df.union(run_df), history).count() == 1


def test_reprocesses_unpartitioned_table(spark, service, endpoint, history):
    unpartitioned_table = f"{history}_plana"
    spark.table(history).write.saveAsTable(unpartitioned_table)
    saved_df = reprocess_failures(
        spark,
        unpartitioned_table,
        service.model(outage=False),
        endpoint,
        run_time=FRIDAY,
    )
    assert collect_outcomes(saved_df) == REPROCESSED_OUTCOMES


def test_closing_report_makes_no_model_calls(spark, service, history):
    report = build_closing_report(spark, history)

    assert report.totais.collect() == [(5, 2, 40.0, 2, 0)]
    assert [row["birads"] for row in report.suspeitos.collect()] == ["5"]
    assert (
        "erros",
        "TimeoutError: tempo esgotado",
        2,
        66.67,
    ) in report.resumo.collect()
    assert len(service.requests()) == 5


def test_review_export_overwrites_previous_export_and_keeps_other_files(
    spark, history, tmp_path
):
    (tmp_path / "leia-me.txt").write_text("meu")
    export_for_review(spark.table(history), str(tmp_path))

    exported_df = export_for_review(
        spark.table(history).filter("birads = '5'"), str(tmp_path)
    )

    assert exported_df.select("ds_laudo_medico", "suspeito", "com_erro").collect() == [
        ("5", True, False)
    ]
    assert (tmp_path / "leia-me.txt").exists()


def test_pairs_are_exported_with_nested_documents(
    spark, service, endpoint, tmp_path: Path
):
    export = export_pairs(
        spark, [("a", "4"), ("b", None)], str(tmp_path), service.model(), endpoint
    )

    jsonl = "".join(
        file.read_text("utf-8") for file in (tmp_path / "laudos").glob("part-*")
    )
    success, failure = sorted(
        map(json.loads, jsonl.splitlines()), key=lambda record: record["cd_atendimento"]
    )
    assert "avaliação" in jsonl
    assert set(success) == {"cd_atendimento", "sucesso", "laudo_estruturado", "tempo_s"}
    assert success["laudo_estruturado"]["cd_atendimento"] == "a"
    assert failure == {"cd_atendimento": "b", "sucesso": False, "erro": "Laudo vazio"}
    assert export.totais.collect() == [(2, 1, pytest.approx(success["tempo_s"]))]
