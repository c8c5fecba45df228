"""Tests for the CLI. The CSV export used here is synthetic."""

from pathlib import Path

import pytest

from laudaria.cli import main


@pytest.fixture
def job(small, table, tmp_path):
    csv_path = tmp_path / "exports" / "a.csv"
    csv_path.parent.mkdir()
    csv_path.write_text(
        'CD_ATENDIMENTO,DS_LAUDO_MEDICO\n007,"Conclusão:\nBI-RADS 4"\n008,\n', "utf-8"
    )
    return ["--csv", str(csv_path.parent), "--data", small.path, "--table", table]


def test_structure_report_check_and_export(spark, job, table, tmp_path, capsys):
    main(["structure-offline", *job])
    main(["report", "--table", table])
    main(["export-review", "--table", table, "--folder", str(tmp_path)])
    with pytest.raises(SystemExit, match="1"):
        main(["check", "--table", table])

    stdout = capsys.readouterr().out
    assert (
        "Laudo vazio" in stdout
        and "2 rows exported" in stdout
        and "aprovado: False" in stdout
    )
    assert spark.table(f"{table}_suspeitos").first()["cd_atendimento"] == "007"


def test_model_jobs_require_service_url_or_replay(spark, job, table, tmp_path):
    with pytest.raises(SystemExit, match="spark.laudaria.model.url"):
        main(["structure", *job])

    main(["structure", *job, "--replay", "--share-calls"])
    main(["structure-new", *job, "--replay", "--folder", str(tmp_path / "progress")])
    main(["reprocess", *job[2:], "--replay", "--model", "modelo-rapido"])

    assert [row["modelo_llm"] for row in spark.table(table).collect()] == [
        "modelo-rapido"
    ] * 4


def test_structure_runs_with_only_template_and_prompt_files(
    spark, job, table, service, tmp_path, monkeypatch
):
    monkeypatch.setattr("laudaria.cli.configured_service", lambda _: service.model())
    template_path = tmp_path / "modelo.json"
    prompt_path = tmp_path / "pedido.txt"
    template_path.write_text('{"nota": "int|null"}')
    prompt_path.write_text("Faça assim.", "utf-8")

    file_args = ["--template", str(template_path), "--instructions", str(prompt_path)]
    main(["structure", *job[:2], "--table", table, "--model", "novo", *file_args])

    (request,) = service.requests()
    assert request["model"] == "novo" and request["messages"][1]["content"].startswith(
        "Faça assim."
    )
    errors = (
        spark.table(table).filter("processamento_sucesso").first()["erros_validacao"]
    )
    assert ("nota", "tipo") in errors


def test_query_writes_its_result(spark, small, tmp_path):
    main(
        ["query", "run_stats", "--data", small.path, "--output", str(tmp_path / "out")]
    )
    total = spark.read.parquet(str(tmp_path / "out")).first()["total_laudos"]
    assert total == small.table("processed_reports").count()


def test_retrying_falls_back_to_the_next_model(spark, job, table, service, monkeypatch):
    monkeypatch.setattr("laudaria.cli.configured_service", lambda _: service.model())
    Path(job[1], "a.csv").write_text(
        "cd_atendimento,ds_laudo_medico\n1,falha em modelo-grande\n"
    )

    main(["structure-retrying", *job, "--attempts", "1", "--fallback", "modelo-rapido"])

    assert spark.table(table).select(
        "tentativas", "modelo_llm", "birads"
    ).collect() == [(2, "modelo-rapido", "2")]


def test_large_file_pipeline_end_to_end(spark, job, table, capsys):
    main(
        ["structure-large", *job, "--replay", "--batch-size", "1", "--max-batches", "1"]
    )
    main(["recover", "--table", table])
    main(["mend", *job[2:], "--into", f"{table}_corrigidos"])
    main(["close-review", *job[2:], "--into", f"{table}_final"])

    assert "0 valid, 0 set aside" in capsys.readouterr().out
    assert spark.table(f"{table}_final").select(
        "cd_atendimento", "situacao"
    ).collect() == [("007", "pendente")]
