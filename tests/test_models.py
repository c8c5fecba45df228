"""Tests for model calls. All reports, responses and the API token are synthetic."""

import io
import itertools
import json
import os
import time
from collections import Counter
from unittest import mock
from urllib.error import HTTPError

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from laudaria.jobs import retry
from laudaria.jobs.structure import structure_to_table
from laudaria.models.chat_client import TOKEN_ENV_VAR, ChatClient
from laudaria.models.hosted import RateLimitedCaller, HostedModel, configured_service
from laudaria.models.instructions import build_default_endpoint, to_template_notation
from laudaria.models.sharing import DeduplicatingModel
from laudaria.operators.quality import run_stats
from laudaria.operators.structuring import render_requests, structure_reports
from laudaria.session import unless_set
from laudaria.template import Field, Template
from tests.support.fakes import make_reports_df


def test_calls_model_once_per_non_blank_report_and_not_on_later_reads(
    spark, service, endpoint, table
):
    reports_df = make_reports_df(spark, "4", "4", None, " \n", "prosa", "falha")

    saved_df = structure_to_table(reports_df, table, service.model(), endpoint)

    rows = saved_df.orderBy("cd_atendimento").collect()
    assert [(row["birads"], row["erro_processamento"]) for row in rows] == [
        ("4", None),
        ("4", None),
        (None, "Laudo vazio"),
        (None, "Laudo vazio"),
        (None, "JSON não encontrado na resposta"),
        (None, "TimeoutError: tempo esgotado"),
    ]
    has_duration = [row["tempo_processamento_s"] is not None for row in rows]
    assert has_duration == [True, True, False, False, True, True]
    assert run_stats(saved_df).first()[:3] == (6, 2, 33.33)
    assert service.texts() == ["4", "4", "falha", "prosa"]


def test_worker_crash_does_not_drop_or_duplicate_rows(spark, endpoint, table):
    def connect():
        is_first_attempt = TaskContext.get().attemptNumber() == 0
        call_counter = itertools.count()
        return lambda **_: (
            os._exit(1) if is_first_attempt and next(call_counter) == 15 else "{}"
        )

    reports_df = make_reports_df(spark, *"x" * 40)
    with unless_set(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        saved_df = structure_to_table(
            reports_df, table, HostedModel(connect, tasks=2), endpoint
        )

    assert sorted(int(row["cd_atendimento"]) for row in saved_df.collect()) == list(
        range(40)
    )
    assert run_stats(saved_df).first()["sucessos"] == 40


def test_service_receives_rendered_request(spark, service, endpoint):
    reports_df = make_reports_df(spark, ' {0} "100%" \\ ')

    structure_reports(reports_df, service.model(), endpoint).collect()

    (request,), rendered = (
        service.requests(),
        render_requests(reports_df, endpoint).first(),
    )
    assert (request["model"], request["temperature"], request["max_tokens"]) == (
        "modelo-grande",
        0.1,
        4096,
    )
    assert request["text"] == ' {0} "100%" \\ '
    assert request["messages"] == [
        {"role": "system", "content": rendered["mensagem_sistema"]},
        {"role": "user", "content": rendered["mensagem_usuario"]},
    ]


def test_rate_limit_applies_across_tasks(spark, service, endpoint):
    model = service.model(requests_per_minute=600, tasks=3, threads=8)

    structure_reports(make_reports_df(spark, *"1" * 33), model, endpoint).collect()

    start_times = [request["time"] for request in service.requests()]
    assert len(start_times) == 33
    assert max(start_times) - min(start_times) >= (33 - model.tasks) / 10 - 0.2


def test_malformed_responses_fail_only_their_own_row(spark, endpoint):
    responses = {
        "half an emoji": '{"a": "\ud83d',
        "not text": 7,
        "nothing": None,
        "fine": "{}",
    }
    model = HostedModel(
        lambda: lambda messages, **_: responses[
            messages[1]["content"].split("\n\n")[-3]
        ],
        tasks=1,
    )

    results_df = structure_reports(make_reports_df(spark, *responses), model, endpoint)

    success_by_text = dict(
        results_df.select("ds_laudo_medico", "processamento_sucesso").collect()
    )
    assert success_by_text == {text: text == "fine" for text in responses}


def test_connection_error_fails_row_and_next_row_reconnects(spark, endpoint):
    attempts = []

    def connect():
        attempts.append(1)
        if len(attempts) <= 2:
            raise ConnectionError("sem rede")
        return lambda **_: "{}"

    results_df = structure_reports(
        make_reports_df(spark, *"xyz"),
        HostedModel(connect, tasks=1, threads=1),
        endpoint,
    )

    assert Counter(row["erro_processamento"] for row in results_df.collect()) == {
        "ConnectionError: sem rede": 2,
        None: 1,
    }


def test_task_retry_repeats_at_most_calls_per_task_requests(spark, service, endpoint):
    client = service.model().connect()

    def call_and_crash_once(**request):
        response = client(**request)
        if (
            "\n\n7\n\n" in request["messages"][1]["content"]
            and TaskContext.get().attemptNumber() == 0
        ):
            os._exit(1)
        return response

    model = HostedModel(
        lambda: call_and_crash_once, tasks=2, threads=1, calls_per_task=5
    )
    results_df = structure_reports(
        make_reports_df(spark, *map(str, range(40))).coalesce(1), model, endpoint
    )

    assert (
        results_df.filter("processamento_sucesso").count() == results_df.count() == 40
    )
    assert 40 < len(service.requests()) <= 45


def test_deduplicates_calls_for_identical_texts(spark, service, endpoint):
    reports_df = make_reports_df(spark, "1", "1", "1", "5", "")

    results_df = structure_reports(
        reports_df, DeduplicatingModel(service.model()), endpoint
    )

    rows = results_df.orderBy("cd_atendimento").collect()
    assert [row["birads"] for row in rows] == ["1", "1", "1", "5", None]
    assert json.loads(rows[2]["laudo_estruturado"])["cd_atendimento"] == "002"
    assert service.texts() == ["1", "5"]


def test_failed_deduplicated_call_is_retried_instead_of_failing_its_rows(
    spark, service, endpoint
):
    client = service.model().connect()
    log_dir = service.log

    def call_and_fail_once(**request):
        response = client(**request)
        if len(list(log_dir.iterdir())) == 1:
            raise TimeoutError
        return response

    model = DeduplicatingModel(HostedModel(lambda: call_and_fail_once, tasks=1))
    results_df = structure_reports(make_reports_df(spark, *"1" * 20), model, endpoint)

    assert [row["birads"] for row in results_df.collect()] == ["1"] * 20
    assert service.texts() == ["1", "1"]


def test_retries_only_reports_that_still_fail(spark, service, small):
    reports_df = make_reports_df(spark, "3", "falha em modelo-grande", "falha", None)
    endpoints = list(small.endpoints().values())

    results_df = retry.retry_with_fallback(
        reports_df, service.model(), endpoints[:2], attempts_each=2
    )

    columns = ("tentativas", "processamento_sucesso", "modelo_llm")
    assert results_df.orderBy("cd_atendimento").select(*columns).collect() == [
        (1, True, "modelo-grande"),
        (3, True, "modelo-rapido"),
        (4, False, "modelo-rapido"),
        (0, False, "modelo-grande"),
    ]
    assert service.texts() == ["3", *["falha"] * 4, *["falha em modelo-grande"] * 3]


def test_replay_spreads_hot_key_in_one_pass_and_skips_fallback_after_success(
    spark, small, monkeypatch
):
    calls_df = spark.range(1, 6001, numPartitions=8).selectExpr(
        "id AS id_chamada",
        "if(id = 6000, '001', '000') AS cd_atendimento",
        "if(id % 2 = 1, 'modelo-grande', 'modelo-rapido') AS modelo",
        "timestamp_millis(id) AS dt_chamada",
        "1d AS tempo_s",
        "if(id >= 4999, '{}', 'nada') AS resposta",
        "string(NULL) AS erro_tipo",
        "string(NULL) AS erro_mensagem",
    )
    judge_calls_spy = mock.Mock(wraps=retry.judge_calls)
    monkeypatch.setattr(retry, "judge_calls", judge_calls_spy)

    results_df = retry.replay_retries(
        make_reports_df(spark, "x", "y"), calls_df, list(small.endpoints().values())
    )

    assert sorted(results_df.select("tentativas", "sucesso").collect()) == [
        (1, True),
        (2500, True),
    ]
    first_pass_df, second_pass_df = (
        call.args[0] for call in judge_calls_spy.call_args_list
    )
    assert (
        first_pass_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 3000 / 4
    )
    assert second_pass_df.select("cd_atendimento").collect() == [("001",)]


def test_service_is_configured_from_spark_conf(spark):
    assert configured_service(spark) is None
    settings = {
        "url": "https://model.invalid/chat",
        "requestsPerMinute": "90",
        "tasks": "3",
    }
    with unless_set(
        spark, {f"spark.laudaria.model.{key}": value for key, value in settings.items()}
    ):
        model = configured_service(spark)
    assert (model.connect().url, model.requests_per_minute, model.tasks) == (
        settings["url"],
        90,
        3,
    )


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        HostedModel(dict, requests_per_minute=0)


REQUEST = {
    "mensagem_sistema": "s",
    "mensagem_usuario": "u",
    "modelo": "m",
    "temperatura": 0.1,
    "max_tokens": 5,
}


def mock_http_responses(monkeypatch, *statuses, headers=None):
    requests = []

    def urlopen(request, timeout):
        requests.append(request)
        request.sent = time.monotonic()
        if (status := statuses[len(requests) - 1]) != 200:
            raise HTTPError(request.full_url, status, "no", headers or {}, None)
        return io.BytesIO(b'{"choices": [{"message": {"content": "{}"}}]}')

    monkeypatch.setattr("urllib.request.urlopen", urlopen)
    return requests


def make_caller(**options):
    return RateLimitedCaller(
        HostedModel(
            lambda: ChatClient("https://model.invalid/chat"), tasks=1, **options
        )
    )


def test_caller_retries_busy_service_within_rate_limit(monkeypatch):
    requests = mock_http_responses(monkeypatch, 429, 503, 200)
    monkeypatch.setenv(TOKEN_ENV_VAR, "made-up")
    start_time = time.monotonic()

    result = make_caller(pauses=(0, 0), requests_per_minute=300)(REQUEST)

    assert result["resposta"] == "{}"
    assert requests[1].sent - start_time >= 0.2 and requests[2].sent - start_time >= 0.4
    assert (
        json.loads(requests[2].data).items() >= {"model": "m", "max_tokens": 5}.items()
    )
    assert requests[2].get_header("Authorization") == "Bearer made-up"


def test_caller_honors_retry_after_header(monkeypatch):
    requests = mock_http_responses(monkeypatch, 429, 200, headers={"Retry-After": "1"})
    make_caller(pauses=(0,))(REQUEST)
    assert requests[1].sent - requests[0].sent >= 1

    mock_http_responses(
        monkeypatch, 429, headers={"Retry-After": "Fri, 01 Jan 2100 00:00:00 GMT"}
    )
    assert make_caller()(REQUEST)["erro_tipo"] == "ServiceBusy"


@pytest.mark.parametrize(
    ("statuses", "error"), [((401,), "HTTPError"), ((429, 429), "ServiceBusy")]
)
def test_caller_stops_on_non_retryable_error_or_exhausted_retries(
    monkeypatch, statuses, error
):
    requests = mock_http_responses(monkeypatch, *statuses)
    assert make_caller(pauses=(0,))(REQUEST)["erro_tipo"] == error
    assert len(requests) == len(statuses)


def test_prompt_includes_full_template(template):
    notation = to_template_notation(template)
    assert Template.from_notation(notation) == template
    assert (
        json.dumps(notation, ensure_ascii=False)
        in build_default_endpoint("novo", template).instrucoes
    )


def test_parses_template_notation():
    notation = {
        "a": {"n": "int[1-12]|null", "tags": ["enum: x|y"]},
        "b": [{"k": "A|B", "notes": []}],
    }
    assert Template.from_notation(notation).fields == (
        Field("a", "object"),
        Field("a.n", "int", True, None, 1.0, 12.0),
        Field("a.tags", "string_array", valores=["x", "y"]),
        Field("b", "object_array"),
        Field("b[].k", "string", valores=["A", "B"]),
        Field("b[].notes", "string_array"),
    )
    with pytest.raises(ValueError, match="a.n"):
        Template.from_notation({"a": {"n": 3}})
