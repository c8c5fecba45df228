"""Test doubles for the model service. All reports and replies are synthetic."""

import json
import time
import uuid
from dataclasses import dataclass
from functools import partial
from pathlib import Path

from laudaria.models.hosted import HostedModel
from laudaria.models.recorded import RecordedModel
from laudaria.sources.tables import SCHEMAS


def make_reports_df(spark, *texts):
    rows = [(f"{index:03}", text) for index, text in enumerate(texts)]
    return spark.createDataFrame(rows, "cd_atendimento string, ds_laudo_medico string")


def make_document_json(category):
    assessment = {"categoria_birads": category, "confianca": 0.9}
    return json.dumps(
        {"categorias_diagnosticas_conclusao_laudo": assessment, "nota": "avaliação"}
    )


def make_counting_replay(spark, endpoint, categories_by_visit):
    """Return a model that replays each visit's category and an accumulator counting call log rows read."""
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    rows = [
        (
            call_id,
            visit_id,
            endpoint.modelo,
            None,
            1.0,
            make_document_json(category),
            None,
            None,
        )
        for call_id, (visit_id, category) in enumerate(categories_by_visit.items())
    ]
    calls_df = spark.createDataFrame(rows, SCHEMAS["model_replies"])
    return RecordedModel(calls_df.mapInArrow(count_rows, calls_df.schema)), rows_read


def _handle_fake_request(log_dir, outage, **request):
    """Log the request and choose a reply based on the report text.

    A digit returns a document with that category, and "prosa" returns a non-JSON reply. If `outage`
    is set, "falha" times out for every model and "falha em <model>" only for the named model.
    """
    text = request["messages"][1]["content"].split("\n\n")[-3]
    entry = json.dumps(request | {"text": text, "time": time.time()})
    (log_dir / f"{uuid.uuid4().hex}.json").write_text(entry)
    if outage and text in ("falha", f"falha em {request['model']}"):
        raise TimeoutError("tempo esgotado")
    return (
        "Não sei."
        if text == "prosa"
        else make_document_json(text if text.isdigit() else "2")
    )


@dataclass
class FakeService:
    """Fake model service that runs in the Python workers and logs every request to disk."""

    log: Path

    def model(self, outage=True, **options):
        client = partial(_handle_fake_request, self.log, outage)
        return HostedModel(lambda: client, **{"tasks": 2} | options)

    def requests(self):
        return [json.loads(path.read_text()) for path in self.log.iterdir()]

    def texts(self):
        return sorted(request["text"] for request in self.requests())
