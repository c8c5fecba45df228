"""Verify that results are unchanged when tasks fail after producing output and are retried."""

from random import Random
from uuid import uuid4

import pytest
from pyspark import TaskContext

from laudaria.llm.dedup.simhash import drop_near_duplicates
from laudaria.llm.quality.perplexity import evaluate_perplexity
from laudaria.llm.queries import packing_plan
from laudaria.llm.tables import BYTE_TOKENIZER, resolve_tokenizer_path
from laudaria.llm.tokens.store import read_token_store, write_token_store
from laudaria.plans.workspace import new_temp_path
from tests.llm.corpus import make_documents_df, generate_prose, collect_sorted_tuples


def perplexities(docs_df):
    return evaluate_perplexity(docs_df, docs_df)


def stored_ids(docs_df):
    store_path = new_temp_path(docs_df.sparkSession, "token-store")
    write_token_store(docs_df, store_path, resolve_tokenizer_path(BYTE_TOKENIZER))
    return read_token_store(docs_df.sparkSession, store_path)


def fail_first_attempt(func, marker_dir):
    """Wrap `func` so that the task for partition 0 fails at the end of its first attempt."""

    def wrapper(batches):
        yield from func(batches)
        task_context = TaskContext.get()
        if task_context.partitionId() == task_context.attemptNumber() == 0:
            (marker_dir / uuid4().hex).touch()
            raise OSError("The task is lost")

    return wrapper


@pytest.mark.parametrize(
    "operator", [perplexities, drop_near_duplicates, packing_plan, stored_ids]
)
def test_task_retries_are_idempotent(spark, operator, monkeypatch, tmp_path):
    rng = Random(3)
    texts = [generate_prose(rng, rng.randint(5, 900)) for _ in range(60)]
    docs_df = make_documents_df(spark, list(enumerate(texts + texts[:20]))).select(
        "doc_id", "text", "lang"
    )
    expected = collect_sorted_tuples(
        operator(docs_df.mapInArrow(lambda batches: batches, docs_df.schema)), "*"
    )

    original_map_in_arrow = type(docs_df).mapInArrow
    monkeypatch.setattr(
        type(docs_df),
        "mapInArrow",
        lambda df, func, schema: original_map_in_arrow(
            df, fail_first_attempt(func, tmp_path), schema
        ),
    )

    assert (
        collect_sorted_tuples(
            operator(docs_df.mapInArrow(lambda batches: batches, docs_df.schema)), "*"
        )
        == expected
    )
    assert any(tmp_path.iterdir())
