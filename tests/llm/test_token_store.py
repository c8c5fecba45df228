import io
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from laudaria.llm import queries
from laudaria.llm.tables import BYTE_TOKENIZER, resolve_tokenizer_path
from laudaria.llm.tokens import simple8b
from laudaria.llm.tokens.shard_file import ShardReader, ShardWriter
from laudaria.llm.tokens.store import read_token_store, write_token_store
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.llm.test_token_counts import reference_token_ids

UINT64_VALUES = st.integers(0, 64).flatmap(
    lambda bits: st.integers(0, 2**bits - 1) | st.just(2**bits - 1)
)
RUNS = st.lists(
    st.tuples(UINT64_VALUES, st.sampled_from([1, 1, 2, 7, 130, 250])), max_size=12
)


@settings(max_examples=200, deadline=None)
@given(RUNS, st.sampled_from([5, 64, 1024]))
def test_blocks_decode_independently(runs, block_size):
    values = np.array(
        [value for value, run_length in runs for _ in range(run_length)], np.uint64
    )
    words, offsets = simple8b.encode(values, block_size)
    assert simple8b.decode(words).tolist() == values.tolist()
    for index, (start, stop) in list(enumerate(zip(offsets, offsets[1:])))[::7]:
        assert (
            simple8b.decode(words[start:stop]).tolist()
            == values[index * block_size :][:block_size].tolist()
        )


@pytest.mark.parametrize("selector", range(16))
def test_full_word_uses_densest_selector(selector):
    values = np.full(
        simple8b.COUNTS[selector], 2 ** simple8b.WIDTHS[selector] - 1, np.uint64
    )
    assert (simple8b.encode(values)[0] >> 60).tolist() == [selector]


def test_word_layout_and_escape():
    words, _ = simple8b.encode(np.array([1, 2, 3, 30_000, 2**63 + 5], np.uint64))
    assert words.tolist() == [
        12 << 60 | 30_000 << 45 | 3 << 30 | 2 << 15 | 1,
        8,
        15 << 60 | 5,
    ]


def test_shard_reader_reads_any_range_and_rejects_truncated_file():
    ids = np.random.default_rng(0).integers(0, 2**32, 5000, np.uint32)
    stream = io.BytesIO()
    writer = ShardWriter(stream)
    writer.add(pa.array([None, -3]), ids[:1500], np.array([0, 1, 1500]))
    writer.add(pa.array([8]), ids[1500:], np.array([0, 3500]))
    writer.finish()
    reader = ShardReader(pa.BufferReader(stream.getvalue()))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [None, -3, 8],
        [0, 1, 1500, 5000],
    )
    for start, stop in [
        (0, 5000),
        (1023, 1025),
        (1499, 1501),
        (1500, 2524),
        (4999, 5000),
    ]:
        assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError):
        ShardReader(pa.BufferReader(stream.getvalue()[:-8]))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    store_dir = str(tmp_path / "a store")
    write_token_store(
        make_documents_df(spark, make_edge_case_rows()),
        store_dir,
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    (tmp_path / "a store/shards/left-by-a-lost-executor.s8b").write_bytes(b"cut off")
    rows = sorted(
        read_token_store(spark, store_dir).collect(), key=lambda row: row.start
    )
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]
    assert sort_rows(actual) == sort_rows(
        (doc_id, [*reference_token_ids(BYTE_TOKENIZER, text), 0])
        for doc_id, text in make_edge_case_rows()
    )
    assert [row.doc_id for row in rows] == [None] * 3 + sorted(
        doc_id for doc_id, _ in make_edge_case_rows() if doc_id is not None
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    with pytest.raises(AnalysisException):
        write_token_store(
            make_documents_df(spark, []),
            store_dir,
            resolve_tokenizer_path(BYTE_TOKENIZER),
        )


def test_task_rolls_over_to_new_shard_files(spark, tmp_path):
    docs_df = make_documents_df(spark, [(doc_id, "a b c") for doc_id in range(25_000)])
    write_token_store(
        docs_df, str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), file_tokens=1
    )
    assert len(list(tmp_path.glob("shards/*"))) >= 3
    assert (
        read_token_store(spark, str(tmp_path)).filter("start = 4 * doc_id").count()
        == 25_000
    )


def test_empty_table(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_stored_tokens_query_matches_reference_on_sample(
    spark, sample_dir, sample_rows
):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = np.array([*reference_token_ids(BYTE_TOKENIZER, text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    actual = collect_sorted_tuples(
        queries.stored_tokens(spark, sample_dir),
        "doc_id",
        "start",
        "n_tokens",
        "ids_crc32",
    )
    assert actual == sort_rows(expected)
