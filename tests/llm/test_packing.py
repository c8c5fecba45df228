import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from laudaria.llm import queries
from laudaria.llm.tables import WORD_TOKENIZER, resolve_tokenizer_path
from laudaria.llm.tokens import packing
from laudaria.llm.tokens.encoding import tokenize_documents
from laudaria.llm.tokens.packing import assemble_sequences, pack_best_fit
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows
from tests.llm.test_token_counts import reference_token_ids


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = np.array([*reference_token_ids(WORD_TOKENIZER, text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            piece = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece), zlib.crc32(piece.tobytes())


def count_valid_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def sequential_best_fit(lengths, capacity):
    gaps = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length)
    return len(gaps)


def pack_lengths(spark, lengths, capacity):
    columns = {
        "length": pa.array(lengths, pa.int64()),
        "offset": ["old"] * len(lengths),
        "size": lengths,
    }
    return pack_best_fit(
        spark.createDataFrame(pa.table(columns)).repartition(3), capacity
    ).collect()


def test_random_lengths_pack_as_tightly_as_sequential_best_fit(spark):
    rng = Random(3)
    lengths = [int(rng.lognormvariate(4.2, 0.9)) % 256 + 1 for _ in range(3000)] + [
        90
    ] * 1500
    rows = pack_lengths(spark, lengths, 256)
    assert sorted(row.size for row in rows) == sorted(lengths)
    assert count_valid_sequences(rows, 256) <= 1.01 * sequential_best_fit(lengths, 256)


def test_assigns_each_piece_to_smallest_fitting_gap(spark):
    sequence_by_length = {
        row.length: row.sequence_id
        for row in pack_lengths(spark, [90, 80, 70, 60, 29, 28, 9], 100)
    }
    assert [sequence_by_length[29], sequence_by_length[28], sequence_by_length[9]] == [
        sequence_by_length[70],
        sequence_by_length[60],
        sequence_by_length[90],
    ]


def test_small_pieces_pack_in_few_iterations(spark, monkeypatch):
    sweep_calls, original_sweep = [], packing._sweep
    monkeypatch.setattr(
        packing, "_sweep", lambda *args: sweep_calls.append(1) or original_sweep(*args)
    )
    assert (
        count_valid_sequences(pack_lengths(spark, [1] * 5000 + [900], 2048), 2048) == 3
    )
    assert len(sweep_calls) == 2


def test_invalid_lengths_are_kept_with_null_offset(spark):
    rows = pack_lengths(spark, [None, 0, 11, 10], 10)
    assert {row.length: row.offset for row in rows} == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }


def test_packing_plan_matches_reference_on_edge_cases_and_sample(spark, sample_rows):
    input_rows = make_edge_case_rows() + sample_rows
    rows = queries.packing_plan(make_documents_df(spark, input_rows)).collect()
    assert sort_rows(tuple(row)[:5] for row in rows) == sort_rows(
        expected_pieces(input_rows, 2048)
    )
    assert (
        count_valid_sequences(rows, 2048)
        <= sequential_best_fit([row.length for row in rows], 2048) + 1
    )


def test_assemble_sequences_concatenates_token_ids(spark):
    pieces_df = tokenize_documents(
        make_documents_df(spark, [(1, "a b c d e"), (2, "f")]),
        resolve_tokenizer_path(WORD_TOKENIZER),
        8,
    )
    (sequence,) = assemble_sequences(pack_best_fit(pieces_df, 8)).collect()
    expected = [
        *reference_token_ids(WORD_TOKENIZER, "a b c d e"),
        0,
        *reference_token_ids(WORD_TOKENIZER, "f"),
        0,
    ]
    assert np.frombuffer(sequence.ids, "<u4").tolist() == expected
    assert (sequence.doc_ids, sequence.offsets) == ([1, 2], [0, 6])


def test_empty_table(spark):
    assert queries.packing_plan(make_documents_df(spark, [])).collect() == []


def test_rejects_zero_capacity(spark):
    with pytest.raises(ValueError):
        tokenize_documents(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), 0
        )
