from random import Random

import pyarrow.parquet as pq

import corpus_pipeline
from laudaria.llm.support import rows as row_support
from laudaria.llm.support.rows import filter_by_keys, row_hash, save
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_tuples,
)
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_packing import count_valid_sequences, expected_pieces
from tests.llm.test_simhash import reference_connected_components, reference_fingerprint
from tests.support.compare import stored


def test_each_stage_processes_previous_stage_output(spark, sample_dir, sample_quality):
    input_rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in stored(sample_dir, "documents")
    ]
    benchmark_items = [
        (row["item_id"], row["text"]) for row in stored(sample_dir, "benchmark")
    ]
    # Synthetic gibberish with well-formed sentences, so only the language model can reject it.
    rng = Random(0)
    gibberish = " ".join(
        "".join(rng.choices("qxzvjk", k=5)) + "." * (n % 12 == 0) for n in range(300)
    )
    docs_df = make_documents_df(
        spark,
        [*input_rows, *make_edge_case_rows(), (5000, f"the of and to in {gibberish}")],
    )

    stage_outputs = {}
    for stage_name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = save(stage(spark, docs_df, sample_dir), stage_name)
        assert result_df.dtypes == docs_df.dtypes
        docs_df, stage_outputs[stage_name] = result_df, collect_sorted_tuples(
            result_df, "doc_id", "text"
        )
    rule_passed_ids, perplexity_passed_ids, deduplicated_ids, decontaminated_ids = (
        {doc_id for doc_id, _ in rows} for rows in stage_outputs.values()
    )

    high_quality_ids = {
        doc_id
        for doc_id, text, _ in input_rows
        if sample_quality.get(doc_id) == 1 and len(text.split()) >= 50
    }
    assert high_quality_ids <= rule_passed_ids and not any(
        sample_quality.get(doc_id) == 0 for doc_id in rule_passed_ids
    )
    assert 5000 in rule_passed_ids - perplexity_passed_ids
    assert len(
        (rule_passed_ids - perplexity_passed_ids)
        & {doc_id for doc_id, _, _ in input_rows}
    ) <= 0.01 * len(rule_passed_ids)
    components = reference_connected_components(
        [
            reference_fingerprint(text)
            for _, text in stage_outputs["quality_classifier"]
        ],
        3,
    )
    assert (
        len(stage_outputs["near_dedup"])
        == len(set(map(frozenset, components)))
        < len(stage_outputs["quality_classifier"])
    )
    contaminated_ids = {
        doc_id
        for doc_id, _, hit, _ in brute_force_contamination(
            stage_outputs["near_dedup"], benchmark_items
        )
        if hit
    }
    assert (
        contaminated_ids
        and {
            doc_id
            for doc_id, _ in set(stage_outputs["near_dedup"])
            - set(stage_outputs["decontamination"])
        }
        == contaminated_ids
    )
    assert decontaminated_ids <= deduplicated_ids and not any(
        hit
        for _, _, hit, _ in brute_force_contamination(
            stage_outputs["decontamination"], benchmark_items
        )
    )

    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, sample_dir).collect()
    assert sort_rows(tuple(row)[:5] for row in pieces) == sort_rows(
        expected_pieces(stage_outputs["decontamination"], 2048)
    )
    assert (
        count_valid_sequences(pieces, 2048)
        <= 1.02 * sum(row.length for row in pieces) / 2048
    )


def test_empty_tables(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table_name}.parquet").empty_table(),
            tmp_path / f"{table_name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_filter_by_keys_above_broadcast_threshold(spark, monkeypatch):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    keys_df = save(
        docs_df.filter("text IS NULL OR length(text) > 400").select(
            "doc_id", row_hash()
        ),
        "keys",
    )
    monkeypatch.setattr(row_support, "BROADCAST_ROWS", 0)
    assert collect_sorted_tuples(
        filter_by_keys(docs_df, keys_df, "anti"), "*"
    ) == collect_sorted_tuples(docs_df.filter("length(text) <= 400"), "*")
