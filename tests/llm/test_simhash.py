from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64

from laudaria.llm import queries
from laudaria.llm.dedup.bit_planes import find_close_pairs
from laudaria.llm.dedup.components import connected_components
from laudaria.llm.dedup.simhash import (
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
    build_table_masks,
)
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_prose,
    collect_sorted_tuples,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64(shingle, seed=42).intdigest() for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(fingerprints, radius):
    """Return, for each fingerprint, the set of indices in its connected component."""
    fingerprints = np.array(fingerprints, np.uint64)
    components = [{i} for i in range(len(fingerprints))]
    for left, right in np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ):
        if components[left] is not components[right]:
            components[left] |= components[right]
            for member in components[right]:
                components[member] = components[left]
    return components


def reference_groups(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    for (doc_id, _), doc_fingerprint, component in zip(
        rows, fingerprints, reference_connected_components(fingerprints, 3)
    ):
        yield doc_id, f"{doc_fingerprint:016x}", min(
            {rows[member][0] for member in component} - {None}, default=None
        )


def generate_fingerprint_chains(rng, count):
    """Generate distinct fingerprints that form chains with small Hamming distances between neighbors."""
    fingerprints = [rng.getrandbits(64) for _ in range(5)]
    while len(set(fingerprints)) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        )
    return list(set(fingerprints))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 12])
def test_bit_sliced_comparison_matches_brute_force(radius):
    fingerprints = np.array(
        generate_fingerprint_chains(Random(radius), 200) * 2, np.uint64
    )
    bucket_ends = np.repeat([1, 64, 65, 400], [1, 63, 1, 335])
    actual = [
        pair
        for left, right in find_close_pairs(fingerprints, bucket_ends, radius)
        for pair in zip(left, right)
    ]
    close_pairs = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    )
    assert sorted(actual) == [
        (left, right) for left, right in close_pairs if left < right < bucket_ends[left]
    ]


@pytest.mark.parametrize("count", [0, 10**8, 10**11])
def test_close_fingerprints_share_bucket_at_any_corpus_size(count):
    rng = Random(0)
    masks = build_table_masks(3, count)
    assert count >> min(mask.bit_count() for mask in masks) < 2000
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.parametrize("part_rows", [4096, 20])
def test_splitting_large_buckets_preserves_connected_components(spark, part_rows):
    fingerprints = generate_fingerprint_chains(Random(2), 600)
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64)
    edges_df = link_fingerprints(
        spark.createDataFrame(pa.table({"fingerprint": signed_fingerprints})),
        3,
        part_rows,
    )
    roots = [
        signed_fingerprints[list(component)].min()
        for component in reference_connected_components(fingerprints, 3)
    ]
    assert dict(connected_components(edges_df).collect()) == {
        node: root for node, root in zip(signed_fingerprints, roots) if node != root
    }


def test_long_chain_converges_to_single_root(spark):
    edges_df = spark.range(64).select(
        F.col("id").alias("a"), (F.col("id") + 1).alias("b")
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 65), 0
    )


def test_bit_counters_do_not_overflow_on_long_text():
    assert fingerprint(b"again " * 140_000) == reference_fingerprint(
        "again again again"
    )


def test_edge_cases_match_brute_force(spark):
    groups_df = near_duplicate_groups(make_documents_df(spark, make_edge_case_rows()))
    actual = collect_sorted_tuples(
        groups_df, "doc_id", F.format_string("%016x", "fingerprint"), "component_id"
    )
    assert actual == sort_rows(reference_groups(make_edge_case_rows()))


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (
        generate_prose(Random(seed), 4000) for seed in range(4)
    )
    expected_rows = [(1, text_a), (5, text_b), (5, text_c), (None, text_d), (8, None)]
    duplicate_rows = [
        (2, text_a + " extra"),
        (3, text_a.upper()),
        (None, text_a),
        (5, text_b),
        (None, text_d),
        (9, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(
            spark,
            expected_rows + duplicate_rows + [(10 + i, text_c) for i in range(40)],
        )
    )
    assert collect_sorted_tuples(deduplicated_df, "*") == collect_sorted_tuples(
        make_documents_df(spark, expected_rows), "*"
    )


def test_empty_table(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference_on_sample(
    spark, sample_dir, sample_rows
):
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, sample_dir), "*"
    ) == sort_rows(reference_groups(sample_rows))
