"""Tests that physical plans scale to large inputs: shuffles, pushdown and skew handling."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from laudaria.operators import (
    distributions,
    extraction,
    lookups,
    review,
    safety,
    validation,
)
from laudaria.operators.fields import FIELD_NAMES, with_fields
from laudaria.operators.structuring import structure_reports
from laudaria.plans import skew
from laudaria.plans.evaluation import repartition_small_scan
from laudaria.plans.skew import (
    first_per_key,
    look_up,
    salted_lookup_join,
    with_exclusive_running_sum,
)
from laudaria.plans.workspace import materialize, get_shared_folder
from laudaria.queries.worklists import DEFAULT_DAY
from laudaria.session import unless_set
from laudaria.sources.result_table import save_results


@pytest.fixture
def results(small):
    return small.table("processed_reports")


def get_executed_plan(df, run=False):
    if run:
        df.collect()
    settings = {
        "spark.sql.maxMetadataStringLength": "2000",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with unless_set(df.sparkSession, settings):
        return df._jdf.queryExecution().executedPlan().toString()


def test_rule_based_structuring_has_no_shuffle_or_python_udf(
    small, vocabulary, template
):
    documents_df = extraction.structure_by_rules(
        small.table("report_backlog"), vocabulary, template
    )
    plan = get_executed_plan(documents_df.filter("birads = '4'"))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("translate(") == 2, "headings and bodies are each folded once"


def test_rules_avoid_interpreted_lambdas_and_per_topic_array_scans(
    small, vocabulary, template
):
    plan = get_executed_plan(
        extraction.structure_by_rules(
            small.table("report_backlog"), vocabulary, template
        )
    )
    generate_nodes = [node for node in plan.split("+- ") if "Generate " in node]
    assert generate_nodes and not any(
        "lambdafunction" in node for node in generate_nodes
    )
    assert "array_min(filter(_matches" not in plan


def test_filters_do_not_reparse_json(results, template, vocabulary):
    baseline_parse_count = get_executed_plan(with_fields(results, "birads")).count(
        "from_json("
    )
    for df in (
        review.get_suspicious_cases(results),
        review.filter_low_confidence(results),
        validation.find_template_violations(results, template),
        safety.find_missed_suspicious_cases(results, vocabulary),
    ):
        plan = get_executed_plan(df)
        assert (
            plan.count("from_json(") == baseline_parse_count and "Exchange" not in plan
        )


def test_filters_are_pushed_down_to_scan(results, small, endpoint):
    assert "EqualTo(cd_atendimento,7)" in get_executed_plan(
        lookups.get_visit_results(results, "7")
    )
    assert "LessThan(dt_processamento" in get_executed_plan(
        review.get_suspicious_cases_on_day(results, DEFAULT_DAY)
    )
    replay_df = structure_reports(
        small.table("reports"), small.recorded_model(), endpoint
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*\(modelo,modelo-grande\)", get_executed_plan(replay_df)
    )


def test_saved_table_queries_prune_document_column_and_partitions(
    spark, results, table
):
    save_results(with_fields(results.limit(5), *FIELD_NAMES), table)
    saved_df = spark.table(table)
    assert "laudo_estruturado" not in get_executed_plan(
        distributions.run_summary(saved_df)
    )
    day_plan = get_executed_plan(lookups.get_failures_on_day(saved_df, DEFAULT_DAY))
    assert re.search(r"PartitionFilters: \[[^\]]*dia_processamento", day_plan)


def test_distribution_scans_table_once(spark, results):
    rows_scanned = spark.sparkContext.accumulator(0)

    @F.udf("boolean", useArrow=False)
    def count_scanned_row(success):
        rows_scanned.add(1)
        return success

    instrumented_df = results.filter(count_scanned_row("processamento_sucesso"))
    distributions.birads_distribution(instrumented_df).collect()
    assert 0 < rows_scanned.value <= results.count()


def test_lookup_join_allows_aqe_to_split_hot_key(spark):
    key_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    skewed_df = spark.range(0, 30_000, numPartitions=8).select(
        key_col.alias("key"), F.rand(1).alias("value")
    )
    lookup_df = first_per_key(
        skewed_df.withColumnRenamed("value", "first"), ["key"], ["first"], ["first"]
    )
    low_threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with unless_set(spark, low_threshold_conf):
        assert "skew=true" in get_executed_plan(
            look_up(skewed_df, lookup_df, ["key"]), run=True
        )
        assert "skew=true" not in get_executed_plan(
            skewed_df.join(lookup_df, "key", "left"), run=True
        )


def test_salting_spreads_identical_rows_across_partitions(spark):
    key_col = F.when(F.col("id") % 3 > 0, F.col("id").cast("string"))
    skewed_df = spark.range(0, 4 * skew.HOT_KEY_ROWS, numPartitions=32).select(
        key_col.alias("key")
    )
    lookup_df = (
        skewed_df.distinct()
        .filter("key IS NULL OR key < '2'")
        .withColumn("found", F.lit(True))
    )
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with unless_set(spark, shuffle_join_conf):
        rows = (
            salted_lookup_join(skewed_df, lookup_df, ["key"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )

    assert Counter(row[:2] for row in rows) == Counter(
        look_up(skewed_df, lookup_df, ["key"]).collect()
    )
    hot_rows_per_task = Counter(row["task"] for row in rows if row["key"] is None)
    assert max(hot_rows_per_task.values()) < hot_rows_per_task.total() / 2


def test_keys_are_broadcast_only_below_size_limit(spark, monkeypatch):
    large_df = spark.range(100).selectExpr("string(id) AS key")
    assert (
        skew.prefilter_by_keys(large_df, large_df.filter("key < '2'"), "key").count()
        == 12
    )
    monkeypatch.setattr(skew, "BROADCAST_KEY_BYTES", 500)
    assert (
        skew.prefilter_by_keys(large_df, large_df.filter("key < '2'"), "key")
        is large_df
    )


def test_finds_frequent_values_in_long_tailed_data(spark):
    df = spark.range(0, 400_000, numPartitions=16)
    value_col = F.expr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END"
    )
    ((frequent_value, count),) = skew.find_frequent_values(
        df, value_col, 0.0075
    ).collect()
    assert frequent_value == -1 and abs(count - 4_000) <= 400_000 * 0.0075 / 5
    with unless_set(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            skew.find_frequent_values(df.filter("id < 0"), value_col, 0.0075).collect()
            == []
        )
        assert skew.find_frequent_values(
            df.filter("id < 1"), value_col, 0.0075
        ).collect() == [(-1, 1)]


def test_blockwise_running_sum_matches_window_sum(spark):
    df = spark.range(500).selectExpr(
        "id", "id % 2 AS key", "nullif(id % 7, 0) AS block"
    )
    block_order = F.desc_nulls_last("block")
    expected_total = F.sum("id").over(
        Window.partitionBy("key").orderBy(block_order, "id")
    ) - F.col("id")

    totals_df = with_exclusive_running_sum(
        df,
        "total",
        F.col("id"),
        keys=["key"],
        blocks={"block": block_order},
        order=["id"],
    )

    assert sorted(totals_df.collect()) == sorted(
        df.withColumn("total", expected_total).collect()
    )


def test_repartitions_only_inputs_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, numPartitions=parallelism)
    assert repartition_small_scan(partitioned_df) is partitioned_df
    assert (
        repartition_small_scan(partitioned_df.coalesce(1)).rdd.getNumPartitions()
        == parallelism
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
