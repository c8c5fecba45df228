"""Prepare a corpus for training: filter it, deduplicate it, remove benchmark passages and pack it.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from laudaria.llm.decontamination.passages import remove_passages
from laudaria.llm.dedup.simhash import drop_near_duplicates
from laudaria.llm.quality.perplexity import filter_by_perplexity
from laudaria.llm.quality.rules import filter_by_rules
from laudaria.llm.queries import packing_plan
from laudaria.llm.support.rows import save
from laudaria.llm.tables import read_table, filter_trusted_documents
from laudaria.session import get_or_create_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, null and empty texts, and those that fail the weighted quality rules.

    Duplicate rows are kept or dropped together.
    """
    return filter_by_rules(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by perplexity against the documents labelled good, and drop texts with no words.

    Duplicate rows are kept or dropped together. Languages with no trusted text are kept.
    """
    return filter_by_perplexity(
        docs, filter_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest doc_id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts. Clean rows, including nulls and duplicates, are unchanged."""
    return remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a training sequence. A null text yields only the end token."""
    return packing_plan(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, saving each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packing plan")
    args = parser.parse_args()
    run(get_or_create_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
