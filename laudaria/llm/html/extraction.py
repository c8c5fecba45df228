"""Remove boilerplate from web pages, keeping the blocks a decision tree classifies as main content."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.llm.html.blocks import BlockFeatures, extract_text_blocks
from laudaria.llm.html.decision_tree import DecisionTree, fit_decision_tree
from laudaria.llm.html.examples import generate_example_pages
from laudaria.llm.support.tasks import add_columns_from_text

MAX_TRAINING_BLOCKS = 100_000
MAX_DEPTH = 8
MIN_LEAF_SIZE = 5


def label_blocks(pages: DataFrame) -> DataFrame:
    """Build a training set from (html, main_blocks) pages, with `features` and `is_main` per block.

    `is_main` is true if the block's text appears in `main_blocks`. A null list is treated as empty.
    """

    def parse_pages(texts: pa.Array) -> dict:
        arrow_type = pa.list_(
            pa.struct([("text", pa.string()), ("features", pa.list_(pa.float64()))])
        )
        blocks = [
            [
                (text, list(map(float, features)))
                for text, features in extract_text_blocks(page)
            ]
            for page in texts.to_pylist()
        ]
        return {"blocks": pa.array(blocks, arrow_type)}

    schema = "blocks array<struct<text: string, features: array<double>>>"
    blocks = add_columns_from_text(
        pages.select("html", "main_blocks"), "html", parse_pages, schema
    )
    is_main = F.array_contains("main_blocks", F.col("text")).eqNullSafe(True)
    return blocks.select("main_blocks", F.inline("blocks")).select(
        "features", is_main.alias("is_main")
    )


def fit_block_classifier(
    blocks: DataFrame,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    max_depth: int = MAX_DEPTH,
    min_leaf: int = MIN_LEAF_SIZE,
) -> DecisionTree:
    """Fit a decision tree on at most `max_blocks` rows from `label_blocks`, sampled by hash.

    With no training rows, the resulting tree keeps every block.
    """
    sample = (
        blocks.select("features", "is_main")
        .orderBy(F.xxhash64("features", "is_main"))
        .limit(max_blocks)
    )
    table = sample.toArrow()
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(BlockFeatures._fields))
    )
    return fit_decision_tree(
        feature_matrix, table["is_main"].to_numpy().astype(bool), max_depth, min_leaf
    )


def default_block_classifier(spark: SparkSession) -> DecisionTree:
    """Train a block classifier on the library's built-in example pages."""
    html, main_blocks = zip(*generate_example_pages())
    pages = spark.createDataFrame(pa.table({"html": html, "main_blocks": main_blocks}))
    return fit_block_classifier(label_blocks(pages))


def extract_main_text(pages: DataFrame, classifier: DecisionTree) -> DataFrame:
    """Extract the main text of each (page_id, url, html) row, without truncation or a shuffle.

    Returns page_id, url, `text` (the kept blocks in page order, joined by a space), `n_blocks` and
    `n_kept`. `text` is empty if the page is null, empty or has no kept blocks. Malformed markup is
    parsed on a best-effort basis, and duplicate rows are preserved.
    Extra columns are ignored regardless of name, and empty input returns an empty result.
    """

    def extract_batch(texts: pa.Array) -> dict:
        page_blocks = [extract_text_blocks(page) for page in texts.to_pylist()]
        feature_matrix = np.array(
            [features for blocks in page_blocks for _, features in blocks], float
        ).reshape(-1, len(BlockFeatures._fields))
        predictions = iter(classifier.predict(feature_matrix).tolist())
        main_blocks = [
            [text for text, _ in blocks if next(predictions)] for blocks in page_blocks
        ]
        return {
            "text": list(map(" ".join, main_blocks)),
            "n_blocks": list(map(len, page_blocks)),
            "n_kept": list(map(len, main_blocks)),
        }

    schema = "text string, n_blocks long, n_kept long"
    return add_columns_from_text(
        pages.select("page_id", "url", "html"), "html", extract_batch, schema
    ).drop("html")
