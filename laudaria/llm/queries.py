"""Predefined `(spark, data_dir)` queries that run each corpus operator on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laudaria.llm.decontamination.passages import find_passages
from laudaria.llm.dedup.simhash import near_duplicate_groups
from laudaria.llm.html.extraction import default_block_classifier, extract_main_text
from laudaria.llm.language_id import fit_language_centroids, identify_languages
from laudaria.llm.quality.perplexity import evaluate_perplexity
from laudaria.llm.quality.rules import evaluate_rules
from laudaria.llm.tables import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
    filter_trusted_documents,
)
from laudaria.llm.tokens.counting import count_tokens
from laudaria.llm.tokens.encoding import tokenize_documents
from laudaria.llm.tokens.packing import SEQUENCE_TOKENS, pack_best_fit
from laudaria.llm.tokens.store import read_token_store, write_token_store
from laudaria.plans.workspace import new_temp_path


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads, comments and markup."""
    extracted_df = extract_main_text(
        read_table(spark, data_dir, "pages"), default_block_classifier(spark)
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted_df.select("page_id", "url", "text", n_chars, "n_blocks", "n_kept")


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    matches_df = find_passages(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language by nearest centroid. One third (`held_out`) is excluded from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions_df = identify_languages(
        docs_df, fit_language_centroids(docs_df.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the training sequence length."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    over_limit = (F.col("n_tokens") > SEQUENCE_TOKENS).alias("over_limit")
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole", "n_merged"
    )


def packing_plan(docs_df: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids."""
    pieces_df = tokenize_documents(
        docs_df, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_TOKENS
    )
    return pack_best_fit(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `packing_plan` for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate group."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and filter decision, using a model trained on the trusted documents."""
    docs_df = read_table(spark, data_dir, "documents")
    trusted_df = filter_trusted_documents(
        docs_df, read_table(spark, data_dir, "labels")
    )
    return evaluate_perplexity(docs_df, trusted_df).drop("row_hash")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store in the shared folder, then read it back with token id checksums."""
    store_path = new_temp_path(spark, "token-store")
    write_token_store(
        read_table(spark, data_dir, "documents"),
        store_path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return (
        read_token_store(spark, store_path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, quality probability and filter decision."""
    evaluated_df = evaluate_rules(read_table(spark, data_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )
