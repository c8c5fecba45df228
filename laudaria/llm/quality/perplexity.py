"""Filter out documents with high perplexity under a language model trained on trusted text.

Thresholds are per-language quantiles of the perplexity of held-out trusted documents. A quantile of
the corpus itself would reject a fixed fraction of it, no matter how clean it is.

Texts are assigned to folds by hash, and each fold is scored by a model trained on the other folds' trusted
texts. Every trusted text thus contributes to its language's quantile, and no model scores its own training data.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.llm.quality.kneser_ney import (
    SCORING_PASSES,
    score_perplexity,
    temporary_model,
)
from laudaria.llm.quality.vocabulary import count_words, tokenize_into_chunks
from laudaria.llm.support.rows import (
    broadcast_if_small,
    filter_by_keys,
    row_hash,
    save,
    temporary_copy,
)
from laudaria.plans.skew import look_up
from laudaria.session import unless_set

QUANTILE = 0.99

_NUM_FOLDS = 5
_BINS_PER_NAT = 1000
_ROW_HASH_COLUMNS = ("text", "lang")


def evaluate_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    quantile: float = QUANTILE,
    waves: int = SCORING_PASSES,
) -> DataFrame:
    """Score the full text of each document with a trigram model trained on `trusted` (text, lang).

    Returns `doc_id`, `row_hash`, `lang`, `n_words`, `perplexity`, `threshold` and `kept`. The threshold is
    the `quantile` of the perplexities of all trusted texts in the language, and is inclusive. With only
    n trusted texts, expect one in n + 1 clean documents to exceed even their maximum.

    Null or empty texts have null perplexity and are rejected. A null language uses the highest threshold
    of any language. Documents in a language with no trusted text have no threshold and are kept, which
    applies to all languages if `trusted` is empty. Duplicate rows are each evaluated.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    byte_length = F.octet_length("text").alias("bytes")
    with (
        unless_set(docs.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}),
        temporary_copy(
            trusted.select("lang", "text", digest, byte_length), "trusted-texts"
        ) as trusted_texts,
    ):
        calibration_df = save(trusted_texts.drop("text"), "text-digests")
        # Tokenize the trusted texts once and reuse the result to train every fold's model.
        chunks = save(
            tokenize_into_chunks(trusted_texts, _assign_fold()), "trusted-words"
        )
        # Trusted texts that also appear in `docs` reuse the document's score.
        doc_digests = save(docs.select(digest, byte_length), "text-digests")
        trusted_only_digests = save(
            calibration_df.select(doc_digests.columns)
            .distinct()
            .subtract(doc_digests.distinct()),
            "text-digests",
        )
        trusted_only_df = save(
            trusted_texts.select("digest", "text").join(
                broadcast_if_small(trusted_only_digests), "digest", "semi"
            ),
            "other-texts",
        )
    candidates_df = docs.select(
        "doc_id",
        row_hash(_ROW_HASH_COLUMNS),
        "lang",
        "text",
        digest,
        F.lit(False).alias("held_out"),
    )
    rows = candidates_df.unionByName(
        trusted_only_df.withColumn("held_out", F.lit(True)), allowMissingColumns=True
    )
    (text_bytes,) = doc_digests.union(trusted_only_digests).agg(F.sum("bytes")).first()
    scored_df = _score_out_of_fold(rows, chunks, waves, text_bytes or 0)

    scores_by_digest = scored_df.groupBy("digest").agg(
        F.max("perplexity").alias("perplexity")
    )
    held_out_scores = look_up(
        calibration_df.select("lang", "digest"), scores_by_digest, ["digest"]
    )
    quantiles_df = save(
        compute_language_quantiles(held_out_scores, quantile), "perplexity-quantiles"
    )
    (max_threshold,) = quantiles_df.agg(F.max("quantile")).first()
    threshold = F.when(F.col("lang").isNotNull(), F.col("quantile")).otherwise(
        max_threshold
    )
    is_kept = F.coalesce(
        F.col("perplexity") <= threshold, F.col("perplexity").isNotNull()
    )
    return look_up(scored_df.filter(~F.col("held_out")), quantiles_df, ["lang"]).select(
        "doc_id",
        "row_hash",
        "lang",
        "n_words",
        "perplexity",
        threshold.alias("threshold"),
        is_kept.alias("kept"),
    )


def filter_by_perplexity(docs: DataFrame, trusted: DataFrame, **kwargs) -> DataFrame:
    """Return the rows that `evaluate_perplexity` keeps, with all columns unchanged."""
    rejected_df = evaluate_perplexity(docs, trusted, **kwargs).filter(~F.col("kept"))
    return filter_by_keys(
        docs, save(rejected_df, "rejected"), "anti", _ROW_HASH_COLUMNS
    )


def compute_language_quantiles(scored_df: DataFrame, quantile: float) -> DataFrame:
    """Return the number of scored `texts` per language and their perplexity `quantile`, rounded up by at most 0.1%.

    Each task builds a fine-grained histogram, so only a few thousand counts per language are merged.
    """
    quantile_bin = F.expr(
        f"percentile_disc({float(quantile)}) WITHIN GROUP (ORDER BY ceil(ln(perplexity) * {_BINS_PER_NAT}))"
    )
    return (
        scored_df.filter(F.col("perplexity").isNotNull())
        .groupBy("lang")
        .agg(
            F.count("*").alias("texts"),
            F.exp(quantile_bin / _BINS_PER_NAT).alias("quantile"),
        )
    )


def _assign_fold() -> Column:
    return F.pmod(F.hash("text"), F.lit(_NUM_FOLDS))


def _score_out_of_fold(
    rows: DataFrame, chunks: DataFrame, waves: int, text_bytes: int
) -> DataFrame:
    """Score each fold with a model trained on the other folds' trusted `chunks`.

    Runs at least `waves` passes in total. Duplicate texts are always in the same fold.
    """
    folds, scored_dfs = range(_NUM_FOLDS), []
    out_of_fold_sums = (
        F.sum(F.when(F.col("fold") != fold, F.col("count"))).alias(f"outside_{fold}")
        for fold in folds
    )
    counts_df = save(
        count_words(chunks).groupBy("word").agg(*out_of_fold_sums), "word-counts"
    )
    for fold in folds:
        word_counts = counts_df.select(
            "word", F.col(f"outside_{fold}").alias("count")
        ).dropna()
        with temporary_model(
            chunks.filter(F.col("fold") != fold), word_counts
        ) as model:
            fold_df = rows.filter(_assign_fold() == fold)
            scored_dfs.append(
                score_perplexity(
                    fold_df,
                    model,
                    math.ceil(waves / _NUM_FOLDS),
                    text_bytes // _NUM_FOLDS,
                )
            )
    return reduce(DataFrame.union, scored_dfs)
