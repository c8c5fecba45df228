"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed byte n-grams. Each language is
clustered with spherical k-means, so different registers and spellings get their own centroids. A text
is assigned the language of the centroid with the highest cosine similarity. The prediction is rejected
if the distance to that centroid exceeds that of nearly all training texts of similar length.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laudaria.llm.support.tasks import (
    add_columns_from_text,
    map_batches,
    iter_text_chunks,
)
from laudaria.plans.evaluation import collect_bounded
from laudaria.plans.shipping import ship_library

UNDETERMINED = "und"
CENTROIDS_PER_LANGUAGE = 4
SAMPLES_PER_LANGUAGE = 1000
ACCEPTANCE_QUANTILE = 0.995

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
# At 64 KB per centroid, this keeps the broadcast model within 64 MB.
_MAX_CENTROIDS = 1024
_K_MEANS_ITERATIONS = 15
_TEXTS_PER_MATMUL = 32
_DISTANCE_BINS = 1000
_LENGTH_BUCKETS = 33

_LETTER_PATTERN = r"\p{L}"
_SPACE = ord(" ")
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else _SPACE
    for byte in range(256)
)


@dataclass(frozen=True)
class LanguageCentroids:
    """A nearest-centroid language classifier.

    `languages` labels each row of `centroids`. `radii` holds the maximum accepted cosine distance
    per length bucket.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: np.ndarray

    def classify(self, texts: pa.Array) -> dict:
        """Return the nearest language, cosine similarity, length bucket and rejection flag for each text."""
        similarities = np.zeros((len(texts), len(self.languages) + 1), np.float32)
        for start in range(0, len(texts), _TEXTS_PER_MATMUL):
            rows = slice(start, start + _TEXTS_PER_MATMUL)
            similarities[rows, :-1] = (
                compute_tfidf_vectors(texts[rows], self.idf) @ self.centroids.T
            )
        has_letter = pc.fill_null(
            pc.match_substring_regex(texts, _LETTER_PATTERN), False
        ).to_numpy(zero_copy_only=False)
        nearest = np.where(has_letter, similarities.argmax(axis=1), len(self.languages))
        score = (
            similarities[np.arange(len(texts)), nearest]
            .astype(float)
            .clip(0, 1)
            .round(5)
        )
        length_bucket = np.frexp(pc.fill_null(pc.binary_length(texts), 0).to_numpy())[1]
        return {
            "nearest_lang": pa.array([*self.languages, UNDETERMINED]).take(nearest),
            "score": score,
            "length_band": length_bucket,
            "rejected": (nearest == len(self.languages))
            | (1 - score > self.radii[length_bucket]),
        }


def extract_ngram_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text, yield hashed feature indices for the 2- to 4-byte n-grams of its lowercased, space-joined words."""
    for text in pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.binary()).to_pylist():
        text_bytes = np.frombuffer(
            b" %b " % text.translate(_LETTERS_ONLY_TABLE), np.uint8
        )
        keep_mask = text_bytes != _SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        ngrams_by_order = [text_bytes.compress(keep_mask).astype(np.uint32)]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngrams_by_order.append(
                ngrams_by_order[-1][:-1] << 8 | ngrams_by_order[0][offset:]
            )
        yield (np.concatenate(ngrams_by_order[1:]) * np.uint32(0x9E3779B1)) >> (
            32 - _FEATURE_BITS
        )


def compute_tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    """Return an L2-normalised TF-IDF vector per text. Square-root TF keeps a repeated word from dominating."""
    vectors = np.empty((len(texts), _NUM_FEATURES), np.float32)
    for vector, features in zip(vectors, extract_ngram_features(texts)):
        vector[:] = np.bincount(features, minlength=_NUM_FEATURES)
        np.sqrt(vector, out=vector)
        vector *= idf
        vector *= 1 / (np.linalg.norm(vector) or 1)
    return vectors


def spherical_k_means(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return up to `num_clusters` unit-length centroids, initialised from the first vectors."""
    centroids = vectors[:num_clusters]
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = (vectors @ centroids.T).argmax(axis=1)
        cluster_sums = (np.unique(assignments)[:, None] == assignments).astype(
            np.float32
        ) @ vectors
        centroids = cluster_sums / np.linalg.norm(cluster_sums, axis=1, keepdims=True)
    return centroids


def fit_language_centroids(
    labelled_df: DataFrame,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
    sample_per_language: int = SAMPLES_PER_LANGUAGE,
    acceptance_quantile: float = ACCEPTANCE_QUANTILE,
) -> LanguageCentroids:
    """Fit a model on the (text, lang) rows that have a non-null language and at least one letter.

    Document frequencies and rejection radii use all of those rows, including duplicates. Centroids are
    fitted on at most `sample_per_language` distinct texts per language, sampled by hash. Each radius is
    the `acceptance_quantile` of the training distances in its length bucket. With no training rows, the
    model rejects every text.
    """
    training_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    ).select("lang", "text")
    idf = _compute_idf(training_df.select("text"))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        texts = sample.sort_by("draw")["text"].combine_chunks()
        language_centroids = spherical_k_means(
            compute_tfidf_vectors(texts, idf), centroids_per_language
        )
        return pa.table(
            {
                "lang": sample["lang"][: len(language_centroids)],
                "centroid": [row.tobytes() for row in language_centroids],
            }
        )

    ship_library(labelled_df.sparkSession)
    sample = _sample_per_language(
        training_df, sample_per_language, _MAX_CENTROIDS // centroids_per_language
    )
    rows = sorted(
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, centroid binary")
        .collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in rows), np.float32
    ).reshape(-1, _NUM_FEATURES)
    model = LanguageCentroids(
        idf, centroids, tuple(row.lang for row in rows), np.ones(_LENGTH_BUCKETS)
    )
    return replace(
        model,
        radii=_compute_rejection_radii(
            _add_language_predictions(training_df.select("text"), model),
            acceptance_quantile,
        ),
    )


def identify_languages(docs: DataFrame, model: LanguageCentroids) -> DataFrame:
    """Predict the language of each document from its full text, without a shuffle.

    Returns doc_id, `nearest_lang`, `score` (cosine similarity, 0 to 1), `rejected`, and `lang` (the
    nearest language, or `und` if rejected). Text that is null or has no letters is rejected with score 0,
    and its `nearest_lang` is also `und`. Ties go to the language that sorts first.
    Extra columns are ignored regardless of name, and empty input returns an empty result.
    Duplicate rows are preserved.
    """
    predicted_lang = F.when(F.col("rejected"), UNDETERMINED).otherwise(
        F.col("nearest_lang")
    )
    predictions = _add_language_predictions(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", predicted_lang.alias("lang"), "nearest_lang", "score", "rejected"
    )


def _add_language_predictions(df: DataFrame, model: LanguageCentroids) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)
    schema = "nearest_lang string, score double, length_band int, rejected boolean"
    return add_columns_from_text(
        df, "text", lambda texts: broadcast_model.value.classify(texts), schema
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The extra last element holds the total document count.
        frequencies = np.zeros(_NUM_FEATURES + 1, np.int64)
        for chunk in iter_text_chunks(batches):
            frequencies[-1] += len(chunk)
            for features in extract_ngram_features(chunk["text"]):
                frequencies[:-1] += np.bincount(features, minlength=_NUM_FEATURES) > 0
        yield pa.record_batch(
            {"feature": np.arange(len(frequencies)), "texts": frequencies}
        )

    frequencies = np.zeros(_NUM_FEATURES + 1)
    totals = (
        map_batches(texts, count_doc_frequencies, "feature long, texts long")
        .groupBy("feature")
        .sum("texts")
    )
    for feature, total in totals.collect():
        frequencies[feature] = total
    return (1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))).astype(
        np.float32
    )


def _sample_per_language(
    labelled_df: DataFrame, sample_size: int, max_languages: int
) -> DataFrame:
    """Sample the distinct texts with the lowest hashes for each language.

    A pre-filter limits the shuffle to about twice `sample_size` rows per language.
    """
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    cutoff = F.greatest(F.min("draw"), 2 * sample_size / F.count("*")).alias("cutoff")
    cutoffs = collect_bounded(
        hashed_df.groupBy("lang").agg(cutoff), max_languages, "The list of languages"
    )
    cutoff_by_language = F.create_map(
        *(F.lit(value) for row in cutoffs for value in row)
    ).cast("map<string, double>")
    return (
        hashed_df.filter(F.col("draw") <= cutoff_by_language[F.col("lang")])
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= sample_size)
    )


def _compute_rejection_radii(
    predictions: DataFrame, acceptance_quantile: float
) -> np.ndarray:
    """Compute the `acceptance_quantile` of cosine distance for each length bucket.

    Radii depend on length because short texts tend to be farther from their centroid. A bucket with
    too few texts for an estimate inherits the radius of the next shorter bucket.
    """
    distance_bin = F.ceil((1 - F.col("score")) * _DISTANCE_BINS)
    histogram = np.zeros((_LENGTH_BUCKETS, _DISTANCE_BINS + 1))
    for length_bucket, bin_index, num_texts in (
        predictions.groupBy("length_band", distance_bin).count().collect()
    ):
        histogram[length_bucket, bin_index] = num_texts
    radii, radius = [], 1.0
    for cumulative_counts in histogram.cumsum(axis=1):
        if cumulative_counts[-1] * (1 - acceptance_quantile) >= 0.25:
            radius = (
                np.searchsorted(
                    cumulative_counts, acceptance_quantile * cumulative_counts[-1]
                )
                / _DISTANCE_BINS
            )
        radii.append(radius)
    return np.array(radii)
