"""Naive Bayes over sets of named features, with chi-squared feature selection.

Fitting is one distributed count, and the data collected to the driver is bounded by the number of
selected features times the number of labels. Since the counts are integers, refitting gives a
bit-identical model under any partitioning, unlike gradient methods. Scoring is a column expression.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.nested import nested_literal, bucketed_map, let
from laudaria.plans.evaluation import collect_bounded
from laudaria.plans.workspace import materialize

MAX_LABELS = 1_000
# Model size: all features are counted, but only this many of the most informative get a weight.
MAX_FEATURES = 120
_SMOOTHING = 0.3


@dataclass(frozen=True)
class NaiveBayes:
    """A fitted model: each label's log prior, and each selected feature's log likelihood per label."""

    labels: Sequence[str]
    priors: Sequence[float]
    weights: Mapping[str, Sequence[float]]

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Column,
        label: Column,
        max_features: int = MAX_FEATURES,
    ) -> Self:
        """Fit a model that predicts a string `label` from an array of distinct `features`, keeping the top ones."""
        # Append a null feature to every example, so its count is the number of examples per label.
        exploded_feature = F.explode(F.array_append(features, F.lit(None))).alias(
            "feature"
        )
        aggregated_df = (
            examples.select(exploded_feature, label.alias("label"))
            .groupBy("feature", "label")
            .count()
        )
        counts_df = materialize(aggregated_df, "feature-counts")
        label_counts_df = counts_df.filter(F.col("feature").isNull()).select(
            "label", "count"
        )
        label_counts = dict(
            sorted(collect_bounded(label_counts_df, MAX_LABELS, "The list of labels"))
        )
        top_features = _select_top_features(
            counts_df.filter(F.col("feature").isNotNull()), label_counts, max_features
        )

        smoothed_totals = {
            name: sum(
                counts.get(name, 0) + _SMOOTHING for counts in top_features.values()
            )
            for name in label_counts
        }
        weights = {
            feature: [
                math.log((counts.get(name, 0) + _SMOOTHING) / smoothed_totals[name])
                for name in label_counts
            ]
            for feature, counts in top_features.items()
        }
        return cls(
            list(label_counts),
            [math.log(count) for count in label_counts.values()],
            weights,
        )

    def predict(self, features: Column) -> Column:
        """Return the most likely label (the smallest on ties), or null if the model has no labels."""
        labels = nested_literal(list(self.labels), "array<string>")
        best_position = let(
            self._scores(features),
            lambda scores: F.array_position(scores, F.array_max(scores)),
        )
        return F.get(labels, (best_position - 1).cast("int"))

    def probability(self, features: Column, label: str) -> Column:
        """Return the probability of `label`, or 0 if it was not seen in training."""
        if label not in self.labels:
            return F.lit(0.0)

        def softmax_probability(scores: Column) -> Column:
            label_score = scores[self.labels.index(label)]
            return 1 / F.aggregate(
                scores, F.lit(0.0), lambda acc, score: acc + F.exp(score - label_score)
            )

        return let(self._scores(features), softmax_probability)

    def _scores(self, features: Column) -> Column:
        buckets = bucketed_map(self.weights, "array<double>")
        weights = F.transform(
            features,
            lambda feature: buckets[F.crc32(feature.cast("binary")) % F.size(buckets)][
                feature
            ],
        )
        return F.aggregate(
            F.array_compact(weights),
            nested_literal(list(self.priors), "array<double>"),
            lambda acc, feature_weights: F.zip_with(
                acc, feature_weights, lambda score, weight: score + weight
            ),
        )


def _select_top_features(
    counts_df: DataFrame, label_counts: dict[str, int], max_features: int
) -> dict[str, dict[str, int]]:
    """Return the per-label counts of the features with the highest chi-squared statistic."""
    label_count_map = nested_literal(label_counts, "map<string, double>")
    weighted_squares = F.aggregate(
        "seen",
        F.lit(0.0),
        lambda acc, entry: acc
        + F.pow(entry["count"], 2) / label_count_map[entry["label"]],
    )
    chi_squared = weighted_squares * sum(label_counts.values()) / F.col(
        "total"
    ) - F.col("total")
    top_features_df = (
        counts_df.groupBy("feature")
        .agg(
            F.sort_array(F.collect_list(F.struct("label", "count"))).alias("seen"),
            F.sum("count").alias("total"),
        )
        .orderBy(chi_squared.desc(), "feature")
        .limit(max_features)
    )
    return {row["feature"]: dict(row["seen"]) for row in top_features_df.collect()}
