"""Estimate each rule's accuracy from its agreement with the other rules, without ground-truth labels.

Implements the Dawid-Skene (1979) model. Each document is good or bad, and each rule has a separate
accuracy for each class. Abstentions carry no information. Documents with the same votes are
indistinguishable to the model, so it is fitted on one count per vote pattern.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

GOOD, ABSTAIN, BAD = 1, 0, -1

# Every rule starts with this many pseudo-votes at this accuracy. The prior keeps the two class
# labels from switching, even in a corpus that contains only one class.
_PRIOR_VOTES = 4
_PRIOR_ACCURACY = 0.8
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the fraction of good documents and each rule's accuracy on good and bad documents."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def evidence(self) -> tuple[float, list[dict[int, float]]]:
        """Return the prior log odds that a document is good, and each rule's log-likelihood ratio per vote."""
        rule_weights = [
            {
                GOOD: math.log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]
        return math.log(self.good_share / (1 - self.good_share)), rule_weights

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a document with these votes is good."""
        prior, rule_weights = self.evidence()
        log_odds_terms = (
            F.when(vote == GOOD, weights[GOOD])
            .when(vote == BAD, weights[BAD])
            .otherwise(0.0)
            for vote, weights in zip(votes, rule_weights)
        )
        return (1 + F.tanh(sum(log_odds_terms, F.lit(prior)) / 2)) / 2


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_rules: int
) -> LabelModel:
    """Fit the model by expectation-maximization, given the document count for each vote pattern."""
    counts = dict(sorted(pattern_counts.items()))
    # Initialize a document as bad if at least two rules vote bad.
    p_good = {votes: float(votes.count(BAD) < 2) for votes in counts}
    for _ in range(_MAX_ITERATIONS):
        model = _maximization_step(counts, p_good, num_rules)
        prior, rule_weights = model.evidence()
        prev_p_good, p_good = p_good, {}
        for votes in counts:
            log_odds = prior + sum(
                weights[vote] for vote, weights in zip(votes, rule_weights)
            )
            p_good[votes] = (1 + math.tanh(log_odds / 2)) / 2
        if all(
            abs(p_good[votes] - prev_p_good[votes]) < _TOLERANCE for votes in counts
        ):
            break
    return model


def _maximization_step(
    counts: Mapping[tuple, int], p_good: Mapping[tuple, float], num_rules: int
) -> LabelModel:
    def estimate_accuracies(
        label: int, class_counts: Mapping[tuple, float]
    ) -> tuple[float, ...]:
        correct_votes = [_PRIOR_VOTES * _PRIOR_ACCURACY] * num_rules
        total_votes = [_PRIOR_VOTES] * num_rules
        for votes, weight in class_counts.items():
            for i, vote in enumerate(votes):
                correct_votes[i] += weight * (vote == label)
                total_votes[i] += weight * (vote != ABSTAIN)
        return tuple(
            correct / total for correct, total in zip(correct_votes, total_votes)
        )

    good_counts = {votes: count * p_good[votes] for votes, count in counts.items()}
    bad_counts = {votes: count * (1 - p_good[votes]) for votes, count in counts.items()}
    good_share = (sum(good_counts.values()) + 1) / (sum(counts.values()) + 2)
    return LabelModel(
        good_share,
        estimate_accuracies(GOOD, good_counts),
        estimate_accuracies(BAD, bad_counts),
    )
