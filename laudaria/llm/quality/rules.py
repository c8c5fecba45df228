"""Rule-based quality filtering with weak supervision: rules vote, and a fitted label model weights the votes.

No single rule rejects a document, so one with a single unusual trait is kept while junk that violates
several rules is dropped. Texts are read once, using only native Spark expressions, and are never shuffled.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.nested import make_struct
from laudaria.llm.quality.label_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_label_model,
)
from laudaria.llm.quality.signals import compute_text_signals
from laudaria.llm.support.rows import save
from laudaria.plans.evaluation import collect_bounded, unpack_once

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Ratios over fewer words than this are too noisy to vote on.
_MIN_WORDS_TO_VOTE = 20
_MAX_VOTE_PATTERNS = 3**11


class Rule(NamedTuple):
    """A labeling rule that votes when its SQL `measure` meets the `good` or `bad` condition, and otherwise abstains."""

    name: str
    measure: str
    good: str
    bad: str

    def vote(self) -> Column:
        return (
            F.when(F.col("n_words") < _MIN_WORDS_TO_VOTE, ABSTAIN)
            .when(F.expr(f"({self.measure}) {self.bad}"), BAD)
            .when(F.expr(f"({self.measure}) {self.good}"), GOOD)
            .otherwise(ABSTAIN)
        )


RULES = (
    Rule("symbols", "n_symbols / n_words", good="<= 0.02", bad="> 0.1"),
    Rule("symbol_runs", "n_symbol_runs / n_words", good="<= 0.01", bad="> 0.1"),
    Rule("non_letters", "n_non_letters / word_chars", good="<= 0.08", bad="> 0.25"),
    Rule(
        "letterless_words", "n_letterless_words / n_words", good="<= 0.05", bad="> 0.2"
    ),
    Rule("upper_case", "n_upper / word_chars", good="<= 0.1", bad="> 0.3"),
    Rule(
        "word_length",
        "word_chars / n_words",
        good="BETWEEN 4 AND 7",
        bad="NOT BETWEEN 3 AND 10",
    ),
    Rule("stop_words", "n_stop_words", good=">= 5", bad="< 2"),
    Rule(
        "sentences",
        "n_sentence_ends / n_words",
        good="BETWEEN 0.02 AND 0.25",
        bad="NOT BETWEEN 0.005 AND 0.5",
    ),
    Rule("repeated_words", "n_repeat_words / n_words", good="<= 0.2", bad="> 0.45"),
    Rule("repeated_lines", "n_dup_lines / n_words", good="= 0", bad="> 0.05"),
)


def apply_labeling_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return `doc_id`, the text signals, and a `votes` struct with 1 (good), -1 (bad) or 0 (abstain) per rule."""
    return _with_votes(docs.select("doc_id", "text"), rules)


def fit_label_model_from_votes(votes_df: DataFrame) -> LabelModel:
    """Fit a label model on the output of `apply_labeling_rules`. Only vote pattern counts are collected."""
    pattern_counts = collect_bounded(
        votes_df.groupBy("votes").count(),
        _MAX_VOTE_PATTERNS,
        "The table of vote patterns",
    )
    num_rules = len(votes_df.schema["votes"].dataType)
    return fit_label_model(
        {tuple(votes): count for votes, count in pattern_counts}, num_rules
    )


def evaluate_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the columns of `apply_labeling_rules` plus `base_failed`, `quality_probability` and `kept`.

    A document fails the base check if it has fewer than 50 words (including null and empty texts) or if
    more than half of its words are in repeated n-grams. Any other document is kept if its probability of
    being good is at least `min_probability`. Duplicate rows are each counted and get the same result.
    Texts are never truncated, extra columns are ignored, and empty input produces empty output.
    """
    return _with_filter_decisions(
        apply_labeling_rules(docs, rules), rules, min_probability
    )


def filter_by_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that `evaluate_rules` keeps, with all columns unchanged regardless of their names.

    Each row is saved with its votes, so filtering needs no join, no matter how many rows are rejected.
    """
    votes_df = _with_votes(docs.select(F.struct("*").alias("row"), "text"), rules)
    return (
        _with_filter_decisions(votes_df, rules, min_probability)
        .filter("kept")
        .select("row.*")
    )


def _with_votes(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    signals_df = unpack_once(df, compute_text_signals(F.col("text")))
    return signals_df.drop("text").withColumn(
        "votes", make_struct({rule.name: rule.vote() for rule in rules})
    )


def _with_filter_decisions(
    votes_df: DataFrame, rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    votes_df = save(votes_df, "votes")
    probability = fit_label_model_from_votes(votes_df).posterior(
        [F.col("votes")[rule.name] for rule in rules]
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored_df = votes_df.withColumns(
        {"base_failed": base_failed, "quality_probability": probability}
    )
    return scored_df.withColumn(
        "kept",
        ~F.col("base_failed") & (F.col("quality_probability") >= min_probability),
    )
