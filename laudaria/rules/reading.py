"""Report parsing, accessors for parsed reports, and the decorator for declaring rules."""

from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions.nested import make_struct
from laudaria.plans.evaluation import (
    compute_compiled,
    compute_once,
    with_derived_columns,
)
from laudaria.rules.matching import with_matches
from laudaria.rules.sentences import filter_sections, with_sections, with_sentences
from laudaria.rules.vocabulary import Vocabulary

Fields = dict[str, Column]


def parse_reports(
    reports_df: DataFrame,
    vocabulary: Vocabulary,
    topics: Collection[str],
    sections: Collection[str] | None = None,
) -> DataFrame:
    """Parse `ds_laudo_medico` and add the columns that `Report` exposes.

    Only terms in `topics` are matched. If `sections` is given, sections that are neither listed nor
    searched may be pruned, which preserves sentence order but can change sentence positions.
    """
    topic_vocabulary = vocabulary.about(topics)
    parsed_df = with_sections(reports_df, vocabulary.headings)
    if sections is not None:
        parsed_df = filter_sections(parsed_df, {*sections, *topic_vocabulary.sections})
    parsed_df = with_matches(with_sentences(parsed_df), topic_vocabulary)
    index_columns = {"_ranked": "sort_array(_matches)", "_topics": "_ranked.campo"}
    return with_derived_columns(
        compute_once(parsed_df, {"_matches": F.flatten("_found")}), index_columns
    )


@dataclass(frozen=True)
class Matches:
    """An array of term matches for a report, passage or sentence, in text order."""

    array: Column

    def of(self, topic: str, value: str | None = None) -> Self:
        """Filter the matches by topic and, optionally, by value."""

        def predicate(match: Column) -> Column:
            has_topic = match["campo"] == topic
            return has_topic if value is None else has_topic & (match["valor"] == value)

        return type(self)(F.filter(self.array, predicate))

    def has(self, topic: str, value: str | None = None) -> Column:
        """Return whether any match has the given topic and, optionally, value."""
        return F.size(self.of(topic, value).array) > 0

    def earliest(self, topic: str, value: str) -> Column:
        """Return the first match with the given topic and value, or null if there is none."""
        return F.get(self.of(topic, value).array, 0)

    def best(self, topic: str) -> Column:
        """Return the topic's most explicit match, breaking ties by position, or null if there is none."""
        return F.array_min(self.of(topic).array)

    def best_value(self, topic: str) -> Column:
        """Return the value of the topic's best match."""
        return self.best(topic)["valor"]

    def values(self, topic: str) -> Column:
        """Return the topic's distinct values, sorted."""
        return F.sort_array(F.array_distinct(self.of(topic).array["valor"]))


@dataclass(frozen=True)
class IndexedMatches(Matches):
    """Matches indexed for repeated lookups: `ranked` sorts them best first and `topics` is parallel to it.

    Searching `topics` runs as generated code, whereas Spark interprets a filter for every element.
    """

    ranked: Column
    topics: Column

    def of(self, topic: str, value: str | None = None) -> Matches:
        """Filter the matches, short-circuiting if the topic is absent."""
        return Matches(
            F.when(
                self.has(topic), Matches(self.array).of(topic, value).array
            ).otherwise(F.array())
        )

    def has(self, topic: str, value: str | None = None) -> Column:
        """Check the topic index, falling back to a filter when `value` is given."""
        return (
            F.array_position(self.topics, topic) > 0
            if value is None
            else super().has(topic, value)
        )

    def best(self, topic: str) -> Column:
        """Return the topic's top-ranked match."""
        return F.get(self.ranked, F.array_position(self.topics, topic) - 1)


class Report:
    """Accessors that rules use to query the columns added by `parse_reports`."""

    def __init__(self) -> None:
        self.sentences = F.col("_sentences")
        self.matches = IndexedMatches(
            F.col("_matches"), F.col("_ranked"), F.col("_topics")
        )

    def sentences_in(self, *sections: str) -> Column:
        """Return the sentences in the given sections, in order."""
        # Avoid `isin`: lambdas run in interpreted mode, where it throws and catches an exception on every hit.
        return F.filter(
            self.sentences,
            lambda sentence: reduce(
                or_, (sentence["secao"] == name for name in sections)
            ),
        )

    def sentences_with(self, topic: str) -> Column:
        """Return the sentences that contain a match for the topic, in order."""
        positions = F.array_distinct(self.matches.of(topic).array["posicao"])
        return F.transform(
            positions, lambda position: F.get(self.sentences, position - 1)
        )

    def first_sentence_with(self, topic: str, value: str) -> tuple[Column, Matches]:
        """Return the first sentence matching the topic and value, with all its matches, or nulls if none."""
        index = self.matches.earliest(topic, value)["posicao"] - 1
        return F.get(self.sentences, index), Matches(F.get("_found", index))

    def original_text(self, section: str) -> Column:
        """Return the raw text of the first section with this name, or null if there is none."""
        return F.get(F.filter("_sections", lambda entry: entry["secao"] == section), 0)[
            "texto"
        ]


def join_affirmed_text(sentences: Column) -> Column:
    """Join the non-negated part of each sentence with newlines so patterns cannot span sentences."""
    return F.array_join(sentences["afirmado"], "\n")


@dataclass(frozen=True)
class Rule:
    """A function that extracts named fields from a `Report` or `Finding`, plus its dependencies."""

    read: Callable[..., Fields]
    topics: frozenset[str]
    sections: frozenset[str]
    uses: tuple["Rule", ...]

    @property
    def column(self) -> str:
        """Name of the struct column in which `with_rule_results` stores the rule's fields."""
        return f"_{self.read.__name__}"

    def __getitem__(self, field: str) -> Column:
        """Return a field computed by `with_rule_results`."""
        return F.col(f"{self.column}.{field}")


def rule(
    topics: Collection[str] = (),
    sections: Collection[str] = (),
    uses: Collection[Rule] = (),
) -> Callable[[Callable[..., Fields]], Rule]:
    """Declare a rule with the topics it matches, the sections it reads and the rules it depends on.

    Only the declared dependencies are computed, so extracting a single field is much cheaper than
    building a whole document.
    """
    return lambda func: Rule(
        func,
        frozenset(topics).union(*(dependency.topics for dependency in uses)),
        frozenset(sections).union(*(dependency.sections for dependency in uses)),
        tuple(uses),
    )


def with_rule_results(parsed_df: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Evaluate report-level rules once so downstream expressions can reference `rule[field]`."""
    result_columns = {
        report_rule.column: make_struct(report_rule.read(Report()))
        for report_rule in rules
    }
    return compute_compiled(parsed_df, result_columns) if result_columns else parsed_df
