"""Vocabulary of terms and section headings used by the extraction rules."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from laudaria.plans.evaluation import collect_bounded

MAX_TERMS = 20_000
HEADING_TOPIC = "secao"


class Term(NamedTuple):
    """Mapping from the normalized phrase `termo` to `valor` for topic `campo`, valid in sections `secoes`.

    `nivel` is 1 for explicit wording, 2 for a synonym, 3 if ambiguous and 4 if only inferred.
    """

    id_termo: int
    campo: str
    termo: str
    valor: str
    nivel: int
    secoes: Sequence[str]


@dataclass(frozen=True)
class Vocabulary:
    """Immutable collection of terms and section headings."""

    terms: tuple[Term, ...]

    @classmethod
    def from_table(cls, term_map: DataFrame) -> Self:
        """Load the vocabulary from a table whose columns include the fields of `Term`."""
        rows = collect_bounded(
            term_map.select(*Term._fields), MAX_TERMS, "The vocabulary"
        )
        return cls(tuple(Term(*row) for row in rows))

    @property
    def topics(self) -> set[str]:
        """The distinct topics covered by the terms."""
        return {term.campo for term in self.terms}

    @property
    def sections(self) -> set[str]:
        """The sections in which at least one term applies."""
        return {
            section for term in self.terms if term.termo for section in term.secoes
        } - {None}

    @property
    def headings(self) -> dict[str, str]:
        """Mapping from normalized heading to section; the lowest term id wins for duplicate headings."""
        terms_by_id_desc = sorted(self.about([HEADING_TOPIC]).terms, reverse=True)
        return {term.termo: term.valor for term in terms_by_id_desc}

    def about(self, topics: Collection[str]) -> Self:
        """Return a vocabulary filtered to the given topics."""
        return type(self)(tuple(term for term in self.terms if term.campo in topics))

    def terms_by_phrase(self, section: str) -> dict[str, list[Term]]:
        """Map each phrase that applies in a section to the terms matching at its start.

        For each topic, these are the longest terms equal to the phrase or to a whole-word prefix of it.
        """
        phrase_index: dict[str, list[Term]] = {}
        for term in sorted(self.terms):
            if term.termo and section in term.secoes:
                phrase_index.setdefault(term.termo, []).append(term)

        def find_prefix_matches(phrase: str) -> list[Term]:
            matches: list[Term] = []
            for end in range(len(phrase), 0, -1):
                if not phrase[end : end + 1].isalnum():
                    matched_topics = {term.campo for term in matches}
                    matches += [
                        t
                        for t in phrase_index.get(phrase[:end], ())
                        if t.campo not in matched_topics
                    ]
            return matches

        return {phrase: find_prefix_matches(phrase) for phrase in phrase_index}
