"""Match vocabulary terms against report sentences."""

import re
from collections.abc import Iterable, Mapping
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions.nested import bucketed_map
from laudaria.functions.text import WORD_END, WORD_START, sql_string_literal
from laudaria.plans.evaluation import with_derived_columns
from laudaria.rules.vocabulary import Term, Vocabulary

_TERMS_TYPE = "array<struct<id_termo: bigint, campo: string, termo: string, valor: string, nivel: int>>"

# End offset of the text before each marker: a prefix sum of segment lengths, doubling the stride on each pass.
_PIECE_END_OFFSETS_SQL = """
    transform(_pieces, pieces -> CASE size(pieces)
        WHEN 1 THEN array()
        WHEN 3 THEN array(length(pieces[0]))
        ELSE aggregate(
            sequence(0, int(log2(size(pieces) DIV 2 - 1))),
            transform(sequence(0, size(pieces) - 3, 2), i -> length(pieces[i])),
            (sums, pass) -> transform(sums, (own, i) -> own + coalesce(get(sums, i - shiftleft(1, pass)), 0)))
    END)"""

# Look up the terms for each marker. A match starts where the preceding text segments end.
_CANDIDATE_MATCHES_SQL = """
    transform(_ends, (ends, sentence) -> if(size(ends) = 0, array(), flatten(transform(
        filter(_pieces[sentence], (piece, i) -> i % 2 = 1),
        (mark, n) -> transform(_terms[crc32(binary(mark)) % size(_terms)][mark], term -> named_struct(
            'nivel', term.nivel,
            'posicao', sentence + 1,
            'inicio', ends[n] + 1,
            'id_termo', term.id_termo,
            'campo', term.campo,
            'valor', term.valor,
            'termo', term.termo))))))"""

# Any longer match containing this one is among the previous `_reach` candidates, which bounds the lookback.
_DROP_CONTAINED_MATCHES_SQL = """
    transform(_candidates, found -> filter(found, (this, i) -> i = 0 OR NOT exists(
        if(size(found) <= _reach, found, slice(found, greatest(i + 1 - _reach, 1), _reach)),
        other -> other.inicio < this.inicio
            AND other.campo = this.campo
            AND other.inicio + length(other.termo) >= this.inicio + length(this.termo))))"""


def with_matches(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `_found`, the term matches for each element of `_sentences`, in text order.

    Terms match on word boundaries in the non-negated text of the sections they apply to. Matches
    contained in a longer match of the same topic are dropped. Each match holds the term's fields,
    the sentence index `posicao` and the start offset `inicio`, both 1-based. The struct fields are
    ordered so that the best match sorts first.
    """
    phrases_by_section = {
        section: vocabulary.terms_by_phrase(section)
        for section in sorted(vocabulary.sections)
    }
    terms_by_marker = {
        f"{section_index} {phrase}": [term._asdict() for term in terms]
        for section_index, terms_by_phrase in enumerate(phrases_by_section.values())
        for phrase, terms in terms_by_phrase.items()
    }
    max_term_length = max((len(term.termo) for term in vocabulary.terms), default=0)
    constants = {
        "_terms": bucketed_map(terms_by_marker, _TERMS_TYPE),
        "_reach": F.lit(
            max_term_length * max(map(len, terms_by_marker.values()), default=0)
        ),
    }
    steps = {
        "_pieces": _split_sentences_sql(phrases_by_section),
        "_ends": _PIECE_END_OFFSETS_SQL,
        "_candidates": _CANDIDATE_MATCHES_SQL,
        "_found": _DROP_CONTAINED_MATCHES_SQL,
    }
    return with_derived_columns(df.withColumns(constants), steps).drop(
        *constants, "_pieces", "_ends", "_candidates"
    )


def _split_sentences_sql(
    phrases_by_section: Mapping[str, Mapping[str, list[Term]]],
) -> str:
    """Build SQL that splits each sentence into text segments, with a marker at each phrase start.

    A marker holds the section index and the longest phrase starting at that word. The pattern is
    zero-width, so a single pass also finds overlapping phrases. Newlines are safe delimiters
    because normalized text contains none.
    """
    cases = []
    for section_index, (section, phrases) in enumerate(phrases_by_section.items()):
        # The ASCII lookbehind rejects most positions before the slower Unicode letter check.
        pattern = sql_string_literal(
            f"(?<![a-z]){WORD_START}(?=({_build_trie_pattern(sorted(phrases))}){WORD_END})"
        )
        insert_markers_sql = (
            rf"regexp_replace(sentence.afirmado, {pattern}, '\n{section_index} $1\n')"
        )
        cases.append(
            rf"WHEN {sql_string_literal(section)} THEN split({insert_markers_sql}, '\n')"
        )
    segments_sql = (
        f"CASE sentence.secao {' '.join(cases)} ELSE array('') END"
        if cases
        else "array('')"
    )
    return f"transform(_sentences, sentence -> {segments_sql})"


def _build_trie_pattern(phrases: Iterable[str]) -> str:
    """Build a regex from sorted phrases, factoring out common prefixes and trying the longest first."""
    suffixes_by_char = {
        char: [phrase[1:] for phrase in group]
        for char, group in groupby(phrases, key=lambda phrase: phrase[:1])
    }
    branches = [
        re.escape(char) + _build_trie_pattern(suffixes)
        for char, suffixes in suffixes_by_char.items()
        if char
    ]
    if "" in suffixes_by_char:
        branches.append("")
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches)})"
