"""Split reports into sections and sentences."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions.nested import nested_literal
from laudaria.functions.text import (
    WORD_END,
    WORD_START,
    normalize_text_sql,
    sql_string_literal,
)
from laudaria.plans.evaluation import with_derived_columns

# Negation cues. Their scope runs to the end of the sentence, so it covers any list that follows.
NEGATIONS = ("sem", "nao", "nega", "ausencia")

_NEGATION_SCOPE_PATTERN = sql_string_literal(
    f"{WORD_START}(?:{'|'.join(NEGATIONS)}){WORD_END}.*"
)
# A substring check is much cheaper than the regex and rules out most sentences.
_CONTAINS_NEGATION_SQL = " OR ".join(f"contains(piece, '{word}')" for word in NEGATIONS)

_SECTION_STEPS = {
    # Prepend an empty heading line so that text before the first heading gets its own section.
    "_lines": r"split(concat(':\n', coalesce(ds_laudo_medico, '')), '\n')",
    "_headings": f"""
        filter(
            transform(_lines, (line, i) -> named_struct(
                'line', i + 1,
                'colon', instr(line, ':'),
                'secao', CASE
                    WHEN i = 0 THEN 'livre'
                    WHEN contains(line, ':')
                    THEN _opens[{normalize_text_sql("substring_index(line, ':', 1)")}]
                END)),
            heading -> heading.secao IS NOT NULL)""",
    "_sections": r"""
        transform(_headings, (heading, i) -> named_struct(
            'secao', heading.secao,
            'texto', substr(
                array_join(
                    slice(
                        _lines,
                        heading.line,
                        coalesce(get(_headings, i + 1).line, size(_lines) + 1) - heading.line),
                    '\n'),
                heading.colon + 1)))""",
}

_SENTENCES_SQL = f"""
    flatten(transform(_sections, section -> transform(
        array_remove(split({normalize_text_sql("section.texto")}, '[.;!?](?: |$)'), ''),
        piece -> named_struct(
            'secao', section.secao,
            'frase', trim(piece),
            'afirmado', trim(
                if({_CONTAINS_NEGATION_SQL}, regexp_replace(piece, {_NEGATION_SCOPE_PATTERN}, ''), piece))))))"""


def with_sections(reports_df: DataFrame, headings: Mapping[str, str]) -> DataFrame:
    """Add `_sections`, an array of (`secao`, `texto`) structs with the raw text after each heading.

    A heading is a line whose normalized text before the first colon is a key of `headings`. Text
    before the first heading is assigned to section `livre`.
    """
    with_lookup_df = reports_df.withColumn(
        "_opens", nested_literal(dict(headings), "map<string, string>")
    )
    return with_derived_columns(with_lookup_df, _SECTION_STEPS).drop(
        "_opens", "_lines", "_headings"
    )


def filter_sections(df: DataFrame, section_names: Collection[str]) -> DataFrame:
    """Prune `_sections` to `section_names` so that later steps skip sections no rule reads.

    If a requested section is repeated, all sections are kept so its occurrences do not become adjacent.
    """
    steps = {
        "_wanted": "filter(_sections, section -> array_contains(_names, section.secao))",
        "_sections": "if(size(array_distinct(_wanted.secao)) = size(_wanted), _wanted, _sections)",
    }
    with_names_df = df.withColumn(
        "_names", nested_literal(sorted(section_names), "array<string>")
    )
    return with_derived_columns(with_names_df, steps).drop("_names", "_wanted")


def with_sentences(df: DataFrame) -> DataFrame:
    """Add `_sentences`, the normalized, non-empty sentences of `_sections`, in order.

    Each is a struct of `secao`, `frase` and `afirmado` (the text before the first negation cue).
    """
    return df.withColumn("_sentences", F.expr(_SENTENCES_SQL))
