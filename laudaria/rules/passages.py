"""Identify the findings in a report and the passage that describes each one."""

from pyspark.sql import Column, DataFrame

from laudaria.functions.text import WORD_START, sql_string_literal
from laudaria.plans.evaluation import with_derived_columns
from laudaria.rules.reading import Matches

# Topics that must be matched before calling `with_findings`.
FINDING_TOPICS = frozenset({"tipo_achado", "lado"})

_COUNT_WORD_PATTERN_SQL = sql_string_literal(f"{WORD_START}(dois|duas|tres) $")

_FINDING_SQL_STEPS = {
    # Passage boundaries: sentences that mention a finding or start a new section.
    "_breaks": """
        array_compact(transform(_found, (matches, i) -> CASE
            WHEN array_contains(matches.campo, 'tipo_achado')
                OR _sentences[i].secao != get(_sentences, i - 1).secao
            THEN i + 1 END))""",
    "_passages": """
        array_compact(zip_with(_breaks, slice(_breaks, 2, size(_breaks)), (start, next) -> CASE
            WHEN array_contains(_found[start - 1].campo, 'tipo_achado') THEN named_struct(
                'start', start,
                'count', coalesce(next, size(_sentences) + 1) - start,
                'named', filter(_found[start - 1], match -> match.campo = 'tipo_achado')) END))""",
    # One entry per finding type in a passage's first sentence, repeated by its number of findings.
    "_named": f"""
        flatten(transform(_passages, passage -> flatten(transform(
            array_distinct(passage.named.valor),
            kind -> array_repeat(
                named_struct(
                    'start', passage.start,
                    'count', passage.count,
                    'kind', kind,
                    'side', CASE WHEN kind = 'calcificacoes' THEN array_min(filter(
                        flatten(slice(_found, passage.start, passage.count)),
                        match -> match.campo = 'lado')).valor END),
                CASE kind
                    WHEN 'alteracoes_associadas'
                    THEN if(size(array_distinct(passage.named.valor)) = 1, 1, 0)
                    WHEN 'massa' THEN map('', 1, 'dois', 2, 'duas', 2, 'tres', 3)[regexp_extract(
                        left(
                            _sentences[passage.start - 1].afirmado,
                            filter(passage.named, match -> match.valor = kind)[0].inicio - 1),
                        {_COUNT_WORD_PATTERN_SQL})]
                    ELSE 1
                END)))))""",
    "_calcified": "filter(_named, finding -> finding.kind = 'calcificacoes')",
    # Referencing `_calcified` twice also stops Spark from inlining it and recomputing it per finding.
    "_findings": r"""
        transform(
            filter(_named, this -> this.kind != 'calcificacoes' OR size(_calcified) = 1 OR NOT exists(
                _calcified, other -> other.start < this.start AND other.side <=> this.side)),
            (finding, i) -> named_struct(
                'id', concat('achado_', string(i + 1)),
                'kind', finding.kind,
                'first', finding.start,
                'last', finding.start + finding.count - 1,
                'text', array_join(slice(_sentences, finding.start, finding.count).afirmado, '\n'),
                'matches', flatten(slice(_found, finding.start, finding.count))))""",
}


def with_findings(df: DataFrame) -> DataFrame:
    """Add `_findings`, the findings mentioned in the matched `_sentences`, in text order.

    A sentence yields one finding per type it mentions, but "dois nódulos" yields two masses. An
    associated change is a finding only if its sentence mentions no other type, and calcifications
    are deduplicated by side. A passage spans from that sentence up to the next one that mentions a
    finding, or to the end of the section.
    """
    return with_derived_columns(df, _FINDING_SQL_STEPS).drop(
        "_breaks", "_passages", "_named", "_calcified"
    )


class Finding:
    """Column accessors for one element of `_findings`."""

    def __init__(self, finding: Column) -> None:
        self.id = finding["id"]
        self.kind = finding["kind"]
        self.first_sentence = finding["first"]
        self.last_sentence = finding["last"]
        self.text = finding["text"]
        self.matches = Matches(finding["matches"])
