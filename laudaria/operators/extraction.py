"""Apply the extraction rules to a table of reports.

Every operator reads `ds_laudo_medico` and passes the input columns through alongside its output.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions.replies import BLANK_REPORT_ERROR
from laudaria.functions.text import is_blank
from laudaria.functions.times import run_timestamp
from laudaria.operators.fields import EXACT_CONFIDENCE_COLUMN
from laudaria.plans.evaluation import explode_once
from laudaria.rules.document import with_document
from laudaria.rules.passages import FINDING_TOPICS, Finding, with_findings
from laudaria.rules.reading import (
    Fields,
    Report,
    Rule,
    parse_reports,
    with_rule_results,
)
from laudaria.rules.sentences import with_sections, with_sentences
from laudaria.rules.vocabulary import Vocabulary
from laudaria.template import Template

RULES_MODEL = "rules"


def _select_output_columns(
    reports: DataFrame, df: DataFrame, fields: Fields
) -> DataFrame:
    """Select the columns of `reports` plus `fields`, which replace input columns of the same name."""
    passthrough_columns = [name for name in reports.columns if name not in fields]
    return df.select(
        *passthrough_columns, *(column.alias(name) for name, column in fields.items())
    )


def sentences(reports: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per normalized sentence, with its position, section and text before any negation."""
    exploded_df = explode_once(
        with_sentences(with_sections(reports, vocabulary.headings)), "_sentences"
    )
    return exploded_df.select(
        *reports.columns, (F.col("_index") + 1).alias("posicao"), "_element.*"
    )


def term_matches(reports: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per non-negated match of a vocabulary term, with its sentence and offset."""
    parsed_df = parse_reports(reports, vocabulary, vocabulary.topics)
    return parsed_df.select(*reports.columns, F.inline(Report().matches.array))


def _prepare_reports(
    reports: DataFrame, vocabulary: Vocabulary, rule: Rule, *extra_topics: str
) -> DataFrame:
    parsed_df = parse_reports(
        reports, vocabulary, {*rule.topics, *extra_topics}, rule.sections
    )
    return with_rule_results(parsed_df, rule.uses)


def apply_rule(reports: DataFrame, vocabulary: Vocabulary, rule: Rule) -> DataFrame:
    """Add a rule's fields to each report."""
    return _select_output_columns(
        reports, _prepare_reports(reports, vocabulary, rule), rule.read(Report())
    )


def apply_rule_by_entry(
    reports: DataFrame, vocabulary: Vocabulary, rule: Rule, entry_column: str
) -> DataFrame:
    """Unpivot a rule's fields, which must be structs of one schema, into rows keyed by `entry_column`."""
    fields = rule.read(Report())
    entries = F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))
    return (
        _prepare_reports(reports, vocabulary, rule)
        .select(*reports.columns, F.explode(entries).alias(entry_column, "_entry"))
        .select(*reports.columns, entry_column, "_entry.*")
    )


def _explode_findings(parsed_df: DataFrame) -> tuple[DataFrame, Finding]:
    return explode_once(with_findings(parsed_df), "_findings"), Finding(
        F.col("_element")
    )


def findings(reports: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per finding, with its ID, type and sentence range."""
    findings_df, finding = _explode_findings(
        parse_reports(reports, vocabulary, FINDING_TOPICS)
    )
    fields = {
        "id_achado": finding.id,
        "tipo_achado": finding.kind,
        "frase_inicial": finding.first_sentence,
        "frase_final": finding.last_sentence,
    }
    return _select_output_columns(reports, findings_df, fields)


def describe_findings(
    reports: DataFrame, vocabulary: Vocabulary, rule: Rule, kind: str | None = None
) -> DataFrame:
    """Return one row per finding, optionally filtered by `kind`, with its ID and the rule's fields."""
    findings_df, finding = _explode_findings(
        _prepare_reports(reports, vocabulary, rule, *FINDING_TOPICS)
    )
    if kind is not None:
        findings_df = findings_df.filter(finding.kind == kind)
    return _select_output_columns(
        reports, findings_df, {"id_achado": finding.id, **rule.read(finding)}
    )


def structure_by_rules(
    reports: DataFrame,
    vocabulary: Vocabulary,
    template: Template,
    run_time: datetime | None = None,
) -> DataFrame:
    """Return one result row per report, in the same schema as model results. Only blank reports fail."""
    structured_df = with_document(
        parse_reports(reports, vocabulary, vocabulary.topics), template
    )
    document = F.col("_document")
    sections = [document[name] for name in documents.SECTIONS]
    scores = [section["confianca"] for section in sections]
    total_score = sum(score.cast("decimal(2,1)") for score in scores)
    derived_columns = {
        "laudo_estruturado": F.to_json(document, {"ignoreNullFields": "false"}),
        "birads": document[documents.ASSESSMENT]["categoria_birads"],
        "acr": document[documents.DENSITY]["classificacao_ACR"],
        "lateralidade": document[documents.TECHNIQUE]["lateralidade"],
        "setting": document[documents.SETTING]["tipo"],
        "comparacao_disponivel": document[documents.PRIOR_EXAM]["disponivel"],
        "num_achados": F.size(document[documents.FINDINGS]),
        EXACT_CONFIDENCE_COLUMN: (total_score / len(scores)).cast(documents.SCORE_TYPE),
        "confianca_media": (total_score / len(scores)).cast("double"),
        "confianca_minima": F.least(*scores),
        "anotacoes_llm": F.concat(*(section["anotacoes_llm"] for section in sections)),
    }
    has_text = ~is_blank(F.col("ds_laudo_medico"))
    result_columns = {
        "dt_processamento": run_timestamp(run_time),
        "processamento_sucesso": has_text,
        "modelo_llm": F.lit(RULES_MODEL),
        "erro_processamento": F.when(~has_text, BLANK_REPORT_ERROR),
        "tempo_processamento_s": F.lit(None).cast("double"),
        **{name: F.when(has_text, column) for name, column in derived_columns.items()},
    }
    return _select_output_columns(reports, structured_df, result_columns)
