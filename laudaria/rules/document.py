"""Assemble rule-extracted fields into complete documents that conform to the template."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions.nested import make_struct
from laudaria.plans.evaluation import compute_compiled
from laudaria.rules import assessment, exam, findings, patient
from laudaria.rules.confidence import section_confidence
from laudaria.rules.passages import Finding, with_findings
from laudaria.rules.reading import Report, Rule, with_rule_results
from laudaria.template import Field, Template

# Field values by key, with the same nesting as the template.
FieldValues = Mapping[str, "Column | Values"]

_GENE_MUTATIONS_PATH = (
    f"{documents.HISTORY}.anamnese.historia_familiar_clinica_geral.mutacoes_geneticas"
)


def with_document(parsed_df: DataFrame, template: Template) -> DataFrame:
    """Add `_document`, a struct containing exactly the template's keys.

    Fields that no rule populates default to null, or to false for booleans and empty for arrays.
    """
    results_df = with_rule_results(
        parsed_df, [assessment.category, assessment.conclusion, exam.prior_exam]
    )
    results_df = with_rule_results(
        results_df, [patient.risk_history, patient.breast_history, section_confidence]
    )

    def get_rule_fields(rule: Rule) -> dict[str, Column]:
        return {
            name: rule[name] for name in results_df.schema[rule.column].dataType.names
        }

    report = Report()
    technique = exam.technique.read(report)
    density = exam.density.read(report)
    sections = {
        documents.PERSONAL_DATA: patient.personal.read(report),
        documents.SETTING: exam.setting.read(report),
        documents.PRIOR_EXAM: get_rule_fields(exam.prior_exam),
        documents.HISTORY: patient.symptoms.read(report)
        | {"anamnese": _build_anamnesis_fields(template)},
        documents.TECHNIQUE: technique
        | {"dose_radiacao_mGy": technique["dose_radiacao_mgy"]},
        documents.DENSITY: {
            "classificacao_ACR": density["classificacao_acr"],
            "avaliacao_quantitativa_automatica": density["avaliacao_quantitativa"],
        },
        documents.ASSESSMENT: _build_assessment_fields(report),
        documents.CONCLUSION: get_rule_fields(assessment.conclusion),
    }
    for name, values in sections.items():
        values |= {
            key: section_confidence[name][key] for key in ("confianca", "anotacoes_llm")
        }
    finding_structs = F.transform(
        "_findings",
        lambda finding: _build_template_struct(
            template, documents.FINDINGS, _build_finding_fields(Finding(finding))
        ),
    )
    root_fields = {
        documents.VISIT_KEY: F.col("cd_atendimento"),
        documents.FINDINGS: finding_structs,
        **sections,
    }
    return compute_compiled(
        with_findings(results_df),
        {"_document": _build_template_struct(template, "", root_fields)},
    )


def _build_template_struct(
    template: Template, parent_path: str, values: FieldValues
) -> Column:
    """Build the struct for the object at `parent_path`, ignoring keys that are not in the template."""

    def resolve_value(field: Field) -> Column:
        if field.tipo == "object":
            return _build_template_struct(
                template, field.caminho, values.get(field.key, {})
            )
        if field.key in values:
            return values[field.key]
        if field.tipo.endswith("_array"):
            return F.array().cast("array<string>")
        return F.lit(False) if field.tipo == "boolean" else F.lit(None).cast("string")

    return make_struct(
        {field.key: resolve_value(field) for field in template.children(parent_path)}
    )


def _build_anamnesis_fields(template: Template) -> FieldValues:
    risk = patient.risk_history
    breast = patient.breast_history
    mutation_flags = {
        field.key: F.array_contains(risk["mutacoes"], field.key)
        for field in template.children(_GENE_MUTATIONS_PATH)
        if field.tipo == "boolean"
    }
    return {
        "historia_familiar_clinica_geral": {
            "terapia_reposicao_hormonal": risk["terapia_reposicao_hormonal"],
            "sobrevivente_linfoma_radioterapia_toracica": risk["radioterapia_toracica"],
            "historia_familiar_cancer_mama": {
                "presente": risk["historia_familiar"],
                "quem": risk["quem"],
                "idade": risk["idade"],
            },
            "mutacoes_geneticas": mutation_flags
            | {"outros_especificar": risk["outros_especificar"]},
            "avaliacao_risco_cancer_mama_opcional": risk["avaliacao_risco"],
        },
        "historia_clinica_mama": {
            procedure: {
                key: breast[procedure][key] for key in ("realizada", "localizacao")
            }
            for procedure in patient.PROCEDURES
        },
    }


def _build_assessment_fields(report: Report) -> dict:
    management = assessment.management.read(report)
    return {
        "categoria_birads": management["categoria_birads"],
        "detalhamento": {
            "categoria_0_recursos_adicionais": management["recursos_adicionais"],
            "categoria_1_2_seguimento_meses": management["seguimento_meses"],
            "categoria_3_conduta": management["conduta"],
            "categoria_4_5_biopsia": management["biopsia"],
            "categoria_6_confirmacao_histopatologica": management[
                "confirmacao_histopatologica"
            ],
        },
    }


def _build_finding_fields(finding: Finding) -> FieldValues:
    location = findings.location.read(finding)
    size = findings.size.read(finding)
    polar_coordinates = location | {"distancia_mm": location["distancia_mamilo_mm"]}
    details = {
        kind: {
            key: F.when(finding.kind == kind, value)
            for key, value in rule.read(finding).items()
        }
        for kind, rule in findings.DETAIL_RULES.items()
    }
    return {
        "id_achado": finding.id,
        "tipo_achado": finding.kind,
        "localizacao": location | {"coordenadas_polares_mamilo": polar_coordinates},
        "tamanho": size | {"comparacao_exame_anterior": size},
        **findings.associated_changes.read(finding),
        **details,
    }
