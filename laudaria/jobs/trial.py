"""Evaluate prompts, temperatures and models on reviewed reports to find the best configuration."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions.replies import parse_response
from laudaria.models.requests import Endpoint, Model, build_chat_request
from laudaria.operators.agreement import compute_agreement_scores, get_labelled_texts
from laudaria.operators.structuring import filter_non_blank
from laudaria.plans.evaluation import unpack_once
from laudaria.plans.workspace import materialize

_CATEGORY_HINT = (
    "A categoria é a da conclusão deste exame, nunca a de um exame anterior."
    " Se houver uma para cada mama, vale a maior."
)


def build_default_variants(endpoints: Iterable[Endpoint]) -> dict[str, Endpoint]:
    """Build three variants per endpoint: unchanged, at temperature 0, and with a category hint."""
    variants = {}
    for endpoint in endpoints:
        prompt_with_hint = f"{endpoint.instrucoes}\n\n{_CATEGORY_HINT}"
        variants[endpoint.modelo] = endpoint
        variants[f"{endpoint.modelo}, temperatura 0"] = endpoint._replace(
            temperatura=0.0
        )
        variants[f"{endpoint.modelo}, com dica"] = endpoint._replace(
            instrucoes=prompt_with_hint
        )
    return variants


def evaluate_variants(
    reports: DataFrame,
    reviews: DataFrame,
    model: Model,
    variants: Mapping[str, Endpoint],
    replayed: bool = False,
) -> DataFrame:
    """Run every variant on each reviewed report and return the variants' scores, best first.

    An unparseable response counts as a wrong category. A call that raised is excluded, as it says
    nothing about the configuration. So that raising on hard reports cannot improve a score, the scored
    `pares` are only the reports that all variants answered; a variant that answered none is left
    unscored. `cobertura` is the fraction of the `laudos` that a variant answered, and breaks ties.

    `replayed` responses come from runs that sent different reports to each model. Each variant is then
    scored independently, which is a weaker comparison, and the rows are flagged as `reproduzido`.
    """
    variant = F.col("variante")
    text = F.col("ds_laudo_medico")
    labelled_df = materialize(
        filter_non_blank(get_labelled_texts(reports, reviews)), "trial-cases"
    )
    # Run all variants in a single model stage so that they share its rate limit.
    request = F.coalesce(
        *(
            F.when(variant == name, build_chat_request(text, endpoint))
            for name, endpoint in variants.items()
        )
    )
    responses_df = model.answer(
        labelled_df.withColumn("variante", F.explode(F.lit(list(variants)))), request
    )
    parsed_df = unpack_once(
        responses_df, parse_response(F.col("_call"), [documents.ASSESSMENT])
    ).select(
        "variante",
        "cd_atendimento",
        "birads_medico",
        documents.birads(F.col("documento")).alias("birads"),
        "sucesso",
        "_call.tempo_s",
        F.col("_call.erro_tipo").isNull().alias("replied"),
    )
    results = materialize(parsed_df, "trial")
    variant_stats_df = results.groupBy("variante").agg(
        F.count("*").alias("laudos"),
        F.avg(F.col("replied").cast("int")).alias("cobertura"),
        F.count_if("sucesso").alias("sucessos"),
        F.avg("tempo_s").alias("tempo_medio_s"),
    )
    pairs = results.filter("replied")
    if not replayed:
        num_variants = pairs.select("variante").distinct().count()
        common_visits = (
            pairs.groupBy("cd_atendimento")
            .count()
            .filter(F.col("count") == num_variants)
        )
        pairs = pairs.join(common_visits, "cd_atendimento", "semi")
    return (
        variant_stats_df.join(
            compute_agreement_scores(pairs, "variante"), "variante", "left"
        )
        .withColumn("reproduzido", F.lit(replayed))
        .orderBy(F.desc_nulls_last("kappa"), F.desc("cobertura"), "variante")
    )
