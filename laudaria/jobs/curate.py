"""Finalise stored results by repairing their documents and applying doctors' reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions.text import sql_name
from laudaria.operators.agreement import get_latest_doctor_labels
from laudaria.operators.fields import with_fields
from laudaria.operators.lookups import current_result_ordering, current_run_ordering
from laudaria.operators.mending import repair_documents
from laudaria.operators.review import needs_review, with_review_fields
from laudaria.plans.skew import first_per_key, look_up, nulls_last
from laudaria.plans.workspace import materialize
from laudaria.template import Template

_VISIT_KEY_COLUMNS = ["cd_atendimento"]
_RUN_COLUMNS = ["processamento_sucesso", "dt_processamento"]
_REVIEW_COLUMNS = ["birads_medico", "acr_medico", "revisoes"]


def save_repaired(
    results: DataFrame, table: str, template: Template
) -> tuple[DataFrame, DataFrame]:
    """Repair the documents, then overwrite `table` with the valid rows and `<table>_invalidos` with the rest."""
    spark = results.sparkSession
    repaired_df = materialize(
        repair_documents(results, template), "mended", split_by="valido"
    )
    repaired_df.filter("valido").write.saveAsTable(table, mode="overwrite")
    repaired_df.filter("NOT valido").write.saveAsTable(
        f"{table}_invalidos", mode="overwrite"
    )
    return spark.table(table), spark.table(f"{table}_invalidos")


def _get_current_runs(results: DataFrame) -> DataFrame:
    """Return the status and timestamp of each visit's current result, with the matching row count in `_rows`."""
    runs = results.groupBy(*_VISIT_KEY_COLUMNS, *_RUN_COLUMNS).agg(
        F.count("*").alias("_rows")
    )
    return first_per_key(
        runs, _VISIT_KEY_COLUMNS, current_run_ordering(), [*_RUN_COLUMNS, "_rows"]
    )


def _get_current_results(results: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each visit's current result, joined with any extra columns in `runs` (see `_get_current_runs`).

    The narrow `runs` table is the build side of a shuffle hash join, so the documents are streamed.
    Only rows that tie within a run are sorted.
    """
    joined_df = look_up(
        results,
        runs.hint("shuffle_hash"),
        [*_VISIT_KEY_COLUMNS, *_RUN_COLUMNS],
        "inner",
    )
    unique_df = joined_df.filter("_rows = 1").drop("_rows")
    tied_df = joined_df.filter("_rows > 1").drop("_rows")
    value_columns = [
        sql_name(name) for name in tied_df.drop(*_VISIT_KEY_COLUMNS).columns
    ]
    return first_per_key(
        tied_df,
        _VISIT_KEY_COLUMNS,
        [*current_result_ordering(), *nulls_last("ds_laudo_medico")],
        value_columns,
    ).unionByName(unique_df)


def apply_reviews(
    results: DataFrame, reviews: DataFrame, template: Template
) -> DataFrame:
    """Return each visit's current result, with the doctors' `birads` and `acr` overriding the model's.

    `situacao` records whether a doctor confirmed or corrected the category or, if neither, whether a
    required review is still pending. `revisoes` counts the visit's reviews, including empty ones.
    """
    reviewed_runs = (
        _get_current_runs(results)
        .join(
            get_latest_doctor_labels(reviews).drop("dt_revisao"),
            _VISIT_KEY_COLUMNS,
            "left",
        )
        .join(
            get_latest_doctor_labels(reviews, "acr_medico").drop("dt_revisao"),
            _VISIT_KEY_COLUMNS,
            "left",
        )
        .join(
            reviews.groupBy(_VISIT_KEY_COLUMNS).agg(F.count("*").alias("revisoes")),
            _VISIT_KEY_COLUMNS,
            "left",
        )
    )
    enriched_df = with_fields(
        with_review_fields(_get_current_results(results, reviewed_runs), template),
        "acr",
    )
    result_columns = [
        sql_name(name) for name in enriched_df.drop(*_REVIEW_COLUMNS).columns
    ]
    doctor_birads = F.col("birads_medico")
    review_status = (
        F.when(doctor_birads == F.col("birads_modelo"), "confirmado")
        .when(doctor_birads.isNotNull(), "corrigido")
        .when(F.col("_required"), "pendente")
        .otherwise("automatico")
    )
    final_columns = {
        "birads": F.coalesce(doctor_birads, "birads_modelo"),
        "acr": F.coalesce("acr_medico", "acr_modelo"),
        "situacao": review_status,
        "revisoes": F.zeroifnull("revisoes"),
    }
    return (
        enriched_df.select(
            *result_columns, *_REVIEW_COLUMNS, needs_review().alias("_required")
        )
        .withColumnsRenamed({"birads": "birads_modelo", "acr": "acr_modelo"})
        .withColumns(final_columns)
        .drop("_required")
    )


def save_reviewed(
    results: DataFrame, reviews: DataFrame, table: str, template: Template
) -> DataFrame:
    """Overwrite `table` with the output of `apply_reviews`, and `<table>_sem_atendimento` with unmatched reviews."""
    spark = results.sparkSession
    apply_reviews(results, reviews, template).write.saveAsTable(table, mode="overwrite")
    unmatched_df = look_up(
        reviews, spark.table(table).select("cd_atendimento"), ["cd_atendimento"], "anti"
    )
    unmatched_df.write.saveAsTable(f"{table}_sem_atendimento", mode="overwrite")
    return spark.table(table)
