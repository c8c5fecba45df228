"""Compute follow-up due dates from the recommendations in structured reports."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laudaria.functions import documents
from laudaria.functions import json_values as jv
from laudaria.functions.times import utc_day
from laudaria.operators.fields import (
    PARSED_COLUMN,
    extract_fields,
    filter_successful,
    with_parsed_document,
)
from laudaria.plans.skew import first_per_key, nulls_last


def find_due_follow_ups(results: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the visits whose latest result has a follow-up due on or before `cutoff_date`.

    Categories 0, 4 and 5 are due immediately, for further imaging or a biopsy. Category 3 is due
    after six months. Categories 1 and 2 are due after 24 months if the report says so, otherwise 12.
    Ties between results of the same run go to the earlier follow-up. A visit whose exam date is
    missing or invalid (later than the processing date) is kept with a null due date.
    """
    category = F.col("birads")
    assessment = F.col(PARSED_COLUMN)[documents.ASSESSMENT]
    recommended_months = jv.as_label(
        jv.get_path(assessment, "detalhamento.categoria_1_2_seguimento_meses")
    )
    follow_up_months = (
        F.when(category.isin("0", "4", "5"), 0)
        .when(category == "3", 6)
        .when(
            category.isin("1", "2"),
            F.when(recommended_months == "24", 24).otherwise(12),
        )
    )
    assessments_df = extract_fields(
        with_parsed_document(filter_successful(results), [documents.ASSESSMENT]),
        "birads",
    )
    exam_date = F.col("dt_procedimento_realizado")
    valid_exam_date = F.when(exam_date <= utc_day(F.col("dt_processamento")), exam_date)
    value_columns = ["meses", "birads", "dt_procedimento_realizado"]
    latest_df = first_per_key(
        assessments_df.withColumns(
            {"meses": follow_up_months, "dt_procedimento_realizado": valid_exam_date}
        ),
        ["cd_atendimento"],
        [
            -F.unix_micros("dt_processamento"),
            *(sort_key for name in value_columns for sort_key in nulls_last(name)),
        ],
        value_columns,
    )
    due_date = F.add_months("dt_procedimento_realizado", "meses")
    return latest_df.withColumn("dt_retorno", due_date).filter(
        F.col("meses").isNotNull()
        & (due_date.isNull() | (due_date <= F.lit(cutoff_date)))
    )
