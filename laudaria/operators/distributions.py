"""Counts, distributions and summary statistics over a result table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from laudaria.functions.documents import finding_bucket, is_suspicious
from laudaria.functions.nested import make_struct
from laudaria.functions.ratios import rounded_percent
from laudaria.functions.times import utc_day
from laudaria.operators.fields import findings_table, filter_successful, with_fields
from laudaria.plans.skew import look_up


def _count_by_field(results: DataFrame, field: str, group_key: Column) -> DataFrame:
    successful_df = with_fields(filter_successful(results), field)
    return successful_df.groupBy(group_key).agg(F.count("*").alias("quantidade"))


def _with_percentage(counts_df: DataFrame) -> DataFrame:
    total = counts_df.agg(F.sum("quantidade")).scalar()
    return counts_df.withColumn(
        "percentual", rounded_percent(F.col("quantidade"), total)
    )


def birads_counts(results: DataFrame) -> DataFrame:
    """Count successful reports per BI-RADS category, sorted by category."""
    return _count_by_field(results, "birads", F.col("birads")).orderBy("birads")


def birads_distribution(results: DataFrame) -> DataFrame:
    """Return the count and percentage of successful reports per BI-RADS category, sorted by category."""
    return _with_percentage(
        _count_by_field(results, "birads", F.col("birads"))
    ).orderBy("birads")


def density_distribution(results: DataFrame) -> DataFrame:
    """Return the count and percentage of successful reports per ACR density, sorted by density."""
    return _with_percentage(_count_by_field(results, "acr", F.col("acr"))).orderBy(
        "acr"
    )


def finding_distribution(results: DataFrame) -> DataFrame:
    """Return the count and percentage of successful reports per finding-count bucket, most frequent first."""
    bucket = finding_bucket(F.col("num_achados")).alias("categoria_achados")
    return _with_percentage(_count_by_field(results, "num_achados", bucket)).orderBy(
        F.desc("quantidade")
    )


def run_summary(results: DataFrame) -> DataFrame:
    """Summarize a run's totals, errors and BI-RADS, density and finding distributions in one scan.

    Each row is a label (`rotulo`) within a section (`secao`), with its count and its percentage of
    that section.
    """
    is_success = F.col("processamento_sucesso")

    def make_label(section: str, value: Column) -> Column:
        return make_struct({"secao": F.lit(section), "rotulo": value})

    total_label = make_label("geral", F.lit("total_laudos"))
    success_label = make_label("geral", F.lit("sucessos"))
    labels = F.when(
        is_success,
        F.array(
            total_label,
            success_label,
            make_label("birads", F.col("birads")),
            make_label("acr", F.col("acr")),
            make_label("achados", finding_bucket(F.col("num_achados"))),
        ),
    ).otherwise(F.array(total_label, make_label("erros", F.col("erro_processamento"))))
    exploded_df = with_fields(results, "birads", "acr", "num_achados").select(
        F.inline(labels), F.lit(1)
    )
    zero_counts_df = results.sparkSession.tvf.inline(
        F.array(total_label, success_label)
    ).select("*", F.lit(0))
    counts_df = (
        exploded_df.union(zero_counts_df)
        .toDF("secao", "rotulo", "rows")
        .groupBy("secao", "rotulo")
        .agg(F.sum("rows").alias("quantidade"))
    )
    is_overall = F.col("secao") == "geral"
    totals_df = counts_df.groupBy("secao").agg(
        F.when(is_overall, F.max("quantidade"))
        .otherwise(F.sum("quantidade"))
        .alias("total")
    )
    percentage = rounded_percent(F.col("quantidade"), F.col("total"))
    return (
        look_up(counts_df, totals_df, ["secao"])
        .withColumn("percentual", percentage)
        .drop("total")
    )


def finding_profile(results: DataFrame) -> DataFrame:
    """Aggregate finding counts, visits and sizes by BI-RADS category, type, laterality and quadrant."""
    return (
        findings_table(results)
        .groupBy("birads", "tipo_achado", "lateralidade", "quadrante")
        .agg(
            F.count("*").alias("achados"),
            F.count_distinct("cd_atendimento").alias("atendimentos"),
            F.count_if(F.col("evolucao").isin("novo", "aumentou")).alias(
                "novos_ou_maiores"
            ),
            F.avg("maior_diametro_mm").alias("diametro_medio_mm"),
            F.max("maior_diametro_mm").alias("diametro_maximo_mm"),
        )
    )


def procedure_profile(results: DataFrame) -> DataFrame:
    """Aggregate volume, incomplete, suspicious and dense counts, and turnaround days per procedure code."""
    successful_df = filter_successful(results)
    volumes_df = (
        with_fields(successful_df, "birads", "acr")
        .groupBy("cd_procedimento")
        .agg(
            F.count("*").alias("laudos"),
            F.count_distinct("cd_atendimento").alias("atendimentos"),
            F.count_if(F.col("birads") == "0").alias("incompletos"),
            F.count_if(is_suspicious(F.col("birads"))).alias("suspeitos"),
            F.count_if(F.col("acr").isin("C", "D")).alias("densas"),
        )
    )
    return look_up(volumes_df, _delay_percentiles(successful_df), ["cd_procedimento"])


def _delay_percentiles(df: DataFrame) -> DataFrame:
    """Compute exact delay percentiles from a histogram, which has one row per day regardless of volume."""
    delay_days = F.datediff(
        utc_day(F.col("dt_processamento")), "dt_procedimento_realizado"
    )
    histogram_df = (
        df.filter(delay_days >= 0)
        .groupBy("cd_procedimento", delay_days.alias("days"))
        .count()
    )
    procedure_window = Window.partitionBy("cd_procedimento")
    cumulative_df = histogram_df.withColumns(
        {
            "reached": F.sum("count").over(procedure_window.orderBy("days")),
            "total": F.sum("count").over(procedure_window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = F.col("reached") * 100 >= F.col("total") * percent
        return F.min(F.when(reaches_percentile, F.col("days"))).alias(
            f"dias_p{percent}"
        )

    return cumulative_df.groupBy("cd_procedimento").agg(
        compute_percentile(50), compute_percentile(95)
    )
