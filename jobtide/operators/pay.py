"""Pay reports. Statistics use positive salaries only; outliers are kept and pay units are not converted."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import month_from_text
from jobtide.functions.numbers import comma_number, whole_number
from jobtide.operators.columns import null_safe_join
from jobtide.operators.dictionary import Dictionary
from jobtide.operators.medians import exact_median
from jobtide.operators.movements import (
    MONTH_COLUMN,
    is_hire,
    with_month_columns,
    cast_numeric_columns,
)
from jobtide.runtime import materialize


def hiring_pay_by_occupation(movements: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute hire counts and the mean and exact median starting salary by year, occupation and sex."""
    keys = ["ano", "ocupacao_id", "sexo"]
    hires = dictionary.decode(movements.filter(is_hire()), {"sexo": "sexo"}).select(
        F.year(month_from_text("competenciamov")).alias("ano"),
        whole_number("cbo2002ocupacao").alias("ocupacao_id"),
        "sexo",
        comma_number("salario").alias("salario"),
    )
    frequencies = materialize(
        hires.groupBy(*keys, "salario").agg(F.count("*").alias("hires"))
    )
    paid_hires = F.when(F.col("salario") > 0, F.col("hires")).otherwise(0)
    means = frequencies.groupBy(*keys).agg(
        F.sum("hires").alias("admissoes"),
        F.sum(paid_hires).alias("paid_hires"),
        F.try_divide(F.sum(paid_hires * F.col("salario")), F.sum(paid_hires)).alias(
            "mean_salary"
        ),
    )
    medians = exact_median(frequencies, keys, "salario", "hires").withColumnRenamed(
        "median", "median_salary"
    )
    return null_safe_join(means, medians, keys, "left")


def entry_exit_pay(movements: DataFrame) -> DataFrame:
    """Compute the mean salaries of hired and dismissed workers, and their ratio, by month and industry section."""
    return (
        with_month_columns(cast_numeric_columns(movements))
        .withColumns({"paid": F.col("salario") > 0, "hired": is_hire()})
        .groupBy(MONTH_COLUMN, "secao")
        .agg(
            F.count_if(F.col("paid") & F.col("hired")).alias("paid_hires"),
            F.count_if(F.col("paid") & ~F.col("hired")).alias("paid_dismissals"),
            F.avg(F.when(F.col("paid") & F.col("hired"), F.col("salario"))).alias(
                "entry_salary"
            ),
            F.avg(F.when(F.col("paid") & ~F.col("hired"), F.col("salario"))).alias(
                "exit_salary"
            ),
        )
        .filter(F.col("paid_hires") + F.col("paid_dismissals") > 0)
        .withColumn("salary_ratio", F.try_divide("entry_salary", "exit_salary"))
    )


def starting_pay_percentiles(
    conformed: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Estimate starting salary percentiles by year and state, using mergeable sketches of bounded size.

    Each estimate is an observed salary whose rank is off by at most `relative_error` times the group size.
    """
    salary = F.when(F.col("salario") > 0, F.col("salario"))
    quantiles = F.percentile_approx(
        salary,
        [percentile / 100 for percentile in percentiles],
        int(1 / relative_error),
    )
    estimates = (
        F.get("pays", i).alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    )
    return (
        conformed.filter(F.col("admissoes") == 1)
        .groupBy(F.year(MONTH_COLUMN).alias("ano"), "uf")
        .agg(F.count(salary).alias("paid_hires"), quantiles.alias("pays"))
        .dropna(subset=["ano", "pays"])
        .select("ano", "uf", "paid_hires", *estimates)
    )
