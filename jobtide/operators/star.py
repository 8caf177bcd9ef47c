"""Star schema queries over the fact table and its two dimensions."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import empty_as_null
from jobtide.operators.dimensions import LOCATION, OCCUPATION, Dimension
from jobtide.operators.movements import (
    COUNT_COLUMNS,
    MONTH_COLUMN,
    aggregate_monthly_totals,
    totals,
)
from jobtide.runtime import broadcast_if_small, materialize


class ReconciliationError(RuntimeError):
    """Raised when the star schema drops or duplicates movements, or a dimension has duplicate keys."""


class StarSchema(NamedTuple):
    fact: DataFrame
    location: DataFrame
    occupation: DataFrame

    @property
    def dimensions(self) -> list[tuple[Dimension, DataFrame]]:
        return [(LOCATION, self.location), (OCCUPATION, self.occupation)]

    def joined(self) -> DataFrame:
        """Left join the fact table to both dimensions, setting `has_<dimension>` on matched rows."""
        df = self.fact
        for dimension, dimension_table in self.dimensions:
            with_match_flag = dimension_table.withColumn(
                f"has_{dimension.name}", F.lit(True)
            )
            df = df.join(broadcast_if_small(with_match_flag), dimension.key, "left")
        return df


def aggregate_yearly_measures(
    star: StarSchema, label_columns: Sequence[str]
) -> DataFrame:
    """Aggregate totals and mean salary by year and the given fact or dimension labels. Empty labels become null."""
    group_keys = (empty_as_null(column).alias(column) for column in label_columns)
    grouped = star.joined().groupBy(F.col("ano").cast("int").alias("ano"), *group_keys)
    return grouped.agg(*totals(), F.avg("salario").alias("mean_salary"))


def reconcile_row_counts(movements: DataFrame, star: StarSchema) -> DataFrame:
    """Return monthly row counts for the source, the fact table and the joined result. Raise if they differ."""
    for dimension, dimension_table in star.dimensions:
        duplicate = (
            dimension_table.groupBy(dimension.key)
            .count()
            .filter(F.col("count") > 1)
            .first()
        )
        if duplicate:
            raise ReconciliationError(
                f"{dimension.table_name} repeats the key {duplicate[dimension.key]}"
            )

    unmatched_conditions = {
        f"without_{dimension.name}": F.isnull(f"has_{dimension.name}")
        for dimension, _ in star.dimensions
    }
    source_counts = aggregate_monthly_totals(movements).select(
        MONTH_COLUMN, (F.col("admissoes") + F.col("desligamentos")).alias("source_rows")
    )
    fact_counts = star.fact.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("fact_rows"), *totals()
    )
    joined_counts = (
        star.joined()
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("joined_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in unmatched_conditions.items()
            ),
        )
    )
    all_counts = source_counts.unionByName(
        fact_counts, allowMissingColumns=True
    ).unionByName(joined_counts, allowMissingColumns=True)
    row_count_columns = ("source_rows", "fact_rows", "joined_rows")
    metric_columns = (*row_count_columns, *unmatched_conditions, *COUNT_COLUMNS)
    monthly_counts = materialize(
        all_counts.groupBy(MONTH_COLUMN).agg(
            *(F.sum(F.zeroifnull(name)).alias(name) for name in metric_columns)
        )
    )

    if mismatch := monthly_counts.filter(
        F.least(*row_count_columns) != F.greatest(*row_count_columns)
    ).first():
        raise ReconciliationError(f"Row counts differ: {mismatch.asDict()}")
    return monthly_counts
