"""Monthly balances (hires minus dismissals), the input time series for all downstream models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.numbers import whole_number
from jobtide.layouts import CURRENT
from jobtide.operators.columns import drop_null_key_groups
from jobtide.operators.movements import (
    MONTH_COLUMN,
    conform_legacy,
    aggregate_monthly_totals,
    totals,
)

# Maps each numeric key that balances can be grouped by to its bronze source column.
AREA_COLUMNS = {"uf": "uf", "localizacao_id": "municipio"}

BALANCE_QUERY = """
    SELECT data_movimentacao, sum(admissoes) - sum(desligamentos) AS saldo
    FROM IDENTIFIER(:fact)
    GROUP BY data_movimentacao
    ORDER BY data_movimentacao NULLS LAST
"""


def query_monthly_balance(spark: SparkSession, fact_table: str) -> DataFrame:
    """Query the national monthly balance from `fact_table`, a table or view name. Null dates sort last."""
    return spark.sql(BALANCE_QUERY, args={"fact": fact_table})


def aggregate_legacy_totals(legacy: DataFrame, *keys: str) -> DataFrame:
    """Aggregate legacy-layout totals by valid month and any `keys` from `AREA_COLUMNS`."""
    return drop_null_key_groups(
        conform_legacy(legacy).groupBy("layout", *keys, MONTH_COLUMN).agg(*totals()),
        [MONTH_COLUMN],
        "saldo",
    )


def aggregate_current_totals(movements: DataFrame, *keys: str) -> DataFrame:
    """Aggregate current-layout totals by valid month and `keys`. Codes are parsed as numbers per group, not per row."""
    numeric_keys = (whole_number(AREA_COLUMNS[key]).alias(key) for key in keys)
    raw_totals = aggregate_monthly_totals(
        movements, *(AREA_COLUMNS[key] for key in keys)
    ).withColumn("layout", F.lit(CURRENT.name))
    return drop_null_key_groups(
        raw_totals.groupBy("layout", *numeric_keys, MONTH_COLUMN).agg(*totals()),
        [MONTH_COLUMN],
        "saldo",
    )


def union_history(legacy: DataFrame, movements: DataFrame, *keys: str) -> DataFrame:
    """Union the monthly totals of both layouts. Overlapping months are not deduplicated."""
    return aggregate_legacy_totals(legacy, *keys).unionByName(
        aggregate_current_totals(movements, *keys)
    )


def consolidate(history: DataFrame, current: DataFrame) -> DataFrame:
    """Union the published legacy balances with the current ones. Overlapping months are not deduplicated."""

    def tag_source(balances: DataFrame, source: str) -> DataFrame:
        return balances.select(
            MONTH_COLUMN, F.lit(source).alias("source_name"), "saldo"
        ).dropna(subset=MONTH_COLUMN)

    return tag_source(history, "history").unionByName(tag_source(current, "movements"))
