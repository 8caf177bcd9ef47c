"""Derive hire/dismissal flags, month columns and numeric values from bronze rows in either layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.common import ColumnOrName
from jobtide.functions.dates import date_parts, month_from_number, month_from_text
from jobtide.functions.numbers import comma_number, truncated_comma_number, whole_number
from jobtide.layouts import CURRENT, DELIVERY_COLUMNS, LEGACY

MONTH_COLUMN = "data_movimentacao"
COUNT_COLUMNS = ("admissoes", "desligamentos")

# Contract types flagged in both layouts, mapped to their (legacy, current) column names.
CONTRACT_TYPE_COLUMNS = {
    "on_call": ("ind_trab_intermitente", "indtrabintermitente"),
    "reduced": ("ind_trab_parcial", "indtrabparcial"),
    "apprentice": ("ind_aprendiz", "indicadoraprendiz"),
}


def is_hire() -> Column:
    """Check whether a row is a hire (the exact string '1'). Any other value, including null, is a dismissal."""
    return F.col("saldomovimentacao").eqNullSafe("1")


def is_legacy_hire() -> Column:
    return F.col("saldo_mov").eqNullSafe(1)


def is_on_time() -> Column:
    """Check whether a current-layout row's month matches its delivery month. False, not null, if either is missing."""
    return (F.col("competenciamov") == F.concat(*DELIVERY_COLUMNS)).eqNullSafe(True)


def with_movement_flags(
    movements: DataFrame, hire_condition: Column | None = None
) -> DataFrame:
    """Add the 0/1 flags `admissoes` and `desligamentos`. Exactly one is set per row."""
    hire_flag = (is_hire() if hire_condition is None else hire_condition).cast("int")
    return movements.withColumns(
        {"admissoes": hire_flag, "desligamentos": 1 - hire_flag}
    )


def cast_numeric_columns(movements: DataFrame) -> DataFrame:
    """Cast salary to a double and truncate weekly hours to an integer."""
    hours = truncated_comma_number("horascontratuais")
    return movements.withColumns(
        {"salario": comma_number("salario"), "horascontratuais": hours}
    )


def with_month_columns(movements: DataFrame) -> DataFrame:
    """Add the movement month as a date, plus the string partition columns `mes` and `ano`."""
    return movements.withColumn(
        MONTH_COLUMN, month_from_text("competenciamov")
    ).withColumns(date_parts(MONTH_COLUMN))


def gather_months(bronze: DataFrame, month_column: str = "competenciamov") -> DataFrame:
    """Rebalance bronze rows by month before writing, with one scan and one shuffle regardless of size.

    A small month goes to one task and so to one file. Adaptive query execution splits a skewed month into
    partitions of `spark.sql.adaptive.advisoryPartitionSizeInBytes`. Rows are shuffled as compact codes and
    decoded afterwards.
    """
    return bronze.hint("rebalance", month_column)


def totals() -> list[Column]:
    """Return aggregate expressions for hires, dismissals and net balance, over flags or pre-aggregated totals."""
    hires = F.sum("admissoes")
    dismissals = F.sum("desligamentos")
    return [
        hires.alias("admissoes"),
        dismissals.alias("desligamentos"),
        (hires - dismissals).alias("saldo"),
    ]


def aggregate_monthly_totals(movements: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate totals by raw month string and `keys`, then add the month as a date and the integer year `ano`.

    This is the only scan of the movements in most reports. Partial aggregation runs before the shuffle,
    so skewed keys cost nothing extra, and the month is parsed per group instead of per row. Invalid months
    remain separate groups until the caller aggregates again.
    """
    monthly = (
        with_movement_flags(movements).groupBy("competenciamov", *keys).agg(*totals())
    )
    return monthly.withColumn(
        MONTH_COLUMN, month_from_text("competenciamov")
    ).withColumn("ano", F.year(MONTH_COLUMN))


def conform_legacy(legacy: DataFrame) -> DataFrame:
    """Conform legacy-layout rows to the schema shared by both layouts."""
    contract_flags = (
        F.when(F.col(flag).isin(0, 1), F.col(flag) == 1).alias(contract_type)
        for contract_type, (flag, _) in CONTRACT_TYPE_COLUMNS.items()
    )
    return with_movement_flags(legacy, is_legacy_hire()).select(
        F.lit(LEGACY.name).alias("layout"),
        month_from_number("competencia_declarada").alias(MONTH_COLUMN),
        F.col("municipio").alias("localizacao_id"),
        "uf",
        F.col("cbo_2002_ocupacao").alias("ocupacao_id"),
        F.col("cnae_2_0_subclas").alias("subclasse_id"),
        "idade",
        comma_number("salario_mensal").alias("salario"),
        F.col("qtd_hora_contrat").alias("horascontratuais"),
        *COUNT_COLUMNS,
        *contract_flags,
    )


def conform_current(movements: DataFrame) -> DataFrame:
    """Conform current-layout rows to the schema shared by both layouts."""
    contract_flags = (
        F.when(F.col(flag).isin("0", "1"), F.col(flag) == "1").alias(contract_type)
        for contract_type, (_, flag) in CONTRACT_TYPE_COLUMNS.items()
    )
    return with_movement_flags(movements).select(
        F.lit(CURRENT.name).alias("layout"),
        month_from_text("competenciamov").alias(MONTH_COLUMN),
        whole_number("municipio").alias("localizacao_id"),
        whole_number("uf").alias("uf"),
        whole_number("cbo2002ocupacao").alias("ocupacao_id"),
        whole_number("subclasse").alias("subclasse_id"),
        whole_number("idade").alias("idade"),
        comma_number("salario").alias("salario"),
        truncated_comma_number("horascontratuais", "bigint").alias("horascontratuais"),
        *COUNT_COLUMNS,
        *contract_flags,
    )


def union_layouts(legacy: DataFrame, movements: DataFrame) -> DataFrame:
    """Union the conformed rows of both layouts. Only columns used downstream are read and parsed."""
    return conform_legacy(legacy).unionByName(conform_current(movements))
