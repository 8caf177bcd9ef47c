"""Reporting tables for labour market dashboards: hires and dismissals by location, industry and demographic.

Each report pre-aggregates the movements by code before joining dimensions and labels. This reduces a hot
municipality or occupation to a few rows, which avoids skew in joins and windows.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions.dates import month_from_text, month_index
from jobtide.functions.numbers import whole_number
from jobtide.functions.text import blank_as_null
from jobtide.operators.columns import drop_null_key_groups
from jobtide.operators.dictionary import Dictionary
from jobtide.operators.dimensions import LOCATION, OCCUPATION, Dimension, nulls_last
from jobtide.operators.movements import (
    CONTRACT_TYPE_COLUMNS,
    COUNT_COLUMNS,
    MONTH_COLUMN,
    is_hire,
    aggregate_monthly_totals,
    totals,
    with_movement_flags,
)
from jobtide.operators.series import SEASONAL_PERIOD, SeriesSpec
from jobtide.operators.series_set import SeriesSet
from jobtide.runtime import materialize

GEOGRAPHY_COLUMNS = ("regiao", "uf", "localizacao_id")
GEOGRAPHY_LEVELS = ("municipality", "state", "region", "nation")
DEMOGRAPHIC_COLUMNS = ("sexo", "racacor", "graudeinstrucao")
MAX_AGE = 119


def balance_by_state(movements: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Aggregate monthly totals by each municipality's region and state in the location dimension."""
    by_code = (
        _aggregate_by_dimension(movements, LOCATION)
        .groupBy(MONTH_COLUMN, "regiao", "uf")
        .agg(*totals())
    )
    return _aggregate_by_label(by_code, dictionary, [MONTH_COLUMN], ["regiao", "uf"])


def geography_rollup(movements: DataFrame) -> DataFrame:
    """Roll up yearly totals by municipality, state, region and nation. All levels sum to the same total."""
    grouping_sets = [
        ("ano", *GEOGRAPHY_COLUMNS[:depth])
        for depth in range(len(GEOGRAPHY_COLUMNS) + 1)
    ]
    level_name = F.get(F.lit(list(GEOGRAPHY_LEVELS)), F.bit_count(F.grouping_id()))
    grouped = _aggregate_by_dimension(movements, LOCATION).groupingSets(
        grouping_sets, "ano", *GEOGRAPHY_COLUMNS
    )
    return grouped.agg(level_name.alias("geo_level"), *totals()).select(
        "ano", "geo_level", *GEOGRAPHY_COLUMNS, *COUNT_COLUMNS, "saldo"
    )


def balance_by_industry(movements: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Aggregate yearly totals by industry section, taken from both the movement and the occupation dimension.

    The difference between the two bases shows how reliable the dimension-based industry totals are.
    """
    section_by_basis = F.explode(
        F.create_map(F.lit("movement"), "secao", F.lit("dimension"), "kept.secao")
    )
    exploded = _aggregate_with_canonical_codes(movements, OCCUPATION).select(
        section_by_basis.alias("basis", "secao"), "ano", *COUNT_COLUMNS
    )
    by_code = exploded.groupBy("basis", "ano", "secao").agg(*totals())
    return _aggregate_by_label(by_code, dictionary, ["basis", "ano"], ["secao"])


def top_occupations(
    movements: DataFrame, dictionary: Dictionary, top_n: int = 10
) -> DataFrame:
    """Return the occupations with the largest net job gains and losses in each state and year."""
    group_keys = ["ano", "uf", "cbo2002ocupacao"]
    valid_movements = movements.filter(
        blank_as_null("uf").isNotNull() & blank_as_null("cbo2002ocupacao").isNotNull()
    )
    yearly_totals = (
        aggregate_monthly_totals(valid_movements, "uf", "cbo2002ocupacao")
        .groupBy(*group_keys)
        .agg(*totals())
        .dropna()
    )
    rank_window = Window.partitionBy("ano", "uf", "direction").orderBy(
        F.abs("saldo").desc(), "cbo2002ocupacao"
    )
    ranked = (
        yearly_totals.filter(F.col("saldo") != 0)
        .withColumn("direction", F.when(F.col("saldo") > 0, "gain").otherwise("loss"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
    )
    labelled = dictionary.label(ranked, {"cbo2002ocupacao": "ocupacao"})
    return labelled.select(
        "ano", "uf", "direction", "place", "cbo2002ocupacao", "ocupacao", "saldo"
    )


def worker_profile_cube(movements: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Aggregate yearly totals for every combination of sex, ethnic group, education level and age decade.

    `rolled_up` is a bitmask of the attributes aggregated over, which distinguishes subtotals from null labels.
    """
    age = whole_number("idade")
    attributes = (*DEMOGRAPHIC_COLUMNS, "age_decade")
    decade = F.when(age.between(0, MAX_AGE), age - age % 10).cast("int")
    by_age = aggregate_monthly_totals(
        movements, *DEMOGRAPHIC_COLUMNS, "idade"
    ).withColumn("age_decade", decade)
    by_code = by_age.groupBy("ano", *attributes).agg(*totals())
    grouping_sets = [
        ("ano", *(name for bit, name in enumerate(attributes) if mask >> bit & 1))
        for mask in range(2 ** len(attributes))
    ]
    return (
        dictionary.label(by_code, dict(zip(DEMOGRAPHIC_COLUMNS, DEMOGRAPHIC_COLUMNS)))
        .groupingSets(grouping_sets, "ano", *attributes)
        .agg(F.grouping_id().cast("int").alias("rolled_up"), *totals())
        .select("ano", "rolled_up", *attributes, *COUNT_COLUMNS, "saldo")
    )


def dismissal_reasons(movements: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Compute monthly dismissal counts and shares by reason. Dismissals are identified by the movement's sign."""
    by_code = aggregate_monthly_totals(movements.filter(~is_hire()), "tipomovimentacao")
    share = F.col("desligamentos") / F.sum("desligamentos").over(
        Window.partitionBy(MONTH_COLUMN)
    )
    return _aggregate_by_label(
        by_code, dictionary, [MONTH_COLUMN], ["tipomovimentacao"]
    ).select(
        MONTH_COLUMN,
        F.col("tipomovimentacao").alias("tipo_movimentacao"),
        "desligamentos",
        share.alias("month_share"),
    )


def contract_form_shares(conformed: DataFrame) -> DataFrame:
    """Compute each contract type's share of monthly hires, ignoring null flags, and the hires' mean hours."""
    shares = (
        F.avg(F.col(contract_type).cast("int")).alias(f"{contract_type}_share")
        for contract_type in CONTRACT_TYPE_COLUMNS
    )
    monthly_stats = (
        conformed.filter(F.col("admissoes") == 1)
        .groupBy(MONTH_COLUMN)
        .agg(
            F.count("*").alias("admissoes"),
            *shares,
            F.avg("horascontratuais").alias("mean_hours"),
        )
    )
    return drop_null_key_groups(monthly_stats, [MONTH_COLUMN], "admissoes")


def running_balance(monthly_totals: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Align series to a shared calendar and add year-to-date and rolling 12-month sums and year-over-year change."""
    series_window = Window.partitionBy(*spec.keys).orderBy("pos")
    ytd_window = Window.partitionBy(*spec.keys, F.year(spec.period)).orderBy("pos")
    rolling_sum = F.sum(spec.value).over(
        series_window.rowsBetween(1 - SEASONAL_PERIOD, Window.currentRow)
    )
    return (
        SeriesSet.on_shared_calendar(monthly_totals, spec)
        .timeline()
        .select(
            *spec.keys,
            spec.period,
            spec.value,
            F.sum(spec.value).over(ytd_window).alias(f"{spec.value}_ytd"),
            F.when(F.col("pos") >= SEASONAL_PERIOD - 1, rolling_sum).alias(
                f"{spec.value}_12m"
            ),
            (
                F.col(spec.value)
                - F.lag(spec.value, SEASONAL_PERIOD).over(series_window)
            ).alias("seasonal_diff"),
        )
    )


def late_report_revisions(movements: DataFrame) -> DataFrame:
    """Compute the declared, cumulative and remaining balance for each movement month and declaration month."""
    late_count = F.count_if(F.col("indicadordeforadoprazo") == "1")
    declaration_totals = (
        with_movement_flags(movements)
        .groupBy("competenciamov", "competenciadec")
        .agg(
            F.count("*").alias("row_count"), late_count.alias("flagged_late"), *totals()
        )
        .withColumns(
            {
                MONTH_COLUMN: month_from_text("competenciamov"),
                "declared_month": month_from_text("competenciadec"),
            }
        )
        .dropna()
    )
    cumulative_balance = F.sum("saldo").over(
        Window.partitionBy(MONTH_COLUMN).orderBy("declared_month")
    )
    return declaration_totals.select(
        MONTH_COLUMN,
        "declared_month",
        (month_index("declared_month") - month_index(MONTH_COLUMN)).alias(
            "delay_months"
        ),
        "row_count",
        "flagged_late",
        "saldo",
        cumulative_balance.alias("saldo_known"),
        (
            F.sum("saldo").over(Window.partitionBy(MONTH_COLUMN)) - cumulative_balance
        ).alias("saldo_to_come"),
    )


def occupation_breadth(conformed: DataFrame) -> DataFrame:
    """Count the distinct occupations with hires in each municipality and year.

    The count is exact. It shuffles one row per municipality, year and occupation, which is less data than
    one approximate-count sketch per municipality and year.
    """
    hires = conformed.filter(F.col("admissoes") == 1).withColumn(
        "ano", F.year(MONTH_COLUMN)
    )
    return (
        hires.groupBy("localizacao_id", "ano", "ocupacao_id")
        .agg(
            F.count_if(
                (F.col("localizacao_id") > 0)
                & (F.col("ocupacao_id") > 0)
                & (F.col("ano") > 0)
            ).alias("coded")
        )
        .filter(F.col("coded") > 0)
        .groupBy("localizacao_id", "ano")
        .agg(F.sum("coded").alias("admissoes"), F.count("*").alias("occupations"))
    )


def frequent_job_markets(
    movements: DataFrame, support_denominator: int = 1000
) -> DataFrame:
    """Return municipality-occupation pairs covering at least `1 / support_denominator` of movements with both keys.

    The counts are exact: they are partially aggregated before the shuffle, and the code lists bound the cardinality.
    """
    group_keys = (
        whole_number(dimension.code).alias(dimension.key)
        for dimension in (LOCATION, OCCUPATION)
    )
    counts = materialize(
        movements.groupBy(*group_keys)
        .agg(F.count("*").alias("estimated_rows"))
        .dropna()
    )
    with_total = counts.withColumn(
        "total_rows", counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(
        F.col("estimated_rows") * support_denominator >= F.col("total_rows")
    )


def _aggregate_with_canonical_codes(
    movements: DataFrame, dimension: Dimension
) -> DataFrame:
    """Aggregate monthly totals by code and add the dimension key and its canonical codes (`kept`) in one scan.

    The window processes one row per month and code combination. Rows with a null key get no canonical codes
    and are partitioned by their raw code to avoid skew.
    """
    key = F.col(dimension.key)
    key_window = Window.partitionBy(key, F.when(key.isNull(), F.col(dimension.code)))
    canonical_codes = F.when(
        key.isNotNull(), F.min(nulls_last(list(dimension.labels))).over(key_window)
    )
    monthly_totals = aggregate_monthly_totals(movements, *dimension.labels).withColumn(
        dimension.key, whole_number(dimension.code)
    )
    return monthly_totals.withColumn("kept", canonical_codes)


def _aggregate_by_dimension(movements: DataFrame, dimension: Dimension) -> DataFrame:
    """Aggregate monthly totals, replacing attribute codes with the canonical codes for each dimension key."""
    canonical_columns = {name: F.col(f"kept.{name}") for name in dimension.attributes}
    return _aggregate_with_canonical_codes(movements, dimension).withColumns(
        canonical_columns
    )


def _aggregate_by_label(
    by_code: DataFrame,
    dictionary: Dictionary,
    group_keys: list[str],
    code_columns: list[str],
) -> DataFrame:
    """Replace codes with labels and sum the totals of codes that share a label."""
    return (
        dictionary.label(by_code, dict(zip(code_columns, code_columns)))
        .groupBy(*group_keys, *code_columns)
        .agg(*totals())
    )
