"""Data quality checks on bronze movements for problems that downstream steps would silently accept."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.dates import month_from_text
from jobtide.functions.numbers import is_comma_number, whole_number
from jobtide.layouts import DELIVERY_COLUMNS, SOURCE_PATH
from jobtide.operators.columns import null_safe_join, require_columns
from jobtide.operators.dictionary import Dictionary
from jobtide.operators.fact import CODED_COLUMNS
from jobtide.operators.movements import MONTH_COLUMN, is_hire, with_month_columns

SKETCH_BITS = 14

# Maps each rule name to its column and the predicate that valid values satisfy. Null fails every rule.
VALIDATION_RULES = {
    "bad_month": ("competenciamov", lambda text: month_from_text(text).isNotNull()),
    "bad_sign": ("saldomovimentacao", lambda text: text.isin("1", "-1")),
    "bad_location": ("municipio", lambda text: whole_number(text).isNotNull()),
    "bad_occupation": ("cbo2002ocupacao", lambda text: whole_number(text).isNotNull()),
    "bad_salary": ("salario", is_comma_number),
    "bad_hours": ("horascontratuais", is_comma_number),
}


def find_invalid_movements(movements: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with the names of the violated rules in `failed_rules`."""
    require_columns(
        movements,
        [*DELIVERY_COLUMNS, *(column for column, _ in VALIDATION_RULES.values())],
    )
    violations = (
        F.when(~is_valid(F.col(column)).eqNullSafe(True), rule)
        for rule, (column, is_valid) in VALIDATION_RULES.items()
    )
    invalid_rows = movements.withColumn(
        "failed_rules", F.concat_ws(",", *violations)
    ).filter(F.col("failed_rules") != "")
    return invalid_rows.withColumn("failed_rules", F.split("failed_rules", ","))


def summarize_validation(movements: DataFrame, invalid_rows: DataFrame) -> DataFrame:
    """Count total, passed and failed rows per delivery, along with the failures for each rule."""
    rule_counts = (
        F.count_if(F.array_contains("failed_rules", rule)).alias(rule)
        for rule in VALIDATION_RULES
    )
    failures = invalid_rows.groupBy(*DELIVERY_COLUMNS).agg(
        *rule_counts, F.count("*").alias("failed_rows")
    )
    row_counts = movements.groupBy(*DELIVERY_COLUMNS).agg(
        F.count("*").alias("row_count")
    )
    summary = null_safe_join(row_counts, failures, DELIVERY_COLUMNS, "left").fillna(
        0, [*VALIDATION_RULES, "failed_rows"]
    )
    return summary.withColumn("passed_rows", F.col("row_count") - F.col("failed_rows"))


def find_unknown_codes(
    movements: DataFrame, dictionary: Dictionary, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Return the codes in use that have no dictionary label, with the reason, row count and first delivery."""
    join_keys = ["domain_name", "code_text"]
    used_codes = (
        _value_counts(movements, DELIVERY_COLUMNS, columns, *join_keys)
        .dropna(subset="code_text")
        .groupBy(*join_keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(F.concat_ws("/", *DELIVERY_COLUMNS)).alias("first_delivery"),
        )
    )
    domains = (
        dictionary.entries.select("domain_name")
        .distinct()
        .withColumn("has_domain", F.lit(True))
    )
    reason = F.when(F.col("has_code"), "blank_label").when(
        F.col("has_domain"), "unknown_code"
    )
    return (
        used_codes.join(
            dictionary.entries.withColumn("has_code", F.lit(True)), join_keys, "left"
        )
        .filter(F.col("label_text").isNull())
        .join(domains, "domain_name", "left")
        .select(
            *join_keys,
            reason.otherwise("missing_sheet").alias("reason"),
            "row_count",
            "first_delivery"
        )
    )


def profile_columns(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Profile string columns: null, blank, integer and distinct value counts, and maximum length.

    Runs a single aggregation and unpivots its small result. All counts are exact except
    `distinct_values`, which a HyperLogLog sketch estimates with a standard error below 1%.
    """

    def build_column_stats(name: str) -> Column:
        value = F.col(name)
        # Hash values first, because the sketch would otherwise ignore empty strings.
        sketch = F.hll_sketch_agg(
            F.when(value.isNotNull(), F.xxhash64(value)), SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("null_count"),
            F.count_if(F.trim(value) == "").alias("blank_count"),
            F.count(whole_number(value)).alias("whole_count"),
            F.max(F.length(value)).alias("max_length"),
            F.hll_sketch_estimate(sketch).alias("distinct_values"),
        )

    return (
        df.groupBy(*group_by)
        .agg(F.array(*map(build_column_stats, columns)).alias("figures"))
        .select(*group_by, F.inline("figures"))
    )


def split_by_delivery(
    df: DataFrame, reissues: DataFrame, max_filter_deliveries: int = 100
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into the rows whose delivery appears in `reissues` and the remaining rows.

    Up to `max_filter_deliveries` deliveries become a filter, which allows partition and row group pruning. Larger
    sets use a broadcast join, which is safe as there are only twelve deliveries a year. Neither path shuffles `df`.
    """
    deliveries = reissues.select(*DELIVERY_COLUMNS).distinct()
    delivery_keys = deliveries.take(max_filter_deliveries + 1)
    if len(delivery_keys) > max_filter_deliveries:
        return tuple(
            null_safe_join(df, F.broadcast(deliveries), DELIVERY_COLUMNS, how)
            for how in ("left_semi", "left_anti")
        )
    year, month = map(F.col, DELIVERY_COLUMNS)
    is_reissued = reduce(
        or_,
        (year.eqNullSafe(y) & month.eqNullSafe(m) for y, m in delivery_keys),
        F.lit(False),
    )
    return df.filter(is_reissued), df.filter(~is_reissued)


def reissue_changes(existing: DataFrame, reissues: DataFrame) -> DataFrame:
    """Count kept, added and removed rows and the net balance change per reissued delivery and month.

    Movements have no primary key, so the two versions are compared as multisets by counting each distinct row
    on both sides. This avoids a many-to-many join between duplicates.
    """
    existing = existing.drop(SOURCE_PATH)
    reissues = reissues.drop(SOURCE_PATH)
    previous, _ = split_by_delivery(existing, reissues)
    versions = previous.withColumn("is_new", F.lit(False)).unionByName(
        reissues.withColumn("is_new", F.lit(True))
    )
    row_counts = versions.groupBy(*existing.columns).agg(
        F.count_if(~F.col("is_new")).alias("before"),
        F.count_if("is_new").alias("after"),
    )
    count_delta = F.col("after") - F.col("before")
    return (
        with_month_columns(row_counts)
        .groupBy(*DELIVERY_COLUMNS, MONTH_COLUMN)
        .agg(
            F.sum(F.least("before", "after")).alias("kept"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("added"),
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("removed"),
            F.sum(F.when(is_hire(), count_delta).otherwise(-count_delta)).alias(
                "saldo_change"
            ),
        )
    )


def _value_counts(
    df: DataFrame,
    group_by: Sequence[str],
    columns: Sequence[str],
    name_column: str,
    value_column: str,
) -> DataFrame:
    """Count each value in each of `columns` in one scan. Groups by column index, which hashes faster than the name."""
    unpivoted = df.select(
        *group_by, F.posexplode(F.array(*columns)).alias(name_column, value_column)
    )
    counts = unpivoted.groupBy(*group_by, name_column, value_column).agg(
        F.count("*").alias("row_count")
    )
    return counts.withColumn(name_column, F.get(F.lit(list(columns)), name_column))
