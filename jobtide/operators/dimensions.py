"""Location and occupation dimension tables.

A key may occur with several attribute combinations, such as an occupation that appears in many industries. Each
dimension keeps the lexicographically smallest code combination, nulls last, so results never depend on row order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.numbers import whole_number
from jobtide.functions.text import empty_as_null, folder_name
from jobtide.layouts import DELIVERY_COLUMNS
from jobtide.operators.columns import drop_null_key_groups
from jobtide.operators.dictionary import Dictionary


@dataclass(frozen=True)
class Dimension:
    """Dimension definition. `labels` maps code columns to label columns; `key` is the first code parsed as a number."""

    name: str
    key: str
    labels: Mapping[str, str]
    partition_by: tuple[str, ...]

    @property
    def table_name(self) -> str:
        return f"dim_{self.name}"

    @property
    def code(self) -> str:
        return next(iter(self.labels))

    @property
    def attributes(self) -> list[str]:
        return list(self.labels)[1:]


LOCATION = Dimension(
    name="location",
    key="localizacao_id",
    labels={"municipio": "municipio", "uf": "uf", "regiao": "regiao"},
    partition_by=("regiao", "uf"),
)
OCCUPATION = Dimension(
    name="occupation",
    key="ocupacao_id",
    labels={"cbo2002ocupacao": "ocupacao", "secao": "secao", "subclasse": "subclasse"},
    partition_by=("secao",),
)
DIMENSIONS = (LOCATION, OCCUPATION)


def nulls_last(columns: Sequence[str]) -> Column:
    """Build a struct sort key that orders by `columns` ascending, nulls last."""
    field_pairs = (
        (F.isnull(column).alias(f"{column}_is_null"), F.col(column))
        for column in columns
    )
    return F.struct(*(field for pair in field_pairs for field in pair))


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the smallest row ordered by `columns`. Unlike `dropDuplicates`, this is deterministic."""
    min_rows = df.groupBy(*keys).agg(F.min(nulls_last(columns)).alias("kept"))
    return min_rows.select(*keys, *(f"kept.{column}" for column in columns))


def count_code_variants(
    movements: DataFrame, dimension: Dimension, *extra_keys: str
) -> DataFrame:
    """Return each distinct code combination per dimension key, with its `row_count`.

    Counting uses hash aggregation, whereas a minimum over strings would require sorting all the movements.
    """
    variants = movements.groupBy(*dimension.labels, *extra_keys).agg(
        F.count("*").alias("row_count")
    )
    keyed = variants.withColumn(dimension.key, whole_number(dimension.code))
    return drop_null_key_groups(keyed, [dimension.key], "row_count")


def select_canonical_codes(movements: DataFrame, dimension: Dimension) -> DataFrame:
    """Select the canonical (smallest) code combination for each dimension key."""
    return min_row_per_key(
        count_code_variants(movements, dimension),
        [dimension.key],
        list(dimension.labels),
    )


def select_latest_codes(deliveries: DataFrame, dimension: Dimension) -> DataFrame:
    """Select each key's smallest code combination without nulls from the latest delivery that has one."""
    variants = count_code_variants(
        deliveries.dropna(subset=dimension.attributes), dimension, *DELIVERY_COLUMNS
    )
    per_delivery = min_row_per_key(
        variants, [dimension.key, *DELIVERY_COLUMNS], list(dimension.labels)
    )
    latest_codes = F.max_by(F.struct(*dimension.labels), F.struct(*DELIVERY_COLUMNS))
    return (
        per_delivery.groupBy(dimension.key)
        .agg(latest_codes.alias("codes"))
        .select(dimension.key, "codes.*")
    )


def build_dimension(
    movements: DataFrame, dimension: Dimension, dictionary: Dictionary
) -> DataFrame:
    """Build a dimension table with one row per key and the labels of its canonical codes."""
    dictionary.require(dimension.labels)
    labelled = dictionary.label(
        select_canonical_codes(movements, dimension), dimension.labels
    )
    return labelled.select(dimension.key, *dimension.labels.values())


def to_stored_dimension(
    codes: DataFrame, dimension: Dimension, dictionary: Dictionary
) -> DataFrame:
    """Convert keys and codes to the dimension's storage schema.

    The `codes` are stored alongside the labels for merging later deliveries. Partition values are sanitised
    into valid directory names, so their original labels are preserved in `exact_labels`.
    """
    labelled = dictionary.label(
        codes.withColumn("codes", F.struct(*dimension.labels)), dimension.labels
    )
    exact_labels = F.struct(
        *(empty_as_null(column).alias(column) for column in dimension.partition_by)
    )
    stored = labelled.select(
        dimension.key,
        *dimension.labels.values(),
        "codes",
        exact_labels.alias("exact_labels"),
    )
    return stored.withColumns(
        {column: folder_name(column) for column in dimension.partition_by}
    )


def visible_columns(dimension: Dimension) -> list[str]:
    """Return the column paths of the key and original labels in a stored dimension."""
    label_paths = (
        f"exact_labels.{name}" if name in dimension.partition_by else name
        for name in dimension.labels.values()
    )
    return [dimension.key, *label_paths]


def from_stored_dimension(stored: DataFrame, dimension: Dimension) -> DataFrame:
    return stored.select(visible_columns(dimension))


def find_key_conflicts(movements: DataFrame, dimension: Dimension) -> DataFrame:
    """Find keys with conflicting attribute pairs and count the movements that the canonical pair misclassifies."""
    first_attribute, second_attribute = dimension.attributes
    attribute_pairs = (
        count_code_variants(movements, dimension)
        .groupBy(dimension.key, first_attribute, second_attribute)
        .agg(
            F.min(dimension.code).alias(dimension.code),
            F.sum("row_count").alias("row_count"),
        )
    )
    key_stats = attribute_pairs.groupBy(dimension.key).agg(
        F.count("*").alias("variants"),
        F.sum("row_count").alias("row_count"),
        F.min(nulls_last([*dimension.labels, "row_count"])).alias("kept"),
    )
    return key_stats.filter(F.col("variants") > 1).select(
        F.lit(dimension.name).alias("dimension_name"),
        F.col(dimension.key).alias("dimension_id"),
        "variants",
        "row_count",
        F.col(f"kept.{first_attribute}").alias("kept_first"),
        F.col(f"kept.{second_attribute}").alias("kept_second"),
        (F.col("row_count") - F.col("kept.row_count")).alias("misfiled_rows"),
    )
