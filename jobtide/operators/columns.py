"""Declarative casting and renaming of string columns."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.common import quoted
from jobtide.functions.dates import parse_date
from jobtide.functions.numbers import comma_number, whole_number


class ColumnMapping(NamedTuple):
    source: str
    target: str
    data_type: str


def parse_as_type(column: Column, data_type: str) -> Column:
    """Parse a string column as `data_type` using this library's parsing rules. Invalid values become null."""
    if data_type in ("bigint", "long", "int"):
        return whole_number(column, data_type)
    if data_type == "double":
        return comma_number(column)
    if data_type == "date":
        return parse_date(column)
    return column.try_cast(data_type)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the given string columns, keeping their names and positions."""
    return df.withColumns(
        {
            name: parse_as_type(F.col(quoted(name)), dtype)
            for name, dtype in types.items()
            if dtype != "string"
        }
    )


def apply_mapping(df: DataFrame, mappings: Iterable[ColumnMapping]) -> DataFrame:
    """Select, rename and cast string columns in one projection. Names may contain dots, spaces and slashes."""
    return df.select(
        *(
            parse_as_type(F.col(quoted(source)), dtype).alias(target)
            for source, target, dtype in mappings
        )
    )


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"Required columns are absent: {', '.join(missing)}")


def drop_null_key_groups(
    aggregated: DataFrame, keys: Iterable[str], measure: str
) -> DataFrame:
    """Drop groups with a null key after aggregation.

    Including a never-null `measure` in the filter prevents predicate pushdown below the aggregation,
    which would parse every row's key a second time just for the null check.
    """
    return aggregated.dropna(subset=[*keys, measure])


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on `keys`, treating null keys as equal, as `groupBy` does."""
    right_keys = {key: f"_right_{key}" for key in keys}
    if not right_keys:
        raise ValueError("A join needs at least one key.")
    join_conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), join_conditions, how).drop(
        *right_keys.values()
    )
