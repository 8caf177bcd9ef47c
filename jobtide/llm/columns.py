"""Column expressions shared by multiple operators."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def hash_bucket(num_buckets: int | Column, *columns: Column | str) -> Column:
    """Hash `columns` to a bucket in [0, `num_buckets`). The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def total(terms: Iterable[Column]) -> Column:
    return reduce(add, terms)


def bound(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once regardless of repeated references or filter pushdown."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def normalize_weights(weights: Column) -> Column:
    """Divide an array of weights by its sum."""

    def divide_by_sum(values: Column) -> Column:
        return F.aggregate(
            values,
            F.lit(0.0),
            lambda acc, x: acc + x,
            lambda norm: F.transform(values, lambda w: w / norm),
        )

    return bound(weights, divide_by_sum)


def softmax(logits: Column) -> Column:
    """Convert an array of logits to probabilities."""

    def shifted_exp(values: Column) -> Column:
        return bound(
            F.array_max(values),
            lambda max_logit: F.transform(values, lambda x: F.exp(x - max_logit)),
        )

    return normalize_weights(bound(logits, shifted_exp))


def argmax_label(labels: Sequence[str], weights: Column) -> Column:
    """Return the label with the largest weight. Ties go to the first label."""
    position = bound(
        weights, lambda values: F.array_position(values, F.array_max(values))
    )
    return F.element_at(F.lit(list(labels)), position.cast("int"))
