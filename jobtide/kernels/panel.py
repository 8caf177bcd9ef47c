"""Convert batches of time series between Spark and NumPy.

A task receives many series in one Arrow batch and vectorises across them, so a recursion over months needs
only one Python loop for the whole batch.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from jobtide.functions.common import as_column

Kernel = Callable[..., dict]

MAX_PANEL_CELLS = 1 << 19


class Panel(NamedTuple):
    """A batch of series stored as `values[month, series]`, zero-padded beyond each series' length."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, series: Sequence[Sequence[float]]) -> "Panel":
        lengths = np.array([len(observations) for observations in series])
        values = np.zeros((lengths.max(), len(lengths)))
        values.T[np.arange(len(values)) < lengths[:, None]] = np.concatenate(series)
        return cls(values, lengths)

    def take(self, series_indices: np.ndarray) -> "Panel":
        lengths = self.lengths[series_indices]
        return Panel(self.values[: lengths.max()].take(series_indices, axis=1), lengths)

    def unpadded(self) -> list[np.ndarray]:
        return [
            column[: int(length)] for column, length in zip(self.values.T, self.lengths)
        ]


def with_kernel(
    df: DataFrame, name: str, kernel: Kernel, schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the struct column `name` with the fields returned by `kernel(panel, *per_series_args)`.

    The first input is the series as an array column. Rows where it is null skip the kernel and get null in
    every struct field.
    """
    result_schema = StructType.fromDDL(schema)
    passthrough_fields = [field for field in df.schema if field.name != name]
    result_type = to_arrow_type(result_schema)
    n_passthrough = len(passthrough_fields)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            result = _apply_kernel(
                kernel,
                result_type,
                *(column.to_pandas() for column in batch.columns[n_passthrough:]),
            )
            yield batch.select(range(n_passthrough)).append_column(name, result)

    input_columns = (
        as_column(column).alias(f"_input_{i}") for i, column in enumerate(inputs)
    )
    return (
        df.select("*", *input_columns)
        .drop(name)
        .mapInArrow(
            process_batches,
            StructType([*passthrough_fields, StructField(name, result_schema)]),
        )
    )


def _apply_kernel(
    kernel: Kernel,
    result_type: pa.StructType,
    series: pd.Series,
    *kernel_args: pd.Series,
) -> pa.StructArray:
    columns = {field.name: [None] * len(series) for field in result_type}
    for row_indices in _bucket_by_length(series.dropna().map(len)):
        # Padding and rejected search points can divide by zero or overflow; neither affects the results.
        with np.errstate(all="ignore"):
            outputs = kernel(
                Panel.of(list(series[row_indices])),
                *(arg[row_indices].to_numpy() for arg in kernel_args),
            )
        for name, values in outputs.items():
            for row_index, value in zip(row_indices, values):
                columns[name][row_index] = value
    arrays = [pa.array(columns[field.name], field.type) for field in result_type]
    return pa.StructArray.from_arrays(arrays, fields=list(result_type))


def _bucket_by_length(lengths: pd.Series) -> Iterator[pd.Index]:
    """Bucket series by length into panels of bounded size, to avoid padding them all to the longest series."""
    remaining = lengths.sort_values(ascending=False)
    while len(remaining):
        bucket_size = max(1, MAX_PANEL_CELLS // max(1, remaining.iloc[0]))
        yield remaining.index[:bucket_size]
        remaining = remaining.iloc[bucket_size:]
