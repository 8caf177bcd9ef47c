"""Read delimited text files whose headers vary from file to file.

Spark's CSV reader maps fields by position and uses one header for all files, so reordered columns would
silently get the wrong names. This module reads files as blocks of complete lines, each paired with its
file's header. Large files are split into blocks across tasks, without joining or shuffling any records.

A block has the columns of its file's row, which must include `encoding`, plus `block_no`, `header_bytes`
and `body_bytes`.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobtide.functions.text import decode_text
from jobtide.sources.files import task_count
from jobtide.sources.storage import Location, SharedPath

BLOCK_BYTES = 4 << 20


def read_blocks(
    manifest: DataFrame, tree: Location, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read the manifest's files and return one row per block."""
    root = SharedPath.of(manifest.sparkSession, tree)
    blocks = _partition_blocks(manifest, block_bytes)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, block in enumerate(
                batch.select(["file_path", "block_no"]).to_pylist()
            ):
                with (root / block["file_path"]).open() as file:
                    header, body = _read_block(
                        file, block["block_no"] * block_bytes, block_bytes
                    )
                row = batch.take([i]).append_column("header_bytes", pa.array([header]))
                yield row.append_column("body_bytes", pa.array([body]))

    schema = StructType(
        [*blocks.schema, *StructType.fromDDL("header_bytes binary, body_bytes binary")]
    )
    return blocks.mapInArrow(read_partition, schema)


def extract_headers(files: DataFrame) -> DataFrame:
    """Replace `file_bytes` with `header_bytes`, the first line of each file."""
    size = (
        F.octet_length(F.substring_index(F.col("file_bytes").cast("string"), "\n", 1))
        + 1
    )
    return files.withColumn(
        "header_bytes", F.substr("file_bytes", F.lit(1), size)
    ).drop("file_bytes")


def count_file_records(files: DataFrame) -> DataFrame:
    """Replace `file_bytes` with `records`, the number of non-empty lines after each file's header."""
    record_count = F.regexp_count(
        F.decode("file_bytes", "ISO-8859-1"), F.lit(r"\n(?!\r?\n|\z)")
    )
    return files.withColumn("records", record_count.cast("bigint")).drop("file_bytes")


def header_fields(separator: str) -> Column:
    """Split a block's header into fields, stripping any byte order mark. An empty file yields an empty array."""
    header = F.regexp_replace(
        decode_text("header_bytes", F.col("encoding")), r"\A\x{FEFF}|\r?\n\z", ""
    )
    return F.when(
        F.length("header_bytes") > 0, split_fields(header, separator)
    ).otherwise(F.array())


def body_lines() -> Column:
    """Split a block's body into lines, keeping empty ones. A trailing newline yields an empty last element."""
    return F.split(
        F.replace(
            decode_text("body_bytes", F.col("encoding")), F.lit("\r\n"), F.lit("\n")
        ),
        "\n",
    )


def split_fields(line: Column, separator: str) -> Column:
    return F.split(line, "\\" + separator)


def read_records(
    manifest: DataFrame,
    tree: Location,
    names: Sequence[str],
    normalize_name: Callable[[str], str],
    separator: str,
    passthrough_columns: Sequence[str],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per non-empty data line: the string columns in `names`, followed by `passthrough_columns`.

    `normalize_name` maps a header field to a column name; for duplicate names, the first field is used. Columns
    missing from the header, fields missing from a line and empty fields are null. Extra fields are ignored.

    A single task reads a block, resolves its header and splits it into columns with Arrow, so the text is sent to
    the JVM only once. Splitting a wide file with Spark expressions would exceed the JVM's limit on code size.
    """
    root = SharedPath.of(manifest.sparkSession, tree)

    def get_positions(header: bytes, encoding: str) -> list[int]:
        fields = re.sub(
            r"\A\ufeff|\r?\n\Z", "", header.decode(encoding, "replace")
        ).split(separator)
        first_positions = {
            normalize_name(field): position
            for position, field in reversed(list(enumerate(fields, 1)))
        }
        return [first_positions.get(name, 0) for name in names]

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_cached_positions = lru_cache(get_positions)
        for batch in batches:
            bodies, positions, buffered_bytes = [], [], 0
            for num_read, block in enumerate(
                batch.select(["file_path", "block_no", "encoding"]).to_pylist(), 1
            ):
                with (root / block["file_path"]).open() as file:
                    header, body = _read_block(
                        file, block["block_no"] * block_bytes, block_bytes
                    )
                bodies.append(
                    body.replace(b"\r\n", b"\n").decode(block["encoding"], "replace")
                )
                positions.append(get_cached_positions(header, block["encoding"]))
                buffered_bytes += len(body)
                if buffered_bytes >= block_bytes or num_read == len(batch):
                    columns, block_indices = _cut_columns(
                        pa.array(bodies), np.array(positions, int), separator
                    )
                    metadata = (
                        batch.select(list(passthrough_columns))
                        .take(block_indices + num_read - len(bodies))
                        .columns
                    )
                    yield pa.record_batch(
                        [*columns, *metadata], [*names, *passthrough_columns]
                    )
                    bodies, positions, buffered_bytes = [], [], 0

    fields = [
        *(StructField(name, StringType()) for name in names),
        *(manifest.schema[name] for name in passthrough_columns),
    ]
    return _partition_blocks(manifest, block_bytes).mapInArrow(
        read_partition, StructType(fields)
    )


def _cut_columns(
    bodies: pa.Array, places: np.ndarray, separator: str
) -> tuple[list[pa.Array], np.ndarray]:
    """Return the selected columns and each line's block index. `places` holds 1-based positions, or 0 if missing."""
    lines_by_block = pc.split_pattern(bodies, "\n")
    is_non_empty = pc.not_equal(lines_by_block.flatten(), "")
    block_indices = (
        lines_by_block.value_parent_indices().filter(is_non_empty).to_numpy()
    )
    fields_by_line = pc.split_pattern(
        lines_by_block.flatten().filter(is_non_empty), separator
    )
    fields = pc.if_else(
        pc.equal(fields_by_line.values, ""), None, fields_by_line.values
    )
    offsets = fields_by_line.offsets.to_numpy()[:-1]
    field_counts = fields_by_line.value_lengths().to_numpy()
    columns = []
    for position_by_block in places.T:
        position = position_by_block[block_indices]
        columns.append(
            fields.take(
                pa.array(
                    offsets + position - 1,
                    mask=(position == 0) | (position > field_counts),
                )
            )
        )
    return columns, block_indices


def _partition_blocks(manifest: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per block, range-partitioned by path so that each task writes to few output partitions.

    Range partitioning balances row counts, not bytes, so small files and the blocks of large files are partitioned
    separately. Otherwise one huge file among many small ones would be assigned to a single task.
    """
    is_large = F.col("size_bytes") > block_bytes
    last_block = F.when(
        is_large, F.ceil(F.col("size_bytes") / block_bytes) - 1
    ).otherwise(0)
    blocks = manifest.withColumn(
        "block_no", F.explode(F.sequence(F.lit(0), last_block))
    )
    result = blocks.limit(0)
    for large, total_bytes in manifest.groupBy(is_large).sum("size_bytes").collect():
        num_tasks = task_count(manifest.sparkSession, total_bytes)
        result = result.union(
            blocks.filter(is_large == large).repartitionByRange(
                num_tasks, "file_path", "block_no"
            )
        )
    return result


def _read_block(file: BinaryIO, start: int, size: int) -> tuple[bytes, bytes]:
    """Return the file's header line and the data lines that begin in the byte range [start, start + size)."""
    header = file.readline()
    if start > len(header):
        file.seek(start - 1)
        file.readline()
    body = file.read(max(0, start + size - file.tell()))
    return header, body if not body or body.endswith(b"\n") else body + file.readline()
