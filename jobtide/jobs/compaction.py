"""Compact the small files left by frequent loads, and find directories that a table no longer references."""

import math
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.runtime import run_concurrently
from jobtide.sources.partitions import (
    Partition,
    discover_partition_keys,
    partition_folders,
)
from jobtide.sources.storage import Location, SharedPath
from jobtide.sources.tables import FILE_OPTIONS, Table

TARGET_FILE_BYTES = 256 << 20


class CompactionError(RuntimeError):
    """Raised when the row count of the compacted files differs from the original. The table is left unchanged."""


def compact(
    spark: SparkSession, location: Location, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Rewrite each partition into files of about `target_bytes`, and return its file counts before and after.

    Partitions that are already compact are skipped, and the rest are coalesced without a shuffle. Do not
    compact a table that a stream is reading: the stream would treat the rewritten files as new rows.
    """
    table = Table.open(spark, location)
    stats_before = stats_after = _measure(table)
    target_file_counts = {
        partition: math.ceil(stats.size_bytes / target_bytes)
        for partition, stats in stats_before.items()
    }
    if to_compact := [
        partition
        for partition in stats_before
        if stats_before[partition].files > target_file_counts[partition]
    ]:
        folders = table.partition_folders()
        with table.replacing(to_compact) as version:
            run_concurrently(
                spark,
                (
                    partial(_compact_files, folders[p], version, target_file_counts[p])
                    for p in to_compact
                ),
            )
            new_stats = _measure(version)
            if mismatched := [
                p
                for p in to_compact
                if p not in new_stats or new_stats[p].rows != stats_before[p].rows
            ]:
                raise CompactionError(
                    f"The rows of {folders[mismatched[0]]} were not all rewritten"
                )
        stats_after = stats_before | new_stats

    counts = [
        (*partition, stats_before[partition].files, stats_after[partition].files)
        for partition in stats_before
    ]
    columns = [
        *(f"{name} string" for name in table.partition_by),
        "files_before bigint",
        "files_after bigint",
    ]
    return spark.createDataFrame(counts, ", ".join(columns))


def superseded_folders(
    spark: SparkSession, location: Location, keep_versions: int = 2
) -> DataFrame:
    """List the partition directories that a table no longer references, for external cleanup.

    The latest `keep_versions` versions are excluded, since a running query or write may still use them.
    The catalog is updated first, in case an interrupted run left it pointing at an older version.
    """
    table = Table.open(spark, location)
    table.update_catalog()
    versions = [
        "",
        *sorted(name for name in table.root.entries() if name.startswith("version-")),
    ]
    expired_roots = (
        table.root / version
        for version in versions[: max(0, len(versions) - keep_versions)]
    )
    folders = {
        folder
        for root in expired_roots
        for folder in partition_folders(root, discover_partition_keys(root)).values()
    }
    unreferenced = folders - {
        table.root,
        *table.holdings(),
        *table.partition_folders().values(),
    }
    return spark.createDataFrame(
        pa.table({"folder": pa.array(sorted(map(str, unreferenced)), pa.string())})
    )


def _measure(table: Table) -> dict[Partition, Row]:
    """Collect `files`, `size_bytes` and `rows` statistics per partition. Tasks read them from the file footers."""
    rows = table.read(*table.partition_by, "_metadata.file_path", "_metadata.file_size")
    file_stats = rows.groupBy(*rows.columns).count()
    partition_stats = file_stats.groupBy(table.partition_values()).agg(
        F.count("*").alias("files"),
        F.sum("file_size").alias("size_bytes"),
        F.sum("count").alias("rows"),
    )
    return {tuple(stats[0]): stats for stats in partition_stats.collect()}


def _compact_files(folder: SharedPath, version: Table, files: int) -> None:
    data_schema = StructType(
        [field for field in version.schema if field.name not in version.partition_by]
    )
    target = version.root / "/".join(
        folder.uri.rsplit("/", len(version.partition_by))[1:]
    )
    rows = version.spark.read.schema(data_schema).parquet(folder.uri)
    rows.coalesce(files).write.options(**FILE_OPTIONS).parquet(target.uri)
