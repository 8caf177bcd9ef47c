"""List, read and write directory trees as DataFrames.

A manifest has one row per file: `file_path` (relative to the tree's root), `size_bytes` and `modified_at`.
A file table holds file contents, as `file_path` and `file_bytes`.
"""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import DataFrame, SparkSession

from jobtide.runtime import new_run_folder, get_parallelism
from jobtide.sources.storage import SCRATCH_PREFIX, Location, SharedPath

MANIFEST_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"
ARROW_MANIFEST_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)
FAN_OUT_LEVELS = 2
BYTES_PER_TASK = 256 << 20


def list_files(spark: SparkSession, tree: Location) -> DataFrame:
    """Return a manifest snapshot of every file under `tree`, without reading file contents.

    Spark's built-in readers skip empty files and names that start with a dot or an underscore. Source data
    may include both, so the driver splits the top levels into subtrees and executors list those.
    """
    root = SharedPath.of(spark, tree)
    snapshot_path = new_run_folder(spark, "manifest")

    def walk_subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for subtree in iter_batch_rows(batches):
            yield pa.RecordBatch.from_pylist(
                list_folder_files(root, **subtree), ARROW_MANIFEST_SCHEMA
            )

    # Write to Parquet for accurate size statistics. An estimate based on the few folder rows would trigger a broadcast.
    _list_subtrees(spark, root).mapInArrow(
        walk_subtrees, MANIFEST_SCHEMA
    ).write.parquet(snapshot_path)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(snapshot_path)


def read_files(spark: SparkSession, tree: Location) -> DataFrame:
    """Read a tree of small files into a file table, including empty and hidden files."""
    root = SharedPath.of(spark, tree)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (
            file["file_path"]
            for subtree in iter_batch_rows(batches)
            for file in list_folder_files(root, **subtree)
        ):
            yield pa.record_batch(
                {"file_path": [path], "file_bytes": [(root / path).read_bytes()]}
            )

    return _list_subtrees(spark, root).mapInArrow(
        read_partition, "file_path string, file_bytes binary"
    )


def list_folder_files(
    root: SharedPath, folder: str = "", recursive: bool = True
) -> list[dict]:
    """Return the manifest rows for one folder under `root`, excluding this library's temporary files."""
    return [
        {"file_path": path, "size_bytes": entry.size, "modified_at": entry.mtime}
        for path, entry in _list_entries(root, folder, recursive).items()
        if entry.is_file
    ]


def write_files(files: DataFrame, tree: Location) -> None:
    """Write each row of a file table as a file under `tree`. Task retries are idempotent."""
    root = SharedPath.of(files.sparkSession, tree)
    root.filesystem.create_dir(root.path)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                (root / path.as_py()).write_bytes(content.as_buffer())
            yield batch.select(["file_path"])

    written_paths = files.select("file_path", "file_bytes").mapInArrow(
        write_partition, "file_path string"
    )
    written_paths.write.format("noop").mode("append").save()


def task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of tasks to use for files with the given total size."""
    return max(get_parallelism(spark), size_bytes // BYTES_PER_TASK)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _list_subtrees(spark: SparkSession, root: SharedPath) -> DataFrame:
    """Split the tree into disjoint listings: non-recursive for the top levels and recursive for the next level."""
    if not root.exists():
        raise FileNotFoundError(root.uri)
    visited, pending = [], [""]
    for _ in range(FAN_OUT_LEVELS):
        visited += pending
        pending = [
            path
            for folder in pending
            for path, info in _list_entries(root, folder).items()
            if not info.is_file
        ]
    recursive = [False] * len(visited) + [True] * len(pending)
    return spark.createDataFrame(
        pa.table({"folder": visited + pending, "recursive": recursive})
    )


def _list_entries(
    root: SharedPath, folder: str, recursive: bool = False
) -> Mapping[str, FileInfo]:
    entries = (root / folder).entries(recursive).items()
    return {
        f"{folder}/{path}".lstrip("/"): entry
        for path, entry in entries
        if f"/{SCRATCH_PREFIX}" not in f"/{path}"
    }
