"""Discover files that Spark's file source ignores: empty files and those whose names start with `.` or `_`."""

import hashlib
import re
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from jobtide.sources.files import list_folder_files, list_files
from jobtide.sources.storage import SharedPath

HIDDEN_PATH_PATTERN = r"(\A|/)[._]"


def list_ignored_files(spark: SparkSession, root: SharedPath) -> DataFrame:
    """Return `file_path` and `size_bytes` for the empty and hidden files currently under `root`."""
    files = list_files(spark, root).select("file_path", "size_bytes")
    return files.filter(
        (F.col("size_bytes") == 0) | F.col("file_path").rlike(HIDDEN_PATH_PATTERN)
    )


def stream_ignored_files(spark: SparkSession, root: SharedPath) -> DataFrame:
    """Return a stream that re-emits all ignored files whenever their listing changes."""
    source_name = f"overlooked_files_{uuid.uuid4().hex}"

    class IgnoredFilesSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> str:
            return "file_path string, size_bytes bigint"

        def streamReader(self, schema) -> DataSourceStreamReader:
            return _IgnoredFilesReader(root)

    spark.dataSource.register(IgnoredFilesSource)
    return spark.readStream.format(source_name).load()


class _IgnoredFilesReader(DataSourceStreamReader):
    """Stream reader whose offset is a hash of the file listing, so an unchanged listing triggers no batch."""

    def __init__(self, root: SharedPath):
        self.root = root

    def initialOffset(self) -> dict:
        return {"digest": ""}

    def latestOffset(self) -> dict:
        return {
            "digest": hashlib.sha256(repr(sorted(self.read(None))).encode()).hexdigest()
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(0)]

    def read(self, partition: InputPartition | None) -> Iterator[tuple[str, int]]:
        files = (
            (file["file_path"], file["size_bytes"])
            for file in list_folder_files(self.root)
        )
        return (
            (path, size)
            for path, size in files
            if size == 0 or re.search(HIDDEN_PATH_PATTERN, path)
        )
