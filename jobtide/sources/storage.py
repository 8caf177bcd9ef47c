"""Shared storage paths that resolve identically on the driver and executors."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from io import BufferedReader

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
SCRATCH_PREFIX = "_scratch-"


def is_safe_relative(path: str) -> bool:
    """Return whether `path`, which may come from an archive or a table, is relative and free of path traversal."""
    return "\0" not in path and not {"", ".", ".."} & set(path.split("/"))


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", "."))


@dataclass(frozen=True)
class SharedPath:
    """A file or folder on shared storage, addressed by `uri` in Spark and by `filesystem` and `path` in Arrow."""

    uri: str
    filesystem: FileSystem = field(compare=False, repr=False)
    path: str = field(compare=False, repr=False)

    @classmethod
    def of(cls, spark: SparkSession, location: "Location") -> "SharedPath":
        """Resolve `location` as Spark does, using the cluster's default file system if it has no scheme."""
        if isinstance(location, cls):
            return location
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        uri = (
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
            .makeQualified(hadoop_path)
            .toString()
        )
        scheme, authority, path = re.fullmatch(
            r"([^:]+):(//[^/]*)?(.*)", uri, re.DOTALL
        ).groups("//")
        filesystem, root_path = FileSystem.from_uri(
            f"{ARROW_SCHEMES.get(scheme, scheme)}:{authority}/"
        )
        return cls(
            uri.rstrip("/"), filesystem, root_path.rstrip("/") + path.rstrip("/")
        )

    def __truediv__(self, relative: str) -> "SharedPath":
        if not relative:
            return self
        if not is_safe_relative(relative):
            raise ValueError(f"{relative!r} is not a path below {self.uri}")
        return SharedPath(
            f"{self.uri}/{relative}", self.filesystem, f"{self.path}/{relative}"
        )

    def __str__(self) -> str:
        return self.uri

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> "SharedPath":
        return SharedPath(
            self.uri.rpartition("/")[0], self.filesystem, self.path.rpartition("/")[0]
        )

    @property
    def has_real_folders(self) -> bool:
        """False on object stores, where a folder is only a key prefix and cannot be moved."""
        return self.filesystem.type_name in ("local", "hdfs")

    def exists(self) -> bool:
        return self.filesystem.get_file_info(self.path).type != FileType.NotFound

    def is_file(self) -> bool:
        return self.filesystem.get_file_info(self.path).is_file

    def entries(self, recursive: bool = False) -> dict[str, FileInfo]:
        """Return the files and folders under this folder, keyed by relative path."""
        file_infos = self.filesystem.get_file_info(
            FileSelector(self.path, True, recursive)
        )
        return {entry.path[len(self.path) + 1 :]: entry for entry in file_infos}

    def open(self) -> BufferedReader:
        return BufferedReader(self.filesystem.open_input_file(self.path), 1 << 16)

    def create(self) -> pa.NativeFile:
        self.filesystem.create_dir(self.parent.path)
        return self.filesystem.open_output_stream(self.path, compression=None)

    def move_to(self, target: "SharedPath") -> None:
        self.filesystem.create_dir(target.parent.path)
        self.filesystem.move(self.path, target.path)

    def read_bytes(self) -> bytes:
        with self.open() as source:
            return source.read()

    def write_bytes(self, content: bytes) -> None:
        """Replace this file atomically, so readers never see a partial write."""
        temp_file = self.parent / f"{SCRATCH_PREFIX}{uuid.uuid4().hex}"
        with temp_file.create() as sink:
            sink.write(content)
        temp_file.move_to(self)


Location = str | SharedPath


@contextmanager
def scratch_folder(
    parent: SharedPath, keep_on_error: bool = False
) -> Iterator[SharedPath]:
    """Create a hidden temporary folder in `parent` and delete it on exit. `keep_on_error` preserves it on failure."""
    temp_dir = parent / f"{SCRATCH_PREFIX}{uuid.uuid4().hex}"
    temp_dir.filesystem.create_dir(temp_dir.path)
    skip_cleanup = keep_on_error
    try:
        yield temp_dir
        skip_cleanup = False
    finally:
        if not skip_cleanup:
            temp_dir.filesystem.delete_dir(temp_dir.path)
