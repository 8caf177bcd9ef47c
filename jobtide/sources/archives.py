"""Copy files and extract archives on executors.

Data is streamed to a temporary file that is renamed only once complete, so failed or retried tasks never
leave partially written output.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide.runtime import materialize
from jobtide.sources import sevenzip
from jobtide.sources.files import iter_batch_rows, task_count
from jobtide.sources.storage import SharedPath, is_safe_relative, scratch_folder

COPY_RESULT_SCHEMA = "file_path string, size_bytes bigint, sha256 string"
MEMBER_SCHEMA = "file_path string, member_path string, status string, size_bytes bigint, sha256 string, problem string"

# Each archive is extracted to its own folder (archive name plus this suffix) to avoid member name collisions.
FOLDER_SUFFIX = ".d"
TYPICAL_COMPRESSION_RATIO = 8
OUTCOMES_PER_BATCH = 1000


def is_archive() -> Column:
    return F.col("file_path").rlike(r"\.7[zZ]\z")


def copy_files(
    manifest: DataFrame, source: SharedPath, target: SharedPath
) -> DataFrame:
    """Copy the manifest's files to the same relative paths under `target` and return each copy's size and hash."""
    return _process_files(
        manifest, _copy_file, source, target, COPY_RESULT_SCHEMA, growth=1
    )


def extract_archives(
    manifest: DataFrame, source: SharedPath, target: SharedPath
) -> DataFrame:
    """Extract the manifest's archives under `target` and return one row per member.

    An unreadable archive produces no files and a single row with the error in `problem`. Files from an earlier
    extraction that are no longer members of the archive are moved to `_replaced`.
    """
    return _process_files(
        manifest,
        _extract_archive,
        source,
        target,
        MEMBER_SCHEMA,
        growth=TYPICAL_COMPRESSION_RATIO,
    )


def extracted_path() -> Column:
    """Build an extracted member's path from its `archive_path` and `member_path`."""
    return F.concat("archive_path", F.lit(f"{FOLDER_SUFFIX}/"), "member_path")


def extracted_text_files(members: DataFrame) -> DataFrame:
    """Return a manifest of the extracted .txt members, with each one's source archive in `archive_path`."""
    file_path = extracted_path().alias("file_path")
    return members.where(F.col("member_path").endswith(".txt")).select(
        file_path, "size_bytes", "archive_path"
    )


def _process_files(
    manifest: DataFrame,
    func: Callable,
    source: SharedPath,
    target: SharedPath,
    schema: str,
    growth: int,
) -> DataFrame:
    """Apply `func` to each file and materialize the results so that later actions do not repeat its side effects."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    num_tasks = task_count(
        manifest.sparkSession,
        growth * (manifest.agg(F.sum("size_bytes")).first()[0] or 0),
    )
    with scratch_folder(target) as temp_dir:

        def process(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            files = iter_batch_rows(batches)
            results = (
                file | result
                for file in files
                for result in func(file["file_path"], source, target, temp_dir)
            )
            while rows := list(islice(results, OUTCOMES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

        return materialize(
            manifest.select("file_path")
            .repartition(num_tasks, "file_path")
            .mapInArrow(process, schema)
        )


def _copy_file(
    path: str, source: SharedPath, target: SharedPath, drafts: SharedPath
) -> list[dict]:
    with (source / path).open() as file:
        temp_file, result = _write_draft(
            iter(partial(file.read, sevenzip.CHUNK_BYTES), b""), drafts
        )
    temp_file.move_to(target / path)
    return [result]


def _extract_archive(
    path: str, source: SharedPath, target: SharedPath, drafts: SharedPath
) -> list[dict]:
    try:
        with (source / path).open() as file:
            members = sevenzip.members(file)
            staged = {
                posixpath.normpath(name): _write_draft(content, drafts)
                for name, content in members
            }
        _check_member_paths(staged)
        results = [
            {"member_path": name, "status": "ok", **result}
            for name, (_, result) in staged.items()
        ]
    except sevenzip.UnreadableArchive as error:
        staged, results = {}, [
            {"member_path": "", "status": "unreadable", "problem": str(error)}
        ]
    folder = target / f"{path}{FOLDER_SUFFIX}"
    _quarantine_extra_files(
        folder, staged, target / f"_replaced/{uuid.uuid4().hex}/{path}"
    )
    for name, (temp_file, _) in staged.items():
        temp_file.move_to(folder / name)
    return results


def _check_member_paths(names: Collection[str]) -> None:
    folders = _parent_folders(names)
    for name in names:
        if not is_safe_relative(name) or name in folders:
            raise sevenzip.UnreadableArchive(
                f"the member {name!r} cannot be written inside the archive's folder"
            )


def _quarantine_extra_files(
    folder: SharedPath, members: Collection[str], quarantine_dir: SharedPath
) -> None:
    """Move non-members to `quarantine_dir`. Members stay in place, so a retry cannot undo an earlier attempt."""
    member_folders = _parent_folders(members)
    for path, entry in sorted(folder.entries(recursive=True).items()):
        movable = entry.is_file or folder.has_real_folders
        if (
            movable
            and path not in (members if entry.is_file else member_folders)
            and (folder / path).exists()
        ):
            (folder / path).move_to(quarantine_dir / path)


def _parent_folders(paths: Iterable[str]) -> set[str]:
    return {path[:i] for path in paths for i, char in enumerate(path) if char == "/"}


def _write_draft(
    chunks: Iterable[bytes], drafts: SharedPath
) -> tuple[SharedPath, dict]:
    temp_file = drafts / uuid.uuid4().hex
    digest = hashlib.sha256()
    size = 0
    with temp_file.create() as sink:
        for chunk in chunks:
            size += sink.write(chunk)
            digest.update(chunk)
    return temp_file, {"size_bytes": size, "sha256": digest.hexdigest()}
