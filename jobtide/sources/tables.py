"""Partitioned Parquet tables that stay readable if a job is interrupted at any point.

Spark writes each file once, to its final location, and files are never moved or deleted afterwards. Replacement rows
are written to a new `version-*` folder. The table metadata, and then the catalog entry, are updated to point there
only after the write completes. A table supports one writer at a time.
"""

import json
import secrets
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobtide.functions.common import quoted
from jobtide.functions.text import empty_as_null
from jobtide.runtime import SharedSettings, materialize, small_splits
from jobtide.sources import catalog
from jobtide.sources.partitions import (
    Partition,
    discover_partition_keys,
    partition_folders,
)
from jobtide.sources.storage import Location, SharedPath, is_hidden

METADATA_FILE = "_table.json"
ROWS_PER_FILE = 10_000_000
# A row group is both the most an open file buffers and the smallest unit a task can read.
ROWS_PER_GROUP = 250_000
FILE_OPTIONS = {
    "compression": "snappy",
    "parquet.block.row.count.limit": ROWS_PER_GROUP,
}
# Avoiding files smaller than this is worth a shuffle.
MIN_ROWS_PER_FILE = ROWS_PER_GROUP // 10
MIN_FILE_BYTES = 256 << 10
MAX_OPEN_FILES = 16
# Without an open writer per partition, a task sorts all its rows in memory before writing any.
CONCURRENT_WRITER_SETTINGS = SharedSettings(
    {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
)
# A task that hits the open file limit sorts the rest of its split, which takes about 25 times its size on disk.
SMALL_SPLIT_SETTINGS = SharedSettings(small_splits)
# Hadoop commits all completed tasks with the write's attempt ID, including those left by a killed application.
ATTEMPT_ID_KEY = "mapreduce.job.application.attempt.id"
# Maximum number of keys to broadcast, regardless of table size: about 1 MB of file paths.
FEW_KEYS = 10_000


@dataclass(frozen=True)
class Table:
    """A Snappy Parquet table under `root`. Its explicit schema preserves partition values such as '01' on read."""

    spark: SparkSession
    root: SharedPath
    schema: StructType
    partition_by: tuple[str, ...] = ()

    @classmethod
    def open(cls, spark: SparkSession, location: Location) -> "Table":
        """Open an existing table, inferring the schema and partitioning if it was written by another tool."""
        root = SharedPath.of(spark, location)
        if "schema" in (metadata := _read_table_metadata(root)):
            return cls(
                spark,
                root,
                StructType.fromJson(metadata["schema"]),
                tuple(metadata["partition_by"]),
            )
        partition_by = () if root.is_file() else discover_partition_keys(root)
        data_fields = [
            field
            for field in spark.read.parquet(root.uri).schema
            if field.name not in partition_by
        ]
        partition_fields = [StructField(key, StringType()) for key in partition_by]
        return cls(
            spark, root, StructType(data_fields + partition_fields), partition_by
        )

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        location: Location,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ) -> "Table":
        """Open the table at `location`, creating it if needed. Raise on a schema or partitioning mismatch."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        expected = cls(
            spark,
            SharedPath.of(spark, location),
            schema.toNullable(),
            tuple(partition_by),
        )
        if all(
            is_hidden(name) and name != METADATA_FILE
            for name in expected.root.entries()
        ):
            expected._publish()
        if (actual := cls.open(spark, expected.root)).shape != expected.shape:
            raise ValueError(
                f"{actual.root} holds {actual.shape}, not {expected.shape}"
            )
        return actual

    @classmethod
    def overwrite(
        cls,
        rows: DataFrame,
        location: Location,
        partition_by: Sequence[str] = (),
        clustered: bool = False,
    ) -> "Table":
        """Replace the whole table with `rows`. Readers see the previous version until the write completes."""
        spark = rows.sparkSession
        table = cls(
            spark,
            SharedPath.of(spark, location),
            rows.schema.toNullable(),
            tuple(partition_by),
        )
        with table.replacing() as version:
            version.append(rows, clustered)
        return table

    @property
    def shape(self) -> str:
        return f"{self.schema.simpleString()} partitioned by ({', '.join(self.partition_by)})"

    def read(self, *columns: str) -> DataFrame:
        """Read the table, optionally selecting `columns`, which may include fields of Spark's `_metadata`."""
        data_columns = [
            name for name in self.schema.names if name not in self.partition_by
        ]
        columns = columns or [
            quoted(name) for name in (*data_columns, *self.partition_by)
        ]
        dfs = (
            self._scan(folder).filter(predicate).select(*columns)
            for folder, predicate in self.holdings().items()
        )
        return reduce(DataFrame.union, dfs)

    def append(self, rows: DataFrame, clustered: bool = False) -> None:
        """Append `rows` to their partitions' current folders. An interruption may leave a partial write.

        Unless each task already covers only a few partitions (`clustered`), the rows are rebalanced first:
        small partitions get one file each, and skewed ones are split across tasks. A task writes rows directly
        to their files, and only sorts the remainder once it has seen 16 partitions. To keep that sort from
        growing with the table, the input files of `clustered` rows are read in splits of at most 16 MB.
        """
        folder_filters = self.holdings()
        rows = rows if clustered else rows.hint("rebalance", *self.partition_by)
        with (
            SMALL_SPLIT_SETTINGS.held(rows.sparkSession)
            if clustered and self.partition_by
            else nullcontext()
        ):
            rows = materialize(rows) if len(folder_filters) > 1 else rows
            for path, predicate in folder_filters.items():
                writer = rows.filter(predicate).write.options(
                    **FILE_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
                )
                writer = writer.option(ATTEMPT_ID_KEY, secrets.randbelow(1 << 31))
                with CONCURRENT_WRITER_SETTINGS.held(rows.sparkSession):
                    writer.parquet(path.uri, "append", list(self.partition_by))
        self.update_catalog()

    def append_from(
        self, sources: DataFrame, read_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append the clustered rows that `read_rows` reads from `sources`.

        `append` has to materialize rows to split them across folders. If `sources` has the partition columns of
        its rows, it is split instead, so the rows for each version folder are written as they are read.
        """
        folder_filters = self.holdings()
        if len(folder_filters) == 1 or not set(self.partition_by) <= set(
            sources.columns
        ):
            self.append(read_rows(sources), clustered=True)
            return
        for folder, predicate in folder_filters.items():
            if not (folder_sources := sources.filter(predicate)).isEmpty():
                replace(self, root=folder).append(
                    read_rows(folder_sources), clustered=True
                )
        self.update_catalog()

    def still_missing(self, rows: DataFrame, written_rows: DataFrame) -> DataFrame:
        """Return the clustered `rows` left to append, excluding any `written_rows` from an interrupted append."""
        if written_rows.isEmpty():
            return rows
        return rows.exceptAll(written_rows.select(*rows.columns)).hint(
            "rebalance", *self.partition_by
        )

    def replace_partitions(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        clustered: bool = False,
    ) -> None:
        """Overwrite `partitions`, and any others present in `rows`. The rows may be read from this table."""
        if partitions:
            with self.replacing(partitions) as version:
                version.append(rows, clustered)

    def delete(self, delete_keys: DataFrame) -> None:
        """Delete rows that match `delete_keys` on all its columns, rewriting only the affected partitions.

        Each partition's distinct keys are split into those to delete and those to retain. If either set has at
        most `FEW_KEYS` keys, it is broadcast to filter the scan, so the deleted rows are not shuffled.
        """
        keys = delete_keys.columns
        is_deleted = F.col("_goes").isNotNull()
        existing = self.read(*dict.fromkeys([*self.partition_by, *keys])).distinct()
        delete_markers = delete_keys.distinct().withColumn("_goes", F.lit(True))
        marked = existing.join(
            delete_markers,
            [existing[key].eqNullSafe(delete_markers[key]) for key in keys],
            "left",
        )
        marked = materialize(marked.select(existing["*"], "_goes"))
        counts = marked.groupBy(self.partition_values().alias("partition")).agg(
            F.count_if(is_deleted).alias("going"),
            F.count_if(~is_deleted).alias("staying"),
        )
        counts = counts.filter(F.col("going") > 0).collect()
        affected = {tuple(row.partition) for row in counts}
        delete_count = sum(row.going for row in counts)
        retain_count = sum(row.staying for row in counts)

        key_filter, how = (
            (is_deleted, "left_anti")
            if delete_count <= retain_count
            else (~is_deleted, "left_semi")
        )
        keys_df = marked.filter(self.in_partitions(affected) & key_filter).select(keys)
        keys_df = (
            F.broadcast(keys_df)
            if min(delete_count, retain_count) <= FEW_KEYS
            else keys_df
        )
        self.replace_partitions(
            affected,
            _null_safe_join(
                self.read().filter(self.in_partitions(affected)), keys_df, how
            ),
        )

    def upsert(self, changes: DataFrame, keys: Sequence[str]) -> None:
        """Upsert `changes` (one row per key), rewriting only the partitions that gain or lose rows.

        If the keys include the partition columns, rows cannot change partition, so no other partitions are read.
        """
        changes = materialize(changes)
        affected = self.partitions_of(changes)
        if affected and not set(self.partition_by) <= set(keys):
            affected |= self.partitions_of(
                _null_safe_join(self.read(), changes.select(*keys), "left_semi")
            )
        unchanged = _null_safe_join(
            self.read().filter(self.in_partitions(affected)),
            changes.select(*keys),
            "left_anti",
        )
        self.replace_partitions(affected, unchanged.unionByName(changes))

    @contextmanager
    def replacing(
        self, partitions: Collection[Partition] | None = None
    ) -> Iterator["Table"]:
        """Yield an empty table version that replaces `partitions` (by default, the whole table) on success."""
        base_version, overrides = self._versions()
        next_number = (
            int(
                max([base_version, *overrides.values()])
                .removeprefix("version-")
                .partition("-")[0]
                or 0
            )
            + 1
        )
        version = f"version-{next_number:09}-{uuid.uuid4().hex[:12]}"
        yield replace(self, root=self.root / version)
        if partitions is None or not self.partition_by:
            self._publish(home=version, moved=[])
        else:
            written = partition_folders(self.root / version, self.partition_by)
            self._publish(
                moved=list(
                    (
                        overrides | dict.fromkeys([*partitions, *written], version)
                    ).items()
                )
            )

    def register(self, database: str, name: str) -> str:
        """Register the table in the catalog and return its full name. Tables with metadata keep the entry in sync."""
        full_name = catalog.register_table(self, database, name)
        metadata = _read_table_metadata(self.root)
        if "schema" in metadata and [database, name] not in metadata["names"]:
            self._declare(names=[*metadata["names"], [database, name]])
        return full_name

    def update_catalog(self) -> None:
        for database, name in _read_table_metadata(self.root)["names"]:
            if catalog.is_registered(self, database, name):
                catalog.register_table(self, database, name)

    def holdings(self) -> dict[SharedPath, Column]:
        """Map each active folder to a filter for its current partitions."""
        base_version, overrides = self._versions()
        return {
            self.root
            / base_version: ~self.in_partitions(overrides) if overrides else F.lit(True)
        } | {
            self.root
            / version: self.in_partitions(
                [part for part in overrides if overrides[part] == version]
            )
            for version in set(overrides.values())
        }

    def partition_folders(self) -> dict[Partition, SharedPath]:
        """Map each partition to its current folder."""
        base_version, overrides = self._versions()
        return {
            partition: folder
            for version in {base_version, *overrides.values()}
            for partition, folder in partition_folders(
                self.root / version, self.partition_by
            ).items()
            if overrides.get(partition, base_version) == version
        }

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Return the distinct partitions in `rows`, collecting only one small tuple per partition."""
        return {
            tuple(row[0])
            for row in rows.select(self.partition_values()).distinct().collect()
        }

    def in_partitions(self, partitions: Collection[Partition]) -> Column:
        """Build a filter on partition columns only, so that all other partitions are pruned."""
        return self.partition_values().isin(
            [F.lit(list(values)).cast("array<string>") for values in partitions]
        )

    def partition_values(self) -> Column:
        return F.array(
            *(empty_as_null(F.col(key).cast("string")) for key in self.partition_by)
        ).cast("array<string>")

    def _versions(self) -> tuple[str, dict[Partition, str]]:
        """Return the base version folder and the version overrides for replaced partitions."""
        metadata = _read_table_metadata(self.root)
        return metadata["home"], {
            tuple(partition): version for partition, version in metadata["moved"]
        }

    def _scan(self, base_path: SharedPath) -> DataFrame:
        """Read the partitions directly under `base_path`, skipping any version folders alongside them."""
        reader = self.spark.read.schema(self.schema)
        if self.partition_by and any(
            name.startswith(f"{self.partition_by[0]}=") for name in base_path.entries()
        ):
            return reader.option("basePath", base_path.uri).parquet(
                f"{base_path}/{self.partition_by[0]}=*"
            )
        return reader.parquet() if self.partition_by else reader.parquet(base_path.uri)

    def _publish(self, **changes) -> None:
        self._declare(**changes)
        self.update_catalog()

    def _declare(self, **changes) -> None:
        spec = {"schema": self.schema.jsonValue(), "partition_by": self.partition_by}
        (self.root / METADATA_FILE).write_bytes(
            json.dumps(_read_table_metadata(self.root) | spec | changes).encode()
        )


def is_clustered(rows: DataFrame, key: str) -> bool:
    """Check whether `rows` can be written without a shuffle, as one file per task and value of the non-null `key`.

    No task may hit the open file limit, and the files must not be small on average. Only one row is collected.
    """
    file_count = F.size(F.collect_set(key)).alias("files")
    row_count = F.count("*").alias("rows")
    task_stats = rows.groupBy(F.spark_partition_id()).agg(file_count, row_count)
    within_limits = (F.max("files") < MAX_OPEN_FILES) & (
        F.sum("rows") >= F.sum("files") * MIN_ROWS_PER_FILE
    )
    with SMALL_SPLIT_SETTINGS.held(rows.sparkSession):
        return bool(task_stats.agg(within_limits).first()[0])


def _read_table_metadata(root: SharedPath) -> dict:
    metadata = (
        json.loads((root / METADATA_FILE).read_bytes())
        if (root / METADATA_FILE).exists()
        else {}
    )
    return {"home": "", "moved": [], "names": []} | metadata


def _null_safe_join(rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return rows.join(
        keys, [rows[key].eqNullSafe(keys[key]) for key in keys.columns], how
    )
