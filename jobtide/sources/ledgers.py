"""Track the processing state of a job's source files across runs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.sources.storage import Location, is_hidden
from jobtide.sources.tables import Table


class Ledger:
    """An append-only log keyed by `file_path`. The latest entries for a path are its current state."""

    def __init__(self, spark: SparkSession, location: Location, schema: str):
        self._table = Table.ensure(spark, location, f"{schema}, entry_no bigint")

    def is_empty(self) -> bool:
        return self._file_count() == 0

    def read(self) -> DataFrame:
        is_latest = F.col("entry_no") == F.max("entry_no").over(
            Window.partitionBy("file_path")
        )
        return (
            self._table.read()
            .withColumn("latest", is_latest)
            .filter("latest")
            .drop("entry_no", "latest")
        )

    def record(self, entries: DataFrame) -> None:
        """Append `entries` as the current state. A path's rows go to one data file, so the write is atomic per path."""
        versioned = entries.withColumn(
            "entry_no", F.lit(self._file_count()).cast("bigint")
        )
        entries_by_path = versioned.groupBy("file_path").agg(
            F.collect_list(F.struct("*")).alias("entries")
        )
        self._table.append(entries_by_path.select(F.inline("entries")), clustered=True)

    def _file_count(self) -> int:
        return sum(
            not any(map(is_hidden, path.split("/")))
            for path in self._table.root.entries(recursive=True)
        )
