"""Ingest files into bronze as they arrive. The ledger ensures exactly-once loading, keyed by file path."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.jobs.bronze import BronzeTable
from jobtide.jobs.landing import select_source_files, with_archive_status
from jobtide.layouts import Layout
from jobtide.sources.archives import extract_archives, is_archive
from jobtide.sources.storage import Location, SharedPath, scratch_folder
from jobtide.streaming.runner import AVAILABLE_NOW, TriggerConfig, watch_tree


def ingest_csv(
    spark: SparkSession,
    layout: Layout,
    job: str,
    source: Location,
    target: Location,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Load the files that arrive at <year>/<month>/<name>, however old the month is."""
    bronze = BronzeTable(spark, layout, job, target)

    def load_batch(new_files: DataFrame) -> None:
        bronze.load_files(new_files.filter(F.col("size_bytes") > 0), source)

    return watch_tree(source, load_batch, bronze.table, job, pace)


def ingest_archives(
    spark: SparkSession,
    layout: Layout,
    job: str,
    landing: Location,
    target: Location,
    pace: TriggerConfig = AVAILABLE_NOW,
    years: range | None = None,
) -> StreamingQuery:
    """Load one layout's archives directly from the landing folder, recording unreadable ones in the ledger.

    `years` defaults to the layout's years. A different range uses a new checkpoint, so previously skipped archives
    are rediscovered. Members are staged in a scratch folder, so that an archive can be fully verified before any of
    it is loaded, and a large one can be parsed in parallel.
    """
    bronze = BronzeTable(spark, layout, job, target)
    landing_root = SharedPath.of(spark, landing)
    years = layout.years if years is None else years

    def load_batch(new_files: DataFrame) -> None:
        source_files = select_source_files(new_files, years, years)
        archives = bronze.pending(
            source_files.filter((F.col("layout") == layout.name) & is_archive())
        )
        if archives.isEmpty():
            return
        with scratch_folder(bronze.table.root) as staging:
            members = extract_archives(
                archives, landing_root, staging
            ).withColumnRenamed("file_path", "archive_path")
            read_rows = partial(bronze.rows_of_archives, members=members, tree=staging)
            bronze.load(with_archive_status(archives, members), read_rows)

    return watch_tree(
        landing_root,
        load_batch,
        bronze.table,
        f"{job}-{years.start}-{years.stop - 1}",
        pace,
    )
