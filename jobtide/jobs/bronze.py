"""Load delimited text into the bronze tables, ingesting each source exactly once."""

import codecs
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.jobs.landing import build_extracted_manifest
from jobtide.layouts import DELIVERY_COLUMNS, SOURCE_PATH, Layout
from jobtide.operators.columns import cast_columns
from jobtide.operators.raw_files import filter_delivery_files, map_to_bronze
from jobtide.runtime import broadcast_if_small, materialize
from jobtide.sources.catalog import DEFAULT_DATABASE
from jobtide.sources.delimited import read_records
from jobtide.sources.files import list_files
from jobtide.sources.ledgers import Ledger
from jobtide.sources.storage import Location
from jobtide.sources.tables import Table

LEDGER_SCHEMA = "file_path string, version string, status string"
# In-progress statuses of a source: its rows are being deleted or appended, respectively.
CLEARING, LOADING = "clearing", "loading"


class BronzeTable:
    """A bronze table with a ledger of the files or archives that a given job has loaded into it.

    Each row records its source in `source_path`, and the ledger acts as a write-ahead log. After an interruption,
    the next run uses it to find the incomplete sources and appends only the missing rows.
    """

    def __init__(self, spark: SparkSession, layout: Layout, job: str, target: Location):
        self.layout = layout
        self.table = Table.ensure(
            spark,
            target,
            f"{layout.bronze_schema}, {SOURCE_PATH} string",
            layout.partition_by,
        )
        self.ledger = Ledger(spark, self.table.root / f"_loaded/{job}", LEDGER_SCHEMA)

    def pending(self, sources: DataFrame) -> DataFrame:
        """Return the `sources` that are not fully loaded, with their ledger entries in the `held` column.

        Sources are keyed by `file_path`, so a copy under another name counts as new. If `sources` also has a
        `version` column, a source loaded at a different version becomes pending again.
        """
        if "version" not in sources.columns:
            sources = sources.withColumn("version", F.lit(""))
        ledger_entries = self.ledger.read().select(
            "file_path", F.struct("version", "status").alias("held")
        )
        is_loaded = (F.col("held.version") == F.col("version")) & ~F.col(
            "held.status"
        ).isin(CLEARING, LOADING)
        return materialize(
            sources.join(ledger_entries, "file_path", "left").filter(
                ~is_loaded.eqNullSafe(True)
            )
        )

    def load(
        self, pending: DataFrame, read_rows: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Load the `pending` sources using `read_rows`. Sources with a `status` other than 'ok' end up with no rows.

        If a source has delivery columns, all of its rows must belong to that delivery.
        """
        previous_status = F.col("held.status")
        status = F.col("status") if "status" in pending.columns else F.lit("ok")
        is_interrupted = (previous_status == LOADING) & (
            F.col("held.version") == F.col("version")
        )
        is_stale = previous_status.isin("ok", CLEARING, LOADING) & ~is_interrupted
        pending_count, interrupted_count, stale_count = pending.agg(
            F.count("*"), F.count_if(is_interrupted), F.count_if(is_stale)
        ).first()
        if not pending_count:
            return
        entries = pending.select("file_path", "version")
        source_path = F.col("file_path").alias(SOURCE_PATH)
        if stale_count:
            self.ledger.record(
                pending.filter(is_stale).select(
                    *entries.columns, F.lit(CLEARING).alias("status")
                )
            )
            self.table.delete(pending.filter(is_stale).select(source_path))
        self.ledger.record(entries.withColumn("status", F.lit(LOADING)))

        def read_missing_rows(sources: DataFrame) -> DataFrame:
            rows = read_rows(sources.drop("held", "version"))
            if not interrupted_count:
                return rows
            existing_rows = self.table.read().join(
                sources.filter(is_interrupted).select(source_path),
                SOURCE_PATH,
                "left_semi",
            )
            return self.table.still_missing(rows, existing_rows)

        self.table.append_from(pending.filter(status == "ok"), read_missing_rows)
        self.ledger.record(pending.select(*entries.columns, status.alias("status")))

    def load_files(self, manifest: DataFrame, tree: Location) -> None:
        """Load the manifest's <year>/<month>/<name> files that have not been loaded yet."""
        files = filter_delivery_files(manifest).withColumn(
            SOURCE_PATH, F.col("file_path")
        )
        self.load(self.pending(files), partial(self._records, tree=tree))

    def rows_of_archives(
        self, archives: DataFrame, members: DataFrame, tree: Location
    ) -> DataFrame:
        """Read typed records from the text members of `archives`, already extracted under `tree`.

        Archived text in either layout may start with a UTF-8 byte order mark (BOM), so the BOM is stripped even
        when the layout's encoding decodes it as three characters.
        """
        paths = archives.select(F.col("file_path").alias(SOURCE_PATH))
        files = materialize(
            build_extracted_manifest(members).join(paths, SOURCE_PATH, "left_semi")
        )
        return self._records(
            files, tree, mark=codecs.BOM_UTF8.decode(self.layout.encoding)
        )

    def register(self, database: str) -> str:
        return self.table.register(database, f"bronze_{self.layout.name}")

    def _records(self, files: DataFrame, tree: Location, mark: str = "") -> DataFrame:
        layout = self.layout

        def to_column_name(field: str) -> str:
            return layout.column_of(field.removeprefix(mark))

        files = files.withColumn("encoding", F.lit(layout.encoding))
        records = read_records(
            files,
            tree,
            list(layout.columns),
            to_column_name,
            layout.separator,
            [*DELIVERY_COLUMNS, SOURCE_PATH],
        )
        return cast_columns(records, layout.columns)


def csv_to_bronze(
    spark: SparkSession,
    layout: Layout,
    job: str,
    source: Location,
    target: Location,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Append the files that `job` has not loaded yet, then register and return the bronze table."""
    bronze = BronzeTable(spark, layout, job, target)
    bronze.load_files(list_files(spark, source), source)
    return spark.table(bronze.register(database))


def raw_table_to_bronze(
    spark: SparkSession,
    layout: Layout,
    job: str,
    raw_table: str,
    target: Location,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Append a crawled table's rows from files that `job` has not loaded yet, and return the registered bronze table."""
    spark.catalog.refreshTable(raw_table)
    raw_df = spark.table(raw_table)
    bronze = BronzeTable(spark, layout, job, target)

    def read_rows(files: DataFrame) -> DataFrame:
        paths = broadcast_if_small(files.select(F.col("file_path").alias(SOURCE_PATH)))
        return map_to_bronze(raw_df, layout).join(paths, SOURCE_PATH, "left_semi")

    bronze.load(
        bronze.pending(raw_df.select(F.col(SOURCE_PATH).alias("file_path")).distinct()),
        read_rows,
    )
    return spark.table(bronze.register(database))
