"""End-to-end pipeline entry points for the data lake.

Incremental stages track processed files in ledgers, and all other stages overwrite their output. Rerunning an
interrupted job therefore resumes with the remaining files and produces the same tables.
"""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.jobs import landing, national, silver
from jobtide.jobs.bronze import CLEARING, BronzeTable
from jobtide.layouts import CURRENT, LAYOUTS, LEGACY, SOURCE_PATH, Layout
from jobtide.operators.movements import (
    MONTH_COLUMN,
    union_layouts,
    is_hire,
    is_legacy_hire,
    totals,
)
from jobtide.runtime import materialize, run_concurrently
from jobtide.sources.archives import is_archive
from jobtide.sources.catalog import DEFAULT_DATABASE
from jobtide.sources.storage import Location, SharedPath
from jobtide.sources.tables import Table

JOB = "pipeline"
REMOVED = "removed"


@dataclass(frozen=True)
class LakePaths:
    """Paths of the data lake zones under a common root."""

    root: SharedPath

    @property
    def raw(self) -> SharedPath:
        return self.root / "raw/compressed"

    @property
    def uncompressed(self) -> SharedPath:
        return self.root / "raw/uncompressed"

    def bronze(self, layout: Layout) -> SharedPath:
        return self.root / f"bronze/{layout.name}"

    @property
    def mapping(self) -> SharedPath:
        return self.root / "mapping"

    @property
    def silver(self) -> SharedPath:
        return self.root / "silver"

    @property
    def history(self) -> SharedPath:
        return self.root / "analytics/legacy_history.csv"

    @property
    def forecast(self) -> SharedPath:
        return self.root / "analytics/national_forecast"

    @property
    def forecast_editions(self) -> SharedPath:
        return self.root / "analytics/forecast_editions"


def run_to_monthly_balance(
    spark: SparkSession,
    source: Location,
    lake_root: Location,
    database: str = DEFAULT_DATABASE,
    legacy_years: range = LEGACY.years,
    current_years: range = CURRENT.years,
) -> DataFrame:
    """Update both bronze tables from the source directory and return totals by layout and month."""
    lake = LakePaths(SharedPath.of(spark, lake_root))
    _load_bronze(spark, source, lake, database, (legacy_years, current_years))
    legacy_df, current_df = (
        Table.open(spark, lake.bronze(layout)).read() for layout in (LEGACY, CURRENT)
    )
    return (
        union_layouts(legacy_df, current_df)
        .groupBy("layout", MONTH_COLUMN)
        .agg(*totals())
    )


def run_to_forecast(
    spark: SparkSession,
    source: Location,
    mapping: Location,
    lake_root: Location,
    database: str = DEFAULT_DATABASE,
    legacy_years: range = LEGACY.years,
    current_years: range = CURRENT.years,
) -> DataFrame:
    """Run every stage from ingestion to writing the national forecast, and return that forecast."""
    lake = LakePaths(SharedPath.of(spark, lake_root))
    dictionary = silver.load_validated_dictionary(spark, mapping)
    _load_bronze(spark, source, lake, database, (legacy_years, current_years))
    silver_tables, _ = run_concurrently(
        spark,
        [
            partial(
                silver.write_star,
                Table.open(spark, lake.bronze(CURRENT)).read(),
                dictionary,
                lake.silver,
            ),
            partial(
                national.write_legacy_history, spark, lake.bronze(LEGACY), lake.history
            ),
        ],
    )
    forecast_df = national.forecast_national_balance(
        spark, silver_tables.register(database)[silver.FACT], lake.history
    )
    return Table.overwrite(forecast_df, lake.forecast, clustered=True).read()


def sync_archives(
    spark: SparkSession,
    source: Location,
    lake_root: Location,
    database: str = DEFAULT_DATABASE,
    legacy_years: range = LEGACY.years,
    current_years: range = CURRENT.years,
) -> DataFrame:
    """Sync the given years of bronze to match a full load of the source directory, and return a per-archive report.

    `action` is 'unreadable', 'unchanged' (identical content), 'replaced', 'loaded', or 'removed' (no longer in the
    source). `records` and `admissoes` are the archive's bronze row count and hire count after the sync.
    """
    lake = LakePaths(SharedPath.of(spark, lake_root))
    actions_df = _load_bronze(
        spark, source, lake, database, (legacy_years, current_years), mirror=True
    )
    bronze_dfs = (
        Table.open(spark, lake.bronze(layout))
        .read()
        .select(SOURCE_PATH, hire_flag)
        .toDF("archive_path", "hire")
        for layout, hire_flag in ((LEGACY, is_legacy_hire()), (CURRENT, is_hire()))
    )
    counts = reduce(DataFrame.union, bronze_dfs).groupBy("archive_path")
    counts = counts.agg(
        F.count("*").alias("records"), F.count_if("hire").alias("admissoes")
    )
    return actions_df.join(counts, "archive_path", "left").fillna(0)


def refresh_lake(
    spark: SparkSession,
    lake_root: Location,
    deliveries: Location,
    history_file: Location,
    mapping: Location | None = None,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Merge a table of new and reissued deliveries into the lake and return the 'before' and 'after' forecasts.

    Only the affected bronze deliveries and fact months are rewritten. Replacing rows can remove dimension keys,
    so both dimensions are rebuilt, each from three bronze columns. `mapping` defaults to the lake's own mapping
    directory.

    Both forecast editions are keyed by a fingerprint of the deliveries, so a rerun keeps the original 'before'.
    """
    lake = LakePaths(SharedPath.of(spark, lake_root))
    dictionary = silver.load_validated_dictionary(spark, mapping or lake.mapping)
    bronze = Table.open(spark, lake.bronze(CURRENT))
    silver_tables = silver.Silver.open(spark, lake.silver)
    incoming_df = Table.open(spark, deliveries).read()
    refresh_id = _fingerprint_rows(incoming_df.select(CURRENT.bronze_columns))

    def build_forecast_edition(name: str) -> DataFrame:
        forecast_df = national.forecast_national_balance(
            spark, silver_tables.register(database)[silver.FACT], history_file
        )
        return forecast_df.select(
            F.lit(refresh_id).alias("refresh_id"), F.lit(name).alias("edition"), "*"
        )

    before_df = build_forecast_edition("before")
    editions = Table.ensure(
        spark, lake.forecast_editions, before_df.schema, ["refresh_id", "edition"]
    )
    if (refresh_id, "before") not in editions.partition_folders():
        editions.replace_partitions([(refresh_id, "before")], before_df)

    silver.replace_deliveries(
        bronze,
        bronze.read().limit(0).unionByName(incoming_df, allowMissingColumns=True),
    )
    rebuild_tasks = silver.build_dimension_write_tasks(
        bronze.read(), dictionary, lake.silver
    )
    run_concurrently(
        spark,
        [
            partial(silver.apply_reissues, silver_tables.fact, incoming_df, dictionary),
            *rebuild_tasks,
        ],
    )

    editions.replace_partitions(
        [(refresh_id, "after")], build_forecast_edition("after")
    )
    editions_df = spark.table(editions.register(database, "forecast_editions"))
    return editions_df.filter(F.col("refresh_id") == refresh_id).select(
        before_df.columns[1:]
    )


def _fingerprint_rows(df: DataFrame) -> str:
    """Return an order-independent fingerprint of the rows, including duplicates."""
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28)"))
    ).first()
    return f"{row_count}x{int(hash_sum or 0) % (1 << 64):016x}"


def _load_bronze(
    spark: SparkSession,
    source: Location,
    lake: LakePaths,
    database: str,
    years: tuple[range, range],
    mirror: bool = False,
) -> DataFrame:
    """Land, extract and load new or changed archives, and return each archive's `action`.

    Rows from archives that are no longer in the source are retained unless `mirror` is set.
    """
    landed_df = landing.land_source_files(spark, source, lake.raw, *years).filter(
        is_archive()
    )
    members_df = materialize(
        landing.unpack_archives(spark, lake.raw, lake.uncompressed)
    )
    versions_df = landed_df.select(
        "file_path", "layout", F.col("sha256").alias("version")
    )
    archive_status_df = materialize(
        landing.with_archive_status(versions_df, members_df)
    )

    def load_layout(layout: Layout) -> DataFrame:
        bronze = BronzeTable(spark, layout, JOB, lake.bronze(layout))
        archives_df = archive_status_df.filter(F.col("layout") == layout.name).drop(
            "layout"
        )
        if mirror:
            tracked_df = landing.select_source_files(
                bronze.ledger.read().filter(F.col("status") != REMOVED), *years
            )
            removed_df = tracked_df.join(archives_df, "file_path", "left_anti").select(
                "file_path", F.lit(REMOVED), F.lit(REMOVED)
            )
            archives_df = archives_df.union(removed_df)
        pending_df = bronze.pending(archives_df).withColumns(
            landing.parse_delivery_columns("file_path")
        )
        bronze.load(
            pending_df,
            partial(
                bronze.rows_of_archives, members=members_df, tree=lake.uncompressed
            ),
        )
        bronze.register(database)
        return _classify_archive_actions(archives_df, pending_df)

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, (partial(load_layout, layout) for layout in LAYOUTS.values())
        ),
    )


def _classify_archive_actions(
    archives_df: DataFrame, pending_df: DataFrame
) -> DataFrame:
    change = (
        F.when(F.col("held.status").isin("ok", CLEARING), "replaced")
        .otherwise("loaded")
        .alias("change")
    )
    action = F.coalesce(F.nullif("status", F.lit("ok")), "change", F.lit("unchanged"))
    joined_df = archives_df.join(
        pending_df.select("file_path", change), "file_path", "left"
    )
    return joined_df.select(
        F.col("file_path").alias("archive_path"), action.alias("action")
    )
