"""Queries that ingest source files into bronze tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.jobs import bronze, compaction, inspection, landing, pipeline
from jobtide.layouts import CURRENT, DELIVERY_COLUMNS, LEGACY, Layout
from jobtide.operators import raw_files
from jobtide.operators.columns import null_safe_join
from jobtide.operators.movements import is_legacy_hire
from jobtide.plans.dataset import Dataset, Workspace
from jobtide.runtime import materialize_in_bounded_tasks
from jobtide.sources import archives, delimited
from jobtide.sources.files import list_files
from jobtide.sources.json_dictionaries import write_documents
from jobtide.sources.tables import Table


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the monthly archives in the download directory, filtering by name without reading file contents."""
    archives_df = Dataset(spark, data_dir)["landing_files"].filter(
        archives.is_archive()
    )
    return landing.select_source_files(archives_df).select(
        "file_path", "layout", "ano", "file_name", "size_bytes"
    )


def land_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the monthly files of both layouts to the raw zone and return each copied file's size and hash."""
    workspace = Workspace(spark, "land_source_files")
    return landing.land_source_files(
        spark,
        workspace.tree("source", Dataset(spark, data_dir)["landing_files"]),
        workspace / "raw",
    )


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all 7z archives and return one row per member or unreadable archive."""
    workspace = Workspace(spark, "unpack_archives")
    raw_dir = workspace.tree("raw", Dataset(spark, data_dir)["landing_files"])
    return landing.unpack_archives(spark, raw_dir, workspace / "uncompressed")


def archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and audit the monthly archives, returning the `status` of each member or unreadable archive."""
    workspace = Workspace(spark, "archive_extract")
    raw_dir = workspace.tree(
        "raw", landing.select_source_files(Dataset(spark, data_dir)["landing_files"])
    )
    return inspection.audit_archives(spark, raw_dir, workspace / "uncompressed")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw data line from both layouts as text, with field counts for the line and its header."""
    raw_dir = Workspace(spark, "csv_scan").tree(
        "raw", Dataset(spark, data_dir)["csv_files"]
    )
    blocks_df = delimited.read_blocks(
        raw_files.filter_layout_files(list_files(spark, raw_dir)), raw_dir
    )
    separator = CURRENT.separator
    return (
        blocks_df.withColumn(
            "header_fields", F.size(delimited.header_fields(separator))
        )
        .select(
            "file_path",
            "layout",
            "header_fields",
            F.explode_outer(delimited.body_lines()).alias("line_text"),
        )
        .filter(F.col("line_text") != "")
        .withColumn(
            "fields", F.size(delimited.split_fields(F.col("line_text"), separator))
        )
    )


def legacy_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the legacy files into a typed, partitioned bronze table, register it, and return its rows."""
    return _csv_to_bronze(spark, data_dir, LEGACY)


def current_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load current-layout files into the all-string bronze table that feeds the star schema and return its rows."""
    return _csv_to_bronze(spark, data_dir, CURRENT)


def catalog_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the legacy files into the `raw_legacy` catalog table and return each column's inferred type."""
    workspace = Workspace(spark, "catalog_raw_csv")
    return _crawl_legacy_files(Dataset(spark, data_dir), workspace)


def apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the crawled legacy columns to match the 28-column bronze schema."""
    workspace = Workspace(spark, "apply_mapping")
    _crawl_legacy_files(Dataset(spark, data_dir), workspace)
    return raw_files.map_to_bronze(
        spark.table(f"{workspace.database()}.raw_legacy"), LEGACY
    ).select(LEGACY.bronze_columns)


def raw_table_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the legacy files, load bronze from the catalog table, and report data loss per delivery and column."""
    job_name = "raw_table_to_bronze"
    workspace = Workspace(spark, job_name)
    _crawl_legacy_files(Dataset(spark, data_dir), workspace)
    raw_table = f"{workspace.database()}.raw_legacy"
    bronze_df = bronze.raw_table_to_bronze(
        spark, LEGACY, job_name, raw_table, workspace / "bronze", workspace.database()
    )
    return raw_files.summarize_mapping_losses(spark.table(raw_table), bronze_df, LEGACY)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current-layout bronze table using the schema stored in its files."""
    return Table.open(spark, Dataset(spark, data_dir).path("movements")).read()


def parquet_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the reissues to the loaded deliveries, keeping both versions, and count rows per delivery."""
    dataset = Dataset(spark, data_dir)
    target_path = Workspace(spark, "parquet_append_sink") / "bronze"
    table = Table.ensure(
        spark, target_path, CURRENT.bronze_schema, DELIVERY_COLUMNS[:1]
    )
    for source_table in ("movements", "movement_reissues"):
        table.append(dataset[source_table], clustered=True)
    return _count_by_delivery(table.read())


def parquet_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a table of all deliveries with only the reissues and count the resulting rows per delivery."""
    dataset = Dataset(spark, data_dir)
    target_path = Workspace(spark, "parquet_overwrite_sink") / "bronze"
    Table.overwrite(
        dataset["movements"], target_path, DELIVERY_COLUMNS[:1], clustered=True
    )
    return _count_by_delivery(
        Table.overwrite(
            dataset["movement_reissues"],
            target_path,
            DELIVERY_COLUMNS[:1],
            clustered=True,
        ).read()
    )


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a partitioned legacy bronze table and count rows per delivery through the catalog."""
    workspace = Workspace(spark, "catalog_register")
    legacy_df = Dataset(spark, data_dir)["legacy_movements"]
    table = Table.overwrite(
        legacy_df, workspace / "bronze", LEGACY.partition_by, clustered=True
    )
    return _count_by_delivery(
        spark.table(table.register(workspace.database(), "bronze_legacy"))
    )


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the legacy movements in three batches, compact the table, and return statistics per delivery."""
    legacy_df = Dataset(spark, data_dir)["legacy_movements"]
    target_path = Workspace(spark, "bronze_compaction") / "bronze"
    table = Table.ensure(spark, target_path, LEGACY.bronze_schema, LEGACY.partition_by)
    month = F.col("partition_1")
    for batch_filter in (month < "05", (month >= "05") & (month < "09"), month >= "09"):
        table.append(legacy_df.filter(batch_filter), clustered=True)
    file_stats_df = compaction.compact(spark, target_path)

    compacted_df = table.read()
    distinct_df = compacted_df.groupBy(*LEGACY.bronze_columns).agg(
        F.count("*").alias("copies")
    )
    delivery_stats_df = distinct_df.groupBy(*DELIVERY_COLUMNS).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("distinct_rows"),
        F.sum(F.when(is_legacy_hire(), F.col("copies")).otherwise(0)).alias(
            "admissoes"
        ),
    )
    return null_safe_join(
        materialize_in_bounded_tasks(delivery_stats_df, compacted_df.count()),
        file_stats_df,
        LEGACY.partition_by,
    )


def archives_to_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, extract and load the archives of both layouts, then aggregate the bronze tables by month."""
    workspace = Workspace(spark, "archives_to_monthly_balance")
    source_dir = workspace.tree("source", Dataset(spark, data_dir)["landing_files"])
    return pipeline.run_to_monthly_balance(
        spark, source_dir, workspace / "lake", workspace.database()
    )


def archives_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from the archives through bronze and the star schema to the national forecast."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "archives_to_forecast")
    source_dir = workspace.tree("source", dataset["landing_files"])
    write_documents(dataset["code_documents"], workspace / "mapping")
    forecast_df = pipeline.run_to_forecast(
        spark,
        source_dir,
        workspace / "mapping",
        workspace / "lake",
        workspace.database(),
    )
    return forecast_df.drop("pos", "backtest")


def _crawl_legacy_files(dataset: Dataset, workspace: Workspace) -> DataFrame:
    source_dir = workspace.tree("raw", dataset.raw_files(LEGACY))
    return inspection.crawl_raw_files(
        dataset.spark, LEGACY, source_dir, workspace / "crawled", workspace.database()
    )


def _csv_to_bronze(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    job_name = f"{layout.name}_csv_to_bronze"
    workspace = Workspace(spark, job_name)
    source_dir = workspace.tree("raw", Dataset(spark, data_dir).raw_files(layout))
    bronze_df = bronze.csv_to_bronze(
        spark, layout, job_name, source_dir, workspace / "bronze", workspace.database()
    )
    return bronze_df.select(layout.bronze_columns)


def _count_by_delivery(df: DataFrame) -> DataFrame:
    return df.groupBy(*DELIVERY_COLUMNS).agg(F.count("*").alias("row_count"))
