"""Queries that run each streaming job over all available input and read its output tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.jobs.bronze import BronzeTable
from jobtide.jobs.silver import register_dimension
from jobtide.layouts import CURRENT, DELIVERY_COLUMNS, LEGACY, SOURCE_PATH
from jobtide.operators.dimensions import OCCUPATION
from jobtide.operators.movements import (
    is_hire,
    is_legacy_hire,
    totals,
    with_movement_flags,
)
from jobtide.plans.dataset import SCHEMAS, SEGMENTS, Dataset, Workspace
from jobtide.sources.tables import Table
from jobtide.streaming import balances, ingestion
from jobtide.streaming.runner import AVAILABLE_NOW, stream_table


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the legacy files in two incremental runs, older files first, and return counts per loaded file."""
    job_name = "incremental_ingest"
    files_df = Dataset(spark, data_dir).raw_files(LEGACY)
    workspace = Workspace(spark, job_name)
    in_first_batch = (
        F.col("modified_at")
        <= files_df.agg(
            F.timestamp_seconds(F.avg(F.unix_seconds("modified_at")))
        ).scalar()
    )
    for batch_df in (files_df.filter(in_first_batch), files_df.filter(~in_first_batch)):
        ingestion.ingest_csv(
            spark,
            LEGACY,
            job_name,
            workspace.tree("raw", batch_df),
            workspace / "bronze",
        )
    bronze_df = with_movement_flags(
        Table.open(spark, workspace / "bronze").read(), is_legacy_hire()
    )
    file_path = F.concat(F.lit(f"{LEGACY.name}/"), SOURCE_PATH).alias("file_path")
    return (
        bronze_df.groupBy(file_path, *DELIVERY_COLUMNS)
        .agg(F.count("*").alias("records"), *totals())
        .drop("saldo")
    )


def stream_archives_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream current-layout archives directly into bronze and return the status and counts of each archive."""
    job_name = "stream_archives_to_bronze"
    workspace = Workspace(spark, job_name)
    landing_dir = workspace.tree("landing", Dataset(spark, data_dir)["landing_files"])
    ingestion.ingest_archives(
        spark, CURRENT, job_name, landing_dir, workspace / "bronze"
    )
    bronze = BronzeTable(spark, CURRENT, job_name, workspace / "bronze")
    counts_df = (
        bronze.table.read()
        .groupBy(F.col(SOURCE_PATH).alias("file_path"))
        .agg(F.count("*").alias("records"), F.count_if(is_hire()).alias("admissoes"))
    )
    archives_df = (
        bronze.ledger.read()
        .drop("version")
        .join(counts_df, "file_path", "left")
        .fillna(0)
    )
    return archives_df.withColumnRenamed("file_path", "archive_path")


def stream_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals per state, updated incrementally from the movement stream."""
    job_name = "stream_monthly_balance"
    target_path = Workspace(spark, job_name) / "balances"
    balances.maintain_state_balances(
        spark, job_name, Dataset(spark, data_dir).path("movements"), target_path
    )
    return Table.open(spark, target_path).read().drop("ano")


def stream_latest_seasonal_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's latest month and year-over-year change, updated from the stream of monthly totals."""
    job_name = "stream_latest_seasonal_change"
    source_table = "segment_months"
    target_path = Workspace(spark, job_name) / "latest"
    stream_df = stream_table(
        spark,
        Dataset(spark, data_dir).path(source_table),
        SCHEMAS[source_table],
        AVAILABLE_NOW,
    )
    balances.maintain_latest_change(stream_df, SEGMENTS, job_name, target_path)
    return Table.open(spark, target_path).read().drop("bucket")
