"""Create streaming sources and run queries that are checkpointed alongside their target table."""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from jobtide.runtime import materialize, get_parallelism, temporary_settings
from jobtide.sources.storage import Location, SharedPath
from jobtide.sources.tables import Table
from jobtide.streaming import overlooked

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    By default the query processes all available data and stops. With an `interval` such as '10 minutes' it
    keeps running in the background. `batch_bytes` limits the batch size, and so the work lost to an interruption.
    """

    interval: str | None = None
    batch_bytes: int = 64 << 30


AVAILABLE_NOW = TriggerConfig()


def stream_table(
    spark: SparkSession, source: Location, schema: str, config: TriggerConfig
) -> DataFrame:
    """Stream rows from a Parquet folder as files are added, or from a single Parquet file."""
    path = SharedPath.of(spark, source)
    # The file source requires a folder or a glob, so pass a single file as a glob that matches it.
    location = (
        f"{path.parent}/{{{re.escape(path.name)}}}" if path.is_file() else path.uri
    )
    return _build_stream_reader(spark, schema, config).parquet(location)


def run_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    target: Table,
    job: str,
    config: TriggerConfig,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to `handler`, which must be idempotent because an interrupted batch is replayed."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .trigger(**trigger)
    )
    query = writer.option(
        "checkpointLocation", (target.root / f"_progress/{job}").uri
    ).start()
    if not config.interval:
        query.awaitTermination()
    return query


def watch_tree(
    tree: Location,
    handler: Callable[[DataFrame], None],
    target: Table,
    job: str,
    config: TriggerConfig,
) -> StreamingQuery:
    """Pass the manifest of each batch of new files to `handler`, with at-least-once delivery.

    Spark's file source never reports empty or hidden files. An available-now run processes those first, and
    a run with a trigger interval checks for them on every trigger.
    """
    spark = target.spark
    root = SharedPath.of(target.spark, tree)
    files = (
        _build_stream_reader(spark, BINARY_FILE_SCHEMA, config)
        .format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root.uri)
    )
    relative_path = F.substr("path", F.lit(len(root.uri) + 2))
    new_files = files.select(
        relative_path.alias("file_path"), F.col("length").alias("size_bytes")
    )
    if config.interval:
        new_files = new_files.union(overlooked.stream_ignored_files(spark, root))
        job = f"{job}-watching"
    else:
        handler(overlooked.list_ignored_files(spark, root))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        handler(
            materialize(
                batch_df.groupBy("file_path").agg(
                    F.max("size_bytes").alias("size_bytes")
                )
            )
        )

    # By default, the file source launches one task per new file just to get its size.
    with temporary_settings(
        spark, {LISTING_PARALLELISM_KEY: str(get_parallelism(spark))}
    ):
        return run_stream(new_files, process_batch, target, job, config)


def _build_stream_reader(
    spark: SparkSession, schema: str, config: TriggerConfig
) -> DataStreamReader:
    """Build a reader that accepts late files. By default, Spark ignores files a week older than the newest."""
    return spark.readStream.schema(schema).options(
        maxFileAge="365000d", maxBytesPerTrigger=config.batch_bytes
    )
