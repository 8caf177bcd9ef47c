"""Staging tables on shared storage that truncate lineage and survive executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from jobtide.runtime import new_run_folder, temporary_settings

# Shuffle files are never reread once a step is materialized, so delete them without waiting for garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Arrow batches are held off-heap in both the JVM and the Python worker, and full documents make them large.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class StagingArea:
    """A new directory under `spark.checkpoint.dir` for one job's intermediate tables."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = new_run_folder(spark, job)
        self._numbers = count()

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize `df` as Parquet and read it back.

        Downstream steps benefit from column pruning. Adaptive query execution can also split skewed partitions
        in a join with a materialized aggregate, which it cannot do in a join with the aggregation itself.
        """
        path = f"{self.folder}/{next(self._numbers)}-{name}"
        with temporary_settings(
            self.spark, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF
        ):
            df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_staging(spark: SparkSession, job: str) -> Iterator[StagingArea]:
    """Yield a staging area that is deleted on exit. DataFrames that read from it must not be used afterwards."""
    staging = StagingArea(spark, job)
    try:
        yield staging
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(staging.folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
