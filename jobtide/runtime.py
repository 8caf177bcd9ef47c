"""Spark runtime utilities: shared scratch storage, reliable checkpoints and size-checked broadcasts."""

import math
import tempfile
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

BROADCAST_BYTES = 64 << 20
ROW_OVERHEAD_BYTES = 64
CONCURRENT_JOBS = 16
ROWS_PER_TASK = 500_000
SPLIT_BYTES = 16 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access and that survives executor loss.

    It is configured by `spark.checkpoint.dir`. Only local mode may fall back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="jobtide-"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path for this run under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/jobtide/{name}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint `frame` to the shared directory so the result survives executor loss."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(frame.sparkSession))
    return frame.checkpoint()


def materialize_in_bounded_tasks(
    aggregated_df: DataFrame, input_row_count: int
) -> DataFrame:
    """Materialize `aggregated_df`, targeting at least one task per `ROWS_PER_TASK` input rows.

    Spark sizes scan partitions by compressed bytes and uses a fixed shuffle partition count. A high-cardinality
    aggregation, however, holds nearly all of a task's rows in memory, at many times their on-disk size.
    """
    spark = aggregated_df.sparkSession
    num_tasks = math.ceil(input_row_count / ROWS_PER_TASK)
    partition_settings = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        # This is also the minimum split size, and the default 4 MB can hold millions of rows.
        "spark.sql.files.openCostInBytes": "64k",
        "spark.sql.shuffle.partitions": str(
            max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
    }
    with temporary_settings(spark, partition_settings):
        return materialize(aggregated_df)


def small_splits(spark: SparkSession) -> dict[str, str]:
    """Return a config override that caps file splits at the smaller of `SPLIT_BYTES` and the session's limit."""
    key = "spark.sql.files.maxPartitionBytes"
    configured_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(key)
        )
    )
    return {key: str(min(configured_bytes, SPLIT_BYTES))}


def get_parallelism(spark: SparkSession) -> int:
    """Return the task count for stages whose input is small but expensive to process.

    Adaptive query execution sizes stages by bytes, so it would assign a file listing or a few thousand model
    fits to a single task. A cluster may still be scaling up, so its current core count is only a lower bound.
    """
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def broadcast_if_small(frame: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Estimate the size of `frame` and add a broadcast hint if it is at most `max_bytes`.

    Larger DataFrames get a sort-merge join hint so that adaptive query execution can split skewed partitions.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + ROW_OVERHEAD_BYTES
    estimated_bytes = frame.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(frame) if estimated_bytes <= max_bytes else frame.hint("merge")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SharedSettings:
    """Thread-safe, reference-counted config overrides, reverted when a session's last active context exits."""

    def __init__(
        self, settings: Mapping[str, str] | Callable[[SparkSession], Mapping[str, str]]
    ):
        self._settings = settings
        self._lock = threading.Lock()
        self._blocks = Counter()
        self._changes = defaultdict(ExitStack)

    @contextmanager
    def held(self, spark: SparkSession) -> Iterator[None]:
        # Key on the JVM session because multiple Python objects can wrap the same session.
        jvm_session = spark._jsparkSession
        with self._lock:
            if not self._blocks[jvm_session]:
                settings = (
                    self._settings(spark)
                    if callable(self._settings)
                    else self._settings
                )
                self._changes[jvm_session].enter_context(
                    temporary_settings(spark, settings)
                )
            self._blocks[jvm_session] += 1
        try:
            yield
        finally:
            with self._lock:
                self._blocks[jvm_session] -= 1
                if not self._blocks[jvm_session]:
                    del self._blocks[jvm_session]
                    self._changes.pop(jvm_session).close()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
