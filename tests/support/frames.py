"""Helpers for building small test inputs and comparing results."""

import math
from collections import defaultdict
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from jobtide.layouts import CURRENT
from jobtide.operators.dictionary import Dictionary
from jobtide.operators.fact import CODED_COLUMNS
from jobtide.sources.tables import Table

DEFAULT_MOVEMENT = dict.fromkeys(CURRENT.bronze_columns, "1") | {
    "competenciamov": "202001",
    "competenciadec": "202001",
    "salario": "1000,50",
    "horascontratuais": "44,00",
    "partition_0": "2020",
    "partition_1": "01",
}


def movements(spark, *overrides: dict):
    """Build a DataFrame with one row per dict of overrides, using a valid hire as the default."""
    schema = pa.schema(dict.fromkeys(CURRENT.bronze_columns, pa.string()))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [DEFAULT_MOVEMENT | override for override in overrides], schema
        )
    )


def dictionary(spark, domains=CODED_COLUMNS, **options) -> Dictionary:
    """Build a Dictionary with codes 1 to 3 for each domain, labelled '<domain>/<code>'."""
    entries = [
        {"domain_name": domain, "code_text": code, "label_text": f"{domain}/{code}"}
        for domain in domains
        for code in "123"
    ]
    return Dictionary(spark.createDataFrame(pa.Table.from_pylist(entries)), **options)


def write_tree(root: Path, files: dict[str, bytes]) -> str:
    root.mkdir(parents=True, exist_ok=True)
    for path, content in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    return str(root)


def read_tree(root: Path) -> dict[str, bytes]:
    """Return file contents by relative path, skipping hidden files and directories ('.' or '_' prefix)."""
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {
        str(path): (root / path).read_bytes()
        for path in paths
        if all(part[0] not in "._" for part in path.parts)
    }


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_by_key(df, key: str, *order_by: str) -> dict:
    groups = defaultdict(list)
    for row in sorted(
        df.collect(), key=lambda row: [row[column] for column in order_by]
    ):
        groups[row[key]].append(row)
    return dict(groups)


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action) -> int:
    """Run `action` and return the number of shuffle records its jobs write."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in stage_ids
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation order."""

    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [value for value in row if isinstance(value, float)]

    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=sort_key,
        )
        for rows in (actual, expected)
    )
    for found, wanted in zip(actual, expected):
        assert len(found) == len(wanted) and all(
            map(_is_close, found, wanted)
        ), f"{found} != {wanted}"
    assert len(actual) == len(expected)


def assert_same_result(query: str, actual: list, expected: list) -> None:
    """Assert that query results match. The column profile's last column is an estimate, so it may be off by 5% or 2."""
    if query == "approx_column_profile":
        exact_values = {row[:2]: row[-1] for row in expected}
        assert all(
            row[-1] == pytest.approx(exact_values[row[:2]], rel=0.05, abs=2)
            for row in actual
        )
        actual, expected = ([row[:-1] for row in rows] for rows in (actual, expected))
    assert_same_rows(actual, expected)


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_after_steps(steps: int):
    """Inject and expect a crash after `steps` durable operations: appends, table declarations and ALTER statements."""
    step_counter = count(1)

    def inject_crash(operation, is_durable=lambda *args: True):
        def wrapper(*args, **kwargs):
            result = operation(*args, **kwargs)
            if is_durable(*args) and next(step_counter) >= steps:
                raise SimulatedCrash("stopped on purpose")
            return result

        return wrapper

    with (
        mock.patch.object(Table, "append", inject_crash(Table.append)),
        mock.patch.object(Table, "_declare", inject_crash(Table._declare)),
        mock.patch.object(
            SparkSession,
            "sql",
            inject_crash(
                SparkSession.sql, lambda _, statement: statement.startswith("ALTER")
            ),
        ),
        pytest.raises(Exception, match="stopped on purpose"),
    ):
        yield


def list_active_data_files(table: Table, *partition: str | None) -> set[str]:
    """Return the active Parquet files in the given partition, or in all partitions if none is given."""
    folders = [
        folder
        for values, folder in table.partition_folders().items()
        if not partition or values == partition
    ]
    return {
        str(path) for folder in folders for path in Path(folder.path).glob("*.parquet")
    }


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-7, abs_tol=1e-8)
    return found == wanted
