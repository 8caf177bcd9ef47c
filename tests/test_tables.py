"""Tests for table storage, catalog registration and compaction, including interrupted jobs."""

import os
import time
from contextlib import ExitStack
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from jobtide.jobs.compaction import CompactionError, compact, superseded_folders
from jobtide.sources.catalog import create_database, run_sql
from jobtide.sources.tables import CONCURRENT_WRITER_SETTINGS, Table
from tests.support.frames import (
    assert_same_rows,
    list_active_data_files,
    physical_plan,
    read_tree,
    stop_after_steps,
)

SCHEMA = "id int, part string"
ROWS = [(1, "01"), (2, "a/b: 100% = [x]"), (3, None)]
MULTI_PARTITION_ROWS = [(row_id, str(row_id % 20)) for row_id in range(4000)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, SCHEMA).coalesce(1)


@pytest.fixture
def table(frame, tmp_path):
    return Table.overwrite(frame(ROWS), str(tmp_path), ["part"])


@pytest.fixture
def fragmented(table, frame):
    for _ in range(2):
        table.append(frame(ROWS[1:]))
    return ROWS + 2 * ROWS[1:]


@pytest.fixture
def long_load(spark, tmp_path):
    """Return 90,000 rows interleaving three partitions in one task, which fails if the writer buffers all of them."""

    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while len(set(tmp_path.glob("**/_temporary/**/part-*.parquet"))) < 3:
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds its rows back")
            time.sleep(0.05)

    return (
        spark.range(0, 90_000, 1, 1)
        .selectExpr("int(id) AS id", "string(id % 3) AS part")
        .mapInArrow(yield_then_wait_for_files, SCHEMA)
    )


@pytest.fixture
def mixed_load(spark, tmp_path_factory, setting):
    """Return `MULTI_PARTITION_ROWS` from a file padded to 1 MB per 100 rows, with a large table's input splits."""
    setting("spark.sql.files.minPartitionNum", "1")
    path = tmp_path_factory.mktemp("load") / "rows.parquet"
    arrow_table = pa.Table.from_pylist(
        [
            {"id": row_id, "part": part, "padding": 10_000 * "x"}
            for row_id, part in MULTI_PARTITION_ROWS
        ]
    )
    pq.write_table(
        arrow_table, path, row_group_size=100, compression="none", use_dictionary=False
    )
    return spark.read.parquet(str(path)).selectExpr("int(id) AS id", "part")


def get_max_rows_per_task(table: Table) -> int:
    """Return the most rows written by any task, relying on a task using the same file name in every partition."""
    return max(
        row["count"]
        for row in table.read("_metadata.file_name")
        .groupBy("file_name")
        .count()
        .collect()
    )


def test_partition_values_round_trip(spark, table, tmp_path):
    assert_same_rows(Table.open(spark, str(tmp_path)).read(), ROWS)
    assert set(table.partition_folders()) == {(part,) for _, part in ROWS}


def test_open_discovers_externally_written_partitions(spark, frame, tmp_path):
    frame(ROWS[:1]).write.partitionBy("part").parquet(str(tmp_path / "plain"))
    discovered_table = Table.open(spark, str(tmp_path / "plain"))
    assert (discovered_table.partition_by, discovered_table.read().collect()) == (
        ("part",),
        [(1, "01")],
    )


def test_overwrite_drops_all_previous_partitions(table, frame, tmp_path, setting):
    setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    assert Table.overwrite(
        frame([(9, "z")]), str(tmp_path), ["part"]
    ).read().collect() == [(9, "z")]
    assert Table.overwrite(frame([]), str(tmp_path), ["part"]).read().columns == [
        "id",
        "part",
    ]
    assert table.read().isEmpty()


@pytest.mark.parametrize("steps", [1, 2, 3, 4, 5])
def test_interrupted_overwrite_is_atomic_per_partition_for_sql_readers(
    spark, table, frame, tmp_path, database, steps
):
    table_name = table.register(database, "t")
    new_rows = [(7, "01"), (8, "01"), (9, "new"), (10, None)]
    with stop_after_steps(steps):
        Table.overwrite(frame(new_rows), str(tmp_path), ["part"])
    visible_rows = spark.newSession().table(table_name).collect()
    for part in {part for _, part in ROWS + new_rows}:
        visible_ids, *old_and_new_ids = (
            sorted(row[0] for row in rows if row[1] == part)
            for rows in (visible_rows, ROWS, new_rows)
        )
        assert visible_ids in old_and_new_ids
    assert_same_rows(
        Table.open(spark, str(tmp_path)).read(), ROWS if steps == 1 else new_rows
    )
    Table.overwrite(frame(new_rows), str(tmp_path), ["part"])
    assert_same_rows(spark.table(table_name), new_rows)


def test_overwrite_does_not_buffer_entire_input(table, long_load, tmp_path):
    Table.overwrite(long_load, str(tmp_path), ["part"], clustered=True)
    assert_same_rows(
        table.read(), [(row_id, str(row_id % 3)) for row_id in range(90_000)]
    )


@pytest.mark.parametrize(("split", "most_rows"), [("128m", 1700), ("4m", 500)])
def test_overwrite_of_many_partitions_limits_rows_sorted_per_task(
    spark, mixed_load, tmp_path, setting, split, most_rows
):
    setting("spark.sql.files.maxPartitionBytes", split)
    conf_before = spark.conf.getAll
    table = Table.overwrite(mixed_load, str(tmp_path), ["part"], clustered=True)
    assert_same_rows(table.read(), MULTI_PARTITION_ROWS)
    assert get_max_rows_per_task(table) <= most_rows
    assert spark.conf.getAll == conf_before


def test_failed_overwrite_preserves_existing_table(spark, table, tmp_path):
    with pytest.raises(Exception, match="failed on purpose"):
        Table.overwrite(
            spark.range(2).selectExpr("string(raise_error('failed on purpose')) AS id"),
            str(tmp_path),
        )
    assert_same_rows(Table.open(spark, str(tmp_path)).read(), ROWS)


def test_ensure_rejects_schema_mismatch(spark, table, tmp_path):
    with pytest.raises(ValueError, match="holds"):
        Table.ensure(spark, str(tmp_path), "id string, part string", ["part"])


def test_append_writes_to_current_partition_locations(spark, table, frame, database):
    table_name = table.register(database, "t")
    table.replace_partitions({("01",), (None,)}, frame([(4, "01")]))
    new_rows = [(5, "01"), (6, None), (7, "new"), (8, ROWS[1][1])]
    table.append(frame(new_rows))
    for result_df in (table.read(), spark.table(table_name)):
        assert_same_rows(result_df, [ROWS[1], (4, "01"), *new_rows])


@pytest.mark.parametrize("known", [["id", "part"], ["id"]])
def test_append_from_writes_to_current_partition_locations(
    spark, table, frame, database, known
):
    table_name = table.register(database, "t")
    table.replace_partitions({("01",)}, frame([(4, "01")]))
    table.replace_partitions({(None,)}, frame([]))
    new_rows = [(5, "01"), (5, "01"), (6, None), (7, "new"), (8, ROWS[1][1])]
    input_df = frame([*new_rows, (9, "")])
    table.append_from(
        input_df.select(known),
        lambda sources_df: input_df.join(sources_df.select("id"), "id", "left_semi"),
    )
    for result_df in (table.read(), spark.table(table_name)):
        assert_same_rows(result_df, [ROWS[1], (4, "01"), *new_rows, (9, None)])


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (-1, "SortMergeJoin")]
)
@pytest.mark.parametrize("unwanted", [[1], [None], [1, 1, 2, 3, 9], [None, 1, 2, 3, 4]])
def test_delete_shuffles_only_for_large_key_sets(
    frame, tmp_path, setting, unwanted, limit, join
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (3, "a"),
        (1, None),
        (None, None),
        (4, "b"),
    ]
    table = Table.overwrite(frame(rows), str(tmp_path), ["part"])
    partition_b_files = list_active_data_files(table, "b")
    with (
        mock.patch("jobtide.sources.tables.FEW_KEYS", limit),
        mock.patch.object(
            Table,
            "replace_partitions",
            autospec=True,
            side_effect=Table.replace_partitions,
        ) as replace_spy,
    ):
        table.delete(frame([(row_id, None) for row_id in unwanted]).select("id"))
    assert_same_rows(table.read(), [row for row in rows if row[0] not in unwanted])
    assert list_active_data_files(table, "b") == (
        set() if 4 in unwanted else partition_b_files
    )
    assert join in physical_plan(replace_spy.call_args.args[2])


def test_delete_with_no_keys_is_noop(table, frame):
    files_before = list_active_data_files(table)
    table.delete(frame([]).select("id"))
    assert list_active_data_files(table) == files_before


def test_append_does_not_buffer_entire_input(table, long_load):
    table.append(long_load, clustered=True)
    assert_same_rows(
        table.read(), ROWS + [(row_id, str(row_id % 3)) for row_id in range(90_000)]
    )


def test_task_exceeding_concurrent_writer_limit_writes_one_file_per_partition(
    spark, frame, tmp_path
):
    table = Table.ensure(spark, str(tmp_path), SCHEMA, ["part"])
    rows = [(row_id, str(row_id % 20)) for row_id in range(100)]
    table.append(frame([(-1, ""), *rows, (-2, None)]), clustered=True)
    assert_same_rows(table.read(), [(-1, None), *rows, (-2, None)])
    assert len(list_active_data_files(table)) == 21


def test_append_to_multiple_versions_limits_rows_sorted_per_task(
    table, frame, mixed_load
):
    table.replace_partitions({("01",)}, frame(ROWS[:1]))
    table.append(mixed_load, clustered=True)
    assert_same_rows(table.read(), ROWS + MULTI_PARTITION_ROWS)
    assert get_max_rows_per_task(table) <= 1700


def test_writer_settings_are_restored_only_after_last_overlapping_write(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    other_session = spark.newSession()
    with ExitStack() as first_write:
        first_write.enter_context(CONCURRENT_WRITER_SETTINGS.held(spark))
        with (
            CONCURRENT_WRITER_SETTINGS.held(spark),
            CONCURRENT_WRITER_SETTINGS.held(other_session),
        ):
            first_write.close()
            assert spark.conf.get(conf_key) == other_session.conf.get(conf_key) == "16"
    assert spark.conf.get(conf_key) == other_session.conf.get(conf_key) == "0"


def test_append_does_not_commit_stale_task_output_from_killed_application(
    spark, frame, tmp_path
):
    table = Table.ensure(spark, str(tmp_path), SCHEMA, ["part"])
    frame(ROWS).write.partitionBy("part").parquet(
        str(tmp_path / "_temporary/0/task_20200101000000_0001_m_000000")
    )
    table.append(frame(ROWS))
    assert_same_rows(table.read(), ROWS)


def test_upsert_rewrites_only_affected_partitions(table, frame):
    unaffected_files = list_active_data_files(table, "01")
    table.upsert(frame([(2, ""), (None, "new")]), ["id"])
    table.upsert(frame([(None, "newer")]), ["id"])
    assert_same_rows(table.read(), [(1, "01"), (2, None), (3, None), (None, "newer")])
    assert list_active_data_files(table, "01") == unaffected_files


def test_replaced_files_are_retained_and_superseded_folders_are_listed(
    spark, table, frame, tmp_path
):
    files_before = read_tree(tmp_path)
    original_folder = table.partition_folders()["01",]
    for row_id in (4, 5):
        table.replace_partitions({("01",)}, frame([(row_id, "01")]))
    assert files_before.items() < read_tree(tmp_path).items()
    assert superseded_folders(spark, str(tmp_path)).collect() == [
        (original_folder.uri,)
    ]
    assert superseded_folders(spark, str(tmp_path), keep_versions=0).count() == 2


def test_partition_filter_is_pushed_down_to_scan(table):
    assert "PartitionFilters: []" not in physical_plan(
        table.read().filter(table.in_partitions({("01",)}))
    )


def test_catalog_reflects_partition_and_schema_changes(
    spark, table, frame, tmp_path, database
):
    for _ in range(2):
        assert_same_rows(spark.table(table.register(database, "t")), ROWS)
    table.replace_partitions({("01",), (None,)}, frame([(7, "new")]))
    assert spark.sql(f"SHOW PARTITIONS {table.register(database, 't')}").count() == 2
    assert_same_rows(spark.table(f"{database}.t"), [ROWS[1], (7, "new")])
    new_schema_table = Table.overwrite(spark.range(1), str(tmp_path))
    assert spark.table(new_schema_table.register(database, "t")).collect() == [(0,)]


def test_register_does_not_replace_unrelated_table(spark, table, database):
    create_database(spark, database)
    spark.range(2).write.saveAsTable(f"{database}.t")
    with pytest.raises(ValueError, match="taken"):
        table.register(database, "t")
    assert spark.table(f"{database}.t").count() == 2


def test_run_sql_preserves_session_state(spark, table, database):
    table.register(database, "t")
    assert (
        run_sql(
            spark, database, 'SELECT sum("id") FROM "t"', standard_quotes=True
        ).first()[0]
        == 6
    )
    assert spark.sql('SELECT "id", current_database()').first() == ("id", "default")


def test_compaction_preserves_rows_and_skips_compact_partitions(
    spark, table, fragmented, tmp_path
):
    already_compact_files = list_active_data_files(table, "01")
    assert_same_rows(
        compact(spark, str(tmp_path)), [("01", 1, 1), (ROWS[1][1], 3, 1), (None, 3, 1)]
    )
    assert_same_rows(table.read(), fragmented)
    assert list_active_data_files(table, "01") == already_compact_files


def test_compaction_respects_target_file_size(spark, table, fragmented, tmp_path):
    partition_bytes = sum(map(os.path.getsize, list_active_data_files(table, None)))
    assert (
        compact(spark, str(tmp_path), target_bytes=partition_bytes - 1)
        .filter("part IS NULL")
        .first()
        .files_after
        == 2
    )


def test_appended_and_compacted_files_are_splittable_by_row_group(spark, tmp_path):
    def get_row_group_sizes():
        footers = map(pq.read_metadata, list_active_data_files(table))
        return [
            [footer.row_group(i).num_rows for i in range(footer.num_row_groups)]
            for footer in footers
        ]

    table = Table.ensure(spark, str(tmp_path), SCHEMA, ["part"])
    table.append(
        spark.range(0, 600_000, 1, 2).selectExpr("int(id) AS id", "'01' AS part"),
        clustered=True,
    )
    assert get_row_group_sizes() == 2 * [[250_000, 50_000]]
    compact(spark, str(tmp_path))
    assert get_row_group_sizes() == [[250_000, 250_000, 100_000]]


@pytest.mark.parametrize("steps", [1, 2, 3])
def test_interrupted_compaction_causes_no_data_loss_or_duplicates(
    spark, table, fragmented, tmp_path, database, steps
):
    table_name = table.register(database, "t")
    with stop_after_steps(steps):
        compact(spark, str(tmp_path))
    assert_same_rows(spark.newSession().table(table_name), fragmented)
    assert_same_rows(Table.open(spark, str(tmp_path)).read(), fragmented)
    assert len(list_active_data_files(table)) == 3


def test_compaction_preserves_original_files_on_row_count_mismatch(
    spark, table, fragmented, tmp_path
):
    files_before = list_active_data_files(table)
    with (
        mock.patch.object(DataFrame, "coalesce", DataFrame.limit),
        pytest.raises(CompactionError),
    ):
        compact(spark, str(tmp_path))
    assert list_active_data_files(table) == files_before
    assert_same_rows(table.read(), fragmented)
