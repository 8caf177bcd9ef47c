"""Tests for reading, auditing and loading delimited files, using synthetic and partly malformed data."""

import os
from datetime import date

import pytest

from jobtide.jobs import bronze, inspection
from jobtide.layouts import CURRENT, DELIVERY_COLUMNS, LEGACY, SOURCE_PATH
from jobtide.operators import raw_files
from jobtide.operators.balances import aggregate_legacy_totals
from jobtide.plans.statements import all_statements
from jobtide.sources.delimited import read_blocks, read_records
from jobtide.sources.files import list_files, write_files
from jobtide.sources.tables import Table
from tests.support import duck
from tests.support.frames import (
    assert_same_rows,
    list_active_data_files,
    stop_after_steps,
    read_table_rows,
    write_tree,
)

RAGGED_CSV = "a;b\r\n1;ção\r\n\r\na;b\r\nshort\n1;2;3\n\n\n" + "x" * 50 + ";y\n;\nlast"


def read_directory_blocks(spark, tree, block_bytes):
    return read_blocks(
        raw_files.filter_layout_files(list_files(spark, tree)), tree, block_bytes
    )


@pytest.mark.parametrize("block_bytes", [1, 5, 16, 4096])
def test_records_and_audit_are_independent_of_block_size(spark, tmp_path, block_bytes):
    reordered_csv = RAGGED_CSV.replace("short\n1;2;3", "1;2;3\nshort")
    files = {
        "current/a": RAGGED_CSV.encode(),
        "current/b": RAGGED_CSV.encode(),
        "current/c": reordered_csv.encode(),
        "current/d": b"",
    }
    tree = write_tree(tmp_path, files)
    blocks_df = read_directory_blocks(spark, tree, block_bytes)
    manifest_df = raw_files.filter_layout_files(list_files(spark, tree))

    records_df = read_records(
        manifest_df, tree, ["b", "a"], str, ";", ["file_path"], block_bytes
    )
    expected = [
        ("ção", "1"),
        ("b", "a"),
        (None, "short"),
        ("2", "1"),
        ("y", "x" * 50),
        (None, None),
        (None, "last"),
    ]
    assert_same_rows(
        records_df.filter("file_path = 'current/b'").drop("file_path"), expected
    )

    audit = raw_files.audit(blocks_df)
    assert sorted(audit.files.collect()) == [
        ("current/a", 2, 7, 2, 1, None),
        ("current/b", 2, 7, 2, 1, "current/a"),
        ("current/c", 2, 7, 2, 1, None),
        ("current/d", 0, 0, 0, 0, None),
    ]
    malformed_df = audit.malformed.filter("file_path = 'current/a'").drop("file_path")
    assert sorted(malformed_df.collect()) == [
        (5, "short", "short"),
        (6, "long", "1;2;3"),
        (11, "short", "last"),
    ]


def test_large_file_among_small_files_is_distributed_across_all_tasks(spark, tmp_path):
    files = {f"current/{i}": b"a\n1\n" for i in range(900)} | {
        "current/large": b"a\n" + b"1234567\n" * 1000
    }
    blocks_df = read_directory_blocks(spark, write_tree(tmp_path, files), 100).filter(
        "file_path = 'current/large'"
    )
    task_count = blocks_df.selectExpr("spark_partition_id()").distinct().count()
    assert task_count == min(81, spark.sparkContext.defaultParallelism)


def test_audit_quarantines_all_malformed_lines(spark, awkward_data, tmp_path):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(awkward_data, "csv_files")
    }
    audit_df = inspection.audit_raw_files(
        spark, write_tree(tmp_path / "raw", files), str(tmp_path / "quarantine")
    )
    _, expected = duck.run_sql(awkward_data, all_statements()["csv_delivery_audit"])
    assert_same_rows(audit_df, expected)
    quarantined_df = Table.open(spark, str(tmp_path / "quarantine")).read()
    assert quarantined_df.count() == sum(row[3] + row[4] for row in expected)


def test_crawled_table_is_queried_and_loaded_incrementally_from_another_session(
    spark, tmp_path, database
):
    other_session = spark.newSession()
    table_name = f"{database}.raw_legacy"

    def crawl_and_load(files):
        source_path = write_tree(
            tmp_path / "raw",
            {path: text.encode("latin-1") for path, text in files.items()},
        )
        inspection.crawl_raw_files(
            spark, LEGACY, source_path, str(tmp_path / "crawled"), database
        )
        return bronze.raw_table_to_bronze(
            other_session,
            LEGACY,
            "nightly",
            table_name,
            str(tmp_path / "bronze"),
            database,
        )

    bronze_df = crawl_and_load(
        {
            "2015/01/a": "CNAE 2.0;Raça Cor;\n07;1\n",
            "2015/02/b": "RAÇA COR;CNAE 2.0\nx;8\n",
        }
    )
    rows = other_session.sql(
        f"SELECT `cnae 2.0`, `raça cor`, partition_1 FROM {table_name}"
    ).collect()
    assert sorted(rows) == [(7, "1", "01"), (8, "x", "02")]
    assert dict(bronze_df.dtypes) == LEGACY.columns | dict.fromkeys(
        [*DELIVERY_COLUMNS, SOURCE_PATH], "string"
    )

    bronze_df = crawl_and_load(
        {
            "2015/01/late": "Raca Cor;Saldo Mov;Competência Declarada\n"
            + "2;1;201501\n" * 2
        }
    )
    assert_same_rows(
        bronze_df.select("racacor", "partition_1"),
        [(1, "01"), (None, "02"), (2, "01"), (2, "01")],
    )
    assert aggregate_legacy_totals(bronze_df).collect() == [
        ("legacy", date(2015, 1, 1), 2, 0, 2)
    ]
    losses_df = raw_files.summarize_mapping_losses(
        other_session.table(table_name), bronze_df, LEGACY
    ).filter("column_name = 'racacor'")
    assert sorted(row[3:] for row in losses_df.collect()) == [
        (1, 1, 0, 1, None, None),
        (3, 3, 3, 0, 1, 2),
    ]


def test_each_file_is_converted_once(spark, tmp_path, database):
    def load_files(files):
        source_path = write_tree(tmp_path / "raw", files)
        bronze_df = bronze.csv_to_bronze(
            spark, CURRENT, "nightly", source_path, str(tmp_path / "bronze"), database
        )
        return sorted(bronze_df.select("uf", "partition_1").collect())

    assert load_files({}) == []
    assert load_files({"2020/02/a": b"uf\n01\n"}) == [("01", "02")]
    expected = [("01", "02"), ("\N{REPLACEMENT CHARACTER}", "01")]
    assert load_files({"2020/01/late": b"uf\n\xff\n"}) == expected
    assert load_files({}) == expected
    assert spark.sql(f"SHOW PARTITIONS {database}.bronze_current").count() == 2


@pytest.mark.parametrize(("steps", "files_lost"), [(3, 0), (4, 0), (4, 1), (5, 0)])
def test_interrupted_load_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, database, monkeypatch, steps, files_lost
):
    """Step 4 writes one file per row. Deleting one of them simulates an interruption during Spark's commit."""
    monkeypatch.setattr("jobtide.sources.tables.ROWS_PER_FILE", 1)
    source_path = write_tree(
        tmp_path / "raw", {"2010/01/a": b"UF\n1\n", "2011/01/b": b"UF\n2\n2\n"}
    )
    job_args = spark, LEGACY, "nightly", source_path, str(tmp_path / "bronze"), database
    with stop_after_steps(steps):
        bronze.csv_to_bronze(*job_args)
    written_files = sorted(
        list_active_data_files(Table.open(spark, str(tmp_path / "bronze")), "2011")
    )
    assert len(written_files) == (2 if steps >= 4 else 0)
    for path in written_files[:files_lost]:
        os.remove(path)
    assert sorted(row.uf for row in bronze.csv_to_bronze(*job_args).collect()) == [
        1,
        2,
        2,
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("../outside", b"1")], "file_path string, file_bytes binary"
    )
    with pytest.raises(Exception, match="is not a path below"):
        write_files(files_df, str(tmp_path / "inside"))
    assert not (tmp_path / "outside").exists()
