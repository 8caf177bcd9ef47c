"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

import os
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from jobtide.layouts import CURRENT, LEGACY
from jobtide.operators.dimensions import OCCUPATION, from_stored_dimension
from jobtide.operators.fact import build_fact
from jobtide.plans.dataset import SCHEMAS, SEGMENTS
from jobtide.plans.statements import all_statements
from jobtide.sources.tables import Table
from jobtide.streaming import balances, ingestion
from jobtide.streaming.runner import TriggerConfig, stream_table
from tests.support import duck
from tests.support.archives import build_archive
from tests.support.frames import (
    assert_same_rows,
    list_active_data_files,
    stop_after_steps,
    write_tree,
)

ONE_FILE_PER_BATCH = TriggerConfig(batch_bytes=1)


@pytest.fixture
def interrupted(spark, awkward_data, tmp_path):
    """Return a helper that runs a job on three random splits of a table, interrupts it once and reads its output."""

    def run_with_interruption(table_name, job):
        arrow_table = pq.read_table(f"{awkward_data}/{table_name}.parquet")
        source_path = tmp_path / "source"
        target_path = str(tmp_path / "target")
        shuffled_indices = random.Random(5).sample(
            range(len(arrow_table)), len(arrow_table)
        )
        source_path.mkdir()
        pq.write_table(
            arrow_table.take(shuffled_indices[:20]), source_path / "0.parquet"
        )
        job(str(source_path), target_path)
        pq.write_table(
            arrow_table.take(shuffled_indices[20:300]), source_path / "1.parquet"
        )
        with stop_after_steps(1):
            job(str(source_path), target_path)
        pq.write_table(
            arrow_table.take(shuffled_indices[300:]), source_path / "2.parquet"
        )
        os.utime(source_path / "2.parquet", (1, 1))
        for _ in range(2):
            job(str(source_path), target_path)
        return Table.open(spark, target_path).read()

    return run_with_interruption


def expected(data_dir, query_name):
    return duck.run_sql(data_dir, all_statements()[query_name])[1]


def test_state_balances_match_batch_result(spark, awkward_data, interrupted):
    result_df = interrupted(
        "movements",
        lambda *paths: balances.maintain_state_balances(spark, "job", *paths),
    )
    assert_same_rows(
        result_df.drop("ano"), expected(awkward_data, "stream_monthly_balance")
    )


def test_latest_change_matches_batch_result(spark, awkward_data, interrupted):
    def run_job(source_path, target_path):
        stream_df = stream_table(
            spark, source_path, SCHEMAS["segment_months"], ONE_FILE_PER_BATCH
        )
        balances.maintain_latest_change(stream_df, SEGMENTS, "job", target_path)

    result_df = interrupted("segment_months", run_job).drop("bucket")
    assert_same_rows(result_df, expected(awkward_data, "stream_latest_seasonal_change"))


def test_small_batch_rewrites_only_affected_bucket(spark, tmp_path):
    source_path = str(tmp_path / "source")
    target_path = str(tmp_path / "target")
    schema = SCHEMAS["segment_months"]

    def append_and_process(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            source_path, mode="append"
        )
        balances.maintain_latest_change(
            stream_table(spark, source_path, schema, TriggerConfig()),
            SEGMENTS,
            "job",
            target_path,
        )
        return list_active_data_files(Table.open(spark, target_path))

    files_before = append_and_process(
        [
            (key, date(year, 3, 1), 0, 0, 10)
            for key in range(100)
            for year in (2018, 2021)
        ]
    )
    assert (
        len(
            files_before
            - append_and_process(
                [(7, date(2020, 3, 9), 0, 0, 4), (7, date(2020, 3, 1), 0, 0, 3)]
            )
        )
        == 1
    )
    result_df = (
        Table.open(spark, target_path)
        .read()
        .filter("segment_id IN (7, 8)")
        .drop("bucket")
    )
    assert sorted(result_df.collect()) == [
        (7, date(2021, 3, 1), 10, 4, 6, 3),
        (8, date(2021, 3, 1), 10, None, None, 2),
    ]


def test_year_beyond_default_range_is_ingested_when_requested(spark, tmp_path):
    landing_path = write_tree(
        tmp_path / "landing",
        {"current/2024/202401/MOV.7z": build_archive(spark, {"a.txt": b"uf\n35\n"})},
    )
    for years, expected_count in ((None, 0), (range(2020, 2025), 1)):
        ingestion.ingest_archives(
            spark, CURRENT, "job", landing_path, str(tmp_path / "bronze"), years=years
        )
        assert (
            Table.open(spark, str(tmp_path / "bronze")).read().count() == expected_count
        )


def test_csv_files_are_ingested_exactly_once(spark, tmp_path):
    def ingest_files(files):
        ingestion.ingest_csv(
            spark,
            LEGACY,
            "job",
            write_tree(tmp_path / "raw", files),
            str(tmp_path / "bronze"),
        )

    ingest_files({"2015/02/a": b"UF\n1\n"})
    with stop_after_steps(2):
        ingest_files({"2010/01/late": b"UF\n2\n", "2015/02/copy": b"UF\n1\n"})
    ingest_files({})
    ingest_files({})
    assert sorted(
        row.uf for row in Table.open(spark, str(tmp_path / "bronze")).read().collect()
    ) == [1, 1, 2]


def test_archives_are_ingested_to_bronze_and_aggregated_into_balances(spark, tmp_path):
    bronze_path = str(tmp_path / "bronze")
    totals_path = str(tmp_path / "totals")
    archive = build_archive(
        spark,
        dict.fromkeys(
            ("a.txt", "b.txt"), b"uf;competenciamov;saldomovimentacao\n35;202001;1\n"
        ),
    )

    def run_pipeline(files):
        ingestion.ingest_archives(
            spark, CURRENT, "job", write_tree(tmp_path / "landing", files), bronze_path
        )
        balances.maintain_state_balances(spark, "job", bronze_path, totals_path)

    run_pipeline({})
    run_pipeline({"current/2020/202002/MOV.7z": archive})
    with stop_after_steps(2):
        run_pipeline(
            {
                "current/2020/202001/MOV.7z": archive,
                "current/2020/202001/MOV cut.7z": archive[:50],
            }
        )
    run_pipeline({})
    assert set(Table.open(spark, bronze_path).partition_folders()) == {
        ("2020", "01"),
        ("2020", "02"),
    }
    assert Table.open(spark, totals_path).read().select("uf", "saldo").collect() == [
        ("35", 4)
    ]


def test_running_stream_ingests_new_regular_and_hidden_files(spark, tmp_path):
    source_path = write_tree(tmp_path / "raw", {})
    bronze_path = str(tmp_path / "bronze")
    totals_path = str(tmp_path / "totals")
    trigger = TriggerConfig(interval="1 second")
    ingestion_query = ingestion.ingest_csv(
        spark, CURRENT, "job", source_path, bronze_path, trigger
    )
    balances_query = balances.maintain_state_balances(
        spark, "job", bronze_path, totals_path, trigger
    )
    try:
        write_tree(
            tmp_path / "upload", {"2020/01/a": b"uf;competenciamov\n35;202001\n"}
        )
        (tmp_path / "upload/2020").rename(tmp_path / "raw/2020")
        ingestion_query.processAllAvailable()
        write_tree(tmp_path / "upload", {"_b.txt": b"uf;competenciamov\n35;202001\n"})
        (tmp_path / "upload/_b.txt").rename(tmp_path / "raw/2020/01/_b.txt")
        ingestion_query.processAllAvailable()
        balances_query.processAllAvailable()
    finally:
        ingestion_query.stop()
        balances_query.stop()
    assert Table.open(spark, totals_path).read().select("uf", "saldo").collect() == [
        ("35", -2)
    ]
