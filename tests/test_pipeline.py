"""End-to-end tests of the data lake pipeline, checked against a record-by-record read of the archives."""

import codecs
import json
from collections import Counter
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext

from jobtide.jobs import pipeline, silver
from jobtide.jobs.bronze import BronzeTable
from jobtide.layouts import CURRENT
from jobtide.operators.fact import CODED_COLUMNS
from jobtide.plans.forecasts.queries import monthly_lake_refresh
from jobtide.plans.ingestion import queries
from jobtide.plans.statements import all_statements
from jobtide.plans.streams.queries import stream_archives_to_bronze
from jobtide.sources import archives, delimited, tables
from jobtide.sources.storage import SharedPath
from jobtide.sources.tables import Table
from tests.support import duck
from tests.support.archives import (
    archived_movements,
    is_monthly_archive,
    build_archive,
    unpack,
)
from tests.support.balances import national_series
from tests.support.forecasts import assert_timeline
from tests.support.frames import (
    SimulatedCrash,
    assert_same_rows,
    list_active_data_files,
    dictionary,
    collect_by_key,
    movements,
    stop_after_steps,
    read_table_rows,
    write_tree,
)
from tests.support.statistics import build_monthly_series


def unpack_monthly_archives(spark, data_dir) -> dict:
    files = (
        file
        for file in read_table_rows(data_dir, "landing_files")
        if is_monthly_archive(file["file_path"])
    )
    return {file["file_path"]: unpack(spark, file["file_bytes"]) for file in files}


def extract_movement_records(members_by_archive) -> list[tuple]:
    return [
        (path.partition("/")[0], month, is_hire)
        for path, members in members_by_archive.items()
        for month, is_hire in archived_movements(path, members)
    ]


def national(records):
    return build_monthly_series(
        (None, month, 1 if is_hire else -1) for _, month, is_hire in records if month
    )[None]


def test_archives_to_monthly_balance(spark, data_dir):
    counts = Counter(extract_movement_records(unpack_monthly_archives(spark, data_dir)))
    totals = {
        key[:2]: (counts[*key[:2], True], counts[*key[:2], False]) for key in counts
    }
    expected = [
        (*key, hires, dismissals, hires - dismissals)
        for key, (hires, dismissals) in totals.items()
    ]
    assert_same_rows(queries.archives_to_monthly_balance(spark, data_dir), expected)


def test_archives_to_forecast(spark, sample_data):
    series = national(
        extract_movement_records(unpack_monthly_archives(spark, sample_data))
    )
    assert_timeline(
        sorted(queries.archives_to_forecast(spark, sample_data).collect()), series
    )


def test_stream_archives_to_bronze(spark, data_dir):
    expected = []
    for path, members in unpack_monthly_archives(spark, data_dir).items():
        if path.startswith("current/"):
            hire_flags = [is_hire for _, is_hire in archived_movements(path, members)]
            expected.append(
                (
                    path,
                    "unreadable" if members is None else "ok",
                    len(hire_flags),
                    sum(hire_flags),
                )
            )
    assert_same_rows(stream_archives_to_bronze(spark, data_dir), expected)


def test_task_retries_are_idempotent(spark, awkward_data):
    """Fail the first attempt of every copy, extract and parse task after it has done part of its work."""

    def fail_first_attempt(func):
        def wrapper(*args):
            result = func(*args)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("lost on purpose")
            return result

        return wrapper

    with (
        mock.patch.object(
            archives, "_write_draft", fail_first_attempt(archives._write_draft)
        ),
        mock.patch.object(
            delimited, "_cut_columns", fail_first_attempt(delimited._cut_columns)
        ),
    ):
        test_archives_to_monthly_balance(spark, awkward_data)


def test_every_member_and_unreadable_archive_is_audited(spark, data_dir):
    expected = []
    for path, members in unpack_monthly_archives(spark, data_dir).items():
        if members is None:
            expected.append((path, "", "unreadable", None))
        for name, content in (members or {}).items():
            text_audit = ("ok", len(archived_movements(path, {name: content})))
            expected.append(
                (
                    path,
                    name,
                    *(text_audit if name.endswith(".txt") else ("not_text", None)),
                )
            )
    assert {row[2] for row in expected} == {"ok", "not_text", "unreadable"}
    audit_df = queries.archive_extract(spark, data_dir)
    assert_same_rows(
        audit_df.select("archive_path", "member_path", "status", "records"), expected
    )


def test_handles_extended_year_range_bom_and_reissued_archive(
    spark, tmp_path, database
):
    def build_hires_archive(count):
        return build_archive(
            spark,
            {"a.txt": b"competenciamov;saldomovimentacao\n" + b"202401;1\n" * count},
        )

    def run_pipeline(files):
        source = write_tree(tmp_path / "source", files)
        lake = str(tmp_path / "lake")
        balance_df = pipeline.run_to_monthly_balance(
            spark, source, lake, database, current_years=range(2020, 2025)
        )
        return dict(balance_df.select("layout", "saldo").collect())

    bom_content = (
        codecs.BOM_UTF8
        + "Saldo Mov;Competência Declarada\n1;201501\n1;201501\n".encode("latin-1")
    )
    files = {
        "legacy/2015/a.7z": build_archive(spark, {"a.txt": bom_content}),
        "current/2024/202401/MOV.7z": build_hires_archive(1),
    }
    assert run_pipeline(files) == {"legacy": 2, "current": 1}
    assert run_pipeline({"current/2024/202401/MOV.7z": build_hires_archive(5)}) == {
        "legacy": 2,
        "current": 5,
    }


def test_bronze_sync_handles_repaired_changed_corrupt_and_deleted_archives(
    spark, tmp_path, database
):
    def sync(**files):
        source = write_tree(
            tmp_path / "source",
            {f"legacy/2015/{name}.7z": content for name, content in files.items()},
        )
        report = pipeline.sync_archives(
            spark, source, str(tmp_path / "lake"), database
        ).collect()
        assert spark.table(f"{database}.bronze_legacy").count() == sum(
            row.records for row in report
        )
        return {Path(row.archive_path).stem: row[1:] for row in report}

    one_hire, two_hires = (
        build_archive(spark, {"a.txt": b"Saldo Mov\n-1\n" + b"1\n" * count})
        for count in (1, 2)
    )
    initial_report = sync(
        same=one_hire,
        mended=one_hire[:40],
        changed=one_hire,
        damaged=one_hire,
        withdrawn=one_hire,
    )
    assert initial_report == dict.fromkeys(initial_report, ("loaded", 2, 1)) | {
        "mended": ("unreadable", 0, 0)
    }
    (tmp_path / "source/legacy/2015/withdrawn.7z").unlink()
    assert sync(
        same=one_hire, mended=one_hire, changed=two_hires, damaged=one_hire[:40]
    ) == {
        "same": ("unchanged", 2, 1),
        "mended": ("loaded", 2, 1),
        "changed": ("replaced", 3, 2),
        "damaged": ("unreadable", 0, 0),
        "withdrawn": ("removed", 0, 0),
    }
    with (
        mock.patch.object(BronzeTable, "rows_of_archives", side_effect=SimulatedCrash),
        pytest.raises(SimulatedCrash),
    ):
        sync(changed=one_hire)
    assert sync(changed=two_hires)["changed"][1:] == (3, 2)


def test_redelivered_records_skip_materialization_and_are_written_once_after_crash(
    spark, tmp_path, database
):
    def sync(**hire_counts):
        files = {
            f"legacy/{name[1:]}/{name}.7z": build_archive(
                spark, {"a.txt": b"Saldo Mov\n;\n\n" + b"1\n" * count}
            )
            for name, count in hire_counts.items()
        }
        return pipeline.sync_archives(
            spark,
            write_tree(tmp_path / "source", files),
            str(tmp_path / "lake"),
            database,
        )

    def append_then_crash(table, df, clustered=False, original_append=Table.append):
        original_append(table, df, clustered)
        if clustered and "saldo_mov" in df.columns:
            raise SimulatedCrash

    sync(a2015=1, b2015=1, a2016=1)
    with mock.patch.object(
        tables, "materialize", wraps=tables.materialize
    ) as materialize_spy:
        sync(a2015=2)
        with (
            mock.patch.object(Table, "append", append_then_crash),
            pytest.raises(SimulatedCrash),
        ):
            sync(a2016=3, c2015=4)
        report = {Path(row.archive_path).stem: row[2:] for row in sync().collect()}
    assert report == {
        "a2015": (3, 2),
        "b2015": (2, 1),
        "c2015": (5, 4),
        "a2016": (4, 3),
    }
    assert spark.table(f"{database}.bronze_legacy").count() == 14
    assert not any(
        "saldo_mov" in call.args[0].columns for call in materialize_spy.call_args_list
    )


def test_refresh_matches_full_rebuild_and_keeps_both_editions_after_crash(
    spark, tmp_path, database
):
    lake = pipeline.LakePaths(SharedPath.of(spark, str(tmp_path / "lake")))
    lookup = dictionary(spark)
    february = {"competenciamov": "202002", "partition_1": "02"}
    initial_df = movements(
        spark, {}, february | {"municipio": "2", "cbo2002ocupacao": "2"}
    )
    reissued = [february | {"municipio": "3", "uf": "3"}] * 2 + [
        {"competenciamov": "202004", "partition_1": "04"}
    ]
    document = {
        domain: {code: f"{domain}/{code}" for code in "123"} for domain in CODED_COLUMNS
    }
    write_tree(
        tmp_path,
        {
            "lake/mapping/codes.json": json.dumps(document).encode(),
            "history": b"0,2019-12-01,9,2,7",
        },
    )
    Table.overwrite(
        initial_df.selectExpr("*", "'a.7z' AS source_path"),
        lake.bronze(CURRENT),
        CURRENT.partition_by,
    )
    star = silver.write_star(initial_df, lookup, lake.silver)
    january_files = list_active_data_files(star.fact, "2020", "1")
    movements(spark, *reissued).write.parquet(str(tmp_path / "new"))

    def refresh():
        return pipeline.refresh_lake(
            spark,
            lake.root,
            f"{tmp_path}/new",
            f"{tmp_path}/history",
            database=database,
        )

    with (
        mock.patch.object(silver, "write_dimension", side_effect=SimulatedCrash),
        pytest.raises(SimulatedCrash),
    ):
        refresh()
    editions = collect_by_key(refresh(), "edition", "data_movimentacao")
    assert [row.saldo for row in editions["before"]] == [7, 1, 1, *[None] * 35]
    assert [row.saldo for row in editions["after"]] == [7, 1, 2, 0, 1, *[None] * 35]
    assert list_active_data_files(star.fact, "2020", "1") == january_files
    rebuilt_star = silver.write_star(
        movements(spark, {}, *reissued), lookup, str(tmp_path / "rebuilt")
    )
    for name, expected in zip(silver.TABLE_NAMES, rebuilt_star.read()):
        assert_same_rows(spark.table(f"{database}.{name}"), expected)


def test_monthly_refresh_forecasts_before_and_after_reissues(spark, sample_data):
    editions = collect_by_key(
        monthly_lake_refresh(spark, sample_data), "edition", "data_movimentacao"
    )
    before = national_series(sample_data)
    _, reissued = duck.run_sql(sample_data, all_statements()["reissue_changes"])
    changes = [(None, month, change) for _, _, month, *_, change in reissued if month]
    after = build_monthly_series(
        [
            *(
                (None, before.month(offset), value)
                for offset, value in enumerate(before.y)
            ),
            *changes,
        ]
    )[None]
    assert_timeline(editions["before"], before)
    assert_timeline(editions["after"], after)


def test_pipeline_resumes_after_crashes_without_duplicates(
    spark, awkward_data, tmp_path, database
):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_table_rows(awkward_data, "landing_files")
    }
    documents = {
        row["file_path"]: row["json_text"].encode()
        for row in read_table_rows(awkward_data, "code_documents")
    }
    source = write_tree(tmp_path / "source", files)
    mapping = write_tree(tmp_path / "mapping", documents)

    def run_pipeline():
        return pipeline.run_to_forecast(
            spark, source, mapping, str(tmp_path / "the lake"), database
        )

    for steps in (3, 9):
        with stop_after_steps(steps):
            run_pipeline()
    records = extract_movement_records(unpack_monthly_archives(spark, awkward_data))
    counts_by_layout = Counter(layout for layout, _, _ in records)
    for _ in range(2):
        assert_timeline(sorted(run_pipeline().collect()), national(records))
        row_counts = [
            spark.table(f"{database}.{name}").count()
            for name in ("bronze_legacy", "bronze_current", "fact")
        ]
        assert row_counts == [
            counts_by_layout["legacy"],
            counts_by_layout["current"],
            counts_by_layout["current"],
        ]
