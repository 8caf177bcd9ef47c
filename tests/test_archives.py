"""Tests for landing and extraction against an independent 7z implementation. Archives built here are synthetic."""

import os
import random
from io import BytesIO

import pytest

from jobtide.jobs import landing
from jobtide.plans.ingestion import queries
from jobtide.sources import sevenzip
from tests.support.archives import member_rows, build_archive, unpack
from tests.support.frames import (
    assert_same_rows,
    read_tree,
    read_table_rows,
    write_tree,
)

MEMBERS = {
    "a.txt": b"h\n1\n" * 40,
    "pasta": None,
    "pasta/março.txt": b"other",
    "empty.txt": b"",
}
FILES = {name: content for name, content in MEMBERS.items() if content is not None}


def read(archive: bytes) -> dict[str, bytes] | None:
    try:
        return {
            name: b"".join(content)
            for name, content in sevenzip.members(BytesIO(archive))
        }
    except sevenzip.UnreadableArchive:
        return None


def test_unpack_matches_reference_reader(spark, data_dir):
    archives = [
        file
        for file in read_table_rows(data_dir, "landing_files")
        if file["file_path"].lower().endswith(".7z")
    ]
    expected = [
        row
        for file in archives
        for row in member_rows(file["file_path"], unpack(spark, file["file_bytes"]))
    ]
    assert {row[2] for row in expected} == {"ok", "unreadable"}
    assert_same_rows(queries.unpack_archives(spark, data_dir), expected)


def test_lists_all_members_across_multiple_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("jobtide.sources.archives.OUTCOMES_PER_BATCH", 2)
    archives = dict.fromkeys(
        (f"{i}.7z" for i in range(7)), build_archive(spark, MEMBERS)
    ) | {"empty.7z": b""}
    expected = [
        row
        for path, content in archives.items()
        for row in member_rows(path, FILES if content else None)
    ]
    members_df = landing.unpack_archives(
        spark, write_tree(tmp_path / "raw", archives), str(tmp_path / "zone")
    )
    assert_same_rows(members_df, expected)


@pytest.mark.parametrize("method", ["COPY", "LZMA", "LZMA2"])
def test_streams_large_members_in_chunks(spark, method):
    files = {
        "noise": random.Random(1).randbytes(3 * sevenzip.CHUNK_BYTES // 2),
        "zeros": bytes(5 * sevenzip.CHUNK_BYTES),
    }
    archive = build_archive(spark, files | MEMBERS, method)
    assert read(archive) == files | FILES
    chunk_sizes = (
        len(chunk)
        for _, content in sevenzip.members(BytesIO(archive))
        for chunk in content
    )
    assert max(chunk_sizes) <= sevenzip.CHUNK_BYTES


@pytest.mark.parametrize("method", ["COPY", "LZMA", "LZMA2"])
def test_truncated_or_corrupt_archive_never_returns_wrong_content(spark, method):
    archive = build_archive(spark, MEMBERS, method)
    for offset in range(len(archive)):
        assert read(archive[:offset]) is None
        assert read(
            archive[:offset] + bytes([archive[offset] ^ 0x55]) + archive[offset + 1 :]
        ) in (None, FILES)


def test_unsupported_compression_method_is_unreadable(spark):
    assert read(build_archive(spark, MEMBERS, "BZIP2")) is None


def test_unpack_leaves_no_partial_output_and_is_idempotent(spark, tmp_path):
    valid_archive = build_archive(spark, MEMBERS, "COPY")
    archives = {
        "x/a.7z": valid_archive,
        "x/a.7Z": valid_archive,
        "second member damaged.7z": valid_archive.replace(b"other", b"OTHER"),
        "escaping.7z": build_archive(
            spark, {"fine.txt": b"1", "../../outside.txt": b"2"}
        ),
        "file and folder.7z": build_archive(spark, {"a": b"1", "a/b": b"2"}),
    }
    raw_dir = write_tree(tmp_path / "raw", archives)
    extracted_dir = tmp_path / "zone"
    first_run_rows = sorted(
        landing.unpack_archives(spark, raw_dir, str(extracted_dir)).collect()
    )
    first_run_mtimes = {
        path: path.stat().st_mtime_ns
        for path in extracted_dir.rglob("*")
        if path.is_file()
    }

    assert read_tree(extracted_dir) == {
        f"x/a.7{z}.d/{name}": content for z in "zZ" for name, content in FILES.items()
    }
    assert sum(row.status == "unreadable" for row in first_run_rows) == 3
    assert not list(tmp_path.rglob("outside.txt")) and not list(
        extracted_dir.rglob("_scratch*")
    )
    assert (
        sorted(landing.unpack_archives(spark, raw_dir, str(extracted_dir)).collect())
        == first_run_rows
    )
    assert {
        path: path.stat().st_mtime_ns
        for path in extracted_dir.rglob("*")
        if path.is_file()
    } == first_run_mtimes


def test_redelivered_archive_leaves_no_stale_members(spark, tmp_path):
    original_archive = build_archive(spark, MEMBERS)
    new_members = {"pasta": b"a file now", "a.txt/inner": b"in a folder now"}
    for archive, members in (
        (original_archive, FILES),
        (build_archive(spark, new_members), new_members),
        (original_archive[:60], {}),
    ):
        landing.unpack_archives(
            spark,
            write_tree(tmp_path / "raw", {"a.7z": archive}),
            str(tmp_path / "zone"),
        )
        assert read_tree(tmp_path / "zone") == {
            f"a.7z.d/{name}": content for name, content in members.items()
        }


def test_landing_copies_new_and_changed_files_only(spark, tmp_path):
    files = {
        "legacy/2009/old.7z": b"0",
        "legacy/2010/a.7z": b"1",
        "legacy/2010/b.7z": b"2",
        "current/2024/x/MOV.7z": b"3",
    }
    source_dir = write_tree(tmp_path / "source", files)
    raw_dir = tmp_path / "raw"
    landing.land_source_files(spark, source_dir, str(raw_dir))
    assert set(read_tree(raw_dir)) == {"legacy/2010/a.7z", "legacy/2010/b.7z"}

    os.utime(raw_dir / "legacy/2010/a.7z", (0, 0))
    write_tree(tmp_path / "source", {"legacy/2010/b.7z": b"corrected"})
    landed_df = landing.land_source_files(
        spark, source_dir, str(raw_dir), current_years=range(2020, 2025)
    )
    assert read_tree(raw_dir) == {
        "legacy/2010/a.7z": b"1",
        "legacy/2010/b.7z": b"corrected",
        "current/2024/x/MOV.7z": b"3",
    }
    assert sorted(landed_df.select("file_name", "size_bytes").collect()) == [
        ("MOV.7z", 1),
        ("a.7z", 1),
        ("b.7z", 9),
    ]
    assert (raw_dir / "legacy/2010/a.7z").stat().st_mtime == 0


def test_missing_source_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        landing.land_source_files(
            spark, str(tmp_path / "mistyped"), str(tmp_path / "raw")
        )


def test_parses_partition_values_from_archive_paths(spark):
    expected = {
        "legacy/2012/REG_122012_07.7z": ("2012", "12"),
        "current/2020/202003/MOV202004.7z": ("2020", "03"),
        "legacy/2015/no month.7z": ("2015", "00"),
    }
    members_df = spark.createDataFrame(
        [(path, "a.txt", 1) for path in expected],
        ["archive_path", "member_path", "size_bytes"],
    )
    manifest_rows = landing.build_extracted_manifest(members_df).collect()
    assert {
        row.source_path: (row.partition_0, row.partition_1) for row in manifest_rows
    } == expected
