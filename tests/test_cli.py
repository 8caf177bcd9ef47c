"""End-to-end tests for the command-line interface."""

import json
from datetime import date

import pytest

from jobtide import cli
from jobtide.operators.fact import CODED_COLUMNS
from tests.support.awkward import write_tables
from tests.support.frames import read_tree, write_tree

HEADER = "competênciamov;saldomovimentação;município;uf;região;cbo2002ocupação\n"


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"jobtide {command}" in capsys.readouterr().out


def test_year_ranges_are_inclusive(spark, tmp_path):
    source = write_tree(
        tmp_path / "source",
        {f"legacy/{year}/a": b"1" for year in (2007, 2008, 2009, 2010)},
    )
    cli.main(["land", source, str(tmp_path / "raw"), "--legacy-years", "2008-2009"])
    assert set(read_tree(tmp_path / "raw")) == {"legacy/2008/a", "legacy/2009/a"}


def test_ingest_reissue_and_query_end_to_end(spark, tmp_path, database):
    def run_cli(command):
        cli.main(command.format(at=tmp_path, database=database).split("|"))

    files = {
        "first/2020/01/a.txt": HEADER + "202001;1;1;1;1;1\n202001;-1;1;1;1;1\n",
        "second/2020/01/a.txt": HEADER + "202001;1;1;1;1;1\n202001;1;2;2;1;2\n",
        "mapping/codes.json": json.dumps(
            dict.fromkeys(CODED_COLUMNS, {"1": "one", "2": "two"})
        ),
    }
    write_tree(tmp_path, {path: text.encode() for path, text in files.items()})
    run_cli("bronze|current|nightly|{at}/first|{at}/bronze|--database|{database}")
    run_cli("star|{at}/bronze|{at}/mapping|{at}/silver")
    run_cli(
        "bronze|current|nightly|{at}/second|{at}/reissued|--database|{database}_reissues"
    )
    run_cli("reissues|{at}/reissued|{at}/mapping|{at}/silver")
    run_cli("catalog|{at}/silver|--database|{database}")
    star_join = "fact JOIN dim_location USING (localizacao_id) JOIN dim_occupation USING (ocupacao_id)"
    run_cli(
        'sql|{database}|SELECT "uf", ocupacao, admissoes FROM '
        + star_join
        + "|--standard-quotes|--output|{at}/out"
    )
    assert sorted(spark.read.parquet(str(tmp_path / "out")).collect()) == [
        ("one", "one", 1),
        ("two", "two", 1),
    ]

    write_tree(tmp_path, {"history.csv": b"0,2019-11-01,0,0,0\n1,2019-12-01,1,0,1\n"})
    run_cli("diagnose|{database}.fact|{at}/history.csv|--output|{at}/diagnosis")
    measures = sorted(
        row[:3] for row in spark.read.parquet(str(tmp_path / "diagnosis")).collect()
    )
    assert measures == [
        ("autocorrelation", 1, pytest.approx(0)),
        ("autocorrelation", 2, pytest.approx(-0.5)),
    ]


def test_skipped_series_are_written_to_requested_path(spark, tmp_path):
    months_by_segment = {1: (1, 2, 3), 2: (1, 3), 3: (1,), 4: (1, 1, 2)}
    rows = [
        {
            "segment_id": segment_id,
            "data_movimentacao": date(2020, month, 1),
            "saldo": month,
        }
        for segment_id in months_by_segment
        for month in months_by_segment[segment_id]
    ]
    input_dir = write_tables(tmp_path, segment_months=rows)
    skipped_path = str(tmp_path / "skipped")
    cli.main(["query", "autocorrelation", input_dir, "--skipped-to", skipped_path])
    assert sorted(spark.read.parquet(skipped_path).collect()) == [
        (2, "irregular", 2),
        (3, "short", 1),
        (4, "irregular", 3),
    ]


def test_deliveries_reports_missing_month(spark, tmp_path):
    raw_dir = write_tree(tmp_path / "raw", {"current/2020/02/a.txt": b"uf\n1\n"})
    cli.main(["deliveries", raw_dir, "--output", str(tmp_path / "out")])
    deliveries_df = spark.read.parquet(str(tmp_path / "out")).filter(
        "layout = 'current'"
    )
    assert [row.status for row in sorted(deliveries_df.collect())] == ["missing", "ok"]


def test_unknown_query_error_lists_available_queries(spark, sample_data):
    with pytest.raises(SystemExit, match="monthly_balance"):
        cli.main(["query", "mistyped", sample_data])
