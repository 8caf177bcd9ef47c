"""Tests for workbook parsing, JSON dictionaries and decoding. Workbooks and documents built here are synthetic."""

import json
import re
from html import unescape
from io import BytesIO
from zipfile import ZIP_BZIP2, ZipFile, is_zipfile

import pytest

from jobtide.jobs import mapping
from jobtide.operators.dictionary import Dictionary, MissingDomainError, append_labels
from jobtide.plans.dataset import SCHEMAS
from jobtide.plans.dictionaries import queries
from jobtide.sources.json_dictionaries import parse_documents, render_documents
from jobtide.sources.workbooks import scan_workbooks
from tests.support.awkward import WORKBOOK, write_tables
from tests.support.frames import (
    assert_same_rows,
    dictionary,
    movements,
    physical_plan,
    read_tree,
    read_table_rows,
    write_tree,
)
from tests.support.workbooks import build_workbook


def extract_rows_with_regex(content: bytes):
    """Yield the non-empty data rows of a workbook with simple markup, using regexes instead of an XML parser."""
    parts = {
        name: ZipFile(BytesIO(content)).read(name).decode()
        for name in ZipFile(BytesIO(content)).namelist()
    }

    def extract_text(xml):
        return unescape(
            "".join(re.findall(r"<[tv](?: [^>]*)?>(.*?)</[tv]>", xml, re.DOTALL))
        )

    shared_strings = [
        extract_text(item)
        for item in re.findall(
            r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
        )
    ]
    targets = dict(
        re.findall(
            r'Id="(\w+)"[^>]*Target="(?:/xl/)?([^"]+)"',
            parts["xl/_rels/workbook.xml.rels"],
        )
    )
    for sheet, rel_id in re.findall(
        r'<sheet name="([^"]*)"[^>]*r:id="(\w+)"', parts["xl/workbook.xml"]
    ):
        rows, xml = {}, parts[f"xl/{targets[rel_id]}"]
        for column, row_number, attrs, body in re.findall(
            r'<c r="([AB])(\d+)"([^>/]*)>(.*?)</c>', xml, re.DOTALL
        ):
            value = (
                shared_strings[int(extract_text(body))]
                if 't="s"' in attrs
                else extract_text(body)
            )
            rows.setdefault(int(row_number), {})[column] = (
                value if "t=" in attrs else value.removesuffix(".0")
            )
        for row_number, cells in rows.items():
            if row_number > 1 and any(cells.values()):
                label = cells["B"] if cells.get("B", "").strip(" ") else None
                yield unescape(sheet), row_number, cells.get("A") or None, label


def read_sample_workbook_rows(data_dir):
    readable_files = (
        file
        for file in read_table_rows(data_dir, "code_workbooks")
        if is_zipfile(BytesIO(file["file_bytes"]))
    )
    return [
        (file["file_path"], *row)
        for file in readable_files
        for row in extract_rows_with_regex(file["file_bytes"])
    ]


def test_workbook_scan_matches_regex_extraction(spark, sample_data):
    assert_same_rows(
        queries.workbook_dictionary_scan(spark, sample_data),
        read_sample_workbook_rows(sample_data),
    )


def test_converted_workbooks_keep_every_code_with_an_ascii_label(spark, sample_data):
    last_label_by_key = {
        (path, sheet, code): label
        for path, sheet, _, code, label in read_sample_workbook_rows(sample_data)
        if code
    }
    entries = queries.workbook_to_json_dictionary(spark, sample_data).collect()
    assert sorted(entry[:3] for entry in entries) == sorted(last_label_by_key)
    for *key, label in entries:
        original = last_label_by_key[tuple(key)]
        assert (
            label == original
            if original is None or original.isascii()
            else label.isascii()
        )


def test_workbook_scan_handles_edge_case_cells(spark, awkward_data, caplog):
    entries_df = queries.workbook_dictionary_scan(spark, awkward_data).drop("file_path")
    assert sorted(entries_df.collect()) == [
        ("a & b", 2, None, "no code"),
        ("a & b", 3, " 1", None),
        ("a & b", 5, "2.5", None),
        ("uf", 2, "35", "São Paulo"),
        ("uf", 3, "35", "Sa\N{COMBINING TILDE}o Æ"),
        ("uf", 7, "01", "5"),
    ]
    assert "cut.xlsx" in caplog.text


def test_converts_each_readable_workbook_to_one_document(spark, tmp_path):
    files = {
        "a (1).xlsx": build_workbook(WORKBOOK),
        "none.xlsx": build_workbook({}),
        "cut.xlsx": build_workbook(WORKBOOK)[:99],
    }
    files["empty.xlsx"] = b""
    report_df = mapping.convert_workbooks(
        spark, write_tree(tmp_path / "in", files), str(tmp_path / "out")
    )
    assert {
        path: json.loads(text) for path, text in read_tree(tmp_path / "out").items()
    } == {
        "a (1).xlsx.json": {
            "uf": {"35": "Sao AE", "01": "5"},
            "a & b": {" 1": None, "2.5": None},
            "header only": {},
        },
        "none.xlsx.json": {},
    }
    assert {row.file_path for row in report_df.collect() if row.problem} == {
        "cut.xlsx",
        "empty.xlsx",
    }


def test_converts_workbooks_with_underscore_or_dot_prefixed_paths(spark, tmp_path):
    paths = {"layouts/a.xlsx", "layouts/_b.xlsx", "_old/c.xlsx", ".d.xlsx"}
    rows = [
        {"file_path": path, "file_bytes": build_workbook(WORKBOOK)} for path in paths
    ]
    entries_df = queries.workbook_to_json_dictionary(
        spark, write_tables(tmp_path, code_workbooks=rows)
    )
    assert {row.file_path for row in entries_df.collect()} == paths


def test_workbook_scan_tolerates_corrupt_byte_at_any_offset(spark):
    """The injected byte is also the bzip2 compression method ID, which triggers a distinct failure mode."""
    content = build_workbook(WORKBOOK)
    corrupt_files = [
        (str(offset), content[:offset] + bytes([ZIP_BZIP2]) + content[offset + 1 :])
        for offset in range(len(content))
    ]
    scanned_files = scan_workbooks(
        spark.createDataFrame(corrupt_files, SCHEMAS["code_workbooks"])
    ).files.collect()
    assert len(scanned_files) == len(corrupt_files)
    assert any("OSError" in (file.problem or "") for file in scanned_files)


def test_publish_overwrites_existing_document(spark, tmp_path):
    for rows, expected in ([("uf", 2, "1", 'a "b" \\')], {"uf": {"1": 'a "b" \\'}}), (
        [],
        {},
    ):
        mapping.publish_dictionary(
            spark.createDataFrame(rows, SCHEMAS["code_sheets"]),
            str(tmp_path),
            "codes.json",
        )
        assert [path.name for path in tmp_path.iterdir()] == ["codes.json"]
        assert json.loads((tmp_path / "codes.json").read_text()) == expected


def test_rejects_oversized_document(spark):
    entries_df = dictionary(spark).entries.selectExpr("'big.json' AS file_path", "*")
    with pytest.raises(ValueError, match="big.json"):
        render_documents(entries_df, max_bytes=100)


def test_skips_documents_with_invalid_json_or_schema(spark):
    invalid_docs = [
        '{"a": {"1": 5}}',
        '{"a": {"1": "x"}, "b": 1}',
        '[{"a": {"1": "x"}}]',
        '{"a": {"1": "x"}} x',
        "",
        None,
    ]
    invalid_docs += [
        "{'a': {'1': 'x'}}",
        '{"a": {"1": "x",}}',
        '{"a": {"1": "x"} "b": {}}',
        '{"a": {"1": "x", "2": "\\q"}}',
    ]
    valid_doc = '\n{"a": {"1": "first", "01": null, "1": "\\u00e9\\n"}, "b": {}}\n'
    documents = [
        ("good", valid_doc),
        *((str(index), text) for index, text in enumerate(invalid_docs)),
    ]
    entries_df = parse_documents(
        spark.createDataFrame(documents, SCHEMAS["code_documents"])
    )
    assert_same_rows(
        entries_df,
        [
            ("good", "a", "1", "é\n"),
            ("good", "a", "01", None),
            ("good", "b", None, None),
        ],
    )


def test_parses_all_entries_of_large_document(spark):
    text = json.dumps(
        {"a": {str(code): "é" * 3 for code in range(50_000)} | {"long": '"' * 100_000}}
    )
    assert (
        parse_documents(
            spark.createDataFrame([("a", text)], SCHEMAS["code_documents"])
        ).count()
        == 50_001
    )


def test_append_labels_allows_empty_domain_and_reports_missing_domains(spark):
    lookup = Dictionary.from_documents(
        spark.createDataFrame([("a", '{"uf": {}}')], SCHEMAS["code_documents"])
    )
    assert (
        append_labels(movements(spark, {}), lookup, ["uf"]).first().uf_descricao is None
    )
    with pytest.raises(MissingDomainError, match="secao, regiao"):
        append_labels(movements(spark, {}), lookup, ["secao", "uf", "regiao"])


@pytest.mark.parametrize(
    ("codes", "broadcast_bytes", "join"),
    [(3, 10**6, None), (300, 10**6, "BroadcastHashJoin"), (300, 1000, "SortMergeJoin")],
)
def test_dictionary_size_determines_join_strategy(spark, codes, broadcast_bytes, join):
    entries_df = spark.range(codes).selectExpr(
        "'uf' AS domain_name", "string(id) AS code_text", "'L' || id AS label_text"
    )
    movements_df = movements(
        spark, *({"uf": code} for code in ("1", "1", "01", "x", None))
    ).select("uf")
    decoded_df = Dictionary(entries_df, broadcast_bytes).decode(
        movements_df, {"uf": "label"}
    )
    assert re.findall(r"\w+Join", physical_plan(decoded_df)) == ([join] if join else [])
    assert_same_rows(
        decoded_df, [("1", "L1"), ("1", "L1"), ("01", None), ("x", None), (None, None)]
    )
