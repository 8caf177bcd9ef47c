"""Read code workbooks: .xlsx files with one sheet per code list, codes in column A and labels in column B."""

import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from decimal import Decimal
from io import BytesIO
from lzma import LZMAError
from typing import NamedTuple
from xml.etree.ElementTree import Element, ParseError, fromstring
from zipfile import BadZipFile, ZipFile

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.text import blank_as_null, empty_as_null
from jobtide.runtime import materialize, get_parallelism

CELLS_TYPE = "array<struct<row_no: bigint, code: string, label: string>>"
SHEET_SCHEMA = (
    f"file_path string, problem string, sheet_name string, cells {CELLS_TYPE}"
)

# Standard library errors for corrupt input. The bytes are in memory, so none of these indicates a storage failure.
CORRUPT_ZIP_ERRORS = (
    BadZipFile,
    zlib.error,
    LZMAError,
    OSError,
    EOFError,
    RuntimeError,
)
CORRUPT_CONTENT_ERRORS = (ParseError, LookupError, ValueError, ArithmeticError)
CORRUPT_WORKBOOK_ERRORS = CORRUPT_ZIP_ERRORS + CORRUPT_CONTENT_ERRORS


class WorkbookScanResult(NamedTuple):
    """The rows, sheets and read status of a set of workbooks."""

    rows: DataFrame
    """`file_path`, `sheet_name`, `row_no`, `code_text` and `label_text` of each non-empty row below the header."""
    sheets: DataFrame
    """`file_path` and `sheet_name` of every sheet, including empty ones."""
    files: DataFrame
    """`file_path` of every workbook, with its parse error in `problem` (null if readable)."""


def scan_workbooks(files: DataFrame) -> WorkbookScanResult:
    """Read every sheet of the workbooks in `files`. Corrupt workbooks are reported and produce no rows."""

    def parse_batches(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["file_bytes"]):
                try:
                    records = [
                        (path, None, name, cells)
                        for name, cells in _read_sheets(ZipFile(BytesIO(content)))
                    ]
                except CORRUPT_WORKBOOK_ERRORS as error:
                    records = [(path, repr(error), None, None)]
                yield pd.DataFrame(records or [(path, None, None, None)], dtype=object)

    workbooks = files.select("file_path", "file_bytes").repartition(
        get_parallelism(files.sparkSession), "file_path"
    )
    sheets = materialize(workbooks.mapInPandas(parse_batches, SHEET_SCHEMA))
    rows = (
        sheets.select("file_path", "sheet_name", F.inline("cells"))
        .where((F.col("row_no") > 1) & ((F.col("code") != "") | (F.col("label") != "")))
        .withColumns(
            {"code_text": empty_as_null("code"), "label_text": blank_as_null("label")}
        )
        .drop("code", "label")
    )
    return WorkbookScanResult(
        rows=rows,
        sheets=sheets.where(F.col("sheet_name").isNotNull()).select(
            "file_path", "sheet_name"
        ),
        files=sheets.select("file_path", "problem").distinct(),
    )


def _read_sheets(workbook: ZipFile) -> Iterator[tuple[str, list[dict]]]:
    """Yield each sheet's name and rows, resolved through workbook relationships since file numbering is arbitrary."""
    rels = fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    rels_by_id = {rel.attrib["Id"]: rel for rel in rels}

    def read_part(rel: Element) -> Element:
        return fromstring(
            workbook.read(
                posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[1:]
            )
        )

    shared_strings = [
        _extract_text(item)
        for rel in rels
        if rel.attrib["Type"].endswith("/sharedStrings")
        for item in read_part(rel)
    ]
    for sheet in fromstring(workbook.read("xl/workbook.xml")).iterfind(
        "{*}sheets/{*}sheet"
    ):
        attributes = {name.rpartition("}")[2]: value for name, value in sheet.items()}
        yield _unescape(attributes["name"]), list(
            _read_rows(read_part(rels_by_id[attributes["id"]]), shared_strings)
        )


def _read_rows(sheet: Element, shared_strings: list[str]) -> Iterator[dict]:
    """Yield each row's number, code and label. A row or cell without a reference follows the previous one."""
    row_no = 0
    for row in sheet.iterfind("{*}sheetData/{*}row"):
        row_no = int(row.get("r", row_no + 1))
        column_index = -1
        values = {}
        for cell in row.iterfind("{*}c"):
            column_letters = cell.get("r", "").rstrip("0123456789")
            column_index = {"": column_index + 1, "A": 0, "B": 1}.get(column_letters, 2)
            if column_index < 2:
                values[column_index] = _read_cell_value(cell, shared_strings)
        yield {"row_no": row_no, "code": values.get(0), "label": values.get(1)}


def _read_cell_value(cell: Element, shared_strings: list[str]) -> str | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext("{*}v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_text, cell.iterfind("{*}is")))
    if not raw_value:
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "n":
        number = Decimal(raw_value)
        return str(
            int(number) if number == number.to_integral_value() else float(number)
        )
    if cell_type == "b":
        return "TRUE" if raw_value == "1" else "FALSE"
    return _unescape(raw_value)


def _extract_text(item: Element) -> str:
    """Return the plain text or concatenated rich text runs, excluding phonetic hints."""
    return _unescape(
        "".join(
            node.text or ""
            for node in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
        )
    )


def _unescape(text: str) -> str:
    """Decode the _x000D_-style escapes that workbooks use for control characters and literal underscores."""
    return re.sub(r"_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
