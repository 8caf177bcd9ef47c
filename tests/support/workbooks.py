"""Build minimal .xlsx files for tests."""

from io import BytesIO
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(sheets: dict[str, dict[int, tuple]]) -> bytes:
    """Build an .xlsx file from {sheet name: {row number: cell values}}.

    A str becomes a shared string, a list becomes inline rich text, and None omits the cell.
    """
    shared_strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, str):
            shared_strings.append(
                f'<si><t xml:space="preserve">{escape(value)}</t><rPh><t>hint</t></rPh></si>'
            )
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        if isinstance(value, list):
            runs = "".join(
                f'<r><rPr><b/></rPr><t xml:space="preserve">{escape(run_text)}</t></r>'
                for run_text in value
            )
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_no: int, values: tuple) -> str:
        cells = "".join(
            render_cell(f"{column}{row_no}", value)
            for column, value in zip("ABC", values)
        )
        return f'<row r="{row_no}">{cells}</row>'

    parts = {}
    sheets_xml = ""
    relationships_xml = f'<Relationship Id="text" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="/xl/text.xml"/>'
    for i, (name, rows) in enumerate(sheets.items()):
        target = f"worksheets/sheet{len(sheets) - i}.xml"
        rows_xml = "".join(map(render_row, rows, rows.values()))
        parts[f"xl/{target}"] = (
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{i + 1}" r:id="sheet{i}"/>'
        )
        relationships_xml += f'<Relationship Id="sheet{i}" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="{target}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/text.xml"] = f"<sst {SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>"
    buffer = BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as package:
        for path, text in parts.items():
            package.writestr(path, text)
    return buffer.getvalue()
