"""Builders for synthetic CSV and XLSX source files."""

import csv
import io
import os
import zipfile
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Cell styles: 0 is general, 1 a built-in date, 2 a custom datetime, 3 a number with a "days" suffix.
STYLES_XML = f"""<styleSheet xmlns="{MAIN_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="[$-409]yyyy\\-mm\\-dd hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""

# Deliberately corrupted: the sheet XML is truncated in the middle of a cell.
CORRUPT_SHEET_XML = '<row r="1"><c r="A1"><v>1'


def make_csv_bytes(*records: Sequence) -> bytes:
    """Serialize records as CSV bytes. The first record is the header."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    return buffer.getvalue().encode()


def build_sheet_xml(*rows: Sequence) -> str:
    """Serialize rows as worksheet XML. Numbers become numeric cells and None values are omitted."""

    def build_cell(value, address: str) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_row(values: Sequence, row_no: int) -> str:
        cells = [
            build_cell(value, f"{chr(65 + index)}{row_no}")
            for index, value in enumerate(values)
        ]
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    return "".join(build_row(values, row_no) for row_no, values in enumerate(rows, 1))


def build_workbook(*sheets: str, shared: str = "", date1904: bool = False) -> bytes:
    """Build an XLSX workbook whose worksheet parts are numbered in reverse sheet order."""
    sheet_count = len(sheets)
    sheet_entries = "".join(
        f'<sheet name="Sheet {n + 1}" r:id="id{n}"/>' for n in range(sheet_count)
    )
    relationships = [
        (f"id{n}", "worksheet", f"worksheets/sheet{sheet_count - n}.xml")
        for n in range(sheet_count)
    ]
    relationships += [
        ("look", "styles", "/xl/styles.xml"),
        ("words", "sharedStrings", "strings.xml"),
    ]
    parts = {
        "_rels/.rels": _links([("book", "officeDocument", "xl/workbook.xml")]),
        "xl/_rels/workbook.xml.rels": _links(relationships),
        "xl/workbook.xml": f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(date1904)}"/><sheets>{sheet_entries}</sheets></workbook>',
        "xl/styles.xml": STYLES_XML,
        "xl/strings.xml": f'<sst xmlns="{MAIN_NS}">{shared}</sst>',
    }
    for n, rows in enumerate(sheets):
        body = f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows}</sheetData><pageMargins/></worksheet>'
        parts[f"xl/worksheets/sheet{sheet_count - n}.xml"] = body
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def _links(relationships: Sequence[tuple[str, str, str]]) -> str:
    elements = [
        f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    ]
    return f'<Relationships xmlns="{PACKAGE_NS}">{"".join(elements)}</Relationships>'


def put(
    base_dir: Path | str, name: str, content: bytes, uploaded_at: datetime | None = None
) -> Path:
    """Write a file under `base_dir`, setting its modification time to `uploaded_at` if given."""
    path = Path(base_dir) / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    if uploaded_at:
        os.utime(path, (uploaded_at.timestamp(), uploaded_at.timestamp()))
    return path


def read_files_recursively(
    base_dir: Path | str, pattern: str = "*"
) -> dict[str, bytes]:
    """Return the contents of all matching files under `base_dir`, keyed by relative path."""
    base_dir = Path(str(base_dir).removeprefix("file:"))
    paths = [path for path in base_dir.rglob(pattern) if path.is_file()]
    return {str(path.relative_to(base_dir)): path.read_bytes() for path in paths}
