"""Executor-side reader that parses an Office Open XML workbook (ECMA-376) into cell strings."""

import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.parsers import expat

# Exceptions raised by a corrupt workbook: a bad archive, malformed XML, or invalid values.
CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    EOFError,
    ElementTree.ParseError,
    expat.ExpatError,
    NotImplementedError,
    OverflowError,
    ValueError,
)

# Strings that spreadsheet exports use for a missing value.
NULL_MARKERS = frozenset(
    ["", "N/A", "n/a", "NA", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None"]
    + ["NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]')
_CHARACTER_ESCAPE_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
# Small chunks keep few elements in memory, which greatly reduces garbage collection overhead.
_CHUNK_BYTES = 1 << 13
_CHECK_BYTES = 1 << 18
_ENCRYPTED_FLAG = 0x1


class Workbook:
    """An open workbook. Sheets are streamed; only the shared strings are held in memory."""

    def __init__(self, file: BinaryIO):
        self._archive = zipfile.ZipFile(file)
        if not (workbook_part := self._links("").get("officeDocument")):
            raise ValueError("the archive holds no document")
        rels = self._links(workbook_part)
        workbook = self._parse(workbook_part)
        sheets = workbook.findall("{*}sheets/{*}sheet")
        if not sheets:
            raise ValueError("the workbook has no sheets")
        self.sheet_names = [sheet.get("name") for sheet in sheets]
        self._sheet_parts = [rels.get(_relationship_id(sheet)) for sheet in sheets]
        namespace = workbook.tag.removesuffix("workbook")
        self._value_tag = f"{namespace}v"
        self._inline_tag = f"{namespace}is"
        self._text_tag = f"{namespace}t"
        self._run_tag = f"{namespace}r"
        properties = workbook.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )
        self._date_styles = (
            _date_styles(self._parse(rels["styles"])) if "styles" in rels else ()
        )
        items = (
            self._stream(rels["sharedStrings"], "*") if "sharedStrings" in rels else ()
        )
        self._strings = [self._rich_text(item) for item in items]

    def header(self) -> dict[int, str]:
        """Return row 1 of the first sheet. The rest of it is only checked for well-formed XML."""
        with self._open(self._sheet_parts[0]) as stream:
            parser = expat.ParserCreate()
            while chunk := stream.read(_CHECK_BYTES):
                parser.Parse(chunk)
            parser.Parse(b"", True)
        return next(self.rows(0))[1]

    def rows(self, sheet_index: int) -> Iterator[tuple[int, dict[int, str]]]:
        """Yield each row's number and its non-null cells, keyed by column number.

        Row 1 is always yielded first, even if it is empty. Other empty rows are skipped.
        """
        row_no, header_emitted = 0, False
        for row in self._stream(self._sheet_parts[sheet_index], "*/{*}sheetData"):
            row_no = int(row.get("r") or row_no + 1)
            cells, col_no = {}, 0
            for cell in row:
                cell_ref = cell.get("r")
                col_no = (
                    _column_number(cell_ref.rstrip("0123456789"))
                    if cell_ref
                    else col_no + 1
                )
                text = self._cell_text(cell)
                if text not in NULL_MARKERS:
                    cells[col_no] = text
            if cells:
                if not header_emitted and row_no != 1:
                    yield 1, {}
                header_emitted = True
                yield row_no, cells
        if not header_emitted:
            yield 1, {}

    def _cell_text(self, cell: Element) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            item = cell.find(self._inline_tag)
            return "" if item is None else self._rich_text(item)
        value = cell.findtext(self._value_tag)
        if not value or cell_type == "e":
            return ""
        if cell_type == "s":
            if not 0 <= (index := int(value)) < len(self._strings):
                raise ValueError(f"there is no shared string {index}")
            return self._strings[index]
        if cell_type == "n":
            is_date = cell.get("s", "0") in self._date_styles
            return (
                _format_serial_date(value, self._from_1904)
                if is_date
                else _format_number(value)
            )
        if cell_type == "b":
            return "1" if value in ("1", "true") else "0"
        return (
            _format_datetime(datetime.fromisoformat(value))
            if cell_type == "d"
            else _unescape(value)
        )

    def _rich_text(self, item: Element) -> str:
        text = item.findtext(self._text_tag, "")
        for run in item.findall(self._run_tag):
            text += run.findtext(self._text_tag, "")
        return _unescape(text)

    def _open(self, part: str) -> BinaryIO:
        try:
            member = self._archive.getinfo(part)
        except KeyError:
            raise ValueError(f"the part {part} is missing") from None
        if member.flag_bits & _ENCRYPTED_FLAG:
            raise ValueError(f"{part} is encrypted")
        # The format allows no other methods, and their errors would look like a storage outage.
        if member.compress_type not in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
            raise ValueError(f"{part} has compression method {member.compress_type}")
        return self._archive.open(member)

    def _parse(self, part: str) -> Element:
        with self._open(part) as stream:
            return ElementTree.fromstring(stream.read())

    def _links(self, part: str) -> dict[str, str]:
        """Return a part's relationship targets, keyed by both relationship ID and type."""
        directory, filename = posixpath.split(part)
        rels = {}
        for rel in self._parse(posixpath.join(directory, "_rels", f"{filename}.rels")):
            rel_id, rel_type, target = (
                _require_attribute(rel, name) for name in ("Id", "Type", "Target")
            )
            target = posixpath.normpath(posixpath.join(directory, target)).lstrip("/")
            rels[rel_id] = rels[posixpath.basename(rel_type)] = target
        return rels

    def _stream(self, part: str, parent_path: str) -> Iterator[Element]:
        """Parse a part incrementally, yielding and then releasing each child of `parent_path`."""
        builder = ElementTree.TreeBuilder()
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in document.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        for parent in document.findall(parent_path):
            yield from parent


def _require_attribute(element: Element, attribute: str) -> str:
    if (value := element.get(attribute)) is None:
        raise ValueError(f"{element.tag} has no {attribute}")
    return value


def _relationship_id(sheet: Element) -> str | None:
    return next((value for name, value in sheet.items() if name.endswith("}id")), None)


def _date_styles(styles: Element) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERAL_PATTERN.sub("", custom_format.get("formatCode", ""))
        is_date[int(_require_attribute(custom_format, "numFmtId"))] = bool(
            re.search("[ymdhs]", code.lower())
        )
    format_ids = [
        int(style.get("numFmtId", 0)) for style in styles.findall("{*}cellXfs/{*}xf")
    ]
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _column_number(letters: str) -> int:
    if not 0 < len(letters) <= 3:
        raise ValueError(f"{letters!r} names no column")
    last_digit = ord(letters[-1]) - ord("A") + 1
    return (
        last_digit
        if len(letters) == 1
        else 26 * _column_number(letters[:-1]) + last_digit
    )


def _unescape(text: str) -> str:
    """Decode escapes such as `_x2019_` as UTF-16 code units, combining surrogate pairs."""

    def decode(match: re.Match) -> str:
        return bytes.fromhex(re.sub("[_x]", "", match[0])).decode(
            "utf-16-be", errors="replace"
        )

    return _CHARACTER_ESCAPE_PATTERN.sub(decode, text) if "_x" in text else text


def _format_number(raw_value: str) -> str:
    """Format whole numbers as plain integers and return other numbers unchanged."""
    if raw_value.isdigit():
        return raw_value.lstrip("0") or "0"
    if float(raw_value).is_integer() and (exact := Decimal(raw_value)) == int(exact):
        return str(int(exact))
    return raw_value


def _format_serial_date(raw_value: str, use_1904_epoch: bool) -> str:
    """Format an Excel serial date as ISO 8601, or as a plain number if it is out of range."""
    days = float(raw_value)
    # The 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        datetime(1904, 1, 1)
        if use_1904_epoch
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return _format_datetime(epoch + timedelta(days=days))
    except OverflowError:
        return _format_number(raw_value)


def _format_datetime(timestamp: datetime) -> str:
    adjusted = timestamp.replace(tzinfo=None) + timedelta(milliseconds=500)
    return adjusted.isoformat(timespec="seconds").removesuffix("T00:00:00")
