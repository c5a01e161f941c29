"""Tests for XLSX cell parsing, using hand-written sheets and synthetically corrupted workbooks."""

import io
import zipfile

import pytest

from loadbay.sources.xlsx import CORRUPTION_ERRORS, Workbook
from tests.support.files import CORRUPT_SHEET_XML, build_sheet_xml, build_workbook

SHARED_STRINGS_XML = """<si><t xml:space="preserve"> tea </t></si>
<si><r><t>iron </t></r><r><t>pan</t></r><rPh><t>ignored</t></rPh></si><si><t>N/A</t></si>"""


def read_sheet_rows(*sheets: str, index: int = 0, **options) -> list:
    return list(
        Workbook(
            io.BytesIO(build_workbook(*sheets, shared=SHARED_STRINGS_XML, **options))
        ).rows(index)
    )


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " tea "),
        ('<c t="s"><v>1</v></c>', "iron pan"),
        ('<c t="s"><v>2</v></c>', None),
        ('<c t="inlineStr"><is><r><t>a</t></r><r><t>&amp;b</t></r></is></c>', "a&b"),
        ('<c t="inlineStr"><is><t>a_x000D_b</t></is></c>', "a\rb"),
        ('<c t="inlineStr"><is><t>_x2019__xD83D__xDE42_</t></is></c>', "’🙂"),
        ('<c t="inlineStr"><is><t>_x005F_x0041_</t></is></c>', "_x0041_"),
        ('<c t="inlineStr"><is><t>007</t></is></c>', "007"),
        ('<c t="str"><f>A1&amp;"x"</f><v>7.0</v></c>', "7.0"),
        ("<c><f>3+4</f><v>7</v></c>", "7"),
        ("<c><f>3+4</f></c>", None),
        ("<c><v>10000.0</v></c>", "10000"),
        ("<c><v>1.5E3</v></c>", "1500"),
        ("<c><v>12345678901234567890</v></c>", "12345678901234567890"),
        ("<c><v>-2.50</v></c>", "-2.50"),
        ('<c t="b"><v>1</v></c>', "1"),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
        ('<c s="1"/>', None),
        ('<c s="1"><v>45748</v></c>', "2025-04-01"),
        ('<c s="2"><v>45748.5</v></c>', "2025-04-01T12:00:00"),
        ('<c s="2"><v>45748.9999999</v></c>', "2025-04-02"),
        ('<c s="1"><v>1</v></c>', "1900-01-01"),
        ('<c s="3"><v>30</v></c>', "30"),
        ('<c t="d"><v>2025-04-01T08:00:00</v></c>', "2025-04-01T08:00:00"),
    ],
)
def test_parses_cell_value_as_text(cell, text):
    [(_, cells)] = read_sheet_rows(f"<row>{cell}</row>")
    assert cells.get(1) == text


def test_supports_1904_date_system():
    rows = read_sheet_rows('<row><c s="1"><v>44286</v></c></row>', date1904=True)
    assert rows == [(1, {1: "2025-04-01"})]


def test_cells_are_positioned_by_cell_reference():
    sparse_row_xml = (
        '<row r="3"><c r="B3"><v>1</v></c><c><v>2</v></c><c r="AB3"><v>3</v></c></row>'
    )
    assert read_sheet_rows(sparse_row_xml) == [(1, {}), (3, {2: "1", 3: "2", 28: "3"})]


def test_sheet_order_follows_workbook_not_part_names():
    assert read_sheet_rows(
        build_sheet_xml(["first"]), "", build_sheet_xml(["third"]), index=2
    ) == [(1, {1: "third"})]


def test_reads_all_rows_of_large_sheet():
    rows = [[f"row {row_no}", row_no] for row_no in range(1, 3001)]
    assert read_sheet_rows(build_sheet_xml(*rows)) == [
        (n, {1: text, 2: str(n)}) for text, n in rows
    ]


def test_header_raises_on_corruption_at_end_of_first_sheet():
    content = build_workbook(build_sheet_xml(*[["id"]] * 2000) + CORRUPT_SHEET_XML)
    with pytest.raises(CORRUPTION_ERRORS):
        Workbook(io.BytesIO(content)).header()


def test_truncated_or_mutated_workbook_reads_correctly_or_raises_corruption_error():
    content = build_workbook(
        build_sheet_xml(["id", "name"], [1, "tea"]), shared=SHARED_STRINGS_XML
    )
    variants = [content[:length] for length in range(0, len(content), 7)]
    for offset, byte in enumerate(content):
        for replacement in (byte ^ 0xFF, zipfile.ZIP_BZIP2):
            variants.append(
                content[:offset] + bytes([replacement]) + content[offset + 1 :]
            )
    for variant in variants:
        try:
            rows = list(Workbook(io.BytesIO(variant)).rows(0))
        except CORRUPTION_ERRORS:
            continue
        assert rows == [(1, {1: "id", 2: "name"}), (2, {1: "1", 2: "tea"})]
