"""Parse delivered workbooks on executors, in parallel across files and sheets."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from loadbay.datasets import build_schema
from loadbay.scratch import materialize
from loadbay.sources.objects import UNAVAILABLE_ERRORS, map_files, open_object
from loadbay.sources.parts import with_part_count, part_columns, split_into_parts
from loadbay.sources.xlsx import CORRUPTION_ERRORS, Workbook
from loadbay.verdicts import describe_error

_SHEET_ROW_SCHEMA = build_schema(
    sheet_no=IntegerType(),
    sheet_name=StringType(),
    row_no=IntegerType(),
    col_nos=ArrayType(IntegerType()),
    values=ArrayType(StringType()),
    cause=StringType(),
)


def scan_xlsx(parts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read the data rows of every sheet in the given workbook parts as string columns.

    Each sheet is mapped to `columns` by its own lowercased header. Duplicate names resolve to the
    first occurrence, and missing columns are null. `row_no` is numbered within each part. An
    unreadable part ends with an error row with a `cause`; an unsplit workbook yields only that row.
    """

    def iter_data_rows(
        source: str | bytes, part_no: int, part_count: int
    ) -> Iterator[tuple]:
        row_no = 0
        for _, _, rows in _iter_sheets(source, part_no, part_count):
            _, header = next(rows)
            col_no_by_name = {
                name.lower(): col_no for col_no, name in reversed(header.items())
            }
            col_nos = [col_no_by_name.get(name) for name in columns]
            for _, cells in rows:
                row_no += 1
                yield row_no, None, *map(cells.get, col_nos)

    def read_part(
        source: str | bytes, part_no: int, part_count: int
    ) -> Iterator[tuple]:
        rows = iter_data_rows(source, part_no, part_count)
        try:
            # An unsplit workbook is small enough to buffer until it has been read without errors.
            yield from list(rows) if part_count == 1 else rows
        except (*UNAVAILABLE_ERRORS, *CORRUPTION_ERRORS) as error:
            yield None, describe_error(error), *[None] * len(columns)

    string_fields = dict.fromkeys(columns, StringType())
    result_schema = build_schema(row_no=LongType(), cause=StringType(), **string_fields)
    return map_files(parts, read_part, result_schema, part_columns(parts))


def scan_sheets(files: DataFrame, keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Return one row per sheet row, with the `values` and `col_nos` of its non-null cells.

    Row 1 is always emitted, so empty sheets are included. A read error yields a row with a `cause`.
    """

    def read_part(
        source: str | bytes, part_no: int, part_count: int
    ) -> Iterator[tuple]:
        try:
            for sheet_no, sheet_name, rows in _iter_sheets(source, part_no, part_count):
                for row_no, cells in rows:
                    yield sheet_no, sheet_name, row_no, list(cells), list(
                        cells.values()
                    ), None
        except (*UNAVAILABLE_ERRORS, *CORRUPTION_ERRORS) as error:
            yield None, None, None, None, None, describe_error(error)

    return map_files(_split_workbooks(files), read_part, _SHEET_ROW_SCHEMA, keep)


def read_cells(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the non-null cells of all readable workbooks, and the `cause` for each failed one."""
    rows = materialize(scan_sheets(files))
    failures = _failed_files(rows)
    cell = F.inline(F.arrays_zip("col_nos", "values")).alias("col_no", "value")
    valid_rows = rows.join(failures, "file_id", "left_anti")
    return (
        valid_rows.select("file_id", "sheet_no", "sheet_name", "row_no", cell),
        failures,
    )


def find_corrupt_workbooks(files: DataFrame) -> DataFrame:
    """Eagerly read workbooks in full and return the `cause` for each corrupt one."""
    return _failed_files(scan_xlsx(_split_workbooks(files), []))


def _split_workbooks(files: DataFrame) -> DataFrame:
    return split_into_parts(with_part_count(files.withColumn("format", F.lit("xlsx"))))


def _failed_files(rows: DataFrame) -> DataFrame:
    error_rows = rows.filter(F.col("cause").isNotNull())
    return materialize(error_rows.groupBy("file_id").agg(F.min("cause").alias("cause")))


def _iter_sheets(source: str | bytes, part_no: int, part_count: int) -> Iterator[tuple]:
    """Yield the number, name and rows of each sheet assigned to the given workbook part."""
    with open_object(source) as file:
        workbook = Workbook(file)
        sheet_count = len(workbook.sheet_names)
        for index in range(
            sheet_count * part_no // part_count,
            sheet_count * (part_no + 1) // part_count,
        ):
            yield index + 1, workbook.sheet_names[index], workbook.rows(index)
