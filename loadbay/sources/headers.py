"""Read the column names of delivered files without parsing their data rows."""

import codecs
import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from loadbay.datasets import build_schema
from loadbay.sources.objects import (
    UNAVAILABLE_ERRORS,
    map_files,
    open_object,
    read_line,
    with_source,
)
from loadbay.sources.xlsx import CORRUPTION_ERRORS, Workbook
from loadbay.verdicts import describe_error

_HEADER_SCHEMA = build_schema(
    header=ArrayType(StringType()), body_start=LongType(), cause=StringType()
)
_CSV_FIELD_PATTERN = re.compile(r',(?:"((?:[^"]|"")*)"(?=,|\Z)|([^,]*))')


def scan_headers(files: DataFrame, condition: Column | None = None) -> DataFrame:
    """Add each file's `header` to a manifest, or an error `cause` if it is unreadable.

    The header is a CSV's first record, or the non-null cells in row 1 of a workbook's first
    sheet. For a CSV, `body_start` is the offset of the first byte after the header. Files that
    have no `format` or do not match `condition` are not opened.
    """
    read_format = (
        F.col("format") if condition is None else F.when(condition, F.col("format"))
    )
    keep_cols = [name for name in files.columns if name != "content"]
    return map_files(
        with_source(files).withColumn("read_as", read_format),
        _scan_header,
        _HEADER_SCHEMA,
        keep_cols,
    )


def _scan_header(source: str | bytes, read_as: str | None) -> Iterator[tuple]:
    if read_as is None:
        yield None, None, None
        return
    try:
        with open_object(source) as file:
            if read_as == "csv":
                yield _read_csv_header(file), file.tell(), None
            else:
                yield list(Workbook(file).header().values()), None, None
    except (*UNAVAILABLE_ERRORS, *CORRUPTION_ERRORS) as error:
        yield None, None, describe_error(error)


def _read_csv_header(file: BinaryIO) -> list[str | None]:
    if file.read(len(codecs.BOM_UTF8)) != codecs.BOM_UTF8:
        file.seek(0)
    while (line := read_line(file)) in (b"\n", b"\r\n"):
        pass
    if not line:
        raise ValueError("the file has no header")
    text = line.decode().removesuffix("\n").removesuffix("\r")
    fields = _CSV_FIELD_PATTERN.findall(f",{text}")
    return [
        quoted.replace('""', '"') or unquoted or None for quoted, unquoted in fields
    ]
