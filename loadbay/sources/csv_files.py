"""CSV reader: Python tasks split files into lines, and Spark parses them into columns."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from loadbay.datasets import build_schema
from loadbay.functions.headers import normalize_headers
from loadbay.sources.objects import (
    UNAVAILABLE_ERRORS,
    LineTooLong,
    map_files,
    open_object,
    read_line,
)
from loadbay.sources.parts import part_columns
from loadbay.verdicts import describe_error

# `from_csv` stops at this character, so it is escaped as a line feed, which no line can contain.
_END_OF_RECORD = "\uffff"
_FIELD_PATTERN = r',(?:"(?:[^"]++|"")*+)?+[^,]*+'
_SPARE_FIELDS = 4096
# Lines are passed to Spark in batches to avoid per-line Python overhead.
_BLOCK_LINES = 1000
_SKIP_BYTES = 1 << 20
_BLOCK_SCHEMA = build_schema(
    first_row_no=LongType(), cause=StringType(), lines=ArrayType(StringType())
)


def field_positions(columns: Sequence[str], by_name: bool) -> Column:
    """Return each column's 1-based field position, or 0 if it is missing from the `header`."""
    if not by_name:
        return F.sequence(F.lit(1), F.lit(len(columns)))
    header = normalize_headers(F.col("header"))
    return F.array(*[F.array_position(header, name) for name in columns]).cast(
        "array<int>"
    )


def scan_csv(parts: DataFrame, columns: Sequence[str], max_position: int) -> DataFrame:
    """Read CSV file parts into one row of strings per record, selecting fields by `positions`.

    Positions must not exceed `max_position`. `row_no` is relative to each part; an unreadable
    part produces a single row with the error in `cause`.
    """
    passthrough_columns = part_columns(parts)
    lines = (
        map_files(
            parts, _read_lines, _BLOCK_SCHEMA, [*passthrough_columns, "positions"]
        )
        .select("*", F.posexplode_outer("lines").alias("offset", "line"))
        .withColumn("row_no", F.col("first_row_no") + F.col("offset"))
    )
    # Prepend an empty field at position 0 to supply the value for columns missing from the header.
    line = F.concat(F.lit(","), F.replace("line", F.lit(_END_OF_RECORD), F.lit("\n")))
    # Drop the extra fields from any line long enough to hit the parser's column limit.
    truncated_line = F.regexp_extract(
        line, rf"\A(?:{_FIELD_PATTERN}){{0,{max_position}}}+", 0
    )
    record = F.from_csv(
        F.when(F.octet_length("line") < _SPARE_FIELDS, line).otherwise(truncated_line),
        ", ".join(f"field_{position} string" for position in range(max_position + 1)),
        {"escape": '"', "maxColumns": str(max_position + _SPARE_FIELDS + 2)},
    )

    def extract_field(index: int) -> Column:
        field = F.get("fields", F.col("positions")[index])
        return F.replace(field, F.lit("\n"), F.lit(_END_OF_RECORD))

    passthrough_columns += ["row_no", "cause"]
    return (
        lines.select(*passthrough_columns, "positions", record.alias("record"))
        .select(*passthrough_columns, "positions", F.array("record.*").alias("fields"))
        .select(
            *passthrough_columns,
            *[extract_field(index).alias(name) for index, name in enumerate(columns)],
        )
    )


def _read_lines(
    source: str | bytes, body_start: int, size_bytes: int, part_no: int, part_count: int
) -> Iterator[tuple]:
    """Yield batches of the non-empty lines that start within a part's byte range."""
    start = max(size_bytes * part_no // part_count, body_start)
    end = size_bytes * (part_no + 1) // part_count
    try:
        with open_object(source) as file:
            file.seek(start - 1)
            while file.tell() < end and (partial_line := file.readline(_SKIP_BYTES)):
                if partial_line.endswith(b"\n"):
                    break
            data = file.read(max(end - file.tell(), 0))
            if data and not data.endswith(b"\n"):
                data += read_line(file)
    except (*UNAVAILABLE_ERRORS, LineTooLong) as error:
        yield None, describe_error(error), None
        return
    text = data.decode(errors="replace").replace("\r\n", "\n")
    lines = list(filter(None, text.split("\n")))
    for offset in range(0, len(lines), _BLOCK_LINES):
        yield offset + 1, None, lines[offset : offset + _BLOCK_LINES]
