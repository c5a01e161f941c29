"""Reference implementation of ingestion that processes one file and row at a time, without Spark.

It shares no logic with the library, so each is an independent check on the other.
"""

import csv
import io
import json
import re
import zipfile
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from fractions import Fraction
from functools import cache, cached_property
from xml.dom import minidom

import pyarrow.parquet as pq

from loadbay.datasets import DATASETS

DATASET_COLUMNS = {dataset.name: dataset.columns for dataset in DATASETS}
PRIMARY_KEYS = {"products": "product_id", "orders": "order_id", "order-items": "id"}
NULL_VALUE_PATTERN = re.compile(
    r"|N/A|n/a|NA|<NA>|#NA|#N/A|#N/A N/A|NULL|null|None|-?(NaN|nan|1\.#IND|1\.#QNAN)"
)


def get_dataset_name(object_key: str) -> str | None:
    return next((name for name in PRIMARY_KEYS if f"/{name}/" in object_key), None)


def parse_value(column: str, text: str | None):
    """Parse a raw string as the column's type, returning None if it is null or invalid."""
    date_pattern = r"\d{4}-\d\d-\d\d"
    time_pattern = r"([T ]\d\d:\d\d(:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?)?"
    if text is None:
        return None
    trimmed = text.strip(" ")
    try:
        if column == "date":
            return (
                date.fromisoformat(text) if re.fullmatch(date_pattern, text) else None
            )
        if column == "order_timestamp":
            timestamp = datetime.fromisoformat(
                trimmed if re.fullmatch(date_pattern + time_pattern, trimmed) else ""
            )
            return (
                timestamp
                if timestamp.tzinfo
                else timestamp.replace(tzinfo=timezone.utc)
            )
        if column in ("total_amount", "days_since_prior_order"):
            return float(trimmed) if re.fullmatch(r"[-+.\deE]+", trimmed) else None
        if column in ("order_num", "add_to_cart_order", "reordered"):
            return int(trimmed) if -(2**31) <= int(trimmed) < 2**31 else None
    except ValueError:
        return None
    return text


def _get_node_text(node) -> str:
    return "".join(child.data for child in node.childNodes)


def _parse_rich_text(node) -> str:
    runs = node.getElementsByTagName("t")
    return "".join(
        _get_node_text(run) for run in runs if run.parentNode.tagName != "rPh"
    )


def _read_workbook(content: bytes) -> list[tuple[str, dict | None]]:
    """Return (name, cells) per sheet. Cells are keyed by row and column, or None for a corrupt sheet."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(archive.read(part)).getElementsByTagName(tag)

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): "xl/" + rel.getAttribute("Target")
        for rel in relationships
    }
    shared_string_parts = [
        part for part in parts.values() if part.lower().endswith("strings.xml")
    ]
    shared_strings = [
        _parse_rich_text(item)
        for part in shared_string_parts
        for item in find_elements(part, "si")
    ]
    format_codes = {
        num_format.getAttribute("numFmtId"): num_format.getAttribute("formatCode")
        for num_format in find_elements("xl/styles.xml", "numFmt")
    }
    styles = find_elements("xl/styles.xml", "cellXfs")[0].getElementsByTagName("xf")
    format_ids = [style.getAttribute("numFmtId") for style in styles]
    uses_1904_epoch = (
        find_elements("xl/workbook.xml", "workbookPr")[0].getAttribute("date1904")
        == "1"
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def parse_cell(cell) -> str:
        cell_type = cell.getAttribute("t")
        raw_value = "".join(map(_get_node_text, cell.getElementsByTagName("v")))
        if cell_type in ("s", "inlineStr"):
            return (
                shared_strings[int(raw_value)]
                if cell_type == "s"
                else _parse_rich_text(cell)
            )
        if cell_type or not raw_value:
            return "" if cell_type == "e" else raw_value
        number = Fraction(raw_value)
        format_id = format_ids[int(cell.getAttribute("s") or 0)]
        if format_id in ("14", "22") or "yy" in format_codes.get(format_id, ""):
            timestamp = epoch + timedelta(seconds=int(number * 86400 + Fraction(1, 2)))
            return timestamp.isoformat().replace("T00:00:00", "")
        return str(number) if number.denominator == 1 else raw_value

    def parse_sheet(part: str) -> dict | None:
        try:
            cells = find_elements(part, "c")
        except Exception:
            return None
        rows = {}
        for cell in cells:
            column_letter = cell.getAttribute("r")[0]
            row_no = int(cell.getAttribute("r")[1:])
            if not NULL_VALUE_PATTERN.fullmatch(value := parse_cell(cell)):
                rows.setdefault(row_no, {})[ord(column_letter) - 64] = value
        return rows

    return [
        (sheet.getAttribute("name"), parse_sheet(parts[sheet.getAttribute("r:id")]))
        for sheet in find_elements("xl/workbook.xml", "sheet")
    ]


def _read_csv(content: bytes) -> list[tuple[str, dict]]:
    lines = [
        line
        for line in re.split(rb"\r?\n", content.removeprefix(b"\xef\xbb\xbf"))
        if line
    ]
    decoded_lines = [
        lines[0].decode(),
        *[line.decode(errors="replace") for line in lines[1:]],
    ]
    rows = {
        row_no: {
            position: field
            for position, field in enumerate(next(csv.reader([text])), 1)
            if field
        }
        for row_no, text in enumerate(decoded_lines, 1)
    }
    return [("csv", rows)]


@dataclass(eq=False)
class Upload:
    file_id: int
    bucket: str
    object_key: str
    uploaded_at: datetime
    content: bytes

    @property
    def dataset(self) -> str | None:
        return get_dataset_name(self.object_key)

    @cached_property
    def sheets(self) -> list[tuple[str, dict | None]]:
        try:
            reader = _read_csv if self.object_key.endswith(".csv") else _read_workbook
            return reader(self.content)
        except Exception:
            return [("unreadable", None)]

    @property
    def intact(self) -> bool:
        return all(rows is not None for _, rows in self.sheets)

    @property
    def header(self) -> list[str]:
        return [name.lower() for name in self.sheets[0][1].get(1, {}).values()]

    @property
    def missing(self) -> list[str]:
        return [
            name for name in DATASET_COLUMNS[self.dataset] if name not in self.header
        ]

    @property
    def verdict(self) -> str:
        if not self.dataset:
            return "unknown_folder"
        if not self.object_key.endswith((".csv", ".xlsx")):
            return "unsupported_format"
        if self.sheets[0][1] is None:
            return "processing_error"
        return "invalid_schema" if self.missing else "admitted"

    @property
    def quarantine_key(self) -> str | None:
        if self.verdict in ("invalid_schema", "processing_error"):
            return f"rejected/{self.verdict}/{self.object_key.rpartition('/')[2]}"
        return None

    @property
    def outcome(self) -> str:
        if not self.object_key.startswith("raw/"):
            return "outside_raw"
        if self.verdict == "admitted":
            return "loaded" if self.intact else "failed"
        return self.verdict

    @property
    def destination(self) -> str:
        if self.outcome == "loaded":
            return f"archived/{self.object_key}"
        return (
            self.outcome != "outside_raw" and self.quarantine_key
        ) or self.object_key

    @cached_property
    def rows(self) -> list[dict]:
        records = []
        for _, rows in self.sheets:
            column_positions = {}
            for position, name in rows.get(1, {}).items():
                column_positions.setdefault(name.lower(), position)
            for row_no in sorted(rows.keys() - {1}):
                cells = rows[row_no]
                records.append(
                    {
                        column: cells.get(column_positions.get(column))
                        for column in DATASET_COLUMNS[self.dataset]
                    }
                )
        return records

    @property
    def keys(self) -> list[str | None]:
        return [row[PRIMARY_KEYS[self.dataset]] for row in self.rows]

    @property
    def counts(self) -> tuple:
        if self.outcome != "loaded":
            return None, None, None, None
        accepted = len(set(self.keys) - {None})
        null_key_count = self.keys.count(None)
        rejected = (
            null_key_count if self.dataset == "products" else min(null_key_count, 1)
        )
        return len(self.keys), accepted, rejected, len(self.keys) - accepted - rejected


@dataclass
class Event:
    event_id: int
    event_time: datetime
    bucket: str | None
    object_key: str | None
    upload: Upload | None

    @property
    def verdict(self) -> str:
        if self.bucket is None:
            return "missing_details"
        if not get_dataset_name(self.object_key):
            return "unknown_folder"
        return self.upload.verdict if self.upload else "processing_error"


@cache
def uploads(data_dir: str) -> list[Upload]:
    """Return all uploads in processing order: by upload time, then file ID."""
    rows = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    return sorted(
        (Upload(**row) for row in rows),
        key=lambda upload: (upload.uploaded_at, upload.file_id),
    )


@cache
def events(data_dir: str) -> list[Event]:
    """Return all events, deduplicated by ID and sorted by event time."""
    events_by_id = {}
    for row in pq.read_table(f"{data_dir}/arrival_events.parquet").to_pylist():
        try:
            detail = json.loads(row["payload"])["detail"]
            location = ("" + detail["bucket"]["name"], "" + detail["object"]["key"])
        except (TypeError, ValueError, KeyError):
            location = (None, None)
        matching_uploads = [
            upload
            for upload in uploads(data_dir)
            if (upload.bucket, upload.object_key) == location
            and upload.uploaded_at <= row["event_time"]
        ]
        upload = matching_uploads[-1] if matching_uploads else None
        events_by_id[row["event_id"]] = Event(
            row["event_id"], row["event_time"], *location, upload
        )
    return sorted(
        events_by_id.values(), key=lambda event: (event.event_time, event.event_id)
    )


def get_notified_uploads(data_dir: str) -> list[Upload]:
    """Return the uploads referenced by at least one event, in processing order."""
    notified_uploads = {event.upload for event in events(data_dir)}
    return [upload for upload in uploads(data_dir) if upload in notified_uploads]


def load(files: list[Upload], dataset: str) -> dict[str, dict]:
    """Upsert the files in order and return the typed rows with their lineage, by primary key."""
    table = {}
    for upload in files:
        if upload.dataset == dataset and upload.outcome == "loaded":
            for row_no, row in reversed(list(enumerate(upload.rows, 1))):
                typed_row = {
                    name: parse_value(name, text) for name, text in row.items()
                }
                table[row[PRIMARY_KEYS[dataset]]] = typed_row | {
                    "file_id": upload.file_id,
                    "row_no": row_no,
                }
    table.pop(None, None)
    return table


def table_rows(files: list[Upload], dataset: str) -> list[tuple]:
    return [
        tuple(row[name] for name in DATASET_COLUMNS[dataset])
        for row in load(files, dataset).values()
    ]
