"""Generate a small synthetic data directory in which nearly every value is an edge case."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.datasets import DATASETS, LINEAGE_SCHEMA, ORDER_ITEMS, ORDERS, PRODUCTS
from loadbay.sources.extracts import EVENT_SCHEMA, UPLOAD_SCHEMA
from tests.support.files import (
    CORRUPT_SHEET_XML,
    make_csv_bytes,
    build_sheet_xml,
    build_workbook,
)

START = datetime(2025, 4, 7, tzinfo=timezone.utc)
EDGE_CASE_IDS = [
    None,
    "",
    " ",
    "7",
    "007",
    "7.0",
    " 7",
    "a",
    "A",
    "é",
    "\U0001f6d2",
    "\uff5e",
    "a, b",
]
VALUES = {
    "id": EDGE_CASE_IDS + [f"line{n}" for n in range(500)],
    "order_id": EDGE_CASE_IDS + ["hot"] * 20 + [f"order{n}" for n in range(45)],
    "product_id": EDGE_CASE_IDS + ["bag"] * 8 + ["tea", "pan"],
    "user_id": EDGE_CASE_IDS[:6] + ["0"] * 3,
    "department_id": [None, "1", "2"],
    "department": [None, "", "Tea", "tea", "Pots, Pans"],
    "product_name": [
        None,
        "",
        " pad ",
        '12" pan',
        "a\\b",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "#1",
        "NA",
    ],
    "order_num": [None, 1, 2],
    "add_to_cart_order": [None, -1, 1, 1, 2, 3, 2**31 - 1],
    "reordered": [None, 0, 1, 2],
    "total_amount": [
        None,
        0.0,
        -5.5,
        12.25,
        99.0,
        1e6,
        float("nan"),
        float("inf"),
        float("-inf"),
    ],
    "days_since_prior_order": [None, "", "7", "7.0", " 3 ", "+.5", "1e1", "30+", "7,5"],
    "order_timestamp": [
        None,
        "",
        "soon",
        "2025-04-09",
        "2025-04-14T00:00",
        "2025-04-31T10:00:00",
    ]
    + [
        "2025-04-20 23:59:59.999999",
        "2025-04-21T01:30:00+02:00",
        " 2025-04-08T07:00:00Z ",
    ]
    + ["2025-04-09T24:00:00", "1969-12-31T23:59:59.5", "0000-00-00 00:00:00"],
    "date": [
        None,
        "",
        "2025-4-1",
        "2025-02-30",
        "2025-04-01 00:00:00",
        "1970-01-01",
        "1000-01-01",
    ]
    + [
        "2025-03-31",
        "2025-04-01",
        "2025-04-07",
        "2025-04-08",
        "2025-04-22",
        "2025-04-29",
    ],
}


def write_shop_tables(data_dir: Path, *, empty: bool = False) -> str:
    """Write all input tables as Parquet with edge-case rows, or with no rows if `empty` is set."""
    rng = random.Random(11)
    uploads = _make_uploads(rng)
    tables = {
        "landing_files": (UPLOAD_SCHEMA, uploads),
        "arrival_events": (EVENT_SCHEMA, _make_events(rng, uploads)),
        "stored_products": (PRODUCTS.schema, _make_stored_products()),
        "stored_orders": (ORDERS.schema, _make_stored_orders(rng)),
    }
    lineage_fields = [
        LINEAGE_SCHEMA[name] for name in ("file_id", "row_no", "arrived_at")
    ]
    for dataset, row_count in zip(DATASETS, (80, 250, 900)):
        schema = StructType([*lineage_fields, *dataset.delivered_schema])
        tables[f"raw_{dataset.table}"] = (
            schema,
            _make_delivered_rows(rng, dataset.columns, row_count),
        )
    for name, (schema, rows) in tables.items():
        records = [] if empty else [dict(zip(schema.fieldNames(), row)) for row in rows]
        table = pa.Table.from_pylist(records, to_arrow_schema(schema))
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _make_delivered_rows(
    rng: random.Random, columns: list[str], row_count: int
) -> list[tuple]:
    """Generate raw rows covering tied file arrival times, midnight arrivals and late-arriving rows."""
    arrival_times = [START + timedelta(hours=84 * rng.randrange(10)) for _ in range(14)]
    rows = [(99, 1, START, *[None] * len(columns))]
    for row_no in range(1, row_count):
        file_id = rng.randrange(len(arrival_times))
        delay = timedelta(days=4, microseconds=1) * (rng.random() < 0.05)
        values = [rng.choice(VALUES[name]) for name in columns]
        rows.append((file_id, row_no, arrival_times[file_id] + delay, *values))
    rng.shuffle(rows)
    return rows


def _make_stored_products() -> list[tuple]:
    return [
        ("7", "9", "Old", "old"),
        ("", None, None, None),
        ("gone", "9", "Old", None),
    ]


def _make_stored_orders(rng: random.Random) -> list[tuple]:
    order_dates = [
        None,
        date(2025, 3, 24),
        date(2025, 3, 30),
        date(2025, 3, 31),
        date(2025, 4, 1),
    ]
    order_timestamp = START + timedelta(microseconds=7)
    order_ids = ["", "7", *[f"order{n}" for n in range(30, 70)]]
    return [
        (1, "hot", "0", None, 1.0, date(2000, 1, 1)),
        (1, "left alone", "0", None, 1.0, date(2001, 1, 1)),
        *[
            (None, order_id, "7", order_timestamp, 2.5, rng.choice(order_dates))
            for order_id in order_ids
        ],
    ]


def _make_uploads(rng: random.Random) -> list[tuple]:
    def make_table(columns: list[str]) -> list[list]:
        def sample_value(name: str) -> str | None:
            choice = rng.choice(VALUES.get(name.lower(), ["extra"]))
            return None if choice is None else " ".join(str(choice).splitlines())

        return [
            columns,
            *[
                [sample_value(name) for name in columns]
                for _ in range(rng.randrange(25))
            ],
        ]

    files = []
    for dataset in (PRODUCTS, ORDERS, ORDER_ITEMS):
        header, prefix = dataset.columns, f"raw/{dataset.name}"
        reordered_header = [
            "Till",
            *[name.upper() for name in reversed(header)],
            dataset.key,
        ]
        valid_csv = make_csv_bytes(*make_table(header))
        notes_sheet = build_sheet_xml(["Notes"], ["x"])
        extra_sheets = [
            build_sheet_xml(*make_table(reordered_header)),
            "",
            build_sheet_xml(*make_table(header[1:])),
            notes_sheet,
        ]
        files += [
            (f"{prefix}/same.csv", valid_csv),
            (f"{prefix}/same.csv", valid_csv),
            (f"{prefix}/same.csv", make_csv_bytes(*make_table(reordered_header))),
            (
                f"{prefix}/_hidden 100% a+b [1]*:注文.csv",
                b"\xef\xbb\xbf" + make_csv_bytes(*make_table(header)),
            ),
            (
                f"{prefix}/ragged.csv",
                make_csv_bytes(header) + b"\r\n \r\n,,\r\n7\r\n8,\xff,,,,,,,,,,x",
            ),
            (f"{prefix}/header only.csv", ",".join(header).encode()),
            (
                f"{prefix}/../..//./{'long' * 90}.csv",
                make_csv_bytes(*make_table(header)),
            ),
            (
                f"{prefix}/sheets.xlsx",
                build_workbook(build_sheet_xml(*make_table(header)), *extra_sheets),
            ),
            (
                f"{prefix}/damaged.xlsx",
                build_workbook(build_sheet_xml(*make_table(header)), CORRUPT_SHEET_XML),
            ),
            (
                f"{prefix}/cover.xlsx",
                build_workbook("", build_sheet_xml(*make_table(header))),
            ),
            (
                f"{prefix}/bad.xlsx",
                build_workbook(
                    build_sheet_xml(*make_table(header)) + CORRUPT_SHEET_XML
                ),
            ),
            (f"{prefix}/day/bad.xlsx", b"<html>"),
            (f"{prefix}/bad.csv", b""),
            (f"{prefix}/day/bad.csv", valid_csv.decode().encode("utf-16")),
            (f"{prefix}/short.csv", make_csv_bytes(*make_table(header[:-1]))),
            (f"{prefix}/padded.csv", ", ".join(header).encode()),
            (f"{prefix}/shouting.CSV", valid_csv),
            (f"{prefix}/", b""),
            (f"archived/{prefix}/old.csv", valid_csv),
            (f"archived/{prefix}/old.xlsx", b""),
            (f"{dataset.name}/astray.csv", valid_csv),
        ]
    files.append(
        (
            "raw/orders/products/nested.csv",
            make_csv_bytes(*make_table(PRODUCTS.columns)),
        )
    )
    file_ids = rng.sample(range(-20, 500), len(files))
    return [
        (
            file_id,
            rng.choice(["drop"] * 4 + ["other"]),
            key,
            START + _random_hours(rng),
            content,
        )
        for file_id, (key, content) in zip(file_ids, files)
    ]


def _random_hours(rng: random.Random) -> timedelta:
    return timedelta(hours=rng.randrange(4))


def make_event_payload(bucket, key) -> str:
    """Build the JSON payload of an arrival event for one object."""
    return json.dumps({"detail": {"bucket": {"name": bucket}, "object": {"key": key}}})


def _make_events(rng: random.Random, uploads: list[tuple]) -> list[tuple]:
    valid_payload = make_event_payload("drop", "raw/orders/same.csv")
    invalid_payloads = [
        None,
        "",
        "[]",
        "null",
        valid_payload[:-1],
        valid_payload + "}",
        valid_payload + " x",
        f"[{valid_payload}]",
    ]
    invalid_payloads += [
        valid_payload.replace('"', "'"),
        valid_payload.replace("detail", "Detail"),
        '{"Records": []}',
    ]
    invalid_payloads += [
        make_event_payload("drop", 7),
        make_event_payload(None, "raw/orders/a.csv"),
        make_event_payload("drop", {"a": 1}),
    ]
    invalid_payloads += [
        make_event_payload("drop", "raw/orders/gone.json"),
        make_event_payload("", ""),
        '{"detail": "text"}',
    ]
    notifications = [
        (START + _random_hours(rng), payload) for payload in invalid_payloads
    ]
    for _, bucket, key, uploaded_at, _ in uploads:
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            notifications.append(
                (
                    uploaded_at + _random_hours(rng) - timedelta(hours=1),
                    make_event_payload(bucket, key),
                )
            )
    rng.shuffle(notifications)
    events = [
        (event_id, *notification) for event_id, notification in enumerate(notifications)
    ]
    return events + rng.sample(events, 25)
