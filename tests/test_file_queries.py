"""Test the file ingestion queries against a sequential, file-by-file reference implementation."""

import hashlib
import json
import posixpath
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from loadbay.queries import drills, ingestion, streams
from tests.support import plain_ingest as plain
from tests.support.compare import assert_same_rows
from tests.support.rows import april_timestamp

STATUS_CODES = {
    "missing_details": 500,
    "unknown_folder": 400,
    "processing_error": 500,
    "invalid_schema": 200,
    "admitted": 200,
}


def get_admitted_uploads(
    data_dir: str, dataset: str | None = None, suffix: str = ""
) -> list[plain.Upload]:
    return [
        upload
        for upload in plain.uploads(data_dir)
        if upload.verdict == "admitted"
        and upload.intact
        and dataset in (None, upload.dataset)
        and upload.object_key.endswith(suffix)
    ]


def assert_moved(result_df, destinations: dict[plain.Upload, str]) -> None:
    """Assert each file is intact at its destination, or in the same folder on a key collision."""
    moves = {row.file_id: row for row in result_df.collect()}
    destination_counts = Counter(
        (upload.bucket, key) for upload, key in destinations.items()
    )
    assert len({(row.bucket, row.stored_key) for row in moves.values()}) == len(
        destinations
    )
    for upload, destination in destinations.items():
        move = moves[upload.file_id]
        assert (move.bucket, move.destination) == (upload.bucket, destination)
        assert move.size_bytes == len(upload.content)
        assert move.sha256 == hashlib.sha256(upload.content).hexdigest()
        assert posixpath.dirname(move.stored_key) == posixpath.dirname(destination)
        assert (
            move.stored_key == destination
            or destination_counts[upload.bucket, destination] > 1
        )


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (ingestion.load_products, "products"),
        (ingestion.load_orders, "orders"),
        (ingestion.load_order_items, "order-items"),
    ],
)
def test_batch_load_matches_sequential_load(spark, data_dir, query, dataset):
    assert_same_rows(
        query(spark, data_dir), plain.table_rows(plain.uploads(data_dir), dataset)
    )


def test_concurrent_file_loads(spark, data_dir):
    files = [
        upload
        for upload in plain.get_notified_uploads(data_dir)
        if upload.outcome != "outside_raw"
    ]
    tables = [plain.load(files, dataset) for dataset in plain.PRIMARY_KEYS]
    current_counts = Counter(
        row["file_id"] for table in tables for row in table.values()
    )
    expected = [
        (
            f"{file.file_id}#1",
            file.file_id,
            file.dataset,
            file.outcome,
            *file.counts,
            current_counts[file.file_id],
        )
        for file in files
    ]
    assert_same_rows(ingestion.concurrent_file_loads(spark, data_dir), expected)


def test_ingest_uploads_without_events(spark, data_dir):
    notified_uploads = plain.get_notified_uploads(data_dir)
    upsert_counts = Counter()
    expected = []
    for dataset in plain.PRIMARY_KEYS:
        existing_rows = plain.load(notified_uploads, dataset)
        for key, row in plain.load(plain.uploads(data_dir), dataset).items():
            upsert_counts[row["file_id"], key in existing_rows] += 1
    for upload in set(plain.uploads(data_dir)) - set(notified_uploads):
        _, accepted, rejected, _ = counts = upload.counts
        if upload.outcome == "loaded":
            inserted = upsert_counts[upload.file_id, False]
            updated = upsert_counts[upload.file_id, True]
            counts = (inserted, updated, accepted - inserted - updated, rejected)
        if upload.outcome != "outside_raw":
            file_info = (
                upload.file_id,
                upload.bucket,
                upload.object_key,
                upload.dataset,
            )
            expected.append((*file_info, upload.outcome, *counts, upload.destination))
    assert_same_rows(ingestion.ingest_uploads_without_events(spark, data_dir), expected)


def test_retry_failed_files(spark, data_dir):
    files = [
        upload
        for upload in plain.uploads(data_dir)
        if upload.outcome in ("loaded", "failed")
    ]
    repaired_at = (
        files[len(files) * 2 // 3].uploaded_at if files else april_timestamp(0)
    )
    expected = []
    for upload in files:
        final_status = "succeeded" if upload.intact else "failed"
        fault_statuses = (
            {"orders": "failed", "products": "unarchived"} if upload.intact else {}
        )
        is_before_repair = upload.uploaded_at < repaired_at
        statuses = (
            (
                fault_statuses.get(upload.dataset, final_status)
                if is_before_repair
                else None
            ),
            final_status,
        )
        counts = (upload.counts[2] or 0, int(upload.intact))
        expected.append(
            (upload.file_id, upload.dataset, *statuses, *counts, upload.destination)
        )
    assert_same_rows(drills.retry_failed_files(spark, data_dir, repaired_at), expected)


def test_watch_store_events(spark, data_dir):
    latest_uploads = {
        (upload.bucket, upload.object_key): upload for upload in plain.uploads(data_dir)
    }
    events = {event.event_id: event for event in plain.events(data_dir)}
    event_ids = pq.read_table(f"{data_dir}/arrival_events.parquet")[
        "event_id"
    ].to_pylist()
    event_counts = Counter(
        (events[event_id].bucket, events[event_id].object_key) for event_id in event_ids
    )
    expected = []
    for location, event_count in event_counts.items():
        upload, notification = latest_uploads.get(location), (0, None, None, None)
        if upload and upload.outcome == "failed":
            notification = (1, "failed", None, None)
        if upload and upload.outcome == "loaded":
            message = (
                f"Successfully processed file: s3://{upload.bucket}/{upload.object_key}"
            )
            notification = (1, "succeeded", upload.destination, message)
        verdict = plain.Event(None, None, *location, upload).verdict
        expected.append(
            (*location, verdict, STATUS_CODES.get(verdict), event_count, *notification)
        )
    assert_same_rows(streams.watch_store_events(spark, data_dir), expected)


def test_ingest_landing_zone(spark, data_dir):
    expected = [
        (
            upload.file_id,
            upload.dataset,
            upload.outcome,
            *upload.counts,
            upload.destination,
        )
        for upload in plain.uploads(data_dir)
    ]
    assert_same_rows(ingestion.ingest_landing_zone(spark, data_dir), expected)


def test_resume_ingest_after_crash(spark, data_dir):
    expected = []
    for dataset in plain.PRIMARY_KEYS:
        files = [
            upload for upload in plain.uploads(data_dir) if upload.dataset == dataset
        ]
        outcomes = Counter(upload.outcome for upload in files)
        row_counts = (
            len(plain.load(files, dataset)),
            sum(upload.counts[2] or 0 for upload in files),
        )
        quarantined = outcomes["invalid_schema"] + outcomes["processing_error"]
        expected.append(
            (dataset, *row_counts, outcomes["loaded"], outcomes["failed"], quarantined)
        )
    assert_same_rows(ingestion.resume_ingest_after_crash(spark, data_dir), expected)


def test_dispatch_arrivals(spark, data_dir):
    loaded_keys, expected = defaultdict(set), {}
    for event in plain.events(data_dir):
        upload = event.upload
        if (
            not upload
            or upload.outcome not in ("loaded", "failed")
            or upload in expected
        ):
            continue
        uri = f"s3://{upload.bucket}/{upload.object_key}"
        status_fields = ("failed", None, None, None, None)
        if upload.intact:
            loaded_keys[upload.dataset] |= set(upload.keys) - {None}
            row_counts = (
                len(loaded_keys["products"]),
                len(loaded_keys[upload.dataset]),
            )
            message = f"Successfully processed file: {uri}"
            status_fields = ("succeeded", upload.destination, *row_counts, message)
        expected[upload] = (
            upload.file_id,
            event.event_id,
            upload.dataset,
            uri,
            *status_fields,
        )

    notifications_df = ingestion.dispatch_arrivals(spark, data_dir)

    assert_same_rows(notifications_df.drop("error"), expected.values())
    for notification in notifications_df.collect():
        assert (notification.error is None) == (notification.status == "succeeded")
        if notification.error:
            error = json.loads(notification.error)
            assert (
                error["cause"]
                and notification.input_uri == f"s3://{error['bucket']}/{error['key']}"
            )


def test_stream_ingest_arrivals(spark, data_dir):
    expected = [
        (dataset, key, row["file_id"], row["row_no"], row.get("date"))
        for dataset in plain.PRIMARY_KEYS
        for key, row in plain.load(
            plain.get_notified_uploads(data_dir), dataset
        ).items()
    ]
    assert_same_rows(streams.stream_ingest_arrivals(spark, data_dir), expected)


def test_landing_to_department_report(spark, data_dir):
    products, orders, items = [
        plain.load(plain.uploads(data_dir), name) for name in plain.PRIMARY_KEYS
    ]
    groups = defaultdict(list)
    for item in items.values():
        if order := orders.get(item["order_id"]):
            department = products.get(item["product_id"], {}).get("department")
            groups[order["date"], department].append(order)
    expected = [
        (
            *group_key,
            len(group_rows),
            len({order["order_id"] for order in group_rows}),
            len({order["user_id"] for order in group_rows} - {None}),
        )
        for group_key, group_rows in groups.items()
    ]
    assert_same_rows(ingestion.landing_to_department_report(spark, data_dir), expected)
