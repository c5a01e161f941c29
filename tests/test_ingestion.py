"""Test end-to-end loads on the filesystem, checking output after restarts and concurrent runs."""

import json
import threading
from functools import partial
from pathlib import Path

import pytest

from loadbay.datasets import ORDERS, PRODUCTS
from loadbay.plans import loads
from loadbay.session import run_concurrently
from loadbay.sources import catalog, logs
from loadbay.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.files import make_csv_bytes, read_files_recursively, put
from tests.support.rows import events, april_timestamp, build_orders_csv, summary


@pytest.fixture
def bucket(lake) -> Path:
    return Path(lake.store) / "drop"


def read_json_lines(folder: str) -> list[dict]:
    files = read_files_recursively(folder, "*.json").values()
    return [json.loads(line) for content in files for line in content.splitlines()]


def build_products_csv(*keys: str) -> bytes:
    return make_csv_bytes(PRODUCTS.columns, *[(key, 1, "Tea", "cup") for key in keys])


def test_reader_sees_consistent_snapshots_during_concurrent_loads(
    spark, lake, tmp_path
):
    days = (1, 2, 3)
    files = [
        put(
            tmp_path,
            f"{n}.csv",
            build_orders_csv((f"own {n}", 1.0, n), ("shared", 1.0, n)),
            april_timestamp(n),
        )
        for n in days
    ]
    zones = (lake.processed, lake.rejected)
    load_jobs = [partial(loads.load_orders, spark, str(file), *zones) for file in files]
    reader = loads.Loader(spark, ORDERS, *zones)
    done = threading.Event()
    snapshots = []

    def run_loads():
        try:
            run_concurrently(spark, *load_jobs)
        finally:
            done.set()

    def poll_snapshots():
        while not done.wait(0.1):
            snapshots.append(summary(reader.snapshot()))

    run_concurrently(spark, run_loads, poll_snapshots)

    expected = [*[(f"own {n}", 1.0, n) for n in days], ("shared", 1.0, 3)]
    assert (
        summary(read_table(spark, ORDERS, lake.processed))
        == expected
        == summary(reader.snapshot())
    )
    for *per_file_rows, shared_row in filter(None, snapshots):
        assert shared_row == ("shared", 1.0, per_file_rows[-1][2])


def test_failed_merge_is_logged_and_recovered_by_next_run(
    spark, lake, tmp_path, monkeypatch
):
    def load(key):
        path = put(tmp_path, f"{key}.csv", build_orders_csv((key, 1.0, 1)))
        return loads.load_orders(spark, str(path), lake.processed, lake.rejected)

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loads, "merge_while_locked", lambda *_: 1 / 0)
        load("a")
    causes = [
        entry["cause"] for entry in read_json_lines(f"{lake.processed}/_loads/orders")
    ]
    assert "merging failed: division by zero" in causes

    assert load("b").first().rows_accepted == 1
    assert summary(read_table(spark, ORDERS, lake.processed)) == [
        ("a", 1.0, 1),
        ("b", 1.0, 1),
    ]


def test_retry_after_failed_merge_does_not_duplicate_rows_or_rejects(
    spark, lake, tmp_path, monkeypatch
):
    path = put(tmp_path, "a.csv", build_orders_csv(("a", 1.0, 1), (None, 2.0, 1)))
    load = partial(loads.load_orders, spark, str(path), lake.processed, lake.rejected)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(loads, "merge_while_locked", lambda *_: 1 / 0)
        load()

    assert_same_rows(load().select("rows_accepted", "rows_rejected"), [(1, 1)])
    assert len(read_json_lines(lake.rejected)) == 1
    assert (
        loads.Loader(spark, ORDERS, lake.processed, lake.rejected).history().count()
        == 2
    )
    assert summary(read_table(spark, ORDERS, lake.processed)) == [("a", 1.0, 1)]


def test_retry_does_not_duplicate_rejects_written_before_crash(
    spark, lake, tmp_path, monkeypatch
):
    input_dir = tmp_path / "delivered"
    put(input_dir, "a.csv", build_orders_csv(("a", 1.0, 1), (None, 2.0, 1)))
    load = partial(
        loads.load_orders, spark, str(input_dir), lake.processed, lake.rejected
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(logs.BatchLog, "mark", lambda *_: 1 / 0)
        load()
    assert len(read_json_lines(lake.rejected)) == 1

    put(input_dir, "b.csv", build_orders_csv(("b", 1.0, 1), (None, 3.0, 1)))
    assert_same_rows(load().select("rows_accepted", "rows_rejected"), [(1, 1), (1, 1)])
    assert sorted(
        reject["total_amount"] for reject in read_json_lines(lake.rejected)
    ) == [2.0, 3.0]
    assert (
        loads.Loader(spark, ORDERS, lake.processed, lake.rejected).history().count()
        == 4
    )
