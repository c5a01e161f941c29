"""Test the CLI commands using the shared test SparkSession."""

import json

import pytest

from loadbay import cli
from loadbay.datasets import ORDERS
from loadbay.queries.index import all_queries
from loadbay.sources.tables import read_table
from tests.support.awkward_shop import make_event_payload
from tests.support.compare import assert_same_rows
from tests.support.files import read_files_recursively, put
from tests.support.rows import april_timestamp, build_orders_csv, summary


@pytest.fixture
def run(spark, lake, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)

    def run_command(*args, in_lake=True) -> str:
        lake_args = [
            "--root",
            lake.root,
            "--store",
            lake.store,
            "--database",
            lake.database,
        ]
        cli.main([*map(str, args), *(lake_args if in_lake else [])])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def delivery(lake, tmp_path):
    """Write one pending orders file and its arrival event, and return the events directory."""
    put(
        lake.store,
        "drop/raw/orders/a.csv",
        build_orders_csv(("a", 2.5, 1)),
        april_timestamp(0),
    )
    payload = make_event_payload("drop", "raw/orders/a.csv")
    event = {
        "event_id": 1,
        "event_time": april_timestamp(1).isoformat(),
        "payload": payload,
    }
    return put(tmp_path, "events/1.json", json.dumps(event).encode()).parent


def assert_loaded(spark, lake) -> None:
    assert summary(read_table(spark, ORDERS, lake.processed)) == [("a", 2.5, 1)]


def test_load(spark, lake, run, delivery):
    zone_args = ["--processed", lake.processed, "--rejected", lake.rejected]
    assert "rows_accepted" in run(
        "load", "orders", "--input", lake.store, *zone_args, in_lake=False
    )
    assert_loaded(spark, lake)


def test_ingest_then_sql(lake, run, delivery):
    assert "loaded" in run("ingest", "--bucket", "drop")
    assert "2.5" in run(
        "sql", 'SELECT sum(total_amount) AS takings FROM "orders"', "--name", "sum"
    )
    assert list(read_files_recursively(f"{lake.results}/sum", "*.csv").values()) == [
        b"takings\n2.5\n"
    ]


def test_sql_as_of_timestamp(lake, run, delivery):
    put(
        lake.store,
        "drop/raw/orders/correction.csv",
        build_orders_csv(("a", 7.5, 1)),
        april_timestamp(24),
    )
    run("ingest")
    query = "SELECT total_amount FROM orders"
    assert "2.5" in run("sql", query, "--as-of", "2025-04-01T23:59")
    assert "7.5" in run("sql", query, "--as-of", "2025-04-02")


def test_rollback_then_compact(spark, lake, run, delivery):
    put(
        lake.store,
        "drop/raw/orders/wrong.csv",
        build_orders_csv(("a", 7.5, 2)),
        april_timestamp(24),
    )
    run("ingest")
    run("rollback", "orders", "--start", "2025-04-02", "--end", "2025-04-03")
    assert "2025-04-01" in run("compact", "orders")
    assert_loaded(spark, lake)


def test_gate_then_dispatch(spark, lake, run, delivery):
    assert "admitted" in run("gate", "--events", delivery)
    assert "succeeded" in run("dispatch")
    assert_loaded(spark, lake)


def test_watch(spark, lake, run, delivery, tmp_path):
    run("watch", "--events", delivery, "--checkpoint", tmp_path / "progress", "--once")
    assert_loaded(spark, lake)
    assert list(read_files_recursively(lake.store)) == [
        "drop/archived/raw/orders/a.csv"
    ]


def test_query(spark, run, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    run(
        "query",
        "daily_revenue",
        "--data",
        awkward_dir,
        "--output",
        output_path,
        in_lake=False,
    )
    assert_same_rows(
        spark.read.parquet(output_path),
        all_queries()["daily_revenue"](spark, awkward_dir),
    )


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())
