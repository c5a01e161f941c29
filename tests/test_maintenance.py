"""Tests for table compaction and delivery rollback."""

import pytest

from loadbay.datasets import ORDERS
from loadbay.plans.loads import Loader
from loadbay.plans.maintenance import compact_table, roll_back
from loadbay.plans.upserts import create_or_upsert
from loadbay.queries.definitions import with_shared_views
from loadbay.queries.tables import compact_order_items
from loadbay.sources import tables
from tests.support.compare import assert_same_rows
from tests.support.files import read_files_recursively
from tests.support.rows import (
    create_raw_orders_df,
    april_timestamp,
    create_orders_df,
    summary,
)

ORDER_ROWS = [
    ("a", 1.0, 1),
    ("b", 2.0, 1),
    ("c", None, None),
    ("d", 4.0, None),
    ("e", 5.0, 2),
]

ITEMS_BY_DATE_SQL = """
    SELECT date, count(DISTINCT arrived_at::DATE), count(*)
    FROM (SELECT * FROM item_rows WHERE id IS NOT NULL QUALIFY 1 = row_number() OVER (
        PARTITION BY id ORDER BY arrived_at DESC, file_id DESC, row_no))
    GROUP BY date
"""


@pytest.fixture
def files(lake):
    return lambda partition_dir="": read_files_recursively(
        f"{lake.processed}/orders/{partition_dir}", "*.parquet"
    )


@pytest.fixture
def small_files(spark, lake):
    for rows in (ORDER_ROWS[::2], ORDER_ROWS[1::2]):
        create_or_upsert(create_orders_df(spark, *rows), ORDERS, lake.processed)


def test_compaction_rewrites_only_partitions_with_multiple_files(
    spark, lake, small_files, files
):
    untouched_files = files("date=2025-04-02")
    report_df = compact_table(spark, ORDERS, lake.processed).select(
        "files_before", "rewritten"
    )
    assert_same_rows(report_df, [(2, True), (2, True), (1, False)])
    assert len(files()) == 3 and files("date=2025-04-02") == untouched_files
    assert summary(tables.read_table(spark, ORDERS, lake.processed)) == ORDER_ROWS


def test_compaction_keeps_original_files_on_row_mismatch(
    spark, lake, small_files, files, monkeypatch
):
    original_write_files = tables.write_files
    files_before = files()

    def write_nulls_as_zeros(df, *args, **kwargs):
        original_write_files(df.fillna(0), *args, **kwargs)

    monkeypatch.setattr(tables, "write_files", write_nulls_as_zeros)
    with pytest.raises(RuntimeError, match="do not hold the same rows"):
        compact_table(spark, ORDERS, lake.processed)
    assert files() == files_before


def test_compact_order_items(spark, data_dir, duck):
    report = compact_order_items(spark, data_dir).collect()
    expected = duck.sql(with_shared_views(ITEMS_BY_DATE_SQL)).fetchall()
    assert_same_rows([row[:3] for row in report], expected)
    for row in report:
        assert row.files_before >= row.arrival_days and row.files_after == 1
        assert row.rewritten == (row.files_before > 1)


def test_rollbacks_are_cumulative_and_rewrite_only_affected_partitions(
    spark, lake, files
):
    tables.replace_table(
        create_orders_df(spark, ("a", 0.0, 1), ("other", 0.0, 9)),
        ORDERS,
        lake.processed,
    )
    loader = Loader(spark, ORDERS, lake.processed, lake.rejected)
    loader.adopt_table()
    loader.load_rows(create_raw_orders_df(spark, 1, ("a", 1.0, 2), ("b", 1.0, 2)))
    loader.load_rows(create_raw_orders_df(spark, 2, ("a", 2.0, 3)))
    untouched_files = files("date=2025-04-09")

    for start_day, expected in ((1, ("a", 2.0, 3)), (2, ("a", 0.0, 1))):
        roll_back(loader, april_timestamp(start_day), april_timestamp(start_day + 1))
        orders_df = tables.read_table(spark, ORDERS, lake.processed)
        assert (
            summary(orders_df)
            == summary(loader.snapshot())
            == [expected, ("other", 0.0, 9)]
        )

    files_after_rollback = files()
    roll_back(loader, april_timestamp(2), april_timestamp(3))
    assert (
        files() == files_after_rollback and files("date=2025-04-09") == untouched_files
    )
