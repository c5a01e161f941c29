"""Tests for table upserts: partition and file rewrites, crash recovery and concurrency."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from loadbay import folders
from loadbay.datasets import ORDERS, PRODUCTS
from loadbay.operators.cleaning import build_current_snapshot
from loadbay.operators.merging import SchemaMismatchError
from loadbay.plans import upserts
from loadbay.plans.upserts import create_or_upsert, merge_compatible_batches
from loadbay.session import run_concurrently
from loadbay.sources import tables
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.files import read_files_recursively
from tests.support.rows import (
    april_date,
    create_raw_orders_df,
    create_jvm_df,
    create_orders_df,
    summary,
)
from tests.support.shuffles import measure_shuffle_bytes


@pytest.fixture
def merge(lake):
    return lambda batch_df: create_or_upsert(batch_df, ORDERS, lake.processed)


@pytest.fixture
def table(spark, lake):
    return lambda: summary(tables.read_table(spark, ORDERS, lake.processed))


def create_upsert_batch(spark, file_id, *rows):
    return build_current_snapshot(create_raw_orders_df(spark, file_id, *rows), ORDERS)


def test_upsert_rewrites_only_affected_partitions(spark, lake, merge, table):
    assert (
        merge(
            create_orders_df(
                spark, ("a", 1.0, 1), ("b", 2.0, 2), ("c", 3.0, 2), ("d", 4.0, 4)
            )
        )
        is None
    )
    untouched_files = read_files_recursively(f"{lake.processed}/orders/date=2025-04-04")

    rewritten_partitions = merge(create_orders_df(spark, ("a", None, 3), ("b", 5.0, 2)))

    assert rewritten_partitions == {"2025-04-01", "2025-04-02", "2025-04-03"}
    assert table() == [("a", None, 3), ("b", 5.0, 2), ("c", 3.0, 2), ("d", 4.0, 4)]
    assert (
        untouched_files
        and read_files_recursively(f"{lake.processed}/orders/date=2025-04-04")
        == untouched_files
    )
    assert not read_files_recursively(f"{lake.processed}/_staging")


def test_inserts_append_and_updates_rewrite_only_affected_files(
    spark, lake, merge, table
):
    def read_data_files():
        return set(
            read_files_recursively(f"{lake.processed}/orders", "*.parquet").items()
        )

    merge(create_orders_df(spark, ("a", 1.0, 1), ("b", 2.0, 1)))
    first_batch_files = read_data_files()
    merge(create_orders_df(spark, ("c", 3.0, 1), ("d", 4.0, 1)))
    second_batch_files = read_data_files() - first_batch_files
    assert first_batch_files < read_data_files()

    merge(create_orders_df(spark, ("c", 5.0, 1)))

    assert (
        first_batch_files < read_data_files()
        and not second_batch_files & read_data_files()
    )
    assert table() == [("a", 1.0, 1), ("b", 2.0, 1), ("c", 5.0, 1), ("d", 4.0, 1)]


def test_file_rewrite_does_not_shuffle_unchanged_rows(spark, merge, table):
    existing_rows = [(str(n), 1.0, 1) for n in range(20_000)]
    merge(create_upsert_batch(spark, 1, *existing_rows))
    assert measure_shuffle_bytes(
        spark, lambda: merge(create_upsert_batch(spark, 2, ("0", 2.0, 2)))
    ) < len(existing_rows)
    assert table() == sorted([("0", 2.0, 2), *existing_rows[1:]])


@pytest.mark.parametrize("max_bytes", [2**20, 0], ids=["by position", "by key"])
def test_mixed_batch_keeps_latest_record_per_key(
    spark, merge, table, monkeypatch, max_bytes
):
    monkeypatch.setattr(upserts, "MAX_LOCATED_BYTES", max_bytes)
    older_rows = [(str(n), 1.0, 3) for n in range(0, 21_000, 3)]
    existing_rows = [(str(n), 2.0, n % 2 or None) for n in range(20_000)]
    newer_rows = [(str(n), None, 1) for n in range(1, 21_000, 3)]

    merge(create_upsert_batch(spark, 2, *existing_rows))
    merge(
        create_upsert_batch(spark, 1, *older_rows).union(
            create_upsert_batch(spark, 3, *newer_rows)
        )
    )

    assert table() == sorted(
        {row[0]: row for row in older_rows + existing_rows + newer_rows}.values()
    )


def test_batch_is_computed_once(spark, merge):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    merge(create_orders_df(spark, ("a", 1.0, 1)))
    merge(
        create_orders_df(spark, ("a", 2.0, 1), ("b", 2.0, 2)).mapInArrow(
            count_rows, ORDERS.schema
        )
    )
    assert row_counter.value == 2


def test_skips_batches_with_incompatible_schema(spark, lake):
    batch_df = create_orders_df(spark, ("a", 1.0, 1))
    batches = {
        "short": batch_df.drop("date"),
        "reordered": batch_df.select(batch_df.columns[::-1]),
    }
    report_df = merge_compatible_batches(spark, batches, ORDERS, lake.processed)
    assert_same_rows(
        report_df, [("short", False, "date", 0), ("reordered", True, None, 1)]
    )


def test_row_can_move_into_and_out_of_null_partition(spark, lake, merge, table):
    for day, partition in (
        (1, "2025-04-01"),
        (None, tables.NULL_PARTITION),
        (1, "2025-04-01"),
    ):
        merge(create_orders_df(spark, ("a", 1.0, day)))
        assert table() == [("a", 1.0, day)]
        assert tables.stored_partitions(spark, ORDERS, lake.processed) == {partition}


def test_duplicate_stale_and_empty_batches_are_no_ops(spark, lake, merge, table):
    merge(create_orders_df(spark, ("a", 0.0, 1)))
    merge(create_upsert_batch(spark, 2, ("a", 2.0, 2)))
    files_before = read_files_recursively(lake.processed)

    assert merge(create_upsert_batch(spark, 2, ("a", 2.0, 2))) == set()
    assert merge(create_upsert_batch(spark, 1, ("a", 1.0, 3))) == set()
    assert merge(create_orders_df(spark)) == set()
    assert read_files_recursively(lake.processed) == files_before
    assert table() == [("a", 2.0, 2)]


def test_schema_mismatch_leaves_table_unchanged(spark, lake, merge):
    merge(create_orders_df(spark, ("a", 1.0, 1)))
    files_before = read_files_recursively(lake.processed)
    with pytest.raises(SchemaMismatchError):
        merge(create_orders_df(spark, ("a", 2.0, 1)).drop("user_id"))
    assert read_files_recursively(lake.processed) == files_before


def test_next_upsert_completes_interrupted_commit(spark, merge, table, monkeypatch):
    original_move_all = folders.move_all

    def move_then_crash(*args):
        original_move_all(*args)
        raise KeyboardInterrupt

    merge(create_orders_df(spark, ("a", 1.0, 1), ("bystander", 2.0, 1)))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(folders, "move_all", move_then_crash)
        merge(create_orders_df(spark, ("a", 3.0, 2)))
    assert table() == []

    merge(create_orders_df(spark, ("c", 4.0, 2)))
    merge(create_orders_df(spark, ("d", 5.0, 3)))
    assert table() == [
        ("a", 3.0, 2),
        ("bystander", 2.0, 1),
        ("c", 4.0, 2),
        ("d", 5.0, 3),
    ]


def test_concurrent_upserts_do_not_lose_rows(spark, merge, table):
    batches = [
        create_upsert_batch(spark, n, (f"own {n}", 1.0, 1), ("shared", 1.0, n))
        for n in (1, 2, 3)
    ]
    run_concurrently(spark, *[partial(merge, batch_df) for batch_df in batches])
    assert table() == [*[(f"own {n}", 1.0, 1) for n in (1, 2, 3)], ("shared", 1.0, 3)]


def test_unpartitioned_table_is_treated_as_single_partition(spark, lake):
    for rows in (
        [("7", "1", "Tea", "cup"), ("8", "1", "Tea", "pot")],
        [("7", None, None, None)],
    ):
        rewritten_partitions = create_or_upsert(
            create_jvm_df(spark, rows, PRODUCTS.schema), PRODUCTS, lake.processed
        )
    assert rewritten_partitions == {tables.WHOLE_TABLE}
    products_df = tables.read_table(spark, PRODUCTS, lake.processed)
    assert_same_rows(products_df, [("7", None, None, None), ("8", "1", "Tea", "pot")])


@pytest.mark.parametrize("by_name", [False, True])
def test_date_filters_use_partition_pruning(spark, lake, merge, by_name):
    merge(create_orders_df(spark, ("a", 1.0, 1), ("b", 2.0, 2)))
    predicate = (
        tables.partition_filter("date", ["2025-04-02"])
        if by_name
        else F.col("date") > april_date(1)
    )
    filtered_df = tables.read_table(spark, ORDERS, lake.processed).filter(predicate)
    assert summary(filtered_df) == [("b", 2.0, 2)]
    assert "PartitionFilters: []" not in get_physical_plan(
        filtered_df
    ) and "DataFilters: []" in get_physical_plan(filtered_df)
