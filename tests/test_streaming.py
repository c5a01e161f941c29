"""Tests for streaming recovery from a crash between a micro-batch write and its checkpoint commit."""

from functools import partial
from pathlib import Path

import pytest

from loadbay.datasets import ORDERS, PRODUCTS
from loadbay.sources.logs import reject_log
from loadbay.sources.tables import read_table
from loadbay.streaming import rows
from tests.support.compare import assert_same_rows
from tests.support.files import read_files_recursively, put
from tests.support.rows import april_date, create_raw_orders_df, create_jvm_df, summary


@pytest.fixture
def run_every_batch_twice(spark, tmp_path):
    def process_available(start_query, schema, input_dir, checkpoint_dir):
        query = start_query(
            spark.readStream.schema(schema).parquet(input_dir),
            checkpoint=str(checkpoint_dir),
        )
        query.processAllAvailable()
        query.stop()

    def delete_commit(checkpoint_dir, batch_id):
        for file_name in (str(batch_id), f".{batch_id}.crc"):
            Path(checkpoint_dir, "commits", file_name).unlink(missing_ok=True)

    def run_with_replay(start_query, *batches, name="first"):
        input_dir = str(tmp_path / name / "inbox")
        checkpoint_dir = tmp_path / name / "progress"
        for batch_id, batch_df in enumerate(batches):
            batch_df.coalesce(1).write.mode("append").parquet(input_dir)
            process_available(start_query, batch_df.schema, input_dir, checkpoint_dir)
            delete_commit(checkpoint_dir, batch_id)
            process_available(start_query, batch_df.schema, input_dir, checkpoint_dir)

    return run_with_replay


def test_replayed_update_retracts_previous_revenue_once(
    spark, lake, run_every_batch_twice
):
    run_every_batch_twice(
        partial(
            rows.stream_daily_revenue, processed=lake.processed, output=lake.results
        ),
        create_raw_orders_df(spark, 1, ("a", 1.0, 1), ("b", 2.0, 2)),
        create_raw_orders_df(spark, 2, ("a", 4.0, 2), ("c", None, None)),
    )
    expected = [(april_date(2), 2, 6.0), (None, 1, 0.0)]
    assert_same_rows(rows.read_daily_revenue(spark, lake.results), expected)


def test_late_arriving_row_does_not_overwrite_newer_row(
    spark, lake, run_every_batch_twice
):
    run_every_batch_twice(
        partial(rows.stream_upsert, dataset=ORDERS, processed=lake.processed),
        create_raw_orders_df(spark, 2, ("a", 2.0, 2)),
        create_raw_orders_df(spark, 1, ("a", 1.0, 1), ("b", 1.0, 1)),
    )
    assert summary(read_table(spark, ORDERS, lake.processed)) == [
        ("a", 2.0, 2),
        ("b", 1.0, 1),
    ]


def test_file_spanning_multiple_batches_is_logged_once(
    spark, lake, run_every_batch_twice
):
    run_every_batch_twice(
        partial(rows.stream_rejects, dataset=ORDERS, rejected=lake.rejected),
        create_raw_orders_df(spark, 1, (None, 5.0, 1), first_row=5),
        create_raw_orders_df(spark, 1, ("", 1.0, 1), (None, 2.0, 1)),
    )
    rejects_df = reject_log(spark, ORDERS, lake.rejected).read()
    assert_same_rows(
        rejects_df.select("file_id", "row_no", "total_amount"), [(1, 2, 2.0)]
    )


def test_each_product_with_missing_key_is_logged_once(
    spark, lake, run_every_batch_twice
):
    schema = f"file_id long, row_no long, {PRODUCTS.schema.toDDL()}"
    run_every_batch_twice(
        partial(rows.stream_rejects, dataset=PRODUCTS, rejected=lake.rejected),
        *[
            create_jvm_df(spark, [(1, row_no, key, "1", "Tea", "cup")], schema)
            for row_no, key in enumerate([None, "7", ""], 1)
        ],
    )
    rejects_df = reject_log(spark, PRODUCTS, lake.rejected).read()
    assert_same_rows(rejects_df.select("row_no", "product_id"), [(1, None), (3, "")])


def test_stream_with_new_checkpoint_appends_to_reject_log(
    spark, lake, run_every_batch_twice
):
    start_query = partial(rows.stream_rejects, dataset=ORDERS, rejected=lake.rejected)
    run_every_batch_twice(start_query, create_raw_orders_df(spark, 1, (None, 1.0, 1)))
    files_before = read_files_recursively(lake.rejected, "*.json")
    run_every_batch_twice(
        start_query, create_raw_orders_df(spark, 2, (None, 2.0, 1)), name="second"
    )

    assert (
        files_before.items() < read_files_recursively(lake.rejected, "*.json").items()
    )
    rejects_df = reject_log(spark, ORDERS, lake.rejected).read()
    assert_same_rows(rejects_df.select("file_id"), [(1,), (2,)])
