"""Tests for the write cost of loading a table incrementally."""

from pathlib import Path

import pyarrow.parquet as pq

from loadbay.datasets import ORDERS
from loadbay.plans.loads import Loader
from loadbay.sources.tables import read_table
from tests.support.rows import create_raw_orders_df, summary
from tests.support.shuffles import measure_shuffle_bytes


def test_incremental_load_preserves_row_order_without_reshuffling(spark, lake):
    loader = Loader(spark, ORDERS, lake.processed, lake.rejected)
    initial_rows = [(str(index), 1.0, 1 + index % 2) for index in range(20_000)]
    updated_rows = [(order_id, 2.0, 3) for order_id, _, _ in initial_rows[:20]]
    loader.load_rows(create_raw_orders_df(spark, 1, *initial_rows))

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: loader.load_rows(create_raw_orders_df(spark, 2, *updated_rows))
    )

    assert summary(read_table(spark, ORDERS, lake.processed)) == sorted(
        updated_rows + initial_rows[20:]
    )
    files = Path(lake.processed).glob("orders/*/*.parquet")
    row_numbers = [pq.ParquetFile(file).read()["row_no"].to_pylist() for file in files]
    assert row_numbers and all(numbers == sorted(numbers) for numbers in row_numbers)
    assert shuffle_bytes < len(initial_rows)
