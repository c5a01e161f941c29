"""Tests that the sales rollup limits the number of line items per task."""

import re

import pytest

from loadbay import session
from loadbay.reports.departments import sales_rollup
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.rows import april_date, create_jvm_df


@pytest.mark.parametrize("lines_per_core", [200, 400])
def test_shuffle_partitions_scale_with_row_count(spark, monkeypatch, lines_per_core):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    row_count = lines_per_core * session.core_count(spark)
    rows = [
        (str(i // 4), str(i % 7), "cup", april_date(1 + i % 2))
        for i in range(row_count)
    ]
    items_df = create_jvm_df(
        spark, rows, "order_id string, user_id string, product_id string, date date"
    )
    products_df = create_jvm_df(
        spark, [("cup", "Tea")], "product_id string, department string"
    )

    rollup_df = sales_rollup(items_df, products_df)

    daily_rows = [("day", "Tea", april_date(day), row_count // 2) for day in (1, 2)]
    total_rows = [
        ("department", "Tea", None, row_count),
        ("total", None, None, row_count),
    ]
    assert_same_rows(
        rollup_df.collect(),
        [(*row, row_count // 4, 7) for row in daily_rows + total_rows],
    )
    partition_counts = re.findall(
        r"hashpartitioning\(kind#\d+, visitor#[^)]* (\d+)\)",
        get_physical_plan(rollup_df),
    )
    assert set(partition_counts) == {str(2 * row_count // 100)}
