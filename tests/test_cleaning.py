"""Test the DataFrame transformations for validation, deduplication and upserts."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loadbay.datasets import ORDERS, PRODUCTS
from loadbay.operators import cleaning
from loadbay.operators.history import get_snapshot_as_of
from loadbay.operators.merging import SchemaMismatchError, enforce_schema, upsert
from loadbay.reports.sales import daily_revenue
from loadbay.session import session_settings
from loadbay.sources.extracts import read_delivered
from tests.support.compare import assert_same_rows, get_physical_plan
from tests.support.rows import (
    create_raw_orders_df,
    create_jvm_df,
    april_timestamp,
    create_orders_df,
    summary,
)

KEY_STRATEGY = st.sampled_from(["", " ", "7", "007", "a", "A"])
TABLE_STRATEGY = st.dictionaries(KEY_STRATEGY, st.none() | st.integers(0, 3))
HYPOTHESIS_SETTINGS = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


@HYPOTHESIS_SETTINGS
@given(stored=TABLE_STRATEGY, batch=TABLE_STRATEGY)
def test_upsert_matches_dict_update_and_is_idempotent(spark, stored, batch):
    target_df, source_df = [
        create_jvm_df(spark, list(table.items()), "k string, v int")
        for table in (stored, batch)
    ]
    merged_df = upsert(target_df, source_df, "k")
    assert_same_rows(merged_df, (stored | batch).items())
    assert_same_rows(upsert(merged_df, source_df, "k"), (stored | batch).items())


@HYPOTHESIS_SETTINGS
@given(keys=st.lists(st.none() | KEY_STRATEGY, min_size=1, max_size=12))
def test_batch_counts_match_accepted_and_rejected_rows(spark, keys):
    raw_df = create_raw_orders_df(spark, 1, *[(key, 1.0, 1) for key in keys])
    counts = cleaning.batch_counts(raw_df, ORDERS).first()
    assert (
        counts.rows_accepted == cleaning.build_current_snapshot(raw_df, ORDERS).count()
    )
    assert counts.rows_rejected == cleaning.get_rejected_rows(raw_df, ORDERS).count()
    assert counts.rows_accepted + counts.rows_rejected + counts.rows_duplicate == len(
        keys
    )


def test_deduplication_keeps_first_row_of_latest_file(spark):
    raw_df = cleaning.union_by_name(
        [
            create_raw_orders_df(spark, 2, ("a", None, None), ("a", 9.0, 9)),
            create_raw_orders_df(
                spark, 1, ("a", 1.0, 1), ("b", 2.0, 2), (None, 3.0, 3)
            ),
        ]
    )
    assert summary(cleaning.build_current_snapshot(raw_df, ORDERS)) == [
        ("a", None, None),
        ("b", 2.0, 2),
    ]


def test_deduplication_applies_group_limit_before_single_shuffle(spark):
    duplicates_df = create_raw_orders_df(spark, 1, *[("a", 1.0, 1)] * 20)
    plan = get_physical_plan(cleaning.build_current_snapshot(duplicates_df, ORDERS))
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_report_prunes_columns_and_pushes_down_filters(spark, awkward_dir):
    snapshot_df = get_snapshot_as_of(
        read_delivered(spark, awkward_dir, ORDERS), ORDERS, april_timestamp(200)
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        _, scan = get_physical_plan(daily_revenue(snapshot_df)).split("FileScan")
    assert "LessThanOrEqual(arrived_at" in scan and "IsNotNull(order_id)" in scan
    assert "order_timestamp" not in scan and "order_num" not in scan


def test_missing_keys_are_reported_per_row_for_products_and_per_file_for_orders(spark):
    keys = [" ", None, None, ""]
    products_df = create_jvm_df(
        spark,
        [(1, row_no, key, None, None, None) for row_no, key in enumerate(keys, 1)],
        f"file_id long, row_no long, {PRODUCTS.schema.toDDL()}",
    )
    assert_same_rows(
        cleaning.get_rejected_rows(products_df, PRODUCTS).select(
            "row_no", "rejection_reason"
        ),
        [(row_no, "product_id is null") for row_no in (2, 3, 4)],
    )
    orders_df = create_raw_orders_df(spark, 1, *[(key, 1.0, 1) for key in keys])
    rejected_df = cleaning.get_rejected_rows(orders_df, ORDERS)
    assert_same_rows(
        rejected_df.select("row_no", "rejection_reason"), [(2, "order_id is null")]
    )


def test_split_rejects_treats_null_condition_as_invalid(spark):
    df = create_jvm_df(spark, [(1,), (0,), (None,)], "n int")
    valid_df, rejected_df = cleaning.split_rejects(df, F.col("n") > 0)
    assert_same_rows(valid_df, [(1,)])
    assert_same_rows(rejected_df, [(0,), (None,)])


def test_apply_schema_matches_columns_by_name(spark):
    raw_schema = "till string, order_id string, total_amount string, order_num string"
    raw_df = create_jvm_df(spark, [("x", "a", "2.5", "7.0")], raw_schema)
    typed_df = cleaning.apply_schema(raw_df, ORDERS.schema)
    assert typed_df.schema == ORDERS.schema
    assert_same_rows(typed_df, [(None, "a", None, None, 2.5, None)])


@pytest.mark.parametrize(
    ("misshape", "column"),
    [
        (lambda df: df.drop("user_id"), "user_id"),
        (
            lambda df: df.withColumn("order_num", F.col("order_num").cast("long")),
            "order_num",
        ),
        (lambda df: df.withColumn("till", F.lit(1)), "till"),
        (lambda df: df.select("*", "date"), "date"),
    ],
)
def test_enforce_schema_raises_on_mismatch(spark, misshape, column):
    with pytest.raises(SchemaMismatchError) as exc_info:
        enforce_schema(misshape(create_orders_df(spark)), ORDERS.schema)
    assert exc_info.value.column == column
