"""Test table registration, ad hoc SQL queries and result exports."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from loadbay import folders
from loadbay.datasets import ORDERS
from loadbay.plans.answers import run_and_export_query as ask
from loadbay.plans.upserts import create_or_upsert
from loadbay.sources import catalog
from tests.support.compare import assert_same_rows
from tests.support.rows import (
    april_date,
    create_jvm_df,
    april_timestamp,
    create_orders_df,
)


def test_unloaded_tables_have_zero_row_counts(spark, lake):
    for _ in range(2):
        catalog.register_tables(spark, lake)
    expected = [("products", 0), ("orders", 0), ("order_items", 0)]
    assert_same_rows(catalog.record_counts(spark, lake), expected)
    assert (
        create_or_upsert(create_orders_df(spark, ("a", 1.0, 1)), ORDERS, lake.processed)
        is None
    )


def test_catalog_tracks_dropped_and_recreated_partitions(spark, lake):
    for day in (None, 1, None):
        create_or_upsert(
            create_orders_df(spark, ("a", 1.0, day), ("b", 1.0, 2)),
            ORDERS,
            lake.processed,
        )
        catalog.register_tables(spark, lake, [ORDERS])
        counts_df = catalog.partition_row_counts(spark, lake, ORDERS)
        assert_same_rows(counts_df, [(april_date(day), 1), (april_date(2), 1)])


def test_run_sql_accepts_standard_sql_and_restores_session_state(spark, lake):
    orders_df = create_orders_df(spark, ("a", 1.0, 1)).withColumn(
        "order_timestamp", F.lit(april_timestamp(23))
    )
    create_or_upsert(orders_df, ORDERS, lake.processed)
    catalog.register_tables(spark, lake)
    original_state = spark.catalog.currentDatabase(), spark.conf.getAll

    query = f"""SELECT "order_id", hour(a.order_timestamp), TIMESTAMP '2025-04-01 08:00:00'
               FROM "{lake.database}"."orders" AS a JOIN orders USING (order_id)"""
    spark.range(1).createTempView("orders")
    result_df = catalog.run_sql(spark, query, lake.database)
    spark.catalog.dropTempView("orders")

    assert_same_rows(result_df, [("a", 23, datetime(2025, 4, 1, 8))])
    assert (spark.catalog.currentDatabase(), spark.conf.getAll) == original_state


def test_export_round_trip_preserves_values(spark, tmp_path):
    texts = [
        " pad ",
        'a "b", c',
        "a\\",
        "x\ny",
        "x\r\ny",
        "x\ry",
        "#1",
        "NULL",
        "name",
        "注文",
        None,
    ]
    result_df = create_jvm_df(
        spark,
        [(text, april_timestamp(0.1234567)) for text in texts],
        "name string, at timestamp",
    )
    assert_same_rows(
        catalog.export_result(result_df, str(tmp_path / "answer")), result_df
    )


def test_export_handles_duplicate_columns_nested_types_and_null_rows(spark, tmp_path):
    result_df = spark.sql(
        "SELECT 1 AS n, 2 AS N, array('a', 'b') AS list, named_struct('x', 1) AS s"
    )
    exported_df = catalog.export_result(result_df, str(tmp_path / "nested"))
    assert exported_df.columns == ["n", "N_2", "list", "s"]
    assert_same_rows(exported_df, [(1, 2, '["a","b"]', '{"x":1}')])

    single_column_df = create_jvm_df(spark, [(None,), (7,), (None,)], "n int")
    assert_same_rows(
        catalog.export_result(single_column_df, str(tmp_path / "nulls")),
        single_column_df,
    )


def test_export_serializes_unsupported_csv_types_as_strings(spark, lake):
    query = "SELECT NULL AS note, X'FF00' AS bytes, INTERVAL 2 DAYS AS span, parse_json('[1]') AS v;"
    assert_same_rows(
        ask(spark, lake, query, "odd"), [(None, "FF00", "INTERVAL '2' DAY", "[1]")]
    )


def test_register_tables_rejects_database_used_by_another_lake(spark, lake, tmp_path):
    lake = replace(lake, root=str(tmp_path / "first läke"))
    create_or_upsert(create_orders_df(spark, ("a", 1.0, 1)), ORDERS, lake.processed)
    catalog.register_tables(spark, lake)
    with pytest.raises(ValueError, match="use another database"):
        catalog.register_tables(spark, replace(lake, root=str(tmp_path / "second")))
    assert spark.table(catalog.table_name(lake, ORDERS)).count() == 1


def test_write_statements_are_rejected(spark, lake):
    create_or_upsert(create_orders_df(spark, ("a", 1.0, 1)), ORDERS, lake.processed)
    for statement in (
        "INSERT INTO orders SELECT * FROM orders",
        "WITH copy AS (SELECT * FROM orders) INSERT INTO orders SELECT * FROM copy",
        "FROM orders INSERT INTO orders SELECT *",
        "SELECT 1); DROP TABLE orders; (SELECT 1",
        "DROP TABLE orders",
    ):
        with pytest.raises(ValueError, match="only a single, well-formed query"):
            ask(spark, lake, statement, "refused")
    count_query = (
        "WITH copy AS (SELECT * FROM orders) SELECT count(*) FROM copy -- all of them"
    )
    assert_same_rows(ask(spark, lake, count_query, "count"), [(1,)])


def test_query_succeeds_when_concurrent_merge_removes_input_files(
    spark, lake, monkeypatch
):
    create_or_upsert(
        create_orders_df(spark, ("a", 1.0, 1), ("b", 2.0, 1)), ORDERS, lake.processed
    )
    run_query = catalog.run_query
    pending_updates = [create_orders_df(spark, ("a", 5.0, 2))]

    def plan_then_merge(session, query):
        result_df = run_query(session, query)
        if pending_updates:
            create_or_upsert(pending_updates.pop(), ORDERS, lake.processed)
        return result_df

    monkeypatch.setattr(catalog, "run_query", plan_then_merge)
    assert_same_rows(
        ask(spark, lake, "SELECT sum(total_amount) FROM orders", "sum"), [(7.0,)]
    )
    assert folders.list_dir(spark, lake.results) == ["sum"]
