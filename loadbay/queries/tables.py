"""Queries that write, upsert into, register and read curated tables."""

import math
from collections.abc import Sequence
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.datasets import DATASETS, ORDER_ITEMS, ORDERS, PRODUCTS, Dataset
from loadbay.functions.times import to_utc_date
from loadbay.lake import Lake
from loadbay.operators.merging import preview_upsert
from loadbay.plans.answers import run_and_export_query
from loadbay.plans.ingest import check_tables
from loadbay.plans.loads import Loader
from loadbay.plans.maintenance import (
    TARGET_FILE_BYTES,
    compact_table,
    list_table_files,
    roll_back,
)
from loadbay.plans.upserts import create_or_upsert
from loadbay.queries.workspace import create_lake
from loadbay.reports.sales import order_lines
from loadbay.scratch import truncate_lineage, materialize
from loadbay.session import parallelism, run_concurrently
from loadbay.sources import catalog
from loadbay.sources.extracts import read_current, read_delivered, read_stored
from loadbay.sources.tables import (
    partition_name,
    read_table,
    replace_table,
    to_storage_schema,
    table_path,
    write_files,
    write_partitioned,
)

BACKFILL_BOUNDARIES = (
    datetime(2025, 4, 21, tzinfo=timezone.utc),
    datetime(2025, 5, 5, tzinfo=timezone.utc),
)

PRODUCT_SALES_SQL = """
    SELECT product_id, product_name, department,
           coalesce(item_count, 0) AS item_count,
           coalesce(order_count, 0) AS order_count
    FROM "{database}"."products"
    LEFT JOIN (
        SELECT product_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count
        FROM "{database}"."order_items"
        GROUP BY product_id
    ) AS sales USING (product_id)
"""

REPEAT_PURCHASES_BY_DEPARTMENT_SQL = """
    SELECT products.department,
           count(*) AS item_count,
           count(*) FILTER (WHERE order_items.reordered = 1) AS repeat_items,
           count(DISTINCT orders.user_id) AS buyer_count
    FROM "order_items"
    JOIN "orders" ON orders.order_id = order_items.order_id
    JOIN "products" ON products.product_id = order_items.product_id
    WHERE products.department <> ''
    GROUP BY products.department
"""


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered products into the stored table, and return it."""
    return _upsert_deliveries(spark, data_dir, PRODUCTS)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered orders into the stored date-partitioned table, and return it."""
    return _upsert_deliveries(spark, data_dir, ORDERS)


def _upsert_deliveries(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    lake = _create_seeded_lake(spark, data_dir, dataset)
    create_or_upsert(read_current(spark, data_dir, dataset), dataset, lake.processed)
    return read_table(spark, dataset, lake.processed)


def _create_seeded_lake(spark: SparkSession, data_dir: str, dataset: Dataset) -> Lake:
    lake = create_lake(spark)
    replace_table(read_stored(spark, data_dir, dataset), dataset, lake.processed)
    return lake


def backfill_order_items(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime] = BACKFILL_BOUNDARIES
) -> DataFrame:
    """Backfill the items table from all deliveries, in batches split by arrival time at `cuts`."""
    lake = create_lake(spark)
    loader = Loader(spark, ORDER_ITEMS, lake.processed, lake.rejected)
    remaining = read_delivered(spark, data_dir, ORDER_ITEMS)
    for boundary in cuts:
        loader.load_rows(remaining.filter(F.col("arrived_at") < boundary))
        remaining = remaining.filter(F.col("arrived_at") >= boundary)
    loader.load_rows(remaining)
    return read_table(spark, ORDER_ITEMS, lake.processed)


def upsert_partition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how upserting the delivered orders would change each date partition."""
    return preview_upsert(
        read_stored(spark, data_dir, ORDERS),
        read_current(spark, data_dir, ORDERS),
        ORDERS,
    )


def sync_catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders table's catalog partitions and row counts before and after an upsert."""
    lake = _create_seeded_lake(spark, data_dir, ORDERS)

    def sync_and_list_partitions(stage: str) -> DataFrame:
        catalog.register_tables(spark, lake, [ORDERS])
        counts = catalog.partition_row_counts(spark, lake, ORDERS)
        return counts.select(F.lit(stage).alias("stage"), "*")

    before_upsert = truncate_lineage(sync_and_list_partitions("before"))
    create_or_upsert(read_current(spark, data_dir, ORDERS), ORDERS, lake.processed)
    return before_upsert.unionByName(sync_and_list_partitions("after"))


def compact_order_items(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Simulate the file layout of daily item loads, compact it and return per-partition stats."""
    lake = create_lake(spark)
    _write_by_arrival_day(
        materialize(read_current(spark, data_dir, ORDER_ITEMS)), ORDER_ITEMS, lake
    )
    catalog.register_tables(spark, lake, [ORDER_ITEMS])
    compaction_stats = compact_table(spark, ORDER_ITEMS, lake.processed, target_bytes)
    catalog.register_tables(spark, lake, [ORDER_ITEMS])

    partition = partition_name(ORDER_ITEMS)
    rows_by_partition = spark.table(catalog.table_name(lake, ORDER_ITEMS)).groupBy(
        partition
    )
    files_by_partition = list_table_files(spark, ORDER_ITEMS, lake.processed).groupBy(
        "partition"
    )
    return (
        read_table(spark, ORDER_ITEMS, lake.processed, lineage=True)
        .groupBy(partition, "date")
        .agg(F.count_distinct(to_utc_date(F.col("arrived_at"))).alias("arrival_days"))
        .join(rows_by_partition.agg(F.count("*").alias("row_count")), "partition")
        .join(compaction_stats.drop("rewritten"), "partition")
        .join(files_by_partition.agg(F.count("*").alias("files_after")), "partition")
        .join(compaction_stats.select("partition", "rewritten"), "partition")
        .drop("partition")
    )


def _write_by_arrival_day(rows: DataFrame, dataset: Dataset, lake: Lake) -> None:
    """Write a table using separate tasks per arrival day, so no file mixes arrival days."""
    arrival_day = to_utc_date(F.col("arrived_at"))
    days = [row[0] for row in rows.select(arrival_day).distinct().collect()] or [None]
    tasks_per_day = math.ceil(parallelism(rows.sparkSession) / len(days))
    task_offset = (
        F.array_position(F.lit(days).cast("array<date>"), arrival_day) - 1
    ) * tasks_per_day
    task_id = (task_offset + F.pmod(F.hash(dataset.key), F.lit(tasks_per_day))).cast(
        "int"
    )
    repartitioned = to_storage_schema(rows, dataset).repartitionById(
        len(days) * tasks_per_day, task_id
    )
    write_files(
        repartitioned, dataset, table_path(dataset, lake.processed), rebalance=False
    )


def roll_back_order_loads(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 4, 7, tzinfo=timezone.utc),
    end: datetime = datetime(2025, 4, 10, tzinfo=timezone.utc),
) -> DataFrame:
    """Load all orders, roll back a time range of deliveries and report the effect on each order."""
    lake = _create_seeded_lake(spark, data_dir, ORDERS)
    loader = Loader(spark, ORDERS, lake.processed, lake.rejected)
    loader.adopt_table()
    loader.load_rows(read_delivered(spark, data_dir, ORDERS))

    def read_with_lineage(lineage_column: str) -> DataFrame:
        orders = read_table(spark, ORDERS, lake.processed, lineage=True)
        return orders.withColumn(lineage_column, F.struct("file_id", "row_no"))

    before_rollback = materialize(read_with_lineage("old").select("order_id", "old"))
    roll_back(loader, start, end)
    action = F.when(F.isnull("new"), "removed").when(
        F.col("new") == F.col("old"), "kept"
    )
    return before_rollback.join(read_with_lineage("new"), "order_id", "left").select(
        "order_id", action.otherwise("reverted").alias("action"), *ORDERS.value_columns
    )


def read_orders_by_date(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 24),
    last: date = date(2025, 3, 30),
) -> DataFrame:
    """Write the orders partitioned by date, then read a date range using partition pruning."""
    lake = _create_seeded_lake(spark, data_dir, ORDERS)
    return read_table(spark, ORDERS, lake.processed).filter(
        F.col("date").between(first, last)
    )


def order_lines_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a date-partitioned, denormalized table of items, orders and products."""
    lines = order_lines(
        read_current(spark, data_dir, ORDER_ITEMS),
        read_current(spark, data_dir, ORDERS),
        read_current(spark, data_dir, PRODUCTS),
    )
    path = f"{create_lake(spark).processed}/order_lines"
    write_partitioned(lines, path, "date")
    return spark.read.schema(lines.schema).parquet(path)


def post_load_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register the three tables, count their rows with SQL and save the counts."""
    return check_tables(spark, _create_curated_lake(spark, data_dir, DATASETS))


def export_product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query sales counts per product with SQL, export them as CSV and read them back."""
    lake = _create_curated_lake(spark, data_dir, [PRODUCTS, ORDER_ITEMS])
    return run_and_export_query(
        spark, lake, PRODUCT_SALES_SQL.format(database=lake.database), "product_sales"
    )


def run_analyst_sql(
    spark: SparkSession, data_dir: str, text: str = REPEAT_PURCHASES_BY_DEPARTMENT_SQL
) -> DataFrame:
    """Run ad hoc SQL on `products`, `orders` and `order_items`, and export the result as CSV."""
    lake = _create_curated_lake(spark, data_dir, DATASETS)
    return run_and_export_query(spark, lake, text, "answer")


def _create_curated_lake(
    spark: SparkSession, data_dir: str, datasets: Sequence[Dataset]
) -> Lake:
    lake = create_lake(spark)
    writes = [
        partial(
            replace_table,
            read_current(spark, data_dir, dataset),
            dataset,
            lake.processed,
        )
        for dataset in datasets
    ]
    run_concurrently(spark, *writes)
    return lake
