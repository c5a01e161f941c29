"""Queries for table history: point-in-time snapshots, change feeds and late-arriving data."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.datasets import ORDER_ITEMS, ORDERS, PRODUCTS
from loadbay.operators import history
from loadbay.operators.cleaning import union_by_name
from loadbay.plans.loads import Loader
from loadbay.queries.workspace import create_lake
from loadbay.reports import departments, freshness, quality
from loadbay.sources.extracts import read_current, read_delivered

APRIL_14 = datetime(2025, 4, 14, tzinfo=timezone.utc)
APRIL_21 = datetime(2025, 4, 21, tzinfo=timezone.utc)
APRIL_28 = datetime(2025, 4, 28, tzinfo=timezone.utc)


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    instants: Sequence[datetime] = (APRIL_14, APRIL_28),
) -> DataFrame:
    """Load all orders and return a snapshot from the stored history for each timestamp."""
    lake = create_lake(spark)
    loader = Loader(spark, ORDERS, lake.processed, lake.rejected)
    loader.load_rows(read_delivered(spark, data_dir, ORDERS))
    return union_by_name(
        [
            loader.snapshot(as_of).select(F.lit(as_of).alias("as_of"), "*")
            for as_of in instants
        ]
    )


def order_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed showing how each delivered file affected each order."""
    return history.build_change_feed(read_delivered(spark, data_dir, ORDERS), ORDERS)


def item_merge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge history of the order items table, with one version per file."""
    return history.build_merge_history(
        read_delivered(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS
    )


def order_items_version_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = APRIL_21,
    new: datetime = APRIL_28,
) -> DataFrame:
    """Return the order items inserted or updated between two timestamps."""
    changes = history.diff_snapshots(
        read_delivered(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS, old, new
    )
    value_columns = [
        F.col(f"{version}.{name}").alias(f"{version}_{name}")
        for name in ("product_id", "date")
        for version in ("old", "new")
    ]
    return changes.select("id", "change", *value_columns)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each product with its validity interval (SCD Type 2)."""
    return history.build_scd2_intervals(
        read_delivered(spark, data_dir, PRODUCTS), PRODUCTS
    )


def department_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's department at order time and its current department."""
    return departments.department_at_order_time(
        read_current(spark, data_dir, ORDER_ITEMS),
        read_delivered(spark, data_dir, PRODUCTS),
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue as of the end of each delivery day."""
    return freshness.revenue_restatements(read_delivered(spark, data_dir, ORDERS))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that moved an order's timestamp backwards or cleared its values."""
    return quality.stale_overwrites(read_delivered(spark, data_dir, ORDERS))


def reverted_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that a later file reverted by restoring the order's earlier values."""
    return history.find_reversions(read_delivered(spark, data_dir, ORDERS), ORDERS)


def order_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag of each day's orders."""
    return freshness.arrival_lag(read_delivered(spark, data_dir, ORDERS))
