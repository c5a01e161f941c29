"""Queries that clean delivered rows and report data quality issues that cleaning misses."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.datasets import DATASETS, ORDER_ITEMS, ORDERS, PRODUCTS, Dataset
from loadbay.operators import cleaning
from loadbay.queries.workspace import create_lake
from loadbay.reports import quality
from loadbay.sources.extracts import read_current, read_delivered
from loadbay.sources.logs import reject_log, write_rejects


def reject_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every product row with a null or empty id, and return the stored reject log."""
    return _log_rejects(spark, data_dir, PRODUCTS)


def reject_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each file's first item without an id, and return the stored reject log."""
    return _log_rejects(spark, data_dir, ORDER_ITEMS)


def _log_rejects(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    lake = create_lake(spark)
    rejects = cleaning.get_rejected_rows(
        read_delivered(spark, data_dir, dataset), dataset
    )
    write_rejects(rejects, dataset, lake.rejected, batch_id="all-deliveries")
    return reject_log(spark, dataset, lake.rejected).read()


def dedup_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate items by id within each file, keeping the first row and an occurrence count."""
    items = read_delivered(spark, data_dir, ORDER_ITEMS).drop("arrived_at")
    return cleaning.dedup_by_key(items, ORDER_ITEMS.key)


def convert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all delivered items to the dataset schema; unparseable values become null."""
    items = read_delivered(spark, data_dir, ORDER_ITEMS).drop("arrived_at")
    return cleaning.apply_schema(items, ORDER_ITEMS.schema)


def file_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, rejected and duplicate rows in each delivered file."""
    return _report_per_dataset(spark, data_dir, cleaning.batch_counts, DATASETS)


def duplicate_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys with conflicting values within a file."""
    return _report_per_dataset(spark, data_dir, quality.key_conflicts, DATASETS)


def conversion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered values that type conversion silently turns into nulls."""
    return _report_per_dataset(
        spark, data_dir, quality.conversion_losses, [ORDERS, ORDER_ITEMS]
    )


def near_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely spelling variants of the same key that a merge treats as distinct."""
    return _report_per_dataset(spark, data_dir, quality.lookalike_keys, DATASETS)


def _report_per_dataset(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[DataFrame, Dataset], DataFrame],
    datasets: Sequence[Dataset],
) -> DataFrame:
    return cleaning.union_by_name(
        [
            report(read_delivered(spark, data_dir, dataset), dataset).select(
                F.lit(dataset.name).alias("dataset"), "*"
            )
            for dataset in datasets
        ]
    )


def orphan_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated items whose order or product is missing."""
    return quality.orphan_items(
        read_current(spark, data_dir, ORDER_ITEMS),
        read_current(spark, data_dir, ORDERS),
        read_current(spark, data_dir, PRODUCTS),
    )


def reconcile_orders_and_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order with its items on presence, user, date and cart completeness."""
    return quality.reconcile_orders_and_items(
        read_current(spark, data_dir, ORDERS),
        read_current(spark, data_dir, ORDER_ITEMS),
    )


def misdated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders and revenue stored under a date other than the day the order was placed."""
    return quality.misdated_orders(read_current(spark, data_dir, ORDERS))


def mislabelled_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products whose department name does not match their department id."""
    return quality.mislabelled_products(read_current(spark, data_dir, PRODUCTS))


def profile_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values and skew in each column of the curated items."""
    return quality.profile_columns(
        read_current(spark, data_dir, ORDER_ITEMS), ORDER_ITEMS.columns
    )
