"""Queries for end-to-end ingestion of delivered files into curated tables."""

import threading
from collections.abc import Callable
from contextlib import suppress
from datetime import timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import verdicts
from loadbay.datasets import DATASETS, ORDER_ITEMS, ORDERS, PRODUCTS, Dataset
from loadbay.functions.object_keys import dataset_of
from loadbay.lake import RAW_ZONE, Lake
from loadbay.operators import admission
from loadbay.operators.cleaning import COUNT_COLUMNS, union_by_name
from loadbay.plans import loads
from loadbay.plans.answers import run_and_export_query
from loadbay.plans.dispatch import dispatch_uploads
from loadbay.plans.gate import gate
from loadbay.plans.ingest import MERGED, RECORDED, ingest, outcome_log
from loadbay.plans.sweep import ingest_unprocessed_files
from loadbay.queries.workspace import create_lake_with_uploads
from loadbay.scratch import materialize
from loadbay.session import run_concurrently
from loadbay.sources import extracts
from loadbay.sources.logs import reject_log
from loadbay.sources.tables import read_table

TABLE_SIZES_SQL = """
    SELECT 'products' AS name, count(*) AS size, count(DISTINCT product_id) AS keys FROM products
    UNION ALL SELECT 'orders', count(*), count(DISTINCT order_id) FROM orders
    UNION ALL SELECT 'order_items', count(*), count(DISTINCT id) FROM order_items
"""

DAILY_DEPARTMENT_REPORT_SQL = """
    SELECT orders.date,
           products.department,
           count(*) AS item_count,
           count(DISTINCT orders.order_id) AS order_count,
           count(DISTINCT orders.user_id) AS buyer_count
    FROM order_items
    JOIN orders ON orders.order_id = order_items.order_id
    LEFT JOIN products ON products.product_id = order_items.product_id
    GROUP BY orders.date, products.department
"""


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered product files and return the stored table."""
    return _load(spark, data_dir, PRODUCTS, loads.load_products)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered order files and return the stored table."""
    return _load(spark, data_dir, ORDERS, loads.load_orders)


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all delivered order item files and return the stored table."""
    return _load(spark, data_dir, ORDER_ITEMS, loads.load_order_items)


def _load(
    spark: SparkSession, data_dir: str, dataset: Dataset, job: Callable
) -> DataFrame:
    lake, files = create_lake_with_uploads(_raw_uploads(spark, data_dir, dataset))
    job(spark, files, lake.processed, lake.rejected)
    return read_table(spark, dataset, lake.processed)


def _raw_uploads(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    object_key = F.col("object_key")
    uploads = extracts.read_uploads(spark, data_dir)
    return uploads.filter(
        object_key.startswith(RAW_ZONE) & (dataset_of(object_key) == dataset.name)
    )


def ingest_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads in one run and return each file's outcome, counts and destination."""
    outcomes = ingest(
        spark, *create_lake_with_uploads(extracts.read_uploads(spark, data_dir))
    )
    return outcomes.select(
        "file_id", "dataset", "outcome", *COUNT_COLUMNS, "destination"
    )


def dispatch_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all arrival events, dispatch the uploads and return the notifications sent."""
    lake, uploads = create_lake_with_uploads(extracts.read_uploads(spark, data_dir))
    gate(extracts.events(spark, data_dir), lake, uploads)
    return dispatch_uploads(spark, lake)


def landing_to_department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploads, query daily sales per department with SQL and export them as CSV."""
    lake, uploads = create_lake_with_uploads(extracts.read_uploads(spark, data_dir))
    ingest(spark, lake, uploads)
    return run_and_export_query(
        spark, lake, DAILY_DEPARTMENT_REPORT_SQL, "daily_department_report"
    )


class _SimulatedCrash(Exception):
    """Raised to simulate a crash when testing recovery."""


def resume_ingest_after_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash an ingestion twice, rerun it to completion and return row and file counts.

    The first crash leaves all rejects written but only products merged. The second leaves all
    tables merged but the order item files not yet archived.
    """
    lake, uploads = create_lake_with_uploads(extracts.read_uploads(spark, data_dir))

    def inject_crash(
        crash_points: dict[Dataset, str], step: str, dataset: Dataset
    ) -> None:
        if crash_points.get(dataset) == step:
            raise _SimulatedCrash

    before_merging = {PRODUCTS: MERGED, ORDERS: RECORDED, ORDER_ITEMS: RECORDED}
    while_archiving = {ORDER_ITEMS: MERGED}
    for crash_points in (before_merging, while_archiving):
        with suppress(_SimulatedCrash):
            ingest(spark, lake, uploads, on_step=partial(inject_crash, crash_points))
    ingest(spark, lake, uploads)
    return _summarize_lake(spark, lake)


def _summarize_lake(spark: SparkSession, lake: Lake) -> DataFrame:
    """Count table rows, reject log rows and files by outcome for each dataset."""
    kinds_by_metric = {
        "table_rows": ["table"],
        "reject_rows": ["reject"],
        "loaded_files": [verdicts.LOADED],
        "failed_files": [verdicts.FAILED],
        "quarantined_files": list(verdicts.QUARANTINE_STATUSES),
    }
    dataset_names = F.explode(F.lit([dataset.name for dataset in DATASETS])).alias(
        "dataset"
    )
    entries = [
        spark.range(1, numPartitions=1).select(dataset_names),
        outcome_log(spark, lake)
        .read()
        .select("dataset", F.col("outcome").alias("kind"))
        .dropna(),
    ]
    for dataset in DATASETS:
        for kind, df in (
            ("table", read_table(spark, dataset, lake.processed)),
            ("reject", reject_log(spark, dataset, lake.rejected).read()),
        ):
            entries.append(
                df.select(F.lit(dataset.name), F.lit(kind)).toDF("dataset", "kind")
            )
    counts = [
        F.count_if(F.col("kind").isin(kinds)).alias(metric)
        for metric, kinds in kinds_by_metric.items()
    ]
    return union_by_name(entries).groupBy("dataset").agg(*counts)


def ingest_uploads_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads that have events, then ingest and report on the remaining raw zone files."""
    lake, uploads = create_lake_with_uploads(extracts.read_uploads(spark, data_dir))
    ingest(spark, lake, _uploads_with_events(uploads, extracts.events(spark, data_dir)))
    count_columns = [
        "rows_inserted",
        "rows_updated",
        "rows_superseded",
        "rows_rejected",
    ]
    return ingest_unprocessed_files(spark, lake).select(
        "file_id",
        "bucket",
        "object_key",
        "dataset",
        "outcome",
        *count_columns,
        "destination",
    )


def concurrent_file_loads(
    spark: SparkSession, data_dir: str, window: timedelta = timedelta(weeks=1)
) -> DataFrame:
    """Load files that have events concurrently, one run each, while checking read consistency.

    Files whose first events fall in the same `window` share their Spark jobs. All windows start
    at once and merge independently into the same three tables. A concurrent reader polls the
    table sizes and raises if it sees a duplicate key or a drop in row count.

    Returns each run's record, with `rows_current` counting its file's rows in the final tables.
    """
    lake, uploads = create_lake_with_uploads(extracts.read_uploads(spark, data_dir))
    files = _uploads_with_events(uploads, extracts.events(spark, data_dir))
    window_column = F.floor(F.unix_seconds("announced_at") / window.total_seconds())
    window_ids = [row[0] for row in files.select(window_column).distinct().collect()]
    finished = threading.Event()

    def load_batches() -> None:
        batches = [
            partial(ingest, spark, lake, files.filter(window_column == window_id))
            for window_id in window_ids
        ]
        try:
            run_concurrently(spark, *batches)
        finally:
            finished.set()

    run_concurrently(
        spark, load_batches, partial(_monitor_table_sizes, spark, lake, finished)
    )
    tables = [
        read_table(spark, dataset, lake.processed, lineage=True) for dataset in DATASETS
    ]
    current_counts = (
        union_by_name(tables).groupBy("file_id").agg(F.count("*").alias("rows_current"))
    )
    runs = outcome_log(spark, lake).read().join(current_counts, "file_id", "left")
    return runs.fillna(0, "rows_current").select(
        "run_id", "file_id", "dataset", "outcome", *COUNT_COLUMNS, "rows_current"
    )


def _uploads_with_events(uploads: DataFrame, events: DataFrame) -> DataFrame:
    """Return the raw zone uploads that match an event, each with its earliest event time."""
    matched = admission.match_uploads(
        admission.parse_arrivals(events).drop("payload"), uploads
    )
    first_events = matched.groupBy("file_id").agg(
        F.min("event_time").alias("announced_at")
    )
    raw_uploads = uploads.filter(F.col("object_key").startswith(RAW_ZONE))
    return materialize(raw_uploads.join(first_events, "file_id"))


def _monitor_table_sizes(
    spark: SparkSession, lake: Lake, finished: threading.Event
) -> None:
    previous_counts: dict[str, int] = {}
    for poll in count():
        is_last_poll = finished.wait(timeout=1)
        for table, row_count, key_count in run_and_export_query(
            spark, lake, TABLE_SIZES_SQL, f"table_sizes/{poll}"
        ).collect():
            if row_count != key_count or row_count < previous_counts.get(table, 0):
                raise RuntimeError(
                    f"a reader saw {table} half merged: {row_count} rows, {key_count} keys"
                )
            previous_counts[table] = row_count
        if is_last_poll:
            return
