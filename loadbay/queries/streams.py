"""Queries that replay whole tables through a streaming job, restarting it mid-stream."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.datasets import DATASETS, ORDER_ITEMS, ORDERS
from loadbay.operators.admission import route_arrivals
from loadbay.operators.cleaning import top_n_per_group, union_by_name
from loadbay.plans.gate import verdict_log
from loadbay.plans.notices import notification_log
from loadbay.queries.workspace import create_lake_with_uploads, create_lake
from loadbay.scratch import create_scratch_folder
from loadbay.sources import extracts
from loadbay.sources.landing import restore_uploads
from loadbay.sources.logs import reject_log
from loadbay.sources.tables import read_table
from loadbay.streaming import arrivals, rows
from loadbay.streaming.replay import ReplayFeed, replay_feeds, replay


def stream_ingest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as their events stream in, and return the lineage of each stored row."""
    lake, uploads = create_lake_with_uploads(extracts.read_uploads(spark, data_dir))
    checkpoint = create_scratch_folder(spark, "progress")
    start_stream = partial(
        arrivals.stream_ingest,
        lake=lake,
        checkpoint=checkpoint,
        inventory=lambda: uploads,
    )
    replay(
        lambda events: start_stream(route_arrivals(events)),
        extracts.events(spark, data_dir),
    )
    tables = [
        read_table(spark, dataset, lake.processed, lineage=True).withColumns(
            {"dataset": F.lit(dataset.name), "record_key": F.col(dataset.key)}
        )
        for dataset in DATASETS
    ]
    return union_by_name(tables).select(
        "dataset", "record_key", "file_id", "row_no", "date"
    )


def watch_store_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw object store events and return each object's verdict and load notification.

    The object store is unversioned here, so each object key holds only its latest upload.
    """
    location_columns = ["bucket", "object_key"]
    lake = create_lake(spark)
    checkpoint = create_scratch_folder(spark, "progress")
    newest_first = [F.desc("uploaded_at"), F.desc("file_id")]
    latest_uploads = top_n_per_group(
        extracts.read_uploads(spark, data_dir), location_columns, newest_first, 1
    )
    restore_uploads(latest_uploads, lake, versioned=False)

    # Payloads may span multiple lines, so use a separator that appears in none of them.
    separator = f"\n--{uuid.uuid4().hex}\n"
    feed = ReplayFeed(extracts.events(spark, data_dir).select("payload"), separator)
    read_events = partial(
        arrivals.stream_arrivals, spark, feed.inbox, separator, unwrap=False
    )
    replay_feeds(lambda: arrivals.stream_ingest(read_events(), lake, checkpoint), feed)

    grouped_verdicts = (
        verdict_log(spark, lake)
        .read()
        .groupBy(*location_columns, "verdict", "status_code", "file_id")
    )
    detail_columns = [
        F.max(name).alias(name) for name in ("status", "archive_key", "message")
    ]
    notifications = notification_log(spark, lake).read().groupBy("file_id")
    return (
        grouped_verdicts.agg(F.count("*").alias("event_count"))
        .join(
            notifications.agg(F.count("*").alias("notice_count"), *detail_columns),
            "file_id",
            "left",
        )
        .fillna(0, "notice_count")
        .drop("file_id")
    )


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct arrival events per hour and route."""
    output = create_scratch_folder(spark, "counts")
    checkpoint = create_scratch_folder(spark, "progress")
    replay(
        lambda events: arrivals.stream_arrival_counts(
            route_arrivals(events), output, checkpoint
        ),
        extracts.events(spark, data_dir),
    )
    return arrivals.read_arrival_counts(spark, output)


def stream_upsert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of delivered items into the date-partitioned table, and return it."""
    processed = create_lake(spark).processed
    checkpoint = create_scratch_folder(spark, "progress")
    replay(
        partial(
            rows.stream_upsert,
            dataset=ORDER_ITEMS,
            processed=processed,
            checkpoint=checkpoint,
        ),
        extracts.read_delivered(spark, data_dir, ORDER_ITEMS),
    )
    return read_table(spark, ORDER_ITEMS, processed)


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue as orders and their corrections stream in, and return it."""
    lake = create_lake(spark)
    checkpoint = create_scratch_folder(spark, "progress")
    output = f"{lake.results}/daily_revenue"
    replay(
        lambda orders: rows.stream_daily_revenue(
            orders, lake.processed, output, checkpoint
        ),
        extracts.read_delivered(spark, data_dir, ORDERS),
    )
    return rows.read_daily_revenue(spark, output)


def stream_reject_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders, log each file's first row without a key exactly once, and return the log."""
    rejected = create_lake(spark).rejected
    checkpoint = create_scratch_folder(spark, "progress")
    replay(
        partial(
            rows.stream_rejects,
            dataset=ORDERS,
            rejected=rejected,
            checkpoint=checkpoint,
        ),
        extracts.read_delivered(spark, data_dir, ORDERS),
    )
    return reject_log(spark, ORDERS, rejected).read()


def stream_items_awaiting_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream items and orders to find orders that are missing or arrived after their items."""
    output = create_scratch_folder(spark, "sightings")
    checkpoint = create_scratch_folder(spark, "progress")
    replay(
        partial(rows.stream_first_sightings, output=output, checkpoint=checkpoint),
        extracts.read_delivered(spark, data_dir, ORDER_ITEMS),
        extracts.read_delivered(spark, data_dir, ORDERS),
    )
    return rows.read_late_or_missing_orders(spark, output)
