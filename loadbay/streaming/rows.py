"""Streaming jobs over raw rows, which include lineage columns and may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, TimestampType

from loadbay.datasets import ORDER_ITEMS, ORDERS, Dataset, build_schema
from loadbay.functions.money import sum_revenue
from loadbay.functions.times import seconds_between
from loadbay.operators.cleaning import (
    build_current_snapshot,
    filter_valid_keys,
    get_rejected_rows,
    union_by_name,
)
from loadbay.operators.merging import upsert
from loadbay.plans.upserts import create_or_upsert
from loadbay.scratch import materialize
from loadbay.sources.logs import BatchLog, reject_log, write_rejects
from loadbay.sources.tables import collect_file_paths, partition_filter, read_table
from loadbay.streaming.runner import start_foreach_batch, start_stateful_foreach_batch

REVENUE_SCHEMA = build_schema(
    date=DateType(), order_count=LongType(), revenue=DoubleType()
)
FIRST_SEEN_SCHEMA = build_schema(
    order_id=StringType(), first_item_at=TimestampType(), first_order_at=TimestampType()
)


def stream_upsert(
    rows: DataFrame, dataset: Dataset, processed: str, checkpoint: str
) -> StreamingQuery:
    """Upsert batches into the curated table. Late or replayed rows never overwrite newer ones."""

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        create_or_upsert(build_current_snapshot(batch_df, dataset), dataset, processed)

    return start_foreach_batch(rows, upsert_batch, checkpoint)


def stream_rejects(
    rows: DataFrame, dataset: Dataset, rejected: str, checkpoint: str
) -> StreamingQuery:
    """Maintain a dataset's reject log from a stream in which a file's rows may span batches.

    Each batch writes its own directory. For datasets that log only a file's first row with a
    missing key, a later batch may contain an earlier row. The log file with the stale entry is
    then rewritten.
    """
    log = reject_log(rows.sparkSession, dataset, rejected)

    def append_rejects(batch_df: DataFrame, batch_id: str) -> None:
        rejects_df = get_rejected_rows(batch_df, dataset).select(
            *log.schema.fieldNames()
        )
        if dataset.dedup_first and log.batch_ids():
            rejects_df = materialize(rejects_df)
            _update_reject_entries(log, rejects_df)
            rejects_df = rejects_df.join(log.read(), "file_id", "left_anti")
        write_rejects(rejects_df, dataset, rejected, batch_id)

    return start_foreach_batch(rows, append_rejects, checkpoint)


def _update_reject_entries(log: BatchLog, rejects_df: DataFrame) -> None:
    """Replace a logged entry when a new reject from the same file has a lower row number."""
    with log.folder.steady():
        logged_df = log.read().withColumn(
            "file", F.substring_index("_metadata.file_path", "/", -2)
        )
    locations_df = logged_df.select(
        "file_id", F.col("row_no").alias("logged_no"), "file"
    )
    earlier_df = rejects_df.join(locations_df, "file_id").filter(
        F.col("row_no") < F.col("logged_no")
    )
    updates_df = materialize(earlier_df.drop("logged_no"))
    if stale_files := collect_file_paths(updates_df):
        merged_df = upsert(
            logged_df.join(updates_df, "file", "left_semi"), updates_df, "file_id"
        )
        log.replace_files(stale_files, merged_df)


def stream_daily_revenue(
    orders: DataFrame, processed: str, output: str, checkpoint: str
) -> StreamingQuery:
    """Upsert orders into their table and maintain a daily summary of order count and revenue.

    Date partitions rewritten by an upsert are re-aggregated from scratch. Subtracting retracted
    amounts instead would accumulate floating-point error over the lifetime of the stream.
    """
    spark = orders.sparkSession
    summary_log = BatchLog(spark, output, REVENUE_SCHEMA)
    previous_batch_id = None

    def update_summary(batch_df: DataFrame, batch_id: str) -> None:
        nonlocal previous_batch_id
        rewritten_dates = create_or_upsert(
            build_current_snapshot(batch_df, ORDERS), ORDERS, processed
        )
        orders_df = read_table(spark, ORDERS, processed)
        # The first batch of a run may be a replay whose rows already left their old partitions.
        if rewritten_dates is None or previous_batch_id is None:
            summary_df = _sum_by_date(orders_df)
        else:
            is_changed = partition_filter("date", rewritten_dates)
            unchanged_df = summary_log.read([previous_batch_id]).filter(
                ~is_changed.eqNullSafe(True)
            )
            summary_df = unchanged_df.unionByName(
                _sum_by_date(orders_df.filter(is_changed))
            )
        summary_log.put(summary_df, batch_id)
        previous_batch_id = batch_id

    return start_foreach_batch(orders, update_summary, checkpoint)


def _sum_by_date(orders: DataFrame) -> DataFrame:
    return orders.groupBy("date").agg(
        F.count("*").alias("order_count"),
        sum_revenue(F.col("total_amount")).alias("revenue"),
    )


def read_daily_revenue(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest complete summary written by `stream_daily_revenue`."""
    summary_log = BatchLog(spark, output, REVENUE_SCHEMA)
    return summary_log.read(summary_log.batch_ids()[-1:])


def stream_first_sightings(
    items: DataFrame, orders: DataFrame, output: str, checkpoint: str
) -> StreamingQuery:
    """Track the first arrival time of each order and of its earliest line item.

    The two streams are unioned and aggregated, so the state is only two timestamps per order.
    A stream-stream join would keep every row of both sides and emit every matching pair.
    """
    arrived_at = F.col("arrived_at")
    arrivals_df = union_by_name(
        [
            filter_valid_keys(items, ORDER_ITEMS).select(
                "order_id", arrived_at.alias("first_item_at")
            ),
            orders.select("order_id", arrived_at.alias("first_order_at")),
        ]
    )
    log = BatchLog(items.sparkSession, output, FIRST_SEEN_SCHEMA)
    return start_stateful_foreach_batch(
        _aggregate_first_seen(filter_valid_keys(arrivals_df, ORDERS)),
        log.put,
        checkpoint,
        "update",
    )


def _aggregate_first_seen(arrivals_df: DataFrame) -> DataFrame:
    min_timestamps = [
        F.min(name).alias(name) for name in ("first_item_at", "first_order_at")
    ]
    return arrivals_df.groupBy("order_id").agg(*min_timestamps)


def read_late_or_missing_orders(spark: SparkSession, output: str) -> DataFrame:
    """Return orders from `stream_first_sightings` that are missing or arrived after their items."""
    item_at = F.col("first_item_at")
    order_at = F.col("first_order_at")
    return (
        _aggregate_first_seen(BatchLog(spark, output, FIRST_SEEN_SCHEMA).read())
        .filter(item_at.isNotNull() & (order_at.isNull() | (order_at > item_at)))
        .withColumn("wait_seconds", F.floor(seconds_between(item_at, order_at)))
    )
