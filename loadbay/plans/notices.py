"""Notify subscribers of the outcome of each load."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from loadbay.datasets import PRODUCTS, build_schema
from loadbay.functions.messages import derive_run_status
from loadbay.functions.object_keys import build_object_uri
from loadbay.lake import Lake
from loadbay.locks import exclusive
from loadbay.plans.ingest import outcome_log
from loadbay.scratch import scratch_scope
from loadbay.sources.logs import BatchLog, new_batch_id
from loadbay.verdicts import FAILED, LOADED, SUCCEEDED, describe_error

NOTIFICATION_SCHEMA = build_schema(
    file_id=LongType(),
    event_id=LongType(),
    dataset=StringType(),
    input_uri=StringType(),
    status=StringType(),
    archive_key=StringType(),
    record_count=LongType(),
    table_rows=LongType(),
    message=StringType(),
    error=StringType(),
)


def notification_log(spark: SparkSession, lake: Lake) -> BatchLog:
    """Return the JSON Lines log with one notification per file load attempt.

    Success means the file was archived. `table_rows` is the target table's row count after the
    load. `record_count`, when known, is the products table's row count at that point, which
    serves as the lake's health check.
    """
    return BatchLog(spark, lake.notices, NOTIFICATION_SCHEMA, "json")


def _table_sizes_after_batch(runs: DataFrame) -> DataFrame:
    row_count = F.col("record_count")
    is_products = F.col("dataset") == PRODUCTS.name
    return runs.withColumns(
        {"table_rows": row_count, "record_count": F.when(is_products, row_count)}
    )


def send_notifications(
    spark: SparkSession,
    lake: Lake,
    add_row_counts: Callable[[DataFrame], DataFrame] = _table_sizes_after_batch,
) -> DataFrame:
    """Write and return the pending notifications for completed runs.

    Each notification batch reuses the id of its outcome batch, so none is lost or duplicated.
    `add_row_counts` sets `record_count` and `table_rows` on each outcome batch.
    """
    notifications = notification_log(spark, lake)
    outcomes = outcome_log(spark, lake)
    with exclusive(spark, f"{lake.locks}/notices"), scratch_scope(spark, "notices"):
        notifications.summarise()
        pending_ids = outcomes.batch_ids(skip=notifications.batch_ids())
        for batch_id in pending_ids:
            runs = outcomes.read([batch_id]).filter(
                F.col("outcome").isin(LOADED, FAILED)
            )
            notifications.add(_build_notifications(add_row_counts(runs)), batch_id)
    return notifications.read(pending_ids)


def send_batch_failure_notification(
    spark: SparkSession, lake: Lake, error: Exception
) -> None:
    """Write a notification for a batch-level failure, with no associated file."""
    error_json = json.dumps({"cause": describe_error(error)})
    columns = [F.lit(FAILED).alias("status"), F.lit(error_json).alias("error")]
    notification_df = spark.range(1, numPartitions=1).select(*columns)
    notification_log(spark, lake).add(notification_df, f"{new_batch_id()}-stopped")


def _build_notifications(runs: DataFrame) -> DataFrame:
    succeeded = derive_run_status() == SUCCEEDED
    return runs.select(
        "file_id",
        "event_id",
        "dataset",
        build_object_uri(F.col("bucket"), F.col("object_key")).alias("input_uri"),
        derive_run_status().alias("status"),
        F.when(succeeded, F.col("destination")).alias("archive_key"),
        F.when(succeeded, F.col("record_count")).alias("record_count"),
        F.when(succeeded, F.col("table_rows")).alias("table_rows"),
        F.when(succeeded, F.col("message")).alias("message"),
        F.when(~succeeded, F.col("message")).alias("error"),
    )
