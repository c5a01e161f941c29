"""Load the uploads admitted by the gate and send a notification for each file.

The result is equivalent to one run per file in event order. All files are loaded in one pass, and
the table row counts after each file are derived from running totals.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.datasets import DATASETS, PRODUCTS
from loadbay.lake import RAW_ZONE, Lake
from loadbay.operators.cleaning import top_n_per_group, union_by_name
from loadbay.operators.history import get_file_order_columns, count_inserts_per_file
from loadbay.operators.sequencing import scan_in_order
from loadbay.plans.gate import admitted_log
from loadbay.plans.ingest import check_tables, ingest, loads_of
from loadbay.plans.notices import send_notifications, send_batch_failure_notification
from loadbay.scratch import materialize
from loadbay.session import run_concurrently


def dispatch_uploads(spark: SparkSession, lake: Lake) -> DataFrame:
    """Ingest each raw upload using its earliest admitted event and return the new notifications.

    A batch-level error is reported in a notification with no file and then re-raised. The next
    call retries the batch.
    """
    admitted_df = (
        admitted_log(spark, lake)
        .read()
        .filter(F.col("object_key").startswith(RAW_ZONE))
    )
    arrivals_df = admitted_df.withColumnRenamed("event_time", "arrived_at").drop(
        "payload"
    )
    try:
        ingest(
            spark,
            lake,
            top_n_per_group(arrivals_df, ["file_id"], ["arrived_at", "event_id"], 1),
        )
    except Exception as error:
        send_batch_failure_notification(spark, lake, error)
        raise
    return send_notifications(spark, lake, partial(_table_sizes_after_each_file, lake))


def _table_sizes_after_each_file(lake: Lake, runs: DataFrame) -> DataFrame:
    """Compute table row counts after each file: the current count minus later files' inserts."""
    spark = runs.sparkSession
    insert_counts_df = union_by_name(
        [
            count_inserts_per_file(
                loader.history(batch_ids),
                loader.inserted_keys(batch_ids),
                loader.dataset,
            )
            for loader, batch_ids in loads_of(runs, lake)
        ]
    )
    files_df, current_counts = run_concurrently(
        spark,
        partial(
            materialize,
            runs.join(insert_counts_df, "file_id", "left").fillna(0, "inserted"),
        ),
        lambda: dict(check_tables(spark, lake).collect()),
    )
    table_filters = {
        dataset.table: F.col("dataset") == dataset.name for dataset in DATASETS
    }
    file_inserts = {
        name: F.when(table_filters[name], F.col("inserted")).otherwise(0)
        for name in table_filters
    }
    reverse_totals_df = scan_in_order(
        files_df,
        [],
        [F.desc(name) for name in get_file_order_columns(files_df)],
        totals=file_inserts,
    )
    counts_after = {
        name: current_counts[name] - F.col(name) + file_inserts[name]
        for name in file_inserts
    }
    table_rows = F.coalesce(
        *[F.when(table_filters[name], counts_after[name]) for name in file_inserts]
    )
    return reverse_totals_df.withColumns(
        {"record_count": counts_after[PRODUCTS.table], "table_rows": table_rows}
    )
