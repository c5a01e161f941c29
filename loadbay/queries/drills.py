"""Inject storage faults to show that a subsequent run recovers the failed loads."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import folders
from loadbay.datasets import DATASETS, ORDERS, PRODUCTS
from loadbay.functions.messages import derive_run_status
from loadbay.functions.object_keys import dataset_of
from loadbay.lake import ARCHIVE_ZONE, RAW_ZONE, Lake
from loadbay.operators.cleaning import union_by_name
from loadbay.plans.ingest import ingest, outcome_log
from loadbay.plans.notices import notification_log, send_notifications
from loadbay.queries.workspace import create_lake_with_uploads
from loadbay.sources import extracts
from loadbay.sources.landing import restore_uploads
from loadbay.sources.logs import reject_log
from loadbay.sources.objects import object_path
from loadbay.sources.tables import table_folder
from loadbay.verdicts import FAILED, LOADED, SUCCEEDED


def retry_failed_files(
    spark: SparkSession,
    data_dir: str,
    repaired_at: datetime = datetime(2025, 4, 21, tzinfo=timezone.utc),
) -> DataFrame:
    """Ingest with two injected storage faults, retry without them and return a per-file report.

    In the first run the orders table cannot be written and products files cannot be archived.
    """
    uploads_df = extracts.read_uploads(spark, data_dir)
    in_first_run = (F.col("uploaded_at") < repaired_at) & F.col(
        "object_key"
    ).startswith(RAW_ZONE)
    lake, initial_files_df = create_lake_with_uploads(uploads_df.filter(in_first_run))
    staging_path = table_folder(spark, ORDERS, lake.processed).staging
    with folders.obstructed(
        spark, [staging_path, *_product_archive_paths(initial_files_df, lake)]
    ):
        first_status_df = ingest(spark, lake).select(
            "file_id", derive_run_status().alias("first_status")
        )
        send_notifications(spark, lake)
    restore_uploads(uploads_df.filter(~in_first_run), lake)
    ingest(spark, lake, retry_damaged=True)
    send_notifications(spark, lake)

    runs_df = (
        outcome_log(spark, lake).read().filter(F.col("outcome").isin(LOADED, FAILED))
    )
    run_result = F.struct(derive_run_status().alias("final_status"), "destination")
    final_status_df = runs_df.groupBy("file_id", "dataset").agg(
        F.max_by(run_result, "attempt").alias("ending")
    )
    rejects_df = union_by_name(
        [reject_log(spark, dataset, lake.rejected).read() for dataset in DATASETS]
    )
    successes_df = (
        notification_log(spark, lake).read().filter(F.col("status") == SUCCEEDED)
    )
    count_sources = {"reject_rows": rejects_df, "success_notices": successes_df}
    report_df = final_status_df.join(first_status_df, "file_id", "left")
    for name, df in count_sources.items():
        counts_df = df.groupBy("file_id").agg(F.count("*").alias(name))
        report_df = report_df.join(counts_df, "file_id", "left").fillna(0, name)
    return report_df.select(
        "file_id",
        "dataset",
        "first_status",
        "ending.final_status",
        *count_sources,
        "ending.destination",
    )


def _product_archive_paths(files_df: DataFrame, lake: Lake) -> list[str]:
    """Return the archive path for each products directory, usually one per bucket."""
    object_key = F.col("object_key")
    dataset_segment = f"/{PRODUCTS.name}"
    archive_prefix = F.concat(
        F.lit(ARCHIVE_ZONE),
        F.substring_index(object_key, f"{dataset_segment}/", 1),
        F.lit(dataset_segment),
    )
    locations_df = (
        files_df.filter(dataset_of(object_key) == PRODUCTS.name)
        .select("bucket", archive_prefix)
        .distinct()
    )
    return [object_path(lake.store, *location) for location in locations_df.collect()]
