"""Ingest uploads for which no event was received."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.lake import Lake
from loadbay.operators.cleaning import union_by_name
from loadbay.plans.ingest import ingest, loads_of
from loadbay.plans.loads import Loader
from loadbay.plans.notices import send_notifications
from loadbay.scratch import materialize
from loadbay.sources.catalog import steady_tables
from loadbay.sources.tables import read_table
from loadbay.verdicts import LOADED


def ingest_unprocessed_files(spark: SparkSession, lake: Lake) -> DataFrame:
    """List the raw zones, ingest any unprocessed files and return their outcomes.

    A late-arriving file never overwrites newer data. Each of its keys is counted in
    `rows_inserted`, `rows_updated` or, if a later upload holds the current row, `rows_superseded`.
    """
    outcomes_df = ingest(spark, lake).filter(F.col("attempt") == 1)
    send_notifications(spark, lake)
    with steady_tables(spark, lake):
        counts_per_dataset = [
            _count_current_rows(loader, batch_ids, outcomes_df)
            for loader, batch_ids in loads_of(outcomes_df, lake)
        ]
        counts_df = materialize(union_by_name(counts_per_dataset))
    inserted, updated = (
        F.when(F.col("outcome") == LOADED, F.coalesce(name, F.lit(0)))
        for name in ("rows_inserted", "rows_updated")
    )
    superseded = F.col("rows_accepted") - inserted - updated
    return outcomes_df.join(counts_df, "file_id", "left").withColumns(
        {
            "rows_inserted": inserted,
            "rows_updated": updated,
            "rows_superseded": superseded,
        }
    )


def _count_current_rows(
    loader: Loader, batch_ids: list[str], files_df: DataFrame
) -> DataFrame:
    """Count the table's current rows per source file, split into inserts and updates."""
    table_df = read_table(loader.spark, loader.dataset, loader.processed, lineage=True)
    new_keys_df = loader.inserted_keys(batch_ids).withColumn("is_new", F.lit(True))
    current_df = table_df.join(files_df, "file_id", "left_semi").join(
        new_keys_df, loader.dataset.key, "left"
    )
    return current_df.groupBy("file_id").agg(
        F.count("is_new").alias("rows_inserted"),
        F.count_if(F.isnull("is_new")).alias("rows_updated"),
    )
