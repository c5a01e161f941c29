"""Copy-on-write upserts into a stored table.

Parquet has no row-level update, so a merge rewrites the files that contain replaced rows and adds
files for new keys. Each row is written once, in its final layout, and other files are untouched.
Unchanged rows in a rewritten file are copied by the task that reads them, without a shuffle.
"""

from collections.abc import Callable, Mapping
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay import folders
from loadbay.datasets import Dataset
from loadbay.locks import exclusive
from loadbay.operators.merging import (
    SchemaMismatchError,
    locate_superseded_rows,
    match_keys,
    get_unmatched_rows,
    upsert,
)
from loadbay.scratch import COMPRESSED_WRITE_OPTIONS, materialize, scratch_scope
from loadbay.session import run_concurrently, unsorted_writes
from loadbay.sources import tables

# Broadcast limit for superseded row positions. Above it, rows are removed by key with a shuffle.
MAX_LOCATED_BYTES = 32 * 2**20


def table_lock(
    spark: SparkSession, dataset: Dataset, processed: str
) -> AbstractContextManager:
    """Return the exclusive lock that serializes a table's writers across applications."""
    return exclusive(spark, f"{processed}/_locks/{dataset.table}")


def create_or_upsert(
    source_df: DataFrame, dataset: Dataset, processed: str
) -> set[str] | None:
    """Upsert a batch with one row per key, creating the table if it does not exist.

    A batch without lineage overwrites matching rows. With lineage, the latest delivery is kept,
    so batches can arrive out of order and replaying one rewrites nothing. A batch with an
    incompatible schema raises `SchemaMismatchError` before any row is written.

    Returns the modified partitions, or None if the table was created.
    """
    with table_lock(source_df.sparkSession, dataset, processed):
        return merge_while_locked(source_df, dataset, processed)


def merge_while_locked(
    source_df: DataFrame,
    dataset: Dataset,
    processed: str,
    on_inserts: Callable[[DataFrame], None] | None = None,
) -> set[str] | None:
    """Same as `create_or_upsert`, for callers that already hold the `table_lock`.

    If the table exists, `on_inserts` is called with the inserted rows before they become visible.
    """
    batch_df = tables.to_storage_schema(source_df, dataset)
    table = tables.table_folder(source_df.sparkSession, dataset, processed)
    with table.steady():
        exists = folders.is_nonempty_dir(table.spark, table.path)
    if exists:
        return upsert_partitioned(source_df, dataset, processed, on_inserts)
    table.swap([], partial(tables.write_files, batch_df, dataset))
    return None


def upsert_partitioned(
    source_df: DataFrame,
    dataset: Dataset,
    processed: str,
    on_inserts: Callable[[DataFrame], None] | None = None,
) -> set[str]:
    """Upsert into an existing, locked table and return the modified partitions.

    The batch is computed once. Rows match on the key alone, so the whole table's key and lineage
    columns are scanned. Other columns are read only from the files being rewritten.
    """
    spark, key = source_df.sparkSession, dataset.key
    table = tables.table_folder(spark, dataset, processed)
    with scratch_scope(spark, "merge"):
        batch_df, target_df = run_concurrently(
            spark,
            partial(
                materialize,
                tables.to_storage_schema(source_df, dataset),
                options=COMPRESSED_WRITE_OPTIONS,
            ),
            partial(tables.read_files, spark, dataset, table.path, positions=True),
        )
        position_columns = {
            "file": F.col("_metadata.file_name"),
            "position": F.col("_metadata.row_index"),
        }
        batch_df = batch_df.withColumns(position_columns)
        has_lineage = "arrived_at" in source_df.columns
        matches_df = materialize(
            match_keys(
                target_df, batch_df, key, list(position_columns), by_lineage=has_lineage
            )
        )
        files_to_rewrite, positions_df = _find_affected_files_and_rows(matches_df)
        changes_df = get_unmatched_rows(
            batch_df, matches_df.filter(~F.col("is_replaced")), key, positions_df
        )
        if not files_to_rewrite and changes_df.isEmpty():
            return set()
        existing_df = tables.read_files(
            spark, dataset, table.path, files_to_rewrite, positions=True
        )

        def write_merged_rows(path: str) -> None:
            if positions_df is None:
                tables.write_files(upsert(existing_df, changes_df, key), dataset, path)
                return
            merged_df = upsert(
                existing_df,
                tables.repartition_for_write(changes_df, dataset),
                key,
                positions_df,
            )
            with unsorted_writes(spark):
                tables.write_files(merged_df, dataset, path, rebalance=False)

        def write_and_report_inserts(path: str) -> None:
            jobs = [partial(write_merged_rows, path)]
            if on_inserts:
                jobs.append(
                    partial(
                        on_inserts,
                        get_unmatched_rows(
                            batch_df.drop(*position_columns), matches_df, key
                        ),
                    )
                )
            run_concurrently(spark, *jobs)

        added_files = table.swap(files_to_rewrite, write_and_report_inserts)
    return {tables.partition_of(file) for file in [*files_to_rewrite, *added_files]}


def _find_affected_files_and_rows(
    matches_df: DataFrame,
) -> tuple[list[str], DataFrame | None]:
    """Return the files to rewrite and superseded row positions (None if too large to broadcast)."""
    positions_df = locate_superseded_rows(matches_df)
    estimated_bytes = F.sum(F.octet_length("file") + 2 * F.size("offsets") + 64).alias(
        "bytes"
    )
    file_stats = (
        positions_df.groupBy("is_replaced", "file").agg(estimated_bytes).collect()
    )
    can_broadcast = sum(row.bytes for row in file_stats) <= MAX_LOCATED_BYTES
    return [row.file for row in file_stats if row.is_replaced], (
        positions_df if can_broadcast else None
    )


def merge_compatible_batches(
    spark: SparkSession,
    batches: Mapping[str, DataFrame],
    dataset: Dataset,
    processed: str,
) -> DataFrame:
    """Merge named batches in order, skipping schema mismatches, and return a per-batch report."""
    report = []
    table_rows = tables.read_table(spark, dataset, processed).count()
    for name, batch_df in batches.items():
        try:
            create_or_upsert(batch_df, dataset, processed)
        except SchemaMismatchError as error:
            report.append((name, False, error.column, table_rows))
        else:
            table_rows = tables.read_table(spark, dataset, processed).count()
            report.append((name, True, None, table_rows))
    return spark.createDataFrame(
        report, "batch string, accepted boolean, bad_column string, table_rows bigint"
    )
