"""Table maintenance: compact small files and roll back bad loads."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.datasets import Dataset
from loadbay.operators.joins import join_dimension
from loadbay.plans.loads import Loader
from loadbay.plans.upserts import table_lock
from loadbay.scratch import materialize, scratch_scope
from loadbay.session import run_concurrently
from loadbay.sources import tables

TARGET_FILE_BYTES = 128 << 20


def list_table_files(
    spark: SparkSession, dataset: Dataset, processed: str
) -> DataFrame:
    """Return the `partition`, `file` and `bytes` of a table's current non-empty data files."""
    table = tables.table_folder(spark, dataset, processed)
    with table.steady():
        table_df = tables.read_files(spark, dataset, table.path, sizes=True)
    return materialize(
        table_df.select(tables.partition_name(dataset), "file", "bytes").distinct()
    )


def compact_table(
    spark: SparkSession,
    dataset: Dataset,
    processed: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact partitions that have more files than needed at `target_bytes` per file.

    The new files replace the old ones only after their row counts and checksums match.
    Returns each `partition` with its `files_before`, `bytes_before` and whether it was `rewritten`.
    """
    table = tables.table_folder(spark, dataset, processed)
    with table_lock(spark, dataset, processed):
        files_df = list_table_files(spark, dataset, processed)
        partitions_df = materialize(
            files_df.groupBy("partition")
            .agg(
                F.count("*").alias("files_before"), F.sum("bytes").alias("bytes_before")
            )
            .withColumn("allowance", F.ceil(F.col("bytes_before") / target_bytes))
            .withColumn("rewritten", F.col("files_before") > F.col("allowance"))
        )
        fragmented_df = partitions_df.filter("rewritten").select(
            "partition", "allowance"
        )
        if files_to_rewrite := tables.collect_file_paths(
            files_df.join(fragmented_df, "partition")
        ):
            rows = tables.read_files(spark, dataset, table.path, files_to_rewrite)
            table.swap(
                files_to_rewrite,
                partial(_write_compacted, rows, fragmented_df, dataset),
            )
    return partitions_df.drop("allowance")


def _write_compacted(
    rows: DataFrame, allowances: DataFrame, dataset: Dataset, path: str
) -> None:
    spark = rows.sparkSession
    num_tasks = allowances.agg(F.sum("allowance")).first()[0]
    joined_df = join_dimension(
        rows.select("*", tables.partition_name(dataset)), allowances, "partition"
    )
    repartitioned_df = joined_df.repartition(
        num_tasks, "partition", F.pmod(F.xxhash64(dataset.key), "allowance")
    )
    expected_checksums, _ = run_concurrently(
        spark,
        partial(_partition_checksums, rows, dataset),
        partial(tables.write_files, repartitioned_df, dataset, path, rebalance=False),
    )
    if (
        _partition_checksums(tables.read_files(spark, dataset, path), dataset)
        != expected_checksums
    ):
        raise RuntimeError(
            f"the compacted files of {dataset.table} do not hold the same rows"
        )


def _partition_checksums(rows: DataFrame, dataset: Dataset) -> set[tuple]:
    """Return each partition's row count and sum of row hashes.

    Partitions are by date, so the result is small enough to collect to the driver.
    """
    columns = dataset.stored_schema.fieldNames()
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38, 0)")
    checksums_df = rows.groupBy(tables.partition_name(dataset)).agg(
        F.count("*"), F.sum(row_hash)
    )
    return set(map(tuple, checksums_df.collect()))


def roll_back(loader: Loader, start: datetime, end: datetime) -> None:
    """Roll back all of a table's rows that arrived in `[start, end)`.

    Each affected row is replaced by the latest remaining history row for its key, or deleted if
    there is none. Only files containing affected rows are rewritten. The operation is idempotent.
    """
    spark, dataset = loader.spark, loader.dataset
    table = tables.table_folder(spark, dataset, loader.processed)
    with table_lock(spark, dataset, loader.processed), scratch_scope(spark, "rollback"):
        loader.withdraw(start, end)
        in_period = (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)
        with table.steady():
            table_df = tables.read_files(spark, dataset, table.path)
        rollback_keys_df = materialize(
            table_df.filter(in_period).select(dataset.key, "file")
        )
        if files_to_rewrite := tables.collect_file_paths(rollback_keys_df):
            existing_df = tables.read_files(
                spark, dataset, table.path, files_to_rewrite
            ).drop("file")
            retained_df = existing_df.filter(~in_period.eqNullSafe(True))
            restored_df = retained_df.unionByName(
                loader.latest_rows(keys=rollback_keys_df)
            )
            table.swap(
                files_to_rewrite, partial(tables.write_files, restored_df, dataset)
            )
