"""Curated tables: plain Parquet folders that any engine can read, with lineage on every row."""

import posixpath
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay import folders
from loadbay.datasets import LINEAGE_SCHEMA, Dataset
from loadbay.operators.merging import enforce_schema
from loadbay.session import session_settings, microsecond_timestamps
from loadbay.sources.swaps import DataFolder

# The partition name that Spark and Hive use for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Placeholder partition name for an unpartitioned table.
WHOLE_TABLE = "*"

# Opening a file costs more than writing a small partition, so spread even small ones across all cores.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"}


def table_path(dataset: Dataset, processed: str) -> str:
    """Return the path of a dataset's table in the processed zone."""
    return f"{processed}/{dataset.table}"


def table_folder(spark: SparkSession, dataset: Dataset, processed: str) -> DataFolder:
    """Return the `DataFolder` used to swap a table's files during a merge."""
    return DataFolder(spark, processed, dataset.table)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def read_table(
    spark: SparkSession, dataset: Dataset, processed: str, *, lineage: bool = False
) -> DataFrame:
    """Read a curated table by path, returning an empty DataFrame if it does not exist."""
    schema = dataset.stored_schema if lineage else dataset.schema
    path = table_path(dataset, processed)
    if not folders.exists(spark, path):
        return empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_files(
    spark: SparkSession,
    dataset: Dataset,
    path: str,
    files: Sequence[str] | None = None,
    *,
    sizes: bool = False,
    positions: bool = False,
) -> DataFrame:
    """Read the stored columns from some or all of a folder's files, adding the relative `file` path.

    `sizes` adds the file size as `bytes`, and `positions` adds the row index in the file as `position`.
    """
    if files == [] or not folders.exists(spark, path):
        rows = empty_df(spark, dataset.stored_schema)
        file_path = F.lit("")
        file_size = F.lit(0).cast("long")
        row_index = file_size
    else:
        paths = [path] if files is None else [f"{path}/{file}" for file in files]
        rows = (
            spark.read.schema(dataset.stored_schema)
            .option("basePath", path)
            .parquet(*paths)
        )
        file_path = F.substring_index(
            "_metadata.file_path", "/", -2 if dataset.partition_by else -1
        )
        file_size = F.col("_metadata.file_size")
        row_index = F.col("_metadata.row_index")
    metadata_cols = (
        [file_path.alias("file"), file_size.alias("bytes")]
        if sizes
        else [file_path.alias("file")]
    )
    if positions:
        metadata_cols.append(row_index.alias("position"))
    return rows.select(*dataset.stored_schema.fieldNames(), *metadata_cols)


def to_storage_schema(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Enforce the table's schema and select the stored columns, filling missing lineage with nulls."""
    rows = enforce_schema(rows, dataset.schema)
    missing_lineage = {
        f.name: F.lit(None).cast(f.dataType)
        for f in LINEAGE_SCHEMA
        if f.name not in rows.columns
    }
    return rows.withColumns(missing_lineage).select(*dataset.stored_schema.fieldNames())


def write_table(rows: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned table with `rows`."""
    with microsecond_timestamps(rows.sparkSession):
        rows.write.mode("overwrite").parquet(path)


def write_partitioned(
    rows: DataFrame, path: str, partition_col: str, *, rebalance: bool = True
) -> None:
    """Overwrite an entire table with `rows`, partitioned by one column, including null values.

    Rebalancing writes a small partition as one file and splits a large one across tasks.
    """
    spark = rows.sparkSession
    writer = (
        rows.hint("rebalance", partition_col) if rebalance else rows
    ).write.partitionBy(partition_col)
    with microsecond_timestamps(spark), session_settings(spark, _WRITE_SETTINGS):
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            path
        )


def repartition_for_write(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Rebalance rows by the table's partition column, if it has one.

    Rows are sorted in delivery order, which keeps similar rows together and improves compression.
    """
    partition_col = dataset.partition_by
    return (
        rows.hint("rebalance", partition_col).sortWithinPartitions(
            partition_col, "file_id", "row_no"
        )
        if partition_col
        else rows
    )


def write_files(
    rows: DataFrame, dataset: Dataset, path: str, *, rebalance: bool = True
) -> None:
    """Write the stored columns of `rows` to a folder, using the table's partition layout."""
    rows = rows.select(*dataset.stored_schema.fieldNames())
    if dataset.partition_by:
        rows = repartition_for_write(rows, dataset) if rebalance else rows
        write_partitioned(rows, path, dataset.partition_by, rebalance=False)
    else:
        write_table(rows, path)


def replace_table(rows: DataFrame, dataset: Dataset, processed: str) -> None:
    """Overwrite a table with `rows`. Requires unique keys and no concurrent readers or writers."""
    write_files(
        to_storage_schema(rows, dataset), dataset, table_path(dataset, processed)
    )


def stored_partitions(
    spark: SparkSession, dataset: Dataset, processed: str
) -> set[str]:
    """Return a table's non-empty partitions from its file listing, without reading any data."""
    return set(
        map(
            partition_of, folders.list_data_files(spark, table_path(dataset, processed))
        )
    )


def collect_file_paths(rows: DataFrame) -> list[str]:
    """Collect the distinct `file` values to the driver.

    The result is no larger than the file listing Spark already builds to plan a scan.
    """
    return [row.file for row in rows.select("file").distinct().collect()]


def partition_of(file: str) -> str:
    """Extract the partition name from a file path relative to the table root."""
    return posixpath.dirname(file).partition("=")[2] or WHOLE_TABLE


def partition_name(dataset: Dataset) -> Column:
    """Return a `partition` column with each row's partition name."""
    partition_value = (
        F.col(dataset.partition_by).cast("string")
        if dataset.partition_by
        else F.lit(WHOLE_TABLE)
    )
    return F.coalesce(partition_value, F.lit(NULL_PARTITION)).alias("partition")


def partition_filter(partition_col: str, partitions: Iterable[str]) -> Column:
    """Build a predicate for the given date partitions that supports partition pruning."""
    partitions = set(partitions)
    dates_csv = F.lit(",".join(sorted(partitions - {NULL_PARTITION})))
    date_filter = F.array_contains(
        F.split(dates_csv, ",").try_cast("array<date>"), F.col(partition_col)
    )
    return (
        date_filter | F.col(partition_col).isNull()
        if NULL_PARTITION in partitions
        else date_filter
    )
