"""Validate, cast and deduplicate raw rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadbay.datasets import LINEAGE_SCHEMA, Dataset
from loadbay.functions.parsing import parse_as

COUNT_COLUMNS = ("rows_read", "rows_accepted", "rows_rejected", "rows_duplicate")


def get_lineage_columns(rows: DataFrame) -> list[str]:
    """Return the lineage columns present in `rows`, most significant first."""
    return [name for name in LINEAGE_SCHEMA.fieldNames() if name in rows.columns]


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns become null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def apply_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the lineage columns, followed by the schema's columns cast to their declared types.

    Other columns are dropped. Missing columns and unparseable values become null.
    """
    source_types = {field.name: field.dataType for field in rows.schema}

    def cast_field(field: StructField) -> Column:
        if field.name not in source_types:
            return F.lit(None).cast(field.dataType)
        if source_types[field.name] == StringType():
            return parse_as(F.col(field.name), field.dataType)
        return F.col(field.name).try_cast(field.dataType)

    return rows.select(
        *get_lineage_columns(rows),
        *[cast_field(field).alias(field.name) for field in schema],
    )


def has_valid_key(dataset: Dataset) -> Column:
    """Return a never-null predicate for whether a row's key is valid. Keys are not trimmed."""
    key = F.col(dataset.key)
    return (
        key.isNotNull() & (key != "") if dataset.rejects_empty_key else key.isNotNull()
    )


def keep_non_null_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` is not null."""
    return rows.filter(F.col(key).isNotNull())


def keep_non_empty_key(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose `key` is neither null nor the empty string."""
    return rows.filter(F.col(key) != "")


def filter_valid_keys(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the rows that pass the dataset's key validation."""
    key_filter = keep_non_empty_key if dataset.rejects_empty_key else keep_non_null_key
    return key_filter(rows, dataset.key)


def split_rejects(rows: DataFrame, is_valid: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and rejected rows. Rows where `is_valid` is null are rejected."""
    return rows.filter(is_valid), rows.filter(~is_valid | is_valid.isNull())


def tag_rejects(rows: DataFrame, key: str) -> DataFrame:
    """Add the `rejection_reason` for rows with a missing `key`."""
    return rows.withColumn("rejection_reason", F.lit(f"{key} is null"))


def get_rejected_rows(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a batch's reject log entries, with their raw values."""
    _, rejected = split_rejects(rows, has_valid_key(dataset))
    if dataset.dedup_first:
        rejected = dedup_by_key(rejected, dataset.key)
    return tag_rejects(
        rejected.select("file_id", "row_no", *dataset.columns), dataset.key
    )


def dedup_by_key(rows: DataFrame, key: str, order_by: str = "row_no") -> DataFrame:
    """Deduplicate each file by key, keeping the first row and counting occurrences in `copies`.

    A file's null keys form one group. This is an aggregation, so duplicates are combined before
    the shuffle and streaming input is supported.
    """
    value_columns = [name for name in rows.columns if name not in ("file_id", key)]
    groups = rows.groupBy("file_id", key).agg(
        F.min_by(F.struct(*value_columns), order_by).alias("first"),
        F.count("*").alias("copies"),
    )
    return groups.select("*", "first.*").select(*rows.columns, "copies")


def get_precedence_order(rows: DataFrame) -> list[Column]:
    """Return sort keys where the greatest takes precedence: latest file, then first row."""
    return [
        F.bitwise_not(name).alias(name) if name == "row_no" else F.col(name)
        for name in get_lineage_columns(rows)
    ]


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Keep the first `limit` rows of each group and number them in `rank`.

    Spark applies the limit before and after the shuffle, so a skewed group shuffles at most
    `limit` rows from each task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= limit)


def get_latest_per_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key: its first row in the latest file that contains it."""
    order_by = [sort_key.desc() for sort_key in get_precedence_order(rows)]
    return top_n_per_group(rows, keys, order_by, 1).drop("rank")


def build_current_snapshot(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Build the snapshot that loading the files in order would produce, with lineage columns.

    A single shuffle deduplicates within files and resolves updates across files. Only the
    remaining rows are cast to the schema.
    """
    return apply_schema(
        get_latest_per_key(filter_valid_keys(rows, dataset), dataset.key),
        dataset.schema,
    )


def batch_counts(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the read, accepted, rejected and duplicate rows per file."""
    invalid_count = F.count_if(~has_valid_key(dataset))
    counts = rows.groupBy("file_id").agg(
        F.count("*").alias("rows_read"),
        F.count_distinct(F.when(has_valid_key(dataset), F.col(dataset.key))).alias(
            "rows_accepted"
        ),
        (
            F.least(invalid_count, F.lit(1)) if dataset.dedup_first else invalid_count
        ).alias("rows_rejected"),
    )
    duplicate_count = (
        F.col("rows_read") - F.col("rows_accepted") - F.col("rows_rejected")
    )
    return counts.withColumn("rows_duplicate", duplicate_count)
