"""Upserts as DataFrame transformations. `loadbay.plans.upserts` applies them to stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadbay.datasets import Dataset
from loadbay.operators.cleaning import get_lineage_columns, get_precedence_order

# Number of consecutive rows in a file whose offsets are grouped into one array.
_ROWS_PER_BLOCK = 4096


class SchemaMismatchError(ValueError):
    """A batch does not match its table's schema. `column` is the first mismatched column."""

    def __init__(self, column: str, reason: str):
        super().__init__(f"column {column} {reason}")
        self.column = column


def enforce_schema(batch: DataFrame, schema: StructType) -> DataFrame:
    """Reorder a batch's columns to match the table, or raise if names or types differ.

    Lineage columns are allowed. No data is read, and columns are never cast or filled in.
    """
    batch_types = {field.name: field.dataType for field in batch.schema}
    for field in schema:
        if field.name not in batch_types:
            raise SchemaMismatchError(field.name, "is missing")
        if batch_types[field.name] != field.dataType:
            actual = batch_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            raise SchemaMismatchError(field.name, f"is {actual}, not {expected}")
    allowed_columns = [*get_lineage_columns(batch), *schema.fieldNames()]
    for name in batch.columns:
        if name not in allowed_columns:
            raise SchemaMismatchError(name, "is not in the table")
        if batch.columns.count(name) > 1:
            raise SchemaMismatchError(name, "occurs twice")
    return batch.select(*allowed_columns)


def get_unmatched_rows(
    target: DataFrame,
    source: DataFrame,
    key: str,
    superseded_positions: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `target` that are unaffected by upserting `source`.

    If `superseded_positions` from `locate_superseded_rows` is given, it is broadcast to avoid
    shuffling `target`, which must then have `file` and `position` columns.
    """
    if superseded_positions is None:
        return target.join(source.select(key), key, "left_anti").select(*target.columns)
    block_start, offset = _get_block_and_offset(F.col("position"))
    return (
        target.withColumn("stretch", block_start)
        .join(F.broadcast(superseded_positions), ["file", "stretch"], "left")
        .filter(~F.array_contains("offsets", offset).eqNullSafe(True))
        .select(*target.columns)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    superseded_positions: DataFrame | None = None,
) -> DataFrame:
    """Overwrite matched rows entirely, including nulls, insert new keys and keep all other rows."""
    return get_unmatched_rows(target, source, key, superseded_positions).unionByName(
        source
    )


def match_keys(
    target: DataFrame,
    source: DataFrame,
    key: str,
    keep_columns: Sequence[str],
    *,
    by_lineage: bool,
) -> DataFrame:
    """Return `key`, `keep_columns` and `is_replaced` for the target rows that match `source`.

    Both DataFrames must have the same lineage columns and unique keys. With `by_lineage`, only a
    newer source row replaces a target row; target rows with null lineage count as oldest. Any
    `keep_columns` present in the source are also returned as `source_<name>`.
    """
    lineage_columns = get_lineage_columns(source)
    shared_columns = [name for name in keep_columns if name in source.columns]
    sort_keys = [
        expr.alias(f"offered_{name}")
        for name, expr in zip(lineage_columns, get_precedence_order(source))
    ]
    updates = source.select(
        key,
        *sort_keys,
        *[F.col(name).alias(f"source_{name}") for name in shared_columns],
    )
    source_precedence = F.struct(
        *[F.col(f"offered_{name}").alias(name) for name in lineage_columns]
    )
    is_replaced = (
        source_precedence > F.struct(*get_precedence_order(source))
        if by_lineage
        else F.lit(True)
    )
    return target.join(updates, key).select(
        key,
        *keep_columns,
        *[f"source_{name}" for name in shared_columns],
        is_replaced.alias("is_replaced"),
    )


def locate_superseded_rows(matches: DataFrame) -> DataFrame:
    """Locate the superseded row of each match, using both sides' `file` and `position`.

    Each output row lists the two-byte `offsets` within one block (`stretch`) of a `file`. The
    file is the target's if `is_replaced`, and otherwise the source's.
    """
    file, position = (
        F.when(F.col("is_replaced"), F.col(name)).otherwise(F.col(f"source_{name}"))
        for name in ("file", "position")
    )
    block_start, offset = _get_block_and_offset(position)
    blocks = matches.groupBy(
        "is_replaced", file.alias("file"), block_start.alias("stretch")
    )
    return blocks.agg(F.collect_list(offset).alias("offsets"))


def _get_block_and_offset(position: Column) -> tuple[Column, Column]:
    offset = position % _ROWS_PER_BLOCK
    return position - offset, offset.cast("short")


def preview_upsert(target: DataFrame, source: DataFrame, dataset: Dataset) -> DataFrame:
    """Summarize how upserting `source` would affect each partition, without writing anything."""
    key = dataset.key
    partition_col = dataset.partition_by
    old, new = F.col("old"), F.col("new")
    key_partitions = target.select(key, F.struct(partition_col).alias("old")).join(
        source.select(key, F.struct(partition_col).alias("new")), key, "full"
    )
    transitions = key_partitions.groupBy("old", "new").count()
    transitions = transitions.withColumn(
        "home", F.explode(F.array_distinct(F.array(old, new)))
    )
    is_old_partition = old.eqNullSafe(F.col("home"))
    is_new_partition = new.eqNullSafe(F.col("home"))
    metrics = {
        "rows_before": is_old_partition,
        "rows_after": is_new_partition | new.isNull(),
        "inserted": old.isNull(),
        "updated": is_old_partition & is_new_partition,
        "moved_in": ~is_old_partition & old.isNotNull(),
        "moved_out": ~is_new_partition & new.isNotNull(),
    }
    counts = (
        transitions.filter(F.col("home").isNotNull())
        .groupBy(F.col("home")[partition_col].alias(partition_col))
        .agg(
            *[
                F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
                for name, condition in metrics.items()
            ]
        )
    )
    action = (
        F.when(F.col("rows_before") == 0, "created")
        .when(F.col("rows_after") == 0, "dropped")
        .when(
            F.greatest("inserted", "updated", "moved_in", "moved_out") == 0, "untouched"
        )
        .otherwise("rewritten")
    )
    return counts.withColumn("action", action)
