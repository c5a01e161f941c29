"""Skew-tolerant running totals and lagged values per group.

A window function sorts each group in one task, which fails when one customer, product or key
holds a third of the rows. Skewed groups are therefore range-partitioned. The window runs on each
partition independently, and the results are combined with the carryover from earlier partitions.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.scratch import truncate_lineage, materialize

# Groups with more rows than this are treated as skewed and split across tasks.
MAX_GROUP_ROWS = 250_000


def scan_in_order(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str | Column],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add running totals and previous non-null values within each ordered group.

    Args:
        df: The input. Group sizes are computed eagerly to choose the execution plan.
        group_keys: The grouping columns. If empty, all rows form a single group.
        order_by: The sort order within a group. Tied rows are never split across tasks.
        totals: New columns that sum a non-null value up to and including the current row. The
            running total of `lit(1)` is the row number.
        previous: New columns that hold the last non-null value before the current row. For a
            struct, which is never null, this is the previous row's value.
        max_group_rows: Groups up to this size use a regular window with a single shuffle.
    """
    totals, previous = totals or {}, previous or {}
    df = df.withColumns({**totals, **previous})
    scan_args = (group_keys, order_by, list(totals), list(previous))
    if not group_keys:
        return _scan_partitions(df, *scan_args)
    # Null keys also form a group. Wrapping the keys in a struct makes the join null-safe.
    group_key = F.struct(*group_keys)
    group_sizes_df = df.groupBy(*group_keys).count()
    hot_keys_df = group_sizes_df.filter(F.col("count") > max_group_rows).select(
        group_key.alias("_hot")
    )
    if hot_keys_df.isEmpty():
        return _scan_groups(df, *scan_args)
    hot_keys_df = materialize(hot_keys_df)
    regular_df, skewed_df = [
        df.join(hot_keys_df, group_key == hot_keys_df["_hot"], how)
        for how in ("anti", "semi")
    ]
    return _scan_groups(regular_df, *scan_args).unionByName(
        _scan_partitions(skewed_df, *scan_args)
    )


def _scan_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str | Column],
    totals: list[str],
    previous: list[str],
) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {name: F.sum(name).over(running_window) for name in totals}
        | {
            name: F.last(name, ignorenulls=True).over(preceding_window)
            for name in previous
        }
    )


def _scan_partitions(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[str | Column],
    totals: list[str],
    previous: list[str],
) -> DataFrame:
    # Checkpoint so partition boundaries and row positions are stable across reads and retries.
    partitioned_df = truncate_lineage(
        df.orderBy(*group_keys, *order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    group_key = F.struct(*group_keys) if group_keys else F.col("_slice") >= 0
    scanned_df = _scan_groups(
        partitioned_df, ["_slice", *group_keys], ["_position"], totals, previous
    )
    # Safe to broadcast: each partition has at most two carryover rows, regardless of its size.
    carryovers_df = F.broadcast(
        _partition_carryovers(
            partitioned_df.withColumn("_group", group_key), totals, previous
        )
    )
    return (
        scanned_df.withColumn("_group", group_key)
        .join(carryovers_df, ["_slice", "_group"], "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_before.{name}", F.lit(0))
                for name in totals
            }
            | {name: F.coalesce(name, f"_before.{name}") for name in previous}
        )
        .select(*df.columns)
    )


def _partition_carryovers(
    partitioned_df: DataFrame, totals: list[str], previous: list[str]
) -> DataFrame:
    """Return the state carried from earlier partitions into each one's first and last group."""
    boundary_groups_df = (
        partitioned_df.groupBy("_slice")
        .agg(F.array(F.min("_group"), F.max("_group")).alias("ends"))
        .select("_slice", F.explode("ends").alias("_group"))
    )
    summaries_df = (
        partitioned_df.join(
            F.broadcast(boundary_groups_df), ["_slice", "_group"], "left_semi"
        )
        .groupBy("_slice", "_group")
        .agg(
            *[F.sum(name).alias(name) for name in totals],
            *[
                F.max_by(
                    name, F.when(F.col(name).isNotNull(), F.col("_position"))
                ).alias(name)
                for name in previous
            ],
        )
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = F.struct(
        *[F.sum(name).over(preceding_window).alias(name) for name in totals],
        *[
            F.last(name, ignorenulls=True).over(preceding_window).alias(name)
            for name in previous
        ],
    )
    return summaries_df.select("_slice", "_group", carryover.alias("_before"))
