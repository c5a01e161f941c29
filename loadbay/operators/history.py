"""Build point-in-time snapshots and change feeds from a table's history of raw rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.datasets import Dataset
from loadbay.functions.parsing import parse_as
from loadbay.operators.cleaning import (
    apply_schema,
    build_current_snapshot,
    dedup_by_key,
    filter_valid_keys,
    get_latest_per_key,
    get_lineage_columns,
    get_precedence_order,
)
from loadbay.operators.joins import join_dimension
from loadbay.operators.sequencing import scan_in_order
from loadbay.scratch import truncate_lineage, materialize


def get_file_order_columns(rows: DataFrame) -> list[str]:
    """Return the columns that sort files in load order."""
    return [name for name in get_lineage_columns(rows) if name != "row_no"]


def get_snapshot_as_of(
    history: DataFrame, dataset: Dataset, as_of: datetime
) -> DataFrame:
    """Return the table snapshot built from the rows that arrived at or before `as_of`."""
    return build_current_snapshot(history.filter(F.col("arrived_at") <= as_of), dataset)


def diff_snapshots(
    history: DataFrame, dataset: Dataset, start_time: datetime, end_time: datetime
) -> DataFrame:
    """Return the keys whose row differs between two timestamps, with the `old` and `new` values.

    Both states are computed in one aggregation, so there is one shuffle and no join.
    """
    rows = filter_valid_keys(history, dataset).filter(F.col("arrived_at") <= end_time)
    values = F.struct(*dataset.value_columns)
    precedence = F.struct(*get_precedence_order(rows))
    states = rows.groupBy(dataset.key).agg(
        F.max_by(values, F.when(F.col("arrived_at") <= start_time, precedence)).alias(
            "old"
        ),
        F.max_by(values, F.when(F.col("arrived_at") > start_time, precedence)).alias(
            "new"
        ),
    )
    parsed = states.filter(F.col("new").isNotNull()).withColumns(
        {state: _parse_values(F.col(state), dataset) for state in ("old", "new")}
    )
    return parsed.filter(~F.col("old").eqNullSafe(F.col("new"))).withColumn(
        "change", F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    )


def _parse_values(values: Column, dataset: Dataset) -> Column:
    fields = [
        (
            parse_as(values[name], dataset.schema[name].dataType).alias(name)
            if name in dataset.converted_late
            else values[name].alias(name)
        )
        for name in dataset.value_columns
    ]
    return F.when(values.isNotNull(), F.struct(*fields))


def build_row_versions(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one typed row per file and key, with its `version_no` and the `previous` version."""
    deduplicated = dedup_by_key(filter_valid_keys(history, dataset), dataset.key)
    versions = truncate_lineage(apply_schema(deduplicated, dataset.schema))
    return scan_in_order(
        versions,
        [dataset.key],
        get_file_order_columns(versions),
        totals={"version_no": F.lit(1)},
        previous={"previous": F.struct("file_id", *dataset.value_columns)},
    )


def build_change_feed(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Classify each row version as insert, update or unchanged, and list the changed columns."""
    previous = F.col("previous")
    column_diffs = [
        F.when(~F.col(name).eqNullSafe(previous[name]), name)
        for name in dataset.value_columns
    ]
    changed_columns = F.when(
        previous.isNotNull(), F.nullif(F.concat_ws(",", *column_diffs), F.lit(""))
    )
    change_type = F.when(previous.isNull(), "insert").when(
        changed_columns.isNull(), "unchanged"
    )
    return build_row_versions(history, dataset).select(
        "file_id",
        F.col("version_no").cast("int"),
        change_type.otherwise("update").alias("change"),
        changed_columns.alias("changed_columns"),
        *dataset.columns,
    )


def find_reversions(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Find updates that revert a key to earlier values, such as when a file is re-sent.

    `undone_file_id` is the file that was overwritten, and `restored_file_id` the one that last
    introduced the restored values.
    """
    values = F.struct(*dataset.value_columns)
    previous_values = F.col("previous").dropFields("file_id")
    changes = truncate_lineage(
        build_row_versions(history, dataset)
        .filter(~values.eqNullSafe(previous_values))
        .select(
            dataset.key,
            "file_id",
            F.col("previous.file_id").alias("undone_file_id"),
            "version_no",
            values.alias("values"),
        )
    )
    candidates = scan_in_order(
        changes,
        [dataset.key, "values"],
        ["version_no"],
        previous={"restored_file_id": F.col("file_id")},
    )
    return candidates.dropna(subset="restored_file_id").drop("version_no", "values")


def build_scd2_intervals(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Build an SCD Type 2 table of each key's values from `valid_from` up to `valid_to`."""
    key = dataset.key
    values = F.struct(*dataset.value_columns)
    deduplicated = get_latest_per_key(
        filter_valid_keys(history, dataset), key, "arrived_at"
    )
    versions = apply_schema(deduplicated, dataset.schema).select(
        *dataset.columns, F.col("arrived_at").alias("valid_from")
    )
    versions = scan_in_order(
        truncate_lineage(versions), [key], ["valid_from"], previous={"previous": values}
    )
    changes = truncate_lineage(
        versions.filter(~values.eqNullSafe(F.col("previous"))).drop("previous")
    )
    return scan_in_order(
        changes,
        [key],
        [F.desc("valid_from")],
        previous={"valid_to": F.col("valid_from")},
    )


def count_inserts_per_file(
    recent_rows: DataFrame, new_keys: DataFrame, dataset: Dataset
) -> DataFrame:
    """Count the `new_keys` `inserted` per file, attributing each to the first file containing it."""
    first_file = F.min_by(
        "file_id", F.struct(*get_file_order_columns(recent_rows))
    ).alias("file_id")
    keys = filter_valid_keys(recent_rows, dataset).groupBy(dataset.key).agg(first_file)
    inserted = keys.join(new_keys, dataset.key, "left_semi")
    return inserted.groupBy("file_id").agg(F.count("*").alias("inserted"))


def compute_merge_counts(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Count each file's distinct keys, and how many of them first or last appear in that file.

    The result has the file ordering columns, `source_rows`, `inserted` and `still_current`.
    """
    order_columns = get_file_order_columns(history)
    min_exprs = [F.min(name).alias(name) for name in order_columns if name != "file_id"]
    files = materialize(history.groupBy("file_id").agg(*min_exprs))
    keys = filter_valid_keys(history, dataset).select(dataset.key, "file_id")
    first_and_last_files = (
        join_dimension(keys, files, "file_id")
        .groupBy(dataset.key)
        .agg(
            F.min_by("file_id", F.struct(*order_columns)).alias("inserted"),
            F.max_by("file_id", F.struct(*order_columns)).alias("still_current"),
        )
        .unpivot([], ["inserted", "still_current"], "measure", "file_id")
    )
    source_rows = keys.distinct().select(
        F.lit("source_rows").alias("measure"), "file_id"
    )
    metrics = ["source_rows", "inserted", "still_current"]
    counts = _aggregate_file_metrics(
        first_and_last_files.unionByName(source_rows), metrics
    )
    return files.join(counts, "file_id", "left").fillna(0, metrics)


def _aggregate_file_metrics(
    metric_rows: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    counts = [F.count_if(F.col("measure") == name).alias(name) for name in metrics]
    return metric_rows.groupBy("file_id").agg(*counts)


def build_merge_history(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Build the version log: each file's insert and update counts and the resulting row count."""
    counts = truncate_lineage(compute_merge_counts(history, dataset))
    totals = {"version": F.lit(1), "table_rows": F.col("inserted")}
    return scan_in_order(
        counts, [], get_file_order_columns(counts), totals=totals
    ).select(
        "file_id",
        "arrived_at",
        (F.col("version") - 1).alias("version"),
        "source_rows",
        "inserted",
        (F.col("source_rows") - F.col("inserted")).alias("updated"),
        "table_rows",
        "still_current",
    )
