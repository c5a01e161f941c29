"""Joins that stay parallel when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.operators.cleaning import union_by_name
from loadbay.operators.sequencing import MAX_GROUP_ROWS, scan_in_order
from loadbay.scratch import truncate_lineage

# Maximum versions per key that an as-of join attaches to each probe row as an array.
MAX_LISTED_VERSIONS = 100


def join_dimension(
    facts: DataFrame, dimension: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join facts to a dimension with few rows per key. Join keys must be strings or integers.

    Spark broadcasts the dimension if it is small at runtime, and otherwise splits skewed fact
    partitions across several tasks. Skew join optimization requires a dedicated shuffle on both
    sides, which Spark skips for a side that was just grouped or joined by the key. Joining on a
    binary copy of the key forces that shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    binary_keys = {
        f"_{key}_bytes": F.col(key).cast("string").cast("binary") for key in keys
    }
    dimension = dimension.withColumns(binary_keys).drop(*keys)
    return (
        facts.withColumns(binary_keys)
        .join(dimension, list(binary_keys), how)
        .drop(*binary_keys)
    )


def as_of_join(
    probes: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    tie_break: Column,
    match: Column,
    max_listed: int = MAX_LISTED_VERSIONS,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a `match` to each probe row from its key's latest version with `since` <= `at`.

    Ties on the timestamp resolve to the greatest `tie_break`. `match` must be a struct, so that
    it is null only when no version matches.

    The versions are counted eagerly. If no key has more than `max_listed`, each probe searches an
    array of its key's versions. Otherwise both sides are unioned and scanned in time order, and
    each probe takes the last preceding version. Both are linear; a range join would be quadratic.
    """
    version_rows = versions.dropna(subset=[*keys, since]).select(
        *keys,
        F.col(since).alias("_time"),
        tie_break.alias("_tie_break"),
        match.alias("_version"),
    )
    if (
        version_rows.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_listed)
        .isEmpty()
    ):
        matched = _as_of_join_with_arrays(probes, version_rows, keys, at)
    else:
        matched = _as_of_join_with_scan(
            truncate_lineage(probes), version_rows, keys, at, max_group_rows
        )
    return matched.select(*probes.columns, "match")


def _as_of_join_with_arrays(
    probes: DataFrame, version_rows: DataFrame, keys: Sequence[str], at: str
) -> DataFrame:
    version_array = F.collect_list(F.struct("_time", "_tie_break", "_version"))
    versions_by_key = version_rows.groupBy(*keys).agg(
        F.sort_array(version_array, asc=False).alias("_versions")
    )
    latest = F.get(
        F.filter("_versions", lambda version: version["_time"] <= F.col(at)), 0
    )
    return join_dimension(probes, versions_by_key, keys).withColumn(
        "match", latest["_version"]
    )


def _as_of_join_with_scan(
    probes: DataFrame,
    version_rows: DataFrame,
    keys: Sequence[str],
    at: str,
    max_group_rows: int,
) -> DataFrame:
    # Salt with a row hash so that probes with the same timestamp can be split across tasks.
    probe_rows = probes.withColumns(
        {
            "_time": F.col(at),
            "_is_probe": F.lit(True),
            "_spread": F.hash(*probes.columns),
        }
    )
    timeline = scan_in_order(
        union_by_name([probe_rows, version_rows.withColumn("_is_probe", F.lit(False))]),
        keys,
        ["_time", "_is_probe", "_tie_break", "_spread"],
        previous={"match": F.col("_version")},
        max_group_rows=max_group_rows,
    )
    return timeline.filter("_is_probe")
