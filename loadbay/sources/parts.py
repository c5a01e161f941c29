"""Split and repartition files across tasks to avoid skew from huge files or many small ones."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.operators.cleaning import get_lineage_columns
from loadbay.session import core_count
from loadbay.sources.objects import with_source

# Larger files are split into parts: CSVs by byte range, and workbooks, being compressed, by sheet.
PART_BYTES = {"csv": 32 << 20, "xlsx": 4 << 20}
# Inline `content` is copied into every part, so these files get fewer, larger parts.
MAX_CONTENT_PARTS = 16
MAX_TASK_BYTES = 32 << 20
MIN_TASK_BYTES = 128 << 10
# Estimated cost of opening a file, in bytes, so that many small files are also spread across tasks.
OPEN_COST_BYTES = 16 << 10


def repartition_by_cores(files: DataFrame) -> DataFrame:
    """Repartition to one partition per core, for work that does not depend on file size."""
    return files.repartition(core_count(files.sparkSession))


def repartition_by_size(files: DataFrame, total_bytes: int | None = None) -> DataFrame:
    """Repartition files based on `total_bytes`, which is computed if not provided.

    Files with inline `content` are not shuffled if there is already at least one partition per core.
    """
    num_cores = core_count(files.sparkSession)
    if "content" in files.columns and files.rdd.getNumPartitions() >= num_cores:
        return files
    return _repartition_files(
        files, _total_bytes(files) if total_bytes is None else total_bytes
    )


def compact_manifest(files: DataFrame) -> DataFrame:
    """Rebalance after `repartition_by_cores` to avoid writing one tiny Parquet file per core."""
    return files.hint("rebalance")


def with_part_count(
    files: DataFrame, part_bytes: Mapping[str, int] = PART_BYTES
) -> DataFrame:
    """Add each file's `part_count`, based on its size and `format`."""
    part_size = F.when(F.col("format") == "csv", part_bytes["csv"]).otherwise(
        part_bytes["xlsx"]
    )
    part_count = F.greatest(F.ceil(F.col("size_bytes") / part_size), F.lit(1))
    if "content" in files.columns:
        part_count = F.least(part_count, F.lit(MAX_CONTENT_PARTS))
    return files.withColumn("part_count", part_count)


def split_into_parts(files: DataFrame, total_bytes: int | None = None) -> DataFrame:
    """Explode a manifest into one row per file part, with `source`, `part_no` and `part_count`.

    The number of partitions is based on `total_bytes`, which is computed if not provided.
    """
    parts = files.withColumn(
        "part_no", F.explode(F.sequence(F.lit(0), F.col("part_count") - 1))
    )
    if "content" not in files.columns:
        return with_source(
            _repartition_files(parts, total_bytes or _total_bytes(files))
        )
    # A file's parts start in the same partition, so they need a shuffle even if unsplit files do not.
    is_split = F.col("part_count") > 1
    repartitioned = repartition_by_size(parts.filter(~is_split), total_bytes)
    if split_bytes := _total_bytes(parts.filter(is_split)):
        repartitioned = repartitioned.unionByName(
            _repartition_files(parts.filter(is_split), split_bytes)
        )
    return with_source(repartitioned)


def part_columns(files: DataFrame) -> list[str]:
    """Return the columns that identify a decoded row's source file and part."""
    return [*get_lineage_columns(files), "part_no"]


def _repartition_files(files: DataFrame, total_bytes: int) -> DataFrame:
    min_partitions = min(
        core_count(files.sparkSession), 1 + total_bytes // MIN_TASK_BYTES
    )
    return files.repartition(
        max(math.ceil(total_bytes / MAX_TASK_BYTES), min_partitions)
    )


def _total_bytes(files: DataFrame) -> int:
    return files.agg(F.sum(F.col("size_bytes") + OPEN_COST_BYTES)).first()[0] or 0
