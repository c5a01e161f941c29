"""Measure a job's shuffle size from the shuffle files written by a local Spark session."""

from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    """Run a job and return the total size in bytes of the new shuffle files."""
    existing_files = _get_shuffle_file_sizes(spark)
    job()
    return sum(
        size
        for file, size in _get_shuffle_file_sizes(spark).items()
        if file not in existing_files
    )


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for local_dir in disk_block_manager.localDirsString():
        for file in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes
