"""Spark session configuration and concurrent execution of independent jobs."""

import math
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Number of narrow rows that a task can group or sort in about 100 MB.
ROWS_PER_TASK = 1_000_000

_SETTINGS_LOCK = threading.Lock()
_OVERRIDE_REF_COUNTS: Counter[tuple] = Counter()
_ORIGINAL_SETTINGS: dict[tuple, dict[str, str | None]] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName("loadbay")
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings and restore the original values on exit.

    Identical overrides are reference-counted across threads: the last to exit restores the values.
    """
    override_key = (id(spark), *settings.items())
    with _SETTINGS_LOCK:
        if not _OVERRIDE_REF_COUNTS[override_key]:
            _ORIGINAL_SETTINGS[override_key] = {
                name: spark.conf.get(name, None) for name in settings
            }
            _apply_settings(spark, settings)
        _OVERRIDE_REF_COUNTS[override_key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _OVERRIDE_REF_COUNTS[override_key] -= 1
            if not _OVERRIDE_REF_COUNTS[override_key]:
                del _OVERRIDE_REF_COUNTS[override_key]
                _apply_settings(spark, _ORIGINAL_SETTINGS.pop(override_key))


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def microsecond_timestamps(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet timestamps as microseconds.

    Spark's legacy default (INT96) is slower and has no statistics, so time filters cannot skip data.
    """
    return session_settings(
        spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let a task write to a few dozen partitions without sorting its rows first."""
    return session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "36"})


def parallelism(spark: SparkSession) -> int:
    """Return the task count for shuffles whose cost Spark cannot estimate from the input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently.

    With dynamic allocation, use `parallelism`, since the cluster only scales up given more tasks.
    """
    if spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return parallelism(spark)
    return spark.sparkContext.defaultParallelism


def task_count_for_rows(spark: SparkSession, rows: float) -> int:
    """Return the task count needed to group or sort this many narrow rows without spilling."""
    return max(core_count(spark), math.ceil(rows / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in order.

    All jobs finish before the first error is raised, so no writes are left in progress.
    """
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
