"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadbay.folders import ScratchDir
from loadbay.session import microsecond_timestamps

# Parquet options for files read only once or twice, where dictionary encoding is not worth the cost.
TEMP_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# Parquet options for full-row copies, which are large enough to justify stronger compression.
COMPRESSED_WRITE_OPTIONS = {"compression": "zstd"}

_SCOPE_KEY = "loadbay.scratch.scope"
_SETUP_LOCK = threading.Lock()
_LOCAL_FOLDERS: list[tempfile.TemporaryDirectory] = []


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A local session without the setting gets a temporary folder, which goes when Python exits.
    On a cluster the setting is required, since only its operator knows a shared location.
    """
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            sc.setCheckpointDir(configured_dir or _local_folder(sc.master))
        return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="loadbay-", ignore_cleanup_errors=True
    )
    _LOCAL_FOLDERS.append(temp_dir)
    return f"file:{temp_dir.name}"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new shared scratch path, cleaned up by the enclosing `scratch_scope`, if any."""
    scope_path = spark.sparkContext.getLocalProperty(_SCOPE_KEY)
    return ScratchDir(spark, scope_path or shared_folder(spark), label).path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new shared scratch directory and delete it on exit."""
    scratch_dir = ScratchDir(spark, shared_folder(spark), label)
    try:
        yield scratch_dir.path
    finally:
        scratch_dir.discard()


@contextmanager
def scratch_scope(spark: SparkSession, label: str) -> Iterator[None]:
    """On exit, delete the scratch data materialized by the block and its concurrent jobs."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    with scratch_folder(spark, label) as path:
        sc.setLocalProperty(_SCOPE_KEY, path)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope)


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Eagerly write a reliable checkpoint and return the checkpointed DataFrame."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize(
    frame: DataFrame,
    path: str | None = None,
    options: Mapping[str, str] = TEMP_WRITE_OPTIONS,
) -> DataFrame:
    """Write a DataFrame to a new Parquet directory and read it back.

    Unlike a checkpoint, the result has accurate size statistics, so Spark broadcasts it only if
    it really is small, and downstream steps benefit from column pruning.
    """
    spark = frame.sparkSession
    path = path or create_scratch_folder(spark, "table")
    with microsecond_timestamps(spark):
        frame.write.options(**options).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
