"""File system utilities built on the Hadoop FileSystem API, so paths resolve as in Spark."""

import posixpath
import re
import uuid
from collections.abc import Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MAX_CONCURRENT_RENAMES = 8


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with the scheme and authority that Spark would use."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_nonempty_dir(spark: SparkSession, path: str) -> bool:
    """Return whether a directory exists and is not empty."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext()


def list_dir(spark: SparkSession, parent: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    return _glob_relative_paths(spark, parent, "*")


def list_subdirs_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the sorted names of the subdirectories of `parent` that contain a `marker` file."""
    return sorted(
        map(posixpath.dirname, _glob_relative_paths(spark, parent, f"*/{marker}"))
    )


def list_data_files(spark: SparkSession, parent: str) -> list[str]:
    """Return the relative paths of the files Spark reads in a directory and its partitions."""
    root_files = [
        name
        for name in _glob_relative_paths(spark, parent, "[^_.]*")
        if "=" not in name
    ]
    return root_files + _glob_relative_paths(spark, parent, "*=*/[^_.]*")


def get_marker_mtimes(
    spark: SparkSession, parent: str, marker: str
) -> dict[str, float]:
    """Map each subdirectory containing `marker` to the marker's modification time in seconds."""
    statuses = _glob(spark, parent, f"*/{marker}")
    return {
        _get_parent_dir_name(status): status.getModificationTime() / 1000
        for status in statuses
    }


def _glob(spark: SparkSession, parent: str, pattern: str):
    escaped_parent = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", parent)
    fs, hadoop_path = _resolve(spark, f"{escaped_parent}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def _glob_relative_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return matching paths relative to `parent`, fetched from the JVM as a single string."""
    if not (statuses := _glob(spark, parent, pattern)):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("/\0")
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("/\0"))


def _get_parent_dir_name(status) -> str:
    return status.getPath().getParent().getName()


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"cannot rename {source} to {target}")


def move_all(
    spark: SparkSession, names: Collection[str], source: str, target: str
) -> None:
    """Move files from one directory to another, preserving their relative paths."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                lambda name: rename(spark, f"{source}/{name}", f"{target}/{name}"),
                names,
            )
        )


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a marker file, updating its modification time and contents."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def get_mtime(spark: SparkSession, path: str) -> float:
    """Return a file's modification time in epoch seconds."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file via a temporary path and a rename, so it is only visible when complete."""
    touch(spark, f"{path}.partial", text)
    rename(spark, f"{path}.partial", path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def obstructed(spark: SparkSession, paths: Collection[str]) -> Iterator[None]:
    """Inject write failures under `paths` by temporarily creating an empty file at each one.

    The paths must not already exist. On exit, the files are renamed with a `.lifted` suffix.
    """
    if existing_paths := [path for path in paths if exists(spark, path)]:
        raise FileExistsError(existing_paths[0])
    for path in paths:
        touch(spark, path)
    try:
        yield
    finally:
        for path in paths:
            rename(spark, path, f"{path}.lifted")


class ScratchDir:
    """A randomly named temporary directory. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.name = f"{label}-{uuid.uuid4().hex}"
        self._path = f"{parent}/{self.name}"

    @property
    def path(self) -> str:
        """The directory path, which does not exist until the first write."""
        return self._path

    def discard(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = _resolve(self._spark, self._path)
        fs.delete(hadoop_path, True)
