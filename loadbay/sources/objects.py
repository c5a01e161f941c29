"""Access delivered files from inside Spark tasks.

Delivered files are listed in a manifest: a DataFrame with one row per file and either its `path`
or its `content`. Tasks open the files directly because Spark's built-in file sources need the full
list on the driver, skip names that start with `_`, and treat `[` or `*` in a name as a glob.
"""

import hashlib
import inspect
import io
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Errors specific to a single file. Any other I/O error fails the task so that Spark retries it.
UNAVAILABLE_ERRORS = (
    FileNotFoundError,
    IsADirectoryError,
    NotADirectoryError,
    PermissionError,
)

MAX_NAME_BYTES = 255
MAX_LINE_BYTES = 64 << 20
ROWS_PER_BATCH = 10_000

_URI_PATTERN = re.compile(r"(?:([a-z][a-z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FILESYSTEM_CACHE: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def resolve_uri(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a URI to a file system and a path within it. The path is treated literally."""
    scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups()
    if scheme in (None, "file"):
        return arrow_fs.LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    if base_uri not in _FILESYSTEM_CACHE:
        _FILESYSTEM_CACHE[base_uri] = arrow_fs.FileSystem.from_uri(base_uri)
    filesystem, root = _FILESYSTEM_CACHE[base_uri]
    return filesystem, root.rstrip("/") + path


def object_path(store: str, bucket: str, key: str) -> str:
    """Build an object's path under `store`, sanitizing the bucket and key against path traversal."""
    prefix = store if store.endswith("/") else f"{store}/"
    return prefix + "/".join(_sanitize_name(name) for name in [bucket, *key.split("/")])


def _sanitize_name(name: str) -> str:
    """Return `name`, or a unique hashed replacement if it is an invalid or reserved file name."""
    encoded = name.encode()
    sanitized = re.sub(r"[/\0]", "_", name)
    if (
        name == sanitized
        and name not in ("", ".", "..")
        and len(encoded) <= MAX_NAME_BYTES
    ):
        return name
    return f"{hashlib.sha256(encoded).hexdigest()[:32]}~{sanitized[-48:]}"


def versioned_key(key: str, file_id: int) -> str:
    """Return a key unique to one upload, preserving the folder and file extension."""
    return re.sub(r"(\.\w+)?\Z", rf"~v{file_id}\1", key, count=1)


def open_object(source: str | bytes) -> BinaryIO:
    """Open a file path or in-memory content for buffered random access."""
    if isinstance(source, bytes):
        return io.BytesIO(source)
    filesystem, path = resolve_uri(source)
    return io.BufferedReader(filesystem.open_input_file(path), buffer_size=1 << 16)


class LineTooLong(ValueError):
    """Raised when a line exceeds `MAX_LINE_BYTES`, the most a task will buffer."""


def read_line(file: BinaryIO) -> bytes:
    """Read the rest of the current line using bounded memory."""
    line = file.readline(MAX_LINE_BYTES + 1)
    if len(line) > MAX_LINE_BYTES:
        raise LineTooLong(f"a line has more than {MAX_LINE_BYTES} bytes")
    return line


def with_source(files: DataFrame) -> DataFrame:
    """Add the `source` column that `open_object` takes."""
    if "content" in files.columns:
        return files.withColumnRenamed("content", "source")
    return files.withColumn("source", files["path"])


def map_files(
    files: DataFrame,
    func: Callable[..., Iterable[tuple]],
    result_schema: StructType,
    keep: Sequence[str],
) -> DataFrame:
    """Apply `func` to each manifest row on executors and return the yielded tuples as a DataFrame.

    The parameters of `func` are bound to columns by name. Each output row contains its file's
    `keep` columns followed by the tuple's values. Rows are emitted in bounded Arrow batches.
    """
    input_cols = list(inspect.signature(func).parameters)
    output_schema = StructType([*[files.schema[name] for name in keep], *result_schema])
    arrow_types = [to_arrow_type(field.dataType) for field in result_schema]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                (index, *values)
                for index in range(batch.num_rows)
                for values in func(*[batch[name][index].as_py() for name in input_cols])
            )
            while chunk := list(islice(rows, ROWS_PER_BATCH)):
                indices, *columns = zip(*chunk)
                passthrough_arrays = (
                    batch.select(keep).take(pa.array(indices, pa.int32())).columns
                )
                result_arrays = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(columns, arrow_types)
                ]
                yield pa.record_batch(
                    [*passthrough_arrays, *result_arrays],
                    names=output_schema.fieldNames(),
                )

    return files.select(*dict.fromkeys([*keep, *input_cols])).mapInArrow(
        map_batches, output_schema
    )
