"""Build landing zone manifests: one row per upload, with its location, timestamp and size."""

import errno
import hashlib
import posixpath
import uuid
from collections.abc import Iterator

from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType

from loadbay import folders
from loadbay.datasets import build_schema
from loadbay.functions.object_keys import build_object_uri, split_uri
from loadbay.lake import RAW_ZONE, Lake
from loadbay.scratch import materialize
from loadbay.sources.objects import (
    UNAVAILABLE_ERRORS,
    resolve_uri,
    map_files,
    object_path,
    versioned_key,
)
from loadbay.sources.parts import (
    compact_manifest,
    repartition_by_cores,
    repartition_by_size,
)

# A raw zone has a folder per dataset, and often a subfolder per day.
FAN_OUT_LEVELS = 2
# Object stores reject longer keys.
MAX_KEY_BYTES = 1024

INVENTORY_SCHEMA = build_schema(
    file_id=LongType(),
    bucket=StringType(),
    object_key=StringType(),
    uploaded_at=TimestampType(),
    path=StringType(),
    size_bytes=LongType(),
    modified_micros=LongType(),
    digest=StringType(),
)

_FILE_SCHEMA = build_schema(
    path=StringType(), size_bytes=LongType(), modified_micros=LongType()
)
_ENTRY_SCHEMA = build_schema(
    path=StringType(),
    is_folder=BooleanType(),
    size_bytes=LongType(),
    modified_micros=LongType(),
)


def qualify_store(spark: SparkSession, store: str) -> str:
    """Fully qualify a store prefix so that tasks and Spark resolve it to the same location."""
    return store if "://" in store else folders.qualify_path(spark, store)


def list_landing(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return a manifest of all pending files in the raw zones of a lake's buckets."""
    if lake.store.endswith("://") and not lake.buckets:
        raise ValueError(f"name the buckets to list in {lake.store}")
    store = qualify_store(spark, lake.store)
    buckets = list(lake.buckets) or folders.list_dir(spark, store)
    raw_zone_uri = build_object_uri(F.col("path"), F.lit(RAW_ZONE), store)
    raw_zones = _paths_to_df(spark, buckets).withColumn("path", raw_zone_uri)
    files = _list_recursively(raw_zones).select(
        "*", F.inline(F.array(split_uri(F.col("path"), store)))
    )
    return _apply_inventory(files, lake)


def find_uploads(locations: DataFrame, lake: Lake) -> DataFrame:
    """Return a manifest of the files that currently exist at each `bucket` and `object_key`.

    Locations that are inaccessible or whose names are too long are treated as missing.
    """
    store = qualify_store(locations.sparkSession, lake.store)

    def stat_object(bucket: str, object_key: str) -> Iterator[tuple]:
        uri = object_path(store, bucket, object_key)
        try:
            filesystem, path = resolve_uri(uri)
            info = filesystem.get_file_info(path)
        except OSError as error:
            too_long = (
                error.errno == errno.ENAMETOOLONG
                or len(object_key.encode()) > MAX_KEY_BYTES
            )
            if too_long or isinstance(error, UNAVAILABLE_ERRORS):
                return
            raise
        if info.is_file:
            yield uri, info.size, info.mtime_ns // 1000

    locations = locations.select("bucket", "object_key").dropna().distinct()
    if lake.buckets:
        locations = locations.filter(F.col("bucket").isin(*lake.buckets))
    files = _save_manifest(
        map_files(
            repartition_by_cores(locations),
            stat_object,
            _FILE_SCHEMA,
            keep=locations.columns,
        )
    )
    return _apply_inventory(files, lake)


def _apply_inventory(files: DataFrame, lake: Lake) -> DataFrame:
    """Replace file metadata with the matching entries in the store's inventory, if it has one.

    A file missing from the inventory is kept as a new upload if it is in the raw zone. Otherwise
    it was moved by a job and is dropped.
    """
    spark = files.sparkSession
    if not (lake.inventory and folders.exists(spark, lake.inventory)):
        return files
    reader = spark.read.schema(INVENTORY_SCHEMA).option("recursiveFileLookup", "true")
    inventory = reader.parquet(lake.inventory)
    join_keys = _FILE_SCHEMA.fieldNames()
    raw_files = files.filter(F.col("object_key").startswith(RAW_ZONE))
    new_files = raw_files.join(inventory, join_keys, "left_anti")
    known_files = inventory.join(files, join_keys, "left_semi")
    return materialize(known_files.unionByName(new_files, allowMissingColumns=True))


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a manifest of one file or all files under a folder, using paths as object keys."""
    if not folders.exists(spark, path):
        raise FileNotFoundError(path)
    files = _list_recursively(_paths_to_df(spark, [folders.qualify_path(spark, path)]))
    return files.withColumn("object_key", F.col("path"))


def _paths_to_df(spark: SparkSession, paths: list[str]) -> DataFrame:
    path_array = F.lit(paths).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(path_array).alias("path"))


def _list_recursively(roots: DataFrame) -> DataFrame:
    """Eagerly list files on executors. The top levels fan out, then one task lists each subtree."""
    entries = roots.withColumn("is_folder", F.lit(True)).to(_ENTRY_SCHEMA)
    for _ in range(FAN_OUT_LEVELS):
        entries = repartition_by_cores(_expand_folders(entries, recursive=False))
    files = _expand_folders(entries, recursive=True).filter(~F.col("is_folder"))
    return _save_manifest(files.drop("is_folder"))


def _save_manifest(files: DataFrame) -> DataFrame:
    """Add `file_id` and `uploaded_at`, then materialize the manifest.

    An upload gets the same id however it is discovered. Re-uploading to a key produces a new id.
    """
    file_id = F.xxhash64("path", "modified_micros", "size_bytes").alias("file_id")
    uploaded_at = F.timestamp_micros("modified_micros").alias("uploaded_at")
    return materialize(compact_manifest(files.select(file_id, uploaded_at, "*")))


def _expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
    """Replace each folder entry with its contents. File entries pass through unchanged."""

    def expand_entry(
        path: str, is_folder: bool, size_bytes: int | None, modified_micros: int | None
    ) -> Iterator[tuple]:
        if not is_folder:
            yield path, False, size_bytes, modified_micros
            return
        uri = path.rstrip("/")
        filesystem, fs_path = resolve_uri(uri)
        root_info = filesystem.get_file_info(fs_path)
        selector = FileSelector(fs_path, allow_not_found=True, recursive=recursive)
        for info in (
            [root_info] if root_info.is_file else filesystem.get_file_info(selector)
        ):
            entry_uri = uri + info.path.removeprefix(fs_path)
            yield entry_uri, not info.is_file, info.size, (info.mtime_ns or 0) // 1000

    return map_files(entries, expand_entry, _ENTRY_SCHEMA, keep=[])


def restore_uploads(
    uploads: DataFrame, lake: Lake, *, versioned: bool = True
) -> DataFrame:
    """Write each upload's `content` back to the store and return the resulting manifest.

    A key may have been uploaded more than once, so each file name includes its upload id, as in
    a versioned bucket. If `versioned` is false, keys must be unique and are used unchanged.
    The manifest keeps the original `object_key` and is appended to the lake's inventory, if any.
    """
    store = qualify_store(uploads.sparkSession, lake.store)

    def write_object(
        file_id: int, bucket: str, object_key: str, content: bytes
    ) -> Iterator[tuple]:
        key = versioned_key(object_key, file_id) if versioned else object_key
        filesystem, path = resolve_uri(uri := object_path(store, bucket, key))
        folder = posixpath.dirname(path)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.partial"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)
        modified_micros = filesystem.get_file_info(path).mtime_ns // 1000
        yield uri, len(content), modified_micros, hashlib.sha256(content).hexdigest()

    keep_cols = INVENTORY_SCHEMA.fieldNames()[:4]
    result_schema = INVENTORY_SCHEMA[4:]
    manifest = compact_manifest(
        map_files(repartition_by_size(uploads), write_object, result_schema, keep_cols)
    )
    return materialize(
        manifest, lake.inventory and f"{lake.inventory}/{uuid.uuid4().hex}"
    )
