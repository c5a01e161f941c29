"""Readers for a data folder: Parquet extracts of a shop's uploads, events, raw rows and tables.

landing_files    every upload to the object store, with its binary content
arrival_events   the store's upload notifications, delivered at least once
raw_<table>      rows from delivered files, with lineage, before any cleaning
stored_<table>   a snapshot of a curated table after previous loads
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from loadbay.datasets import LINEAGE_SCHEMA, Dataset, build_schema
from loadbay.operators.cleaning import build_current_snapshot

UPLOAD_SCHEMA = build_schema(
    file_id=LongType(),
    bucket=StringType(),
    object_key=StringType(),
    uploaded_at=TimestampType(),
    content=BinaryType(),
)
EVENT_SCHEMA = build_schema(
    event_id=LongType(), event_time=TimestampType(), payload=StringType()
)


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a manifest of all uploads, with inline `content` instead of a path."""
    files = _read_extract(spark, data_dir, "landing_files", UPLOAD_SCHEMA)
    return files.withColumn("size_bytes", F.length("content").cast("long"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all arrival events, including redeliveries."""
    return _read_extract(spark, data_dir, "arrival_events", EVENT_SCHEMA)


def read_delivered(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read all raw rows delivered for a dataset."""
    lineage_fields = [
        LINEAGE_SCHEMA[name] for name in ("file_id", "row_no", "arrived_at")
    ]
    schema = StructType([*lineage_fields, *dataset.delivered_schema])
    return _read_extract(spark, data_dir, f"raw_{dataset.table}", schema)


def read_current(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Build the current curated snapshot from a dataset's deliveries."""
    return build_current_snapshot(read_delivered(spark, data_dir, dataset), dataset)


def read_stored(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's table as it was before the extracted deliveries were loaded."""
    return _read_extract(spark, data_dir, f"stored_{dataset.table}", dataset.schema)


def _read_extract(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
