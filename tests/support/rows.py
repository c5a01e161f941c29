"""Builders for synthetic orders, timestamps and events."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.datasets import LINEAGE_SCHEMA, ORDERS
from loadbay.sources.extracts import EVENT_SCHEMA
from tests.support.awkward_shop import make_event_payload
from tests.support.files import make_csv_bytes


def april_timestamp(hours: float) -> datetime:
    """Return the timestamp `hours` hours after 2025-04-01 00:00 UTC."""
    return datetime(2025, 4, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def april_date(day: int | None) -> date | None:
    return day and date(2025, 4, day)


def create_jvm_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so evaluating it does not start a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_orders_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create curated orders from (order ID, amount, day of April) tuples."""
    records = [
        (1, order_id, "u", None, amount, april_date(day))
        for order_id, amount, day in rows
    ]
    return create_jvm_df(spark, records, ORDERS.schema)


def create_raw_orders_df(
    spark: SparkSession, file_id: int, *rows: tuple, first_row: int = 1
) -> DataFrame:
    """Create raw rows from `create_orders_df` tuples, for a file arriving `file_id` hours into April."""
    records = [
        (
            april_timestamp(file_id),
            None,
            file_id,
            row_no,
            1,
            order_id,
            "u",
            None,
            amount,
            day and str(april_date(day)),
        )
        for row_no, (order_id, amount, day) in enumerate(rows, first_row)
    ]
    return create_jvm_df(
        spark, records, StructType([*LINEAGE_SCHEMA, *ORDERS.delivered_schema])
    )


def build_orders_csv(*rows: tuple) -> bytes:
    """Build a source CSV file from (order ID, amount, day of April) tuples."""
    records = [
        (1, order_id, "u", "", amount, april_date(day))
        for order_id, amount, day in rows
    ]
    return make_csv_bytes(ORDERS.columns, *records)


def summary(orders_df: DataFrame) -> list[tuple]:
    """Collect orders as the tuples that `create_orders_df` accepts, sorted by order ID."""
    rows = orders_df.orderBy("order_id").collect()
    return [(row.order_id, row.total_amount, row.date and row.date.day) for row in rows]


def events(
    spark: SparkSession, object_keys: dict[int, str], bucket: str = "drop"
) -> DataFrame:
    """Create arrival events from {event_id: object key}, each timestamped `event_id` hours into April."""
    records = [
        (event_id, april_timestamp(event_id), make_event_payload(bucket, key))
        for event_id, key in object_keys.items()
    ]
    return create_jvm_df(spark, records, EVENT_SCHEMA)
