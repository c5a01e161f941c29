"""Streaming jobs that process file arrival events."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampType

from loadbay.datasets import build_schema
from loadbay.functions.times import truncate_to_utc_hour
from loadbay.lake import Lake
from loadbay.operators.admission import route_arrivals
from loadbay.plans.gate import gate_lock, inspect_arrivals, record_verdicts
from loadbay.plans.ingest import ingest, quarantine
from loadbay.plans.notices import send_notifications
from loadbay.sources.extracts import EVENT_SCHEMA
from loadbay.sources.logs import BatchLog
from loadbay.streaming.runner import start_foreach_batch, start_stateful_foreach_batch

ARRIVAL_COUNT_SCHEMA = build_schema(
    hour_start=TimestampType(), route=StringType(), event_count=LongType()
)


def stream_arrivals(
    spark: SparkSession, events_dir: str, separator: str = "\n", *, unwrap: bool = True
) -> DataFrame:
    """Stream and route arrival events from a directory of text files, delimited by `separator`.

    An event is a raw object store notification, which has no ID and uses the processing time as
    its event time. With `unwrap`, it may also be a JSON envelope with an `event_id`, an
    `event_time` and the notification as `payload`.
    """
    raw_df = spark.readStream.text(
        events_dir, lineSep=separator, recursiveFileLookup=True
    )
    event = F.struct(
        F.lit(None).cast("long").alias("event_id"),
        F.current_timestamp().alias("event_time"),
        F.col("value").alias("payload"),
    )
    if unwrap:
        envelope = F.from_json("value", EVENT_SCHEMA, {"timeZone": "UTC"})
        is_wrapped = (
            envelope["event_id"].isNotNull() & envelope["event_time"].isNotNull()
        )
        event = F.when(is_wrapped, envelope).otherwise(event)
    return route_arrivals(raw_df.select(F.inline(F.array(event))))


def stream_ingest(
    arrivals: DataFrame,
    lake: Lake,
    checkpoint: str,
    inventory: Callable[[], DataFrame] | None = None,
) -> StreamingQuery:
    """Validate every routed arrival, ingest each upload once, and send a notification per load.

    `inventory` returns a manifest of all versions of all object keys, used to match each event to
    the upload as of its event time. The logs track processed uploads and table lineage gives the
    later upload precedence, so duplicate, late and out-of-order events need no streaming state.
    """
    spark = arrivals.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        with gate_lock(spark, lake):
            resolved_df, files_df = inspect_arrivals(
                batch_df, lake, inventory() if inventory else None
            )
            record_verdicts(
                resolved_df, files_df, quarantine(files_df, lake), lake, batch_id
            )
        ingest(spark, lake, files_df)
        send_notifications(spark, lake)

    return start_foreach_batch(arrivals.drop("payload"), process_batch, checkpoint)


def stream_arrival_counts(
    arrivals: DataFrame, output: str, checkpoint: str
) -> StreamingQuery:
    """Count distinct events per hour and route, where a route is a dataset or an error."""
    routes_df = arrivals.select(
        "event_id",
        truncate_to_utc_hour(F.col("event_time")).alias("hour_start"),
        F.coalesce("error", "dataset").alias("route"),
    )
    counts_df = (
        routes_df.dropDuplicates(["event_id"])
        .groupBy("hour_start", "route")
        .agg(F.count("*").alias("event_count"))
    )
    log = BatchLog(arrivals.sparkSession, output, ARRIVAL_COUNT_SCHEMA)
    return start_stateful_foreach_batch(counts_df, log.put, checkpoint, "update")


def read_arrival_counts(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest count per hour and route. Counts only increase, so this is the maximum."""
    updates_df = BatchLog(spark, output, ARRIVAL_COUNT_SCHEMA).read()
    return updates_df.groupBy("hour_start", "route").agg(
        F.max("event_count").alias("event_count")
    )
