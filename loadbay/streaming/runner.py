"""Shared helpers for starting streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loadbay.scratch import scratch_scope
from loadbay.session import core_count, session_settings
from loadbay.sources.logs import micro_batch_id

BatchHandler = Callable[[DataFrame, str], None]

# Without a watermark, state grows with the number of keys, so store it on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with every micro-batch and its ID, resuming from `checkpoint`.

    After a failure the last batch is reprocessed with the same ID, so `handler` must be idempotent.
    IDs are unique across streams. Data that `handler` materializes is scoped to its batch.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope(spark, "batch"):
            handler(batch_df, micro_batch_id(spark, checkpoint, epoch_id))

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_batch).start()


def start_stateful_foreach_batch(
    stream_df: DataFrame, handler: BatchHandler, checkpoint: str, output_mode: str
) -> StreamingQuery:
    """Start a stateful query through `start_foreach_batch`, with one state store per core.

    Every store is opened and committed in every batch, and Spark cannot coalesce them as it does
    shuffle partitions. Their number is fixed when the checkpoint is first written.
    """
    spark = stream_df.sparkSession
    partition_settings = {"spark.sql.shuffle.partitions": str(core_count(spark))}
    with session_settings(spark, _STATE_SETTINGS | partition_settings):
        return start_foreach_batch(stream_df, handler, checkpoint, output_mode)
