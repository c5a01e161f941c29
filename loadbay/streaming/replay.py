"""Replay a stored table through a streaming job to backfill it or test restart recovery."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadbay import folders
from loadbay.scratch import COMPRESSED_WRITE_OPTIONS, create_scratch_folder
from loadbay.session import run_concurrently, microsecond_timestamps, unsorted_writes

REPLAY_BATCH_COUNT = 3


class ReplayFeed:
    """A file source that delivers all rows of a table to an input directory in random batches.

    Rows are written as Parquet, or as text if `separator` is set, which requires a single column.
    """

    def __init__(self, rows: DataFrame, separator: str | None = None):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        scratch_dir = create_scratch_folder(self._spark, "feed")
        self._waiting = f"{scratch_dir}/waiting"
        self.inbox = f"{scratch_dir}/inbox"
        batch_index = F.floor(F.rand(seed=0) * REPLAY_BATCH_COUNT)
        writer = rows.withColumn("instalment", batch_index).write.partitionBy(
            "instalment"
        )
        with microsecond_timestamps(self._spark), unsorted_writes(self._spark):
            if separator:
                writer.text(self._waiting, lineSep=separator)
            else:
                writer.options(**COMPRESSED_WRITE_OPTIONS).parquet(self._waiting)
        folders.make_dirs(self._spark, self.inbox)

    def stream(self) -> DataFrame:
        """Read the input directory as a Parquet stream with the table's schema."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.inbox)

    def deliver(self, batch_index: int) -> None:
        """Move one staged batch into the input directory."""
        source_path = f"{self._waiting}/instalment={batch_index}"
        if folders.exists(self._spark, source_path):
            folders.rename(self._spark, source_path, f"{self.inbox}/{batch_index}")


def replay(start_query: Callable[..., StreamingQuery], *tables: DataFrame) -> None:
    """Replay whole tables through a job in micro-batches, restarting it after the first batch.

    `start_query` receives one stream per table and must use the same checkpoint for both runs.
    """
    feeds = run_concurrently(
        tables[0].sparkSession, *[partial(ReplayFeed, df) for df in tables]
    )
    replay_feeds(lambda: start_query(*[feed.stream() for feed in feeds]), *feeds)


def replay_feeds(start_query: Callable[[], StreamingQuery], *feeds: ReplayFeed) -> None:
    """Like `replay`, but for a job that reads the feeds' input directories directly."""
    for batch_indices in (range(1), range(1, REPLAY_BATCH_COUNT)):
        query = None
        try:
            for batch_index in batch_indices:
                for feed in feeds:
                    feed.deliver(batch_index)
                query = query or start_query()
                query.processAllAvailable()
        finally:
            if query:
                query.stop()
