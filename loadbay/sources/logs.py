"""Append-only logs with one folder per batch, which makes appends idempotent.

A batch is committed once Spark writes its success marker. Readers never see a partial batch, and
any number of writers can append concurrently. A frequently read log also keeps a summary, a
compacted copy of its older batches, to reduce the number of folders each read opens.
"""

import json
import posixpath
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from loadbay import folders
from loadbay.datasets import LINEAGE_SCHEMA, Dataset
from loadbay.session import microsecond_timestamps
from loadbay.sources.swaps import DataFolder
from loadbay.sources.tables import empty_df

MAX_RECENT_BATCHES = 24

_SUCCESS_MARKER = "_SUCCESS"
_SUMMARIES = "_summaries"
_COVERED = "batches.json"
_BATCH_PREFIX = "batch_id="
_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def new_batch_id() -> str:
    """Generate a unique id that sorts by creation time."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def micro_batch_id(spark: SparkSession, checkpoint: str, epoch: int) -> str:
    """Return the id of a running stream's micro-batch.

    Ids sort by checkpoint creation time, then by epoch. They are stable across replays and
    unique across checkpoints.
    """
    metadata_path = f"{checkpoint}/metadata"
    created_at = datetime.fromtimestamp(
        folders.get_mtime(spark, metadata_path), timezone.utc
    )
    query_id = json.loads(folders.read_text(spark, metadata_path))["id"]
    return f"{created_at:%Y%m%dT%H%M%S%f}-{query_id[:8]}-{epoch:012d}"


@dataclass(frozen=True)
class BatchLog:
    """A batch log stored under `path`, always written and read with an explicit schema."""

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = "parquet"

    @property
    def folder(self) -> DataFolder:
        """The `DataFolder` that holds the log's files."""
        return DataFolder(self.spark, *posixpath.split(self.path))

    def has(self, batch_id: str, marker: str = _SUCCESS_MARKER) -> bool:
        """Return whether a batch has `marker`. By default, this checks that it is committed."""
        return folders.exists(self.spark, f"{self._folder(batch_id)}/{marker}")

    def batch_ids(
        self, marker: str = _SUCCESS_MARKER, skip: Collection[str] = ()
    ) -> list[str]:
        """Return the sorted ids of the batches with `marker`, by default all committed batches.

        Batches in `skip` are excluded without checking their folders.
        """
        names = folders.list_dir(self.spark, self.path)
        ids = {
            name.removeprefix(_BATCH_PREFIX)
            for name in names
            if name.startswith(_BATCH_PREFIX)
        } - set(skip)
        summarised_ids = (
            self.summarised_ids() if ids and marker == _SUCCESS_MARKER else ()
        )
        return sorted(
            batch_id
            for batch_id in ids
            if batch_id in summarised_ids or self.has(batch_id, marker)
        )

    def recent_ids(self) -> list[str]:
        """Return the sorted ids of the committed batches that are not yet in the summary."""
        return self.batch_ids(skip=self.summarised_ids())

    def summarised_ids(self) -> set[str]:
        """Return the ids of the batches in the summary."""
        return self._summary()[1]

    def summarise(self, batch_ids: Collection[str] | None = None) -> None:
        """Compact the given batches, by default all recent ones, into the summary.

        Does nothing if there are fewer than `MAX_RECENT_BATCHES`.
        """
        batch_ids = self.recent_ids() if batch_ids is None else batch_ids
        if len(batch_ids) >= MAX_RECENT_BATCHES:
            summarised_ids = sorted({*batch_ids, *self.summarised_ids()})
            path = f"{self.path}/{_SUMMARIES}/{new_batch_id()}"
            with microsecond_timestamps(self.spark):
                self.read(summarised_ids).hint("rebalance").write.parquet(
                    f"{path}/rows"
                )
            folders.write_text(
                self.spark, f"{path}/{_COVERED}", json.dumps(summarised_ids)
            )

    def mark(self, batch_id: str, marker: str) -> None:
        """Mark a batch as processed by a consumer. Marker names start with an underscore."""
        folders.touch(self.spark, f"{self._folder(batch_id)}/{marker}")

    def add(self, df: DataFrame, batch_id: str) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            self.put(df, batch_id)

    def put(self, df: DataFrame, batch_id: str) -> None:
        """Write a batch, overwriting any previous attempt. Missing columns are null."""
        writer = df.to(self.schema).write.format(self.file_format).options(**_OPTIONS)
        with microsecond_timestamps(df.sparkSession):
            writer.mode("overwrite").save(self._folder(batch_id))

    def replace_files(self, files: Sequence[str], df: DataFrame) -> None:
        """Replace the given log files with `df`, keeping each row in the batch of its `file`."""
        batch_id = F.regexp_extract("file", f"^{_BATCH_PREFIX}(.*)/", 1).alias(
            "batch_id"
        )
        writer = df.select(*self.schema.fieldNames(), batch_id).write.partitionBy(
            "batch_id"
        )
        self.folder.swap(
            files, writer.format(self.file_format).options(**_OPTIONS).save
        )

    def read(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read the given batches, by default all that are currently committed."""
        requested_ids = set(self.batch_ids() if batch_ids is None else batch_ids)
        summary_path, summarised_ids = (
            self._summary() if len(requested_ids) > 1 else (None, set())
        )
        if not summary_path or not summarised_ids <= requested_ids:
            return self._read_folders(requested_ids)
        summary_rows = self.spark.read.schema(self.schema).parquet(
            f"{summary_path}/rows"
        )
        return summary_rows.unionByName(
            self._read_folders(requested_ids - summarised_ids)
        )

    def _read_folders(self, batch_ids: Collection[str]) -> DataFrame:
        if not batch_ids:
            return empty_df(self.spark, self.schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(self.schema)
            .options(**_OPTIONS)
        )
        return reader.load([self._folder(batch_id) for batch_id in sorted(batch_ids)])

    def _summary(self) -> tuple[str | None, set[str]]:
        """Return the path and batch ids of the latest complete summary."""
        for name in reversed(folders.list_dir(self.spark, f"{self.path}/{_SUMMARIES}")):
            path = f"{self.path}/{_SUMMARIES}/{name}"
            if folders.exists(self.spark, f"{path}/{_COVERED}"):
                return path, set(
                    json.loads(folders.read_text(self.spark, f"{path}/{_COVERED}"))
                )
        return None, set()

    def _folder(self, batch_id: str) -> str:
        if not batch_id or set(batch_id) & set("/\\"):
            raise ValueError(f"a batch id must be a plain name, not {batch_id!r}")
        return f"{self.path}/{_BATCH_PREFIX}{batch_id}"


def reject_log(spark: SparkSession, dataset: Dataset, rejected: str) -> BatchLog:
    """Return a dataset's JSON Lines log of rows with missing keys, with lineage and reason."""
    lineage_fields = [LINEAGE_SCHEMA["file_id"], LINEAGE_SCHEMA["row_no"]]
    reason_field = StructField("rejection_reason", StringType())
    schema = StructType([*lineage_fields, *dataset.delivered_schema, reason_field])
    return BatchLog(spark, f"{rejected}/{dataset.name}", schema, "json")


def write_rejects(
    rejects: DataFrame, dataset: Dataset, rejected: str, batch_id: str
) -> None:
    """Append a batch's rejected rows to the dataset's log. Nothing is written if there are none."""
    if not rejects.isEmpty():
        reject_log(rejects.sparkSession, dataset, rejected).add(rejects, batch_id)
