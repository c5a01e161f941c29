"""Load a dataset: read files, reject rows with missing keys and upsert into the curated table."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampType

from loadbay import folders
from loadbay.datasets import (
    LINEAGE_SCHEMA,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Dataset,
    build_schema,
)
from loadbay.operators.admission import inspect_files, with_arrival_time
from loadbay.operators.cleaning import (
    COUNT_COLUMNS,
    batch_counts,
    build_current_snapshot,
    filter_valid_keys,
    get_rejected_rows,
    union_by_name,
)
from loadbay.operators.history import get_snapshot_as_of
from loadbay.operators.merging import upsert
from loadbay.plans.upserts import merge_while_locked, table_lock
from loadbay.scratch import materialize, scratch_folder, scratch_scope
from loadbay.session import run_concurrently
from loadbay.sources import deliveries
from loadbay.sources.landing import list_files
from loadbay.sources.logs import BatchLog, new_batch_id, reject_log, write_rejects
from loadbay.sources.parts import compact_manifest
from loadbay.sources.tables import read_table
from loadbay.verdicts import ADMITTED

logger = logging.getLogger(__name__)

LOAD_LOG_SCHEMA = build_schema(
    file_id=LongType(),
    **dict.fromkeys(COUNT_COLUMNS, LongType()),
    cause=StringType(),
    logged_at=TimestampType(),
)
_RECORDED = "_RECORDED"
_MERGED = "_MERGED"
_FIRST = "_CREATED_THE_TABLE"
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_MICROSECOND = timedelta(microseconds=1)


class Loader:
    """Loads one dataset in two idempotent steps: record and merge.

    Recording appends a batch to the table's history, rows with missing keys to the reject log and
    row counts to the load log. It is append-only, so runs can record concurrently. Merging
    upserts everything recorded since the last merge. Merges are serialized by the table lock, and
    batches that queue up during one merge are applied together by the next.

    Attributes:
        log: The load log, with each file's row counts or failure `cause`. An error that fails a
            whole step is logged without a `file_id`.
    """

    def __init__(
        self, spark: SparkSession, dataset: Dataset, processed: str, rejected: str
    ):
        self.spark = spark
        self.dataset = dataset
        self.processed = processed
        self.rejected = rejected
        self.log = BatchLog(
            spark, f"{processed}/_loads/{dataset.table}", LOAD_LOG_SCHEMA, "json"
        )
        schema = StructType(
            [*LINEAGE_SCHEMA, *dataset.delivered_schema, deliveries.CAUSE_FIELD]
        )
        self._batches = BatchLog(spark, f"{processed}/_history/{dataset.table}", schema)
        history_path = self._batches.path
        self._adopted = BatchLog(
            spark, f"{history_path}/_adopted", dataset.stored_schema
        )
        key_schema = StructType([dataset.schema[dataset.key]])
        self._inserted = BatchLog(spark, f"{history_path}/_inserted", key_schema)
        self._withdrawn = f"{history_path}/_withdrawn"

    def load_files(
        self, manifest_df: DataFrame, batch_id: str | None = None
    ) -> DataFrame:
        """Validate the headers of a manifest's files, load the valid ones and return log entries.

        Files recorded by an earlier run are skipped, so a rerun does not duplicate rows or rejects.
        """
        batch_id = batch_id or new_batch_id()
        recorded_df = self.log.read(set(self.recorded_batches()) - {batch_id}).filter(
            F.isnull("cause")
        )
        new_files_df = manifest_df.join(
            recorded_df.select("file_id"), "file_id", "left_anti"
        )
        routed_df = with_arrival_time(new_files_df).withColumn(
            "dataset", F.lit(self.dataset.name)
        )
        with scratch_scope(self.spark, "load"):
            with self._logging_errors("inspecting"):
                inspected_df = materialize(
                    compact_manifest(inspect_files(routed_df, [self.dataset]))
                )
            self.record_files(inspected_df, batch_id)
        self.merge_recorded()
        return self.log.read([batch_id]).unionByName(
            recorded_df.join(manifest_df, "file_id", "left_semi")
        )

    def load_rows(self, rows: DataFrame, batch_id: str | None = None) -> DataFrame:
        """Load already parsed rows with lineage columns and return the batch's log entries."""
        batch_id = batch_id or new_batch_id()
        if not self._batches.has(batch_id, _RECORDED):
            with self._logging_errors("recording"):
                run_concurrently(
                    self.spark,
                    partial(self._batches.add, rows, batch_id),
                    partial(
                        self._account, rows, batch_counts(rows, self.dataset), batch_id
                    ),
                )
            self._batches.mark(batch_id, _RECORDED)
        self.merge_recorded()
        return self.log.read([batch_id])

    def record_files(self, manifest_df: DataFrame, batch_id: str) -> None:
        """Record a manifest of inspected files. Rejected and corrupt files are only logged.

        The files are decoded once, directly into the history, and are not needed afterwards.
        """
        if self._batches.has(batch_id, _RECORDED):
            return
        with self._logging_errors("recording"):
            if not self._batches.has(batch_id):
                self._decode(manifest_df.filter(F.col("verdict") == ADMITTED), batch_id)
            batch_df = self._batches.read([batch_id])
            rows = deliveries.data_rows(batch_df)
            counts = batch_counts(rows, self.dataset)
            entries_df = _build_log_entries(
                manifest_df, deliveries.failed_files(batch_df), counts
            )
            self._account(rows, entries_df, batch_id)
        self._batches.mark(batch_id, _RECORDED)

    def merge_recorded(self, batch_ids: Sequence[str] | None = None) -> None:
        """Upsert the given recorded batches (all by default), skipping those already merged."""
        with table_lock(self.spark, self.dataset, self.processed):
            recent_ids = self._batches.batch_ids(
                _RECORDED, skip=self.log.summarised_ids()
            )
            merged_ids = {
                batch_id
                for batch_id in recent_ids
                if self._batches.has(batch_id, _MERGED)
            }
            self.log.summarise(merged_ids)
            pending_ids = sorted(
                (set(recent_ids) - merged_ids) & set(batch_ids or recent_ids)
            )
            if not pending_ids:
                return
            with self._logging_errors("merging"):
                batch_df = build_current_snapshot(
                    self.history(pending_ids), self.dataset
                )
                record_inserts = partial(self._inserted.put, batch_id=pending_ids[-1])
                if (
                    merge_while_locked(
                        batch_df, self.dataset, self.processed, record_inserts
                    )
                    is None
                ):
                    self._batches.mark(pending_ids[-1], _FIRST)
            for batch_id in pending_ids:
                self._batches.mark(batch_id, _MERGED)
        logger.info("%s: merged %d batches", self.dataset.table, len(pending_ids))

    def recorded_batches(self) -> list[str]:
        """Return the sorted ids of all fully recorded batches."""
        summarised_ids = self.log.summarised_ids()
        return sorted(
            [*summarised_ids, *self._batches.batch_ids(_RECORDED, skip=summarised_ids)]
        )

    def inserted_keys(self, batch_ids: Sequence[str]) -> DataFrame:
        """Return the keys inserted by merges whose last batch is in `batch_ids`."""
        initial_load_df = self.history(
            [batch_id for batch_id in batch_ids if self._batches.has(batch_id, _FIRST)]
        )
        inserted_df = self._inserted.read(list(filter(self._inserted.has, batch_ids)))
        return inserted_df.union(
            filter_valid_keys(initial_load_df, self.dataset)
            .select(self.dataset.key)
            .distinct()
        )

    def adopt_table(self) -> None:
        """Seed the history with the table's externally written rows. This is a one-time step."""
        with table_lock(self.spark, self.dataset, self.processed):
            table_df = read_table(
                self.spark, self.dataset, self.processed, lineage=True
            )
            self._adopted.add(table_df.filter(F.isnull("arrived_at")), "table")

    def withdraw(self, start: datetime, end: datetime) -> None:
        """Exclude rows that arrived in `[start, end)` from all subsequent history reads."""
        bounds = [
            (timestamp.astimezone() - _EPOCH) // _MICROSECOND
            for timestamp in (start, end)
        ]
        folders.touch(self.spark, f"{self._withdrawn}/{bounds[0]}_{bounds[1]}")

    def history(self, batch_ids: Sequence[str] | None = None) -> DataFrame:
        """Return the rows of the given batches (default: all) as delivered. Used by time travel."""
        batch_ids = self.recorded_batches() if batch_ids is None else batch_ids
        history_df = deliveries.data_rows(self._batches.read(batch_ids))
        for period in folders.list_dir(self.spark, self._withdrawn):
            start, end = map(int, period.split("_"))
            history_df = history_df.filter(
                ~F.unix_micros("arrived_at").between(start, end - 1).eqNullSafe(True)
            )
        return history_df

    def latest_rows(self, keys: DataFrame) -> DataFrame:
        """Return the latest row, with lineage, for each of the given keys found in the history."""
        key = self.dataset.key
        history_df, seed_df = (
            df.join(keys.select(key), key, "left_semi")
            for df in (self.history(), self._adopted.read())
        )
        return upsert(seed_df, build_current_snapshot(history_df, self.dataset), key)

    def snapshot(self, as_of: datetime | None = None) -> DataFrame:
        """Rebuild the current or `as_of` table from history. Unaffected by concurrent merges."""
        history_df, dataset = self.history(), self.dataset
        snapshot_df = (
            get_snapshot_as_of(history_df, dataset, as_of)
            if as_of
            else build_current_snapshot(history_df, dataset)
        )
        return upsert(self._adopted.read(), snapshot_df, dataset.key).select(
            *dataset.columns
        )

    def _decode(self, manifest_df: DataFrame, batch_id: str) -> None:
        schema = self.dataset.delivered_schema
        with scratch_folder(self.spark, "parts") as scratch_dir:
            self._batches.put(
                deliveries.read_files(manifest_df, schema, work_folder=scratch_dir),
                batch_id,
            )

    def _account(self, rows: DataFrame, entries_df: DataFrame, batch_id: str) -> None:
        rejects_df = self._not_yet_logged(
            get_rejected_rows(rows, self.dataset), batch_id
        )
        run_concurrently(
            self.spark,
            partial(write_rejects, rejects_df, self.dataset, self.rejected, batch_id),
            partial(self._add_to_log, entries_df, batch_id),
        )
        logger.info(
            "%s: counts of batch %s are in %s",
            self.dataset.table,
            batch_id,
            self.log.path,
        )

    def _not_yet_logged(self, rejects_df: DataFrame, batch_id: str) -> DataFrame:
        """Exclude rejects already written by runs that stopped before recording completed."""
        log = reject_log(self.spark, self.dataset, self.rejected)
        incomplete_ids = log.batch_ids(skip={batch_id, *self.recorded_batches()})
        if not incomplete_ids:
            return rejects_df
        return rejects_df.join(
            log.read(incomplete_ids), ["file_id", "row_no"], "left_anti"
        )

    def _add_to_log(self, entries_df: DataFrame, batch_id: str) -> None:
        self.log.add(
            entries_df.withColumn("logged_at", F.current_timestamp()), batch_id
        )

    @contextmanager
    def _logging_errors(self, step: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            logger.error("%s: %s failed: %s", self.dataset.table, step, error)
            cause = F.lit(f"{step} failed: {error}").alias("cause")
            entry_df = self.spark.range(1, numPartitions=1).select(cause)
            self._add_to_log(entry_df, f"{new_batch_id()}-error")
            raise


def _build_log_entries(
    manifest_df: DataFrame, failures_df: DataFrame, counts: DataFrame
) -> DataFrame:
    """Build one log entry per file with its failure cause or row counts (0 for an empty file)."""
    cause = F.max("cause")
    totals = [
        F.when(cause.isNull(), F.coalesce(F.sum(name), F.lit(0))).alias(name)
        for name in COUNT_COLUMNS
    ]
    combined_df = union_by_name(
        [manifest_df.select("file_id", "cause"), failures_df, counts]
    )
    return combined_df.groupBy("file_id").agg(*totals, cause.alias("cause"))


def load_dataset(
    spark: SparkSession,
    dataset: Dataset,
    source: str | DataFrame,
    processed: str,
    rejected: str,
) -> DataFrame:
    """Load a file, a directory or a manifest, and return one log entry per file.

    Files are applied in upload-time order, whether they are loaded together or individually.
    """
    manifest_df = list_files(spark, source) if isinstance(source, str) else source
    return Loader(spark, dataset, processed, rejected).load_files(manifest_df)


def load_products(
    spark: SparkSession, source: str | DataFrame, processed: str, rejected: str
) -> DataFrame:
    """Upsert `<processed>/products`, logging every row with a null or empty id as a reject."""
    return load_dataset(spark, PRODUCTS, source, processed, rejected)


def load_orders(
    spark: SparkSession, source: str | DataFrame, processed: str, rejected: str
) -> DataFrame:
    """Upsert `<processed>/orders`, partitioned by date.

    The first row with a missing key in each file is logged as a reject.
    """
    return load_dataset(spark, ORDERS, source, processed, rejected)


def load_order_items(
    spark: SparkSession, source: str | DataFrame, processed: str, rejected: str
) -> DataFrame:
    """Upsert `<processed>/order_items`, partitioned by date.

    The order and product foreign keys are not validated.
    """
    return load_dataset(spark, ORDER_ITEMS, source, processed, rejected)
