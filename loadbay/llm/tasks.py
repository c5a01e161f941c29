"""Helpers for running Python functions in Spark tasks on size-bounded Arrow slices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadbay.llm.corpus import broadcast_if_small, materialize_to_path

BATCH_BYTES = 4 << 20
SLICE_BYTES = 2 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `BATCH_BYTES` for the rest of the session, unless already configured.

    Spark's default is 16 times larger, and each task holds several copies outside the JVM heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, BATCH_BYTES)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose binary values exceed `max_bytes` by at most one row."""
    for batch in filter(len, batches):
        row_sizes = np.ones(len(batch), np.int64)
        for column in batch.columns:
            if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, stop in zip(
            *find_run_bounds((np.cumsum(row_sizes) - row_sizes) // max_bytes)
        ):
            yield batch.slice(start, stop - start)


def find_run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of each run of equal values in a non-empty array."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.concatenate([[0], boundaries]), np.concatenate(
        [boundaries, [len(values)]]
    )


def batch_to_rows(batch: pa.RecordBatch | pa.Table) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from row tuples. The inverse of `batch_to_rows`."""
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema_ddl: str
) -> DataFrame:
    """Call `func` with each row's values as arguments and return all the rows it yields."""
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def map_partition(batches):
        for batch in slice_batches(batches):
            yield rows_to_batch(
                (result for row in batch_to_rows(batch) for result in func(*row)),
                schema,
            )

    return df.mapInArrow(map_partition, schema_ddl)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each Arrow slice. It must return one array per output column."""
    limit_arrow_batch_size(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def map_partition(batches):
        for batch in slice_batches(batches, max_bytes):
            yield pa.record_batch(list(func(batch)), names=schema.names).cast(schema)
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_partition, schema_ddl)


def sum_counts(
    df: DataFrame, count_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum per-batch count vectors of length `size`, collecting only the total to the driver."""

    def count_partition(batches):
        totals = sum(map(count_fn, batches), np.zeros(size, np.int64))
        indices = np.flatnonzero(totals)
        yield pa.record_batch([indices, totals[indices]], names=["cell", "n"])

    partial_counts = df.mapInArrow(count_partition, "cell long, n long")
    summed = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return totals


def map_slices_by_shard(
    df: DataFrame,
    shards: DataFrame,
    row_weight: Column,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema_ddl: str,
) -> DataFrame:
    """Cogroup each slice of `df` with its single matching row in `shards` and apply `func`.

    `df` must be materialized. Both sides need a `shard` column, and rows without a matching shard
    are dropped. `row_weight` is the fraction of a slice that a row fills. To handle skew, heavier
    shards are salted into more slices, with the shard's row replicated to each.
    """
    slice_counts = df.groupBy("shard").agg(F.ceil(F.sum(row_weight)).alias("slices"))
    slice_counts = broadcast_if_small(
        materialize_to_path(slice_counts.join(shards.select("shard"), "shard"))
    )
    salt = F.pmod(F.xxhash64(*df.columns), "slices")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    salted = df.join(slice_counts, "shard").select(*df.columns, salt.alias("slice"))
    replicated = shards.join(slice_counts, "shard").select(
        *shards.columns, all_salts.alias("slice")
    )
    cogrouped = salted.groupBy("shard", "slice").cogroup(
        replicated.groupBy("shard", "slice")
    )
    return cogrouped.applyInArrow(func, schema_ddl)
