"""Build shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Splitters are found without shuffling or sampling rows. Each pass counts the exact bytes below a set
of probe keys, and the next pass refines the probes around any splitter still outside its tolerance.
The rows are then shuffled once.
"""

from bisect import bisect_left
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadbay.llm.corpus import (
    build_document_key,
    materialize_to_path,
    unpack_rows,
    text_or_empty,
)
from loadbay.session import parallelism

ROW_OVERHEAD_BYTES = 16
TASK_BYTES = 256 << 20

_PROBES_PER_SPAN = 64
# Limit what each pass collects to the driver, at the cost of more passes and larger tasks.
_MAX_PROBES = 1 << 18
_MAX_TASKS = 1 << 16


class _HistogramBin(NamedTuple):
    """The min key, max key, total bytes and row count between two adjacent probe keys."""

    least: int
    greatest: int
    size: int
    rows: int


def shard_by_bytes(
    docs: DataFrame,
    shards: int,
    *,
    order_by: Column | None = None,
    tolerance: float = 0.01,
    task_bytes: int = TASK_BYTES,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard` and contiguous zero-based `slot` in that shard.

    A row's size is the UTF-8 byte length of its text (0 if null) plus 16. Rows are range
    partitioned by `order_by` (an integer, with null treated as 0), then by document id. The default
    is a hash of the text, so identical texts are adjacent and are split only if balance requires.

    Each shard's byte size is within `tolerance` of the mean, or as close as document boundaries
    allow. Rows that tie on both keys share a shard, and small inputs may leave shards empty. Each
    shard is sorted by as many tasks as its size requires, with about `task_bytes` per task.
    """
    if shards < 1 or tolerance < 0:
        raise ValueError("there must be a shard, and the tolerance cannot be negative")
    sort_key = (
        F.xxhash64(text_or_empty())
        if order_by is None
        else F.coalesce(order_by, F.lit(0))
    )
    keyed_rows = docs.select(
        F.concat(
            _to_sortable_hex(sort_key), _to_sortable_hex(build_document_key()[0])
        ).alias("key"),
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.struct("*").alias("row"),
    )
    keys = materialize_to_path(keyed_rows.select("key", "size"))
    bins = _build_histogram(keys, [])
    shard_bytes = sum(bin_.size for bin_ in bins) / shards
    desired_parts = max(
        shard_bytes / task_bytes, parallelism(docs.sparkSession) / shards
    )
    parts_per_shard = max(1, min(ceil(desired_parts), _MAX_TASKS // shards))

    split_ids = np.arange(1, shards * parts_per_shard)
    max_errors = (
        np.where(
            split_ids % parts_per_shard == 0,
            min(tolerance, 1 / parts_per_shard) / 2,
            1 / (4 * parts_per_shard),
        )
        * shard_bytes
    )
    splitters, row_offsets = _find_splitters(
        keys, bins, split_ids * shard_bytes / parts_per_shard, max_errors
    )
    row_offsets = np.array([0, *row_offsets]).reshape(shards, parts_per_shard)
    first_slots = (row_offsets - row_offsets[:, :1]).ravel()

    assigned = keyed_rows.withColumns(
        {
            "part": _lookup_by_range(
                splitters, np.arange(shards * parts_per_shard)
            ).cast("int"),
            "first_slot": _lookup_by_range(splitters, first_slots),
        }
    )
    columns = docs.columns
    flattened = assigned.select(
        "*", *(F.col("row")[name].alias(f"c{i}") for i, name in enumerate(columns))
    )
    repartitioned = flattened.drop("row").repartitionById(
        shards * parts_per_shard, "part"
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("part").orderBy("key"))
        - 1
    )
    row_struct = F.struct(
        *(F.col(f"c{i}").alias(name) for i, name in enumerate(columns))
    )
    shard = F.floor(F.col("part") / parts_per_shard).cast("int")
    output_columns = {"size": F.col("size"), "shard": shard, "slot": slot}
    return unpack_rows(repartitioned.withColumn("row", row_struct), output_columns)


def write_shards(docs: DataFrame, path: str, shards: int, **options) -> None:
    """Write `shard_by_bytes` output to a new Parquet path, partitioned by shard in slot order."""
    sharded = shard_by_bytes(docs, shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _to_sortable_hex(value: Column) -> Column:
    """Encode a signed 64-bit integer as 16 hex digits, preserving sort order."""
    return F.lpad(F.hex(value.cast("long").bitwiseXOR(-(2**63))), 16, "0")


def _lookup_by_range(boundaries: list[int], values: np.ndarray) -> Column:
    """Look up the value for the range containing `key`. Lower bounds are inclusive."""
    hex_bounds = np.array(
        [b"%032X" % key if key < 2**128 else b"G" for key in boundaries], "S32"
    )

    @F.arrow_udf("long")
    def lookup_values(keys: pa.Array) -> pa.Array:
        return pa.array(
            values[
                np.searchsorted(hex_bounds, np.array(keys.to_pylist(), "S32"), "right")
            ]
        )

    return lookup_values("key")


def _build_histogram(keys: DataFrame, probes: list[int]) -> list[_HistogramBin]:
    """Return the non-empty histogram bins between sorted probe keys, in key order."""
    bucketed = keys.withColumn(
        "bucket", _lookup_by_range(probes, np.arange(len(probes) + 1))
    )
    stats = bucketed.groupBy("bucket").agg(
        F.min("key"), F.max("key"), F.sum("size"), F.count("*")
    )
    return sorted(
        _HistogramBin(int(min_key, 16), int(max_key, 16), n_bytes, n_rows)
        for _, min_key, max_key, n_bytes, n_rows in stats.collect()
    )


def _find_splitters(
    keys: DataFrame,
    bins: list[_HistogramBin],
    targets: np.ndarray,
    max_errors: np.ndarray,
) -> tuple[list[int], list[int]]:
    """Return a splitter key near each cumulative byte target, and the row count below each key."""
    while True:
        edges = [0, *(bin_.greatest + 1 for bin_ in bins)]
        byte_offsets = np.cumsum([0, *(bin_.size for bin_ in bins)]).tolist()
        nearest_edges, bins_to_refine, probes = [], set(), set()
        for target, max_error in zip(targets, max_errors):
            upper = bisect_left(byte_offsets, target)
            lower = max(upper - 1, 0)
            nearest_edges.append(
                lower
                if target - byte_offsets[lower] <= byte_offsets[upper] - target
                else upper
            )
            probes.update((edges[lower], edges[upper]))
            exceeds_tolerance = (
                abs(byte_offsets[nearest_edges[-1]] - target) > max_error
            )
            if exceeds_tolerance and bins[lower].least < bins[lower].greatest:
                bins_to_refine.add(bins[lower])
        if not bins_to_refine:
            row_offsets = np.cumsum([0, *(bin_.rows for bin_ in bins)]).tolist()
            return [edges[i] for i in nearest_edges], [
                row_offsets[i] for i in nearest_edges
            ]

        steps = max(2, min(_PROBES_PER_SPAN, _MAX_PROBES // len(bins_to_refine)))
        for bin_ in bins_to_refine:
            width = bin_.greatest + 1 - bin_.least
            probes.update(
                bin_.least + width * step // steps for step in range(steps + 1)
            )
        bins = _build_histogram(keys, sorted(probes))
