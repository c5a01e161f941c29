"""Match 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., ICDE 2018).

Split the bits into m partitions and assign thresholds, each at least -1, that sum to
radius - m + 1. Two fingerprints within the Hamming radius then differ by at most the threshold in
some partition. Any such allocation finds every match, so each fingerprint uses its lowest-cost
one: it skips partitions where its bucket is dense and probes a larger radius in sparse ones.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.components import contract_edges
from loadbay.llm.corpus import materialize_to_path
from loadbay.llm.tasks import sum_counts
from loadbay.operators.joins import join_dimension

TILE_SIDE = 512

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 50
_HISTOGRAM_BITS = 16
_ENTRY_COLUMN_TYPES = {
    "part": "long",
    "bucket": "long",
    "fingerprint": "long",
    "probe": "boolean",
}


@dataclass(frozen=True)
class BitPartition:
    """A subset of bit positions, with distance histograms for each group of up to 16 bits.

    `rings[g][d, v]` is the fraction of fingerprints whose group g is at Hamming distance d from v.
    """

    groups: list[list[int]]
    rings: list[np.ndarray]

    @property
    def bits(self) -> list[int]:
        """All bit positions in this partition."""
        return [bit for group in self.groups for bit in group]

    def costs(self, fingerprints: np.ndarray, n_fingerprints: int) -> np.ndarray:
        """Estimate verification plus probe cost per fingerprint. Row t + 1 is for threshold t."""
        n_distances = len(self.rings[0])
        pmf = np.eye(n_distances, 1)
        for group, histograms in zip(self.groups, self.rings):
            group_pmf = histograms[:, _project_bits(fingerprints, group)]
            pmf = [
                sum(pmf[k] * group_pmf[d - k] for k in range(d + 1))
                for d in range(n_distances)
            ]
        n_probes = np.array(
            [[comb(len(self.bits), distance)] for distance in range(n_distances)]
        )
        total_costs = np.cumsum(
            n_fingerprints * np.array(pmf) + _PROBE_COST * n_probes, axis=0
        )
        return np.vstack([np.zeros(len(fingerprints)), total_costs])


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Return edges spanning the connected components formed by `fingerprint` pairs within Hamming
    distance `radius`. The values must be distinct, and the input is scanned several times.

    Skewed buckets are split into tiles of about `tile_side` entries by `tile_side` probes. Each
    tile emits a spanning forest of its verified pairs rather than every pair.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be from 0 to 63")
    fingerprints = fingerprints.select("fingerprint")
    n_fingerprints = fingerprints.count()
    partitions = _fit_partitions(fingerprints, n_fingerprints, radius)

    def generate_entries(batches):
        for batch in batches:
            yield from _generate_entries_and_probes(
                batch[0].to_numpy(), partitions, n_fingerprints, radius
            )

    def verify_tiles(batches):
        for batch in filter(len, batches):
            forests = [_verify_tile(*tile, radius) for tile in zip(*batch.columns)]
            yield pa.record_batch(
                list(_build_spanning_forest(*np.hstack(forests))),
                names=["left", "right"],
            )

    schema = ", ".join(f"{name} {dtype}" for name, dtype in _ENTRY_COLUMN_TYPES.items())
    entries = materialize_to_path(fingerprints.mapInArrow(generate_entries, schema))
    return _assign_tiles(entries, tile_side).mapInArrow(
        verify_tiles, "left long, right long"
    )


def allocate_thresholds(costs: list[np.ndarray], radius: int) -> np.ndarray:
    """Return the lowest-cost valid thresholds, with shape (partitions, fingerprints).

    Threshold t uses t + 1 units from a budget of radius + 1. Dynamic programming tracks the minimum
    cost of each budget over the partitions seen so far, then backtracks to recover the allocation.
    """
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        candidates = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(radius + 2)
        ]
        backpointers.append(
            np.array([candidate.argmin(axis=0) for candidate in candidates])
        )
        min_costs = np.array([candidate.min(axis=0) for candidate in candidates])
    remaining = np.full(min_costs.shape[1], radius + 1)
    allocations = []
    for backpointer in reversed(backpointers):
        allocations.append(backpointer[remaining, np.arange(len(remaining))])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def group_correlated_bits(
    cooccurrence: np.ndarray, n_fingerprints: int, n_partitions: int
) -> list[list[int]]:
    """Greedily cluster correlated bits into partitions, given their co-occurrence counts.

    Grouping correlated bits confines skew to a few partitions, which can then be skipped.
    """
    joint_probs = cooccurrence / max(n_fingerprints, 1)
    covariance = joint_probs - np.outer(joint_probs.diagonal(), joint_probs.diagonal())
    stddev = np.sqrt(covariance.diagonal()) + 1e-9
    affinity = np.abs(covariance / np.outer(stddev, stddev))
    np.fill_diagonal(affinity, 0)
    unassigned, partitions = list(range(64)), []
    for size in map(len, np.array_split(unassigned, n_partitions)):
        bits = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < size:
            bits.append(
                unassigned.pop(affinity[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        partitions.append(bits)
    return partitions


def partition_count(n_fingerprints: int, radius: int) -> int:
    """Return the lowest-cost number of bit partitions. Larger inputs favour fewer, wider ones."""

    def estimate_cost(n_partitions: int) -> float:
        width = 64 // n_partitions
        budgets = map(len, np.array_split(range(radius + 1), n_partitions))
        n_probes = sum(
            comb(width, distance) for budget in budgets for distance in range(budget)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**width)

    return min(range(1, radius + 2), key=estimate_cost)


def _fit_partitions(
    fingerprints: DataFrame, n_fingerprints: int, radius: int
) -> list[BitPartition]:
    """Fit partitions and histograms to all fingerprints. Their size depends only on the radius."""

    def count_cooccurrences(batch):
        bits = (batch[0].to_numpy()[:, None] >> np.arange(64) & 1).astype(float)
        return (bits.T @ bits).astype(np.int64).ravel()

    cooccurrence = sum_counts(fingerprints, count_cooccurrences, 64 * 64).reshape(
        64, 64
    )
    layout = [
        [
            bits[start : start + _HISTOGRAM_BITS]
            for start in range(0, len(bits), _HISTOGRAM_BITS)
        ]
        for bits in group_correlated_bits(
            cooccurrence, n_fingerprints, partition_count(n_fingerprints, radius)
        )
    ]
    groups = [group for partition in layout for group in partition]
    n_bins = 2**_HISTOGRAM_BITS

    def build_histograms(batch):
        projections = (_project_bits(batch[0].to_numpy(), group) for group in groups)
        return np.concatenate(
            [np.bincount(values, minlength=n_bins) for values in projections]
        )

    counts = sum_counts(fingerprints, build_histograms, len(groups) * n_bins).reshape(
        -1, n_bins
    )
    frequencies = iter(counts / max(n_fingerprints, 1))
    return [
        BitPartition(
            partition,
            [
                _build_distance_histograms(next(frequencies), len(group), radius)
                for group in partition
            ],
        )
        for partition in layout
    ]


def _project_bits(fingerprints: np.ndarray, bits: list[int]) -> np.ndarray:
    return sum(
        (fingerprints >> bit & 1) << position for position, bit in enumerate(bits)
    )


def _build_distance_histograms(
    frequencies: np.ndarray, width: int, radius: int
) -> np.ndarray:
    values = np.arange(2**width)
    histograms = np.zeros((radius + 1, len(values)), np.float32)
    histograms[0] = frequencies[values]
    for bit in range(width):
        histograms[1:] += histograms[:-1, values ^ (1 << bit)]
    return histograms


def _build_bit_masks(bit_sets) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _generate_entries_and_probes(
    values: np.ndarray, partitions: list[BitPartition], n_fingerprints, radius
):
    """Yield each fingerprint's index entries, plus probes for all buckets within its thresholds."""

    def build_batch(partition_id, fingerprints, distance, is_probe):
        bits = partitions[partition_id].bits
        flip_masks = _build_bit_masks(combinations(bits, distance))
        buckets = (
            (fingerprints & _build_bit_masks([bits]))[:, None] ^ flip_masks
        ).ravel()
        constants = np.full(len(buckets), partition_id), np.full(len(buckets), is_probe)
        columns = [
            constants[0],
            buckets,
            fingerprints.repeat(len(flip_masks)),
            constants[1],
        ]
        return pa.record_batch(columns, names=list(_ENTRY_COLUMN_TYPES))

    costs = [partition.costs(values, n_fingerprints) for partition in partitions]
    for partition_id, thresholds in enumerate(allocate_thresholds(costs, radius)):
        yield build_batch(partition_id, values, 0, False)
        for distance in range(thresholds.max(initial=-1) + 1):
            yield build_batch(
                partition_id, values[thresholds >= distance], distance, True
            )


def _assign_tiles(entries: DataFrame, tile_side: int) -> DataFrame:
    """Split each bucket into a grid so that every (probe, entry) pair falls in exactly one tile."""
    bucket_keys = ["part", "bucket"]
    is_probe = F.col("probe")
    value = F.col("fingerprint")
    grids = entries.groupBy(bucket_keys).agg(
        F.ceil(F.count_if(is_probe) / tile_side).alias("height"),
        F.ceil(F.count_if(~is_probe) / tile_side).alias("width"),
        (F.max(F.when(is_probe, value)) > F.min(F.when(~is_probe, value))).alias(
            "has_pairs"
        ),
    )
    salt = F.pmod(
        F.xxhash64(value), F.when(is_probe, F.col("height")).otherwise(F.col("width"))
    )
    replica_ids = F.sequence(
        F.lit(0), F.when(is_probe, F.col("width")).otherwise(F.col("height")) - 1
    )
    replicated = join_dimension(
        entries, grids.filter("has_pairs"), bucket_keys, "inner"
    ).select(*entries.columns, salt.alias("own"), F.explode(replica_ids).alias("other"))
    tile_row = F.when(is_probe, F.col("own")).otherwise(F.col("other"))
    tile_column = F.when(is_probe, F.col("other")).otherwise(F.col("own"))
    tiles = replicated.groupBy(*bucket_keys, tile_row, tile_column).agg(
        F.collect_list(F.when(is_probe, value)).alias("probes"),
        F.collect_list(F.when(~is_probe, value)).alias("entries"),
    )
    return tiles.select("probes", "entries")


def _verify_tile(
    probes: pa.ListScalar, entries: pa.ListScalar, radius: int
) -> np.ndarray:
    """Return a spanning forest of the tile's pairs within Hamming distance `radius`.

    Each pair is found in both directions, so keep only the one where the probe is greater.
    """
    probe_values = probes.values.to_numpy()[:, None]
    entry_values = entries.values.to_numpy()
    distances = np.bitwise_count((probe_values ^ entry_values).view(np.uint64))
    rows, columns = np.nonzero((distances <= radius) & (probe_values > entry_values))
    pairs = np.array([probe_values[rows, 0], entry_values[columns]])
    return _build_spanning_forest(*pairs) if len(rows) > 2 else pairs


def _build_spanning_forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    star_edges = np.array(contract_edges(left, right))
    return np.ascontiguousarray(star_edges[:, star_edges[0] != star_edges[1]])
