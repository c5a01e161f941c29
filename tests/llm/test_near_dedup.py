"""Tests for SimHash near-duplicate detection against a brute-force pairwise reference."""

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from loadbay.llm import pigeonhole
from loadbay.llm.components import find_component_roots
from loadbay.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, id_sort_key, random_text
from tests.support.compare import assert_same_rows
from tests.support.rows import create_jvm_df


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def reference_cluster_roots(values: set[int], radius: int) -> dict[int, int]:
    roots = {}
    for root in sorted(values):
        frontier = {root} - roots.keys()
        while frontier:
            roots[value := frontier.pop()] = root
            neighbors = {
                other
                for other in values
                if ((other ^ value) % 2**64).bit_count() <= radius
            }
            frontier |= neighbors - roots.keys()
    return roots


def test_groups_and_deduplicates_edge_case_rows(spark):
    near_duplicates = [
        (100 + n, f"{random_text(5, 900)} {random_text(n, n)}") for n in range(12)
    ]
    rows = [*EDGE_CASE_ROWS, *near_duplicates]
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = reference_cluster_roots(set(fingerprints), 3)
    canonical_indices = {}
    for index in sorted(
        range(len(rows)), key=lambda index: id_sort_key(rows[index][0])
    ):
        canonical_indices.setdefault(roots[fingerprints[index]], index)
    docs = make_corpus(spark, rows)

    assert len(set(roots.values())) < len(roots)
    assert_same_rows(
        find_near_duplicate_groups(docs),
        [
            (
                rows[index][0],
                value,
                rows[canonical_indices[roots[value]]][0],
                index in canonical_indices.values(),
            )
            for index, value in enumerate(fingerprints)
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[n] for n in canonical_indices.values()],
    )


def test_empty_corpus(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(("radius", "parts"), [(3, 4), (3, 2), (5, 3)])
def test_dense_clusters_stay_connected_with_few_edges(
    spark, monkeypatch, radius, parts
):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    values = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(7)))
        )
        for centre, bits, _ in product(
            centres, (range(64), range(0, 64, 8)), range(120)
        )
    }
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: parts)

    fingerprints_df = create_jvm_df(
        spark, [(value,) for value in values], "fingerprint long"
    )
    edges = pigeonhole.find_hamming_edges(
        fingerprints_df, radius, tile_side=32
    ).toArrow()

    assert len(edges) < 8 * len(values)
    expected = [
        pair
        for pair in reference_cluster_roots(values, radius).items()
        if pair[0] != pair[1]
    ]
    assert_same_rows(find_component_roots(spark.createDataFrame(edges)), expected)


def test_allocate_thresholds_finds_minimum_cost_valid_allocation():
    costs = np.random.default_rng(0).exponential(size=(4, 5, 50)).cumsum(axis=1)
    thresholds = pigeonhole.allocate_thresholds(list(costs), radius=3)
    valid_allocations = [
        units for units in product(range(5), repeat=4) if sum(units) == 4
    ]
    for column, actual in enumerate(thresholds.T):
        assert tuple(actual + 1) == min(
            valid_allocations, key=lambda units: costs[range(4), units, column].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(0).integers(2, size=(500, 4))[:, np.arange(64) % 4]
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first, 64, 4)) for first in range(4)
    ]


def test_partition_count_decreases_with_fingerprint_count():
    assert [pigeonhole.partition_count(n, 3) for n in (10**5, 10**8, 10**11)] == [
        4,
        3,
        2,
    ]


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(-2000, 2000), 4000)
    edges = [
        *zip(chain, chain[1:]),
        *[(9999, leaf) for leaf in range(5000, 7000)],
        (8000, 8000),
    ]
    roots_df = find_component_roots(
        create_jvm_df(spark, edges, "a long, b long").repartition(16)
    )
    expected = [(node, -2000) for node in range(-1999, 2000)]
    assert_same_rows(
        roots_df, [*expected, *[(node, 5000) for node in (*range(5001, 7000), 9999)]]
    )
