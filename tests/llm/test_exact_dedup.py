"""Tests for exact deduplication across chunk sizes and under fingerprint collisions."""

import re

import pytest

from loadbay.llm.exact_dedup import (
    POLYNOMIALS,
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    compute_polynomial_fingerprints,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, id_sort_key
from tests.support.compare import assert_same_rows

COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def reference_groups(rows) -> list[list[tuple]]:
    groups = {}
    for row in sorted(rows, key=lambda row: id_sort_key(row[0])):
        groups.setdefault(re.sub(r"[ \t-\r]+", " ", row[1] or ""), []).append(row)
    return list(groups.values())


def reference_dedup(rows) -> list[tuple]:
    return [
        (doc_id, group[0][0], len(group), rank == 0)
        for group in reference_groups(rows)
        for rank, (doc_id, _) in enumerate(group)
    ]


def test_groups_and_deduplicates_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, LONG_TEXT.replace("\n", "  ")),
        (21, LONG_TEXT + " "),
        (22, "ONE"),
    ]
    docs_df = make_corpus(spark, rows)
    assert_same_rows(
        find_exact_duplicate_groups(docs_df).select(COLUMNS), reference_dedup(rows)
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [group[0] for group in reference_groups(rows)],
    )


def test_resolves_fingerprint_collisions_by_comparing_chunks(spark):
    rows = list(
        enumerate(["aaaa aaab", "aaaa aaac", "aaaa\naaac", "abaa aaab", "aaaa  aaab"])
    )
    first_byte_polynomials = [(0, 251)]
    groups_df = find_exact_duplicate_groups(
        make_corpus(spark, rows), chunk_bytes=4, polynomials=first_byte_polynomials
    )
    assert_same_rows(groups_df.select(COLUMNS), reference_dedup(rows))


@pytest.mark.parametrize("chunk_bytes", [1, 7, 1000])
def test_combined_chunk_hashes_equal_full_text_hash(spark, chunk_bytes):
    text = "Thé 注文 " * 9
    [fingerprint] = compute_polynomial_fingerprints(
        make_corpus(spark, [(1, text)] * 2), chunk_bytes
    ).collect()
    assert (fingerprint.n_rows, fingerprint.length) == (2, len(text.encode()))
    assert fingerprint.residues == [
        sum(byte * base**position for position, byte in enumerate(text.encode()))
        % prime
        for base, prime in POLYNOMIALS
    ]


def test_handles_empty_corpus(spark):
    assert find_exact_duplicate_groups(make_corpus(spark, [])).isEmpty()
