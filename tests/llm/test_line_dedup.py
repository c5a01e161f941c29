"""Tests for line deduplication, line restoration, and incremental index updates."""

import random
from collections import defaultdict

import numpy as np
import pytest

from loadbay.llm.cuckoo import CuckooFilter
from loadbay.llm.line_dedup import dedup_lines, restore_lines
from loadbay.llm.line_index import LineIndex
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, id_sort_key, random_text
from tests.support.compare import assert_same_rows


def reference_dedup(rows) -> list[tuple]:
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(id_sort_key(doc_id))

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < 20
            or len(doc_ids) < 3
            or max(doc_ids) == id_sort_key(doc_id)
        )

    return [
        (
            doc_id,
            text
            and "\n".join(
                line for line in text.split("\n") if should_keep(line, doc_id)
            ),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize(
    "options", [{}, {"max_broadcast_bytes": 0}], ids=["broadcast", "shuffle"]
)
def test_removes_and_restores_common_lines_in_edge_case_rows(spark, options):
    boundary_text = "é" * 19 + "\n" + "é" * 20
    rows = [
        *EDGE_CASE_ROWS,
        (30, boundary_text),
        (31, boundary_text),
        (32, boundary_text),
        (33, "É" * 20),
    ]
    docs_df = make_corpus(spark, rows)

    deduped_df = dedup_lines(docs_df, **options)

    assert deduped_df.columns == [*docs_df.columns, "n_lines", "dropped_lines"]
    assert_same_rows(deduped_df.select("doc_id", "text"), reference_dedup(rows))
    assert_same_rows(restore_lines(deduped_df), docs_df)


def test_handles_empty_corpus(spark):
    assert dedup_lines(make_corpus(spark, [])).isEmpty()


def test_index_reflects_inserts_and_deletes(spark, tmp_path):
    rng = random.Random(0)
    lines = [random_text(seed, 6) for seed in range(150)]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=12))) for doc_id in range(60)]

    def assert_index_matches(index, indexed_rows):
        deduped_df = dedup_lines(make_corpus(spark, indexed_rows), index)
        assert_same_rows(
            deduped_df.select("doc_id", "text"), reference_dedup(indexed_rows)
        )
        filter_bytes = b"".join(row.table for row in index.filters.collect())
        common_line_count = index.counts.filter("n_documents >= 3").count()
        assert (
            np.count_nonzero(np.frombuffer(filter_bytes, np.uint16))
            == common_line_count
        )

    LineIndex.build(make_corpus(spark, rows[:12]), shards=3).save(
        str(tmp_path / "index")
    )
    index_after_insert = LineIndex.load(spark, str(tmp_path / "index")).insert(
        make_corpus(spark, rows[6:])
    )
    index_after_delete = index_after_insert.delete(
        make_corpus(spark, [*rows[30:], (999, None)])
    )
    assert_index_matches(index_after_delete, rows[:30])
    assert_index_matches(index_after_insert, rows)


def test_cuckoo_filter_has_no_false_negatives():
    hashes = np.random.default_rng(0).integers(2**63, size=107_000)
    members = hashes[:7000]
    non_members = hashes[7000:]
    cuckoo = CuckooFilter.holding(members[:3000].tolist())

    assert cuckoo.insert(members[3000:].tolist())
    assert (
        cuckoo.contains(members).all() and cuckoo.contains(non_members).mean() < 0.001
    )
    cuckoo.delete(members[::2].tolist())
    assert (
        cuckoo.contains(members[1::2]).all()
        and cuckoo.contains(members[::2]).mean() < 0.01
    )
    assert not cuckoo.insert(non_members.tolist())
