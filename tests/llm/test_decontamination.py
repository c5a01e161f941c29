"""Tests that injected benchmark items are detected at any offset, with no false positives."""

import re

import numpy as np
import xxhash

from loadbay.llm.decontamination import (
    benchmark_matches,
    build_contamination_report,
    decontaminate,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_corpus, random_text
from tests.support.compare import assert_same_rows
from tests.support.rows import create_jvm_df


def make_benchmark(spark, items):
    return create_jvm_df(spark, list(items), "item_id long, text string")


def reference_simhash(words: list[str]) -> np.ndarray:
    hashes = np.array(
        [xxhash.xxh64_intdigest(word.encode(), 42) for word in words], np.uint64
    )
    return 2 * (hashes[:, None] >> np.arange(63, dtype=np.uint64) & 1).sum(
        axis=0
    ) > len(words)


def test_finds_exact_copies_of_any_length_at_any_offset(spark):
    items = {
        n_words: random_text(-n_words, n_words)
        for n_words in (7, 8, 14, 38, 39, 59, 130, 700)
    }
    offsets = [*range(5), *range(310, 322), 1000]
    rows = [
        (
            n_words * 10_000 + offset,
            f"{random_text(offset + 2000, offset)} {text} {random_text(77, offset % 3)}",
        )
        for n_words, text in items.items()
        for offset in offsets
    ]
    matches_df = benchmark_matches(
        make_corpus(spark, rows),
        make_benchmark(spark, items.items()),
        max_index_rows=10_000,
    )
    assert_same_rows(
        matches_df.select("doc_no", "item_id", "similarity"),
        [(doc_id, doc_id // 10_000, 1.0) for doc_id, _ in rows],
    )


def test_handles_edge_case_documents_and_items(spark):
    question = "Où est l’école, s'il vous plaît? " + random_text(-50, 12)
    items = [(1, question), (2, question), (3, None), (4, "one"), (5, "a b c d e")]
    items += [(None, random_text(-51, 20))]
    contaminated = {
        (50, re.sub(r"[ ,?]+", "\n* ", question.upper())): [1, 2],
        (51, f"{LONG_TEXT} a b c d e {question}"): [1, 2, 5],
        (None, random_text(-51, 20)): [],
    }
    clean_rows = [
        *EDGE_CASE_ROWS,
        (52, " ".join(sorted(question.split()))),
        (53, question[:60]),
    ]
    docs_df = make_corpus(spark, [*clean_rows, *contaminated, *contaminated])
    items = make_benchmark(spark, items)

    assert_same_rows(
        build_contamination_report(docs_df, items),
        [(doc_id, False, [], 0.0) for doc_id, _ in clean_rows]
        + [
            (doc_id, True, item_ids, 1.0)
            for (doc_id, _), item_ids in contaminated.items()
        ]
        * 2,
    )
    assert_same_rows(decontaminate(docs_df, items), make_corpus(spark, clean_rows))


def test_finds_all_near_duplicates_within_hamming_radius(spark):
    item_words = random_text(-60, 51).split()
    rows = []
    expected = []
    window_hashes = [
        reference_simhash(item_words[offset : offset + 48]) for offset in range(4)
    ]
    for doc_id in range(120):
        words = ["x", "y", *item_words[2:20], f"edit{doc_id}", *item_words[21:]]
        rows.append((doc_id, " ".join(words)))
        if (
            min(
                (reference_simhash(words[:48]) != window_hash).sum()
                for window_hash in window_hashes
            )
            <= 7
        ):
            expected.append((doc_id, round(40 / 47, 9)))

    matches_df = benchmark_matches(
        make_corpus(spark, rows), make_benchmark(spark, [(1, " ".join(item_words))])
    )

    assert 0 < len(expected) < len(rows)
    assert_same_rows(matches_df.select("doc_no", "similarity"), expected)


def test_downweights_text_shared_across_items(spark):
    template = random_text(-70, 60)
    items = [(n, f"{template} {random_text(n, 6)}") for n in range(10)]
    rows = [(1, f"{template} {random_text(99, 6)}"), (2, items[3][1])]
    matches_df = benchmark_matches(
        make_corpus(spark, rows), make_benchmark(spark, items)
    )
    assert_same_rows(matches_df.select("doc_no", "item_id"), [(2, 3)])


def test_handles_empty_corpus_or_benchmark(spark):
    assert build_contamination_report(
        make_corpus(spark, []), make_benchmark(spark, [(1, random_text(1, 9))])
    ).isEmpty()
    assert (
        decontaminate(
            make_corpus(spark, [(1, random_text(1, 9))]), make_benchmark(spark, [])
        ).count()
        == 1
    )
