"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loadbay.llm import substring_dedup
from loadbay.llm.substring_dedup import remove_repeated_spans
from loadbay.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, id_sort_key, random_text
from tests.support.compare import assert_same_rows


def reference_dedup(rows, window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_sort_key(row[0])):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word for index, word in enumerate(words) if index not in removed
        ]
        results[doc_id, text] = (doc_id, retained_words, len(words), len(removed))
    return [results[row] for row in rows]


def run_substring_dedup(spark, rows, window: int, **options) -> list[tuple]:
    deduplicated_rows = remove_repeated_spans(
        make_corpus(spark, rows), window, **options
    ).collect()
    return [
        (row.doc_id, row.text.encode().split(), row.n_words, row.n_removed)
        for row in deduplicated_rows
    ]


def test_edge_case_rows_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (40, "la " * 21),
        (41, "tick tock " * 5000),
        (42, "la " * 19),
    ]
    assert_same_rows(run_substring_dedup(spark, rows, 20), reference_dedup(rows, 20))


@pytest.mark.parametrize(
    ("window", "vocabulary", "options"),
    [(1, 900, {}), (9, 2, {"max_broadcast_bytes": 0}), (7, 3, {"shard_words": 150})],
    ids=["single words", "shuffled shards", "crowded homes"],
)
def test_overlapping_repeats_match_reference(spark, window, vocabulary, options):
    rows = [
        (n, random_text(n, random.Random(n).randrange(90), vocabulary))
        for n in range(40)
    ]
    assert_same_rows(
        run_substring_dedup(spark, rows, window, **options),
        reference_dedup(rows, window),
    )


def test_preserves_whitespace_around_removed_span(spark):
    rows = [(1, "b c d e"), (2, " a\n\nb  c\td e\nf\tg\n")]
    [row] = (
        remove_repeated_spans(make_corpus(spark, rows), 3)
        .filter("doc_id = 2")
        .collect()
    )
    assert (row.text, row.spans) == (" a\n\nf\tg\n", [(1, 5)])


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    rows = [
        (n, f"{random_text(n, 30)} {random_text(999, 60)} {random_text(n + 500, 30)}")
        for n in range(300)
    ]
    original_stream = substring_dedup._stream_past_broadcast
    shard_sizes = []

    def record_shard_sizes(passages, references, min_words):
        for row in references.collect():
            shard_sizes.append(
                sum(len(passage.text.split()) for passage in row.reference)
            )
        return original_stream(passages, references, min_words)

    monkeypatch.setattr(substring_dedup, "_stream_past_broadcast", record_shard_sizes)
    assert_same_rows(
        run_substring_dedup(spark, rows, 20, shard_words=1000),
        reference_dedup(rows, 20),
    )
    assert 0 < max(shard_sizes) < 3000


def test_empty_corpus(spark):
    assert run_substring_dedup(spark, [], 20) == []


@given(
    st.lists(st.text("ab", max_size=12), max_size=4), st.text("abc"), st.integers(0, 8)
)
def test_matching_statistics_only_match_earlier_text(texts, unindexed_text, query_key):
    passages = {2 * index + 1: text for index, text in enumerate(texts)}
    automaton = SuffixAutomaton(((key,), list(text)) for key, text in passages.items())
    text = passages.get(query_key, unindexed_text)
    expected = []
    for end in range(1, len(text) + 1):
        earlier = [passages[key] for key in passages if key < query_key]
        earlier = "|".join([*earlier, text[: end - 1] * (query_key in passages)])
        expected.append(
            max(size for size in range(end + 1) if text[end - size : end] in earlier)
        )
    deserialized = SuffixAutomaton.from_bytes(automaton.to_bytes())
    assert list(deserialized.matching_statistics((query_key,), list(text))) == expected
