"""Tests that token IDs match the SentencePiece library and decode to the original text."""

import os
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loadbay.llm.suffix_array import Patterns, find_occurrences
from loadbay.llm.tokenization import (
    DEFAULT_MODEL_FILE,
    decode_documents,
    load_default_model,
    encode_documents,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus
from tests.support.compare import assert_same_rows
from tests.support.rows import create_jvm_df


@pytest.fixture(scope="module")
def model():
    return load_default_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )


def test_edge_case_rows_match_sentencepiece_and_round_trip(spark, model, library):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "<s> <0x41></s>" + " " * 70 + "=" * 99),
        (21, " internationalization "),
    ]
    encoded_df = encode_documents(make_corpus(spark, rows), model)
    expected = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    assert_same_rows(
        encoded_df, [(doc_id, ids, len(ids), True) for doc_id, ids in expected]
    )
    assert_same_rows(
        decode_documents(encoded_df, model),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_empty_corpus(spark, model):
    assert decode_documents(
        encode_documents(make_corpus(spark, []), model), model
    ).isEmpty()


def test_decode_handles_special_and_invalid_token_ids(spark, model, library):
    ids = [
        1,
        *library.encode("tea"),
        None,
        -4,
        32_000,
        2,
        library.piece_to_id("<0xFF>"),
    ]
    encoded_df = create_jvm_df(
        spark, [(1, ids), (2, None)], "doc_id long, token_ids array<int>"
    )
    assert_same_rows(decode_documents(encoded_df, model), [(1, "tea�"), (2, "")])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(" \nthea.-é語🦜") | st.text(), min_size=1, max_size=30))
def test_arbitrary_text_matches_sentencepiece_and_round_trips(model, library, texts):
    texts = [*texts, "a▁b"]
    ids = model.encode(pa.array(texts).cast(pa.binary()))
    assert model.decode(ids).cast(pa.string()).to_pylist() == texts
    for text, actual_ids in zip(texts, ids.to_pylist()):
        assert actual_ids == library.encode(text) or "▁" in text


def test_unigram_model_selects_highest_scoring_segmentation(model):
    scores = {model.surfaces[piece]: score for piece, score in model.scores.items()}

    def get_best_score(text: bytes) -> float:
        prefixes = [
            text[:size] for size in range(1, len(text) + 1) if text[:size] in scores
        ]
        return max(
            (
                scores[prefix] + get_best_score(text[len(prefix) :])
                for prefix in prefixes
            ),
            default=0,
        )

    words = [b"unbearable", b"x", b"teapots"]
    for word, ids in zip(
        words, replace(model, is_bpe=False).encode(pa.array(words)).to_pylist()
    ):
        assert sum(model.scores[piece] for piece in ids) == get_best_score(b" " + word)


@given(
    st.text("ab\0", min_size=1, max_size=80),
    st.sets(st.text("ab", min_size=1), min_size=1),
)
def test_suffix_array_finds_every_occurrence(text, patterns):
    text, patterns = text * 3, [*patterns, text.replace("\0", "a") + "ab"]
    starts, pattern_ids = find_occurrences(
        text.encode(), Patterns.of([pattern.encode() for pattern in patterns])
    )
    assert sorted(zip(pattern_ids, starts)) == [
        (pattern_id, start)
        for pattern_id, pattern in enumerate(patterns)
        for start in range(len(text))
        if text.startswith(pattern, start)
    ]
