"""Split a corpus into passages so that identical word windows share a bucket (the `home` column).

Bucketing lets substring deduplication avoid matching every document against every shard. Hashes
are used only for bucket assignment. Identical windows have the same hash, so a collision can add
work but cannot change the result.

A window's anchor is its minimizer, the smallest hash among its word n-grams (Roberts et al., 2004),
and adjacent windows usually share it. A window whose anchor occurs once in the corpus cannot be a
duplicate. Every other window is bucketed by one of the text blocks containing its anchor. A copied
passage maps to the same block throughout, so it is not fragmented.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    build_document_key,
    materialize_to_path,
    settled,
    text_bytes,
)
from loadbay.llm.tasks import flat_map_rows, map_slices, batch_to_rows, find_run_bounds

# Maps (words, window size) to one bucket id per window.
BucketAssigner = Callable[[list[bytes], int], np.ndarray]

_BLOCK_WORDS = 1024
_MAX_PASSAGE_WINDOWS = 4096
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PASSAGE_SCHEMA = f"home long, {DOC_KEY_SCHEMA}, start int, n_words int, text binary"


@settled
def shared_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return passages that cover each occurrence of every duplicated window exactly once.

    Each row has a bucket id (`home`), the `DOC_KEY_COLUMNS`, a word offset (`start`), a word count
    (`n_words`) and the words joined by single spaces (`text`).
    """
    texts = docs.select(*build_document_key(), text_bytes())
    schema = f"{DOC_KEY_SCHEMA}, anchor long, start int, stop int, recurs boolean"
    anchors = materialize_to_path(
        map_slices(texts, partial(_find_anchor_runs, window=window), schema)
    )
    block_hash = F.xxhash64(*DOC_KEY_COLUMNS, F.floor(F.col("start") / _BLOCK_WORDS))
    buckets = anchors.groupBy("anchor").agg(
        F.min(block_hash).alias("home"),
        F.sum(1 + F.col("recurs").cast("int")).alias("occurrences"),
    )
    buckets = materialize_to_path(buckets.filter("occurrences > 1").drop("occurrences"))
    sorted_runs = F.flatten(
        F.sort_array(F.collect_set(F.array("start", "stop", "home")))
    )
    runs_by_doc = materialize_to_path(
        anchors.join(buckets, "anchor")
        .groupBy(DOC_KEY_COLUMNS)
        .agg(sorted_runs.alias("runs"))
    )

    def split_passages(doc_no, text_hash, text, runs):
        starts, stops, bucket_ids = np.reshape(runs, (-1, 3)).T
        is_boundary = (starts[1:] != stops[:-1]) | (bucket_ids[1:] != bucket_ids[:-1])
        is_first = np.append(True, is_boundary)
        is_last = np.append(is_boundary, True)
        merged_runs = starts[is_first], stops[is_last], bucket_ids[is_first]
        return _iter_passages(
            (doc_no, text_hash, 0), text.split(), *merged_runs, window
        )

    return flat_map_rows(
        texts.join(runs_by_doc, DOC_KEY_COLUMNS), split_passages, _PASSAGE_SCHEMA
    )


def rebucket_passages(
    spans: DataFrame, assign_buckets: BucketAssigner, window: int
) -> DataFrame:
    """Split text spans, keyed by `DOC_KEY_COLUMNS` and `start`, into passages with new buckets."""

    def split_passages(doc_no, text_hash, start, text):
        bucket_ids = assign_buckets(words := text.split(), window)
        starts, stops = find_run_bounds(bucket_ids)
        return _iter_passages(
            (doc_no, text_hash, start), words, starts, stops, bucket_ids[starts], window
        )

    return materialize_to_path(
        flat_map_rows(
            spans.select(*DOC_KEY_COLUMNS, "start", "text"),
            split_passages,
            _PASSAGE_SCHEMA,
        )
    )


def by_anchor(words: list[bytes], window: int) -> np.ndarray:
    """Bucket windows by anchor, so that a few adjacent windows share a bucket."""
    return _locate_anchors(words, window)[0]


def by_window(words: list[bytes], window: int) -> np.ndarray:
    """Bucket windows by their full hash, grouping only identical windows (barring collisions)."""
    return _hash_ngrams(words, window)


def _hash_ngrams(words: list[bytes], ngram_size: int) -> np.ndarray:
    """Return the hash of every n-gram of `ngram_size` words."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    ngram_hashes = np.zeros(len(words) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
    return ngram_hashes.view(np.int64)


def _locate_anchors(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor hash and the word offset at which that anchor starts."""
    ngram_size = max(1, 2 * window // 5)
    hashes = _hash_ngrams(words, ngram_size)
    offsets = sliding_window_view(hashes, window - ngram_size + 1).argmin(axis=1)
    offsets += np.arange(len(offsets))
    return hashes[offsets], offsets


def _find_anchor_runs(batch, window: int) -> np.ndarray:
    """Find runs of windows that share an anchor, setting `recurs` if it repeats within the run."""
    runs = [np.zeros((6, 0), np.int64)]
    for doc_no, text_hash, text in batch_to_rows(batch):
        if len(words := text.split()) >= window:
            anchors, offsets = _locate_anchors(words, window)
            starts, stops = find_run_bounds(anchors)
            key_columns = np.full(len(starts), doc_no), np.full(len(starts), text_hash)
            recurs = offsets[starts] != offsets[stops - 1]
            runs.append([*key_columns, anchors[starts], starts, stops, recurs])
    return np.hstack(runs)


def _iter_passages(
    location: tuple, words: list[bytes], starts, stops, bucket_ids, window
) -> Iterator[tuple]:
    """Yield passage rows covering the windows in each [start, stop) range."""
    doc_no, text_hash, offset = location
    for start, stop, bucket_id in zip(
        starts.tolist(), stops.tolist(), bucket_ids.tolist()
    ):
        for chunk_start in range(start, stop, _MAX_PASSAGE_WINDOWS):
            chunk = words[
                chunk_start : min(stop, chunk_start + _MAX_PASSAGE_WINDOWS) + window - 1
            ]
            yield bucket_id, doc_no, text_hash, offset + chunk_start, len(
                chunk
            ), b" ".join(chunk)
