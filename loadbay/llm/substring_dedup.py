"""Exact substring deduplication: remove long word sequences that occur earlier in the corpus.

The corpus is matched against itself. Shared passages are partitioned into shards of bounded size,
a suffix automaton is built for each shard, and every passage is streamed through its shard's
automaton. The resulting matching statistics give the maximal repeated spans.

A passage that appears in thousands of documents, each with different context, would overflow its
shard. In that case only its earliest occurrences are indexed, which resolves nearly all of its
windows. The unresolved windows are rebucketed with a finer-grained key and matched again.
"""

from collections.abc import Iterator
from functools import reduce
from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    broadcast_if_small,
    build_document_key,
    decode_doc_id,
    materialize_to_path,
    settled,
    text_bytes,
)
from loadbay.llm.passages import (
    by_anchor,
    by_window,
    rebucket_passages,
    shared_passages,
)
from loadbay.llm.suffix_automaton import SuffixAutomaton
from loadbay.llm.tasks import (
    arrow_schema,
    rows_to_batch,
    flat_map_rows,
    map_slices_by_shard,
    batch_to_rows,
    find_run_bounds,
)
from loadbay.operators.cleaning import top_n_per_group
from loadbay.session import parallelism

MIN_WORDS = 20
SHARD_WORDS = 100_000
MAX_AUTOMATA_BYTES = 64 << 20

_POSITION_COLUMNS = [*DOC_KEY_COLUMNS, "start"]
# Each row is a repeated span (null text) or a range of unresolved windows with its text.
_MATCH_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, stop int, text binary"
_NUM_REPRESENTATIVES = 16
_STREAMED_WORDS_PER_TASK = 400_000
# Upper bound for a serialized automaton, which has up to two states and three transitions per word.
_AUTOMATON_BYTES_PER_WORD = 80
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


@settled
def repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    *,
    shard_words: int = SHARD_WORDS,
    max_broadcast_bytes: int = MAX_AUTOMATA_BYTES,
) -> DataFrame:
    """Return spans (`DOC_KEY_COLUMNS`, `start`, `stop`) that exactly cover the repeated windows.

    A window is `min_words` consecutive words, split on ASCII whitespace. It is repeated if the same
    words start in an earlier document, or earlier in the same document. Spans may overlap.

    The automata are broadcast if their total size fits in `max_broadcast_bytes`. Otherwise each
    shard is shuffled only to the tasks that match its passages, which build its automaton locally.
    """
    if min_words < 1:
        raise ValueError("a window needs at least one word")
    passages = shared_passages(docs, min_words)
    span_dfs = []
    for next_strategy in (by_anchor, by_window, None):
        max_bucket_words = shard_words if next_strategy else inf
        sharded_passages, references, automata_bytes = _build_shards(
            passages, shard_words, max_bucket_words
        )
        match_fn = (
            _stream_past_broadcast
            if automata_bytes <= max_broadcast_bytes
            else _match_against_shards
        )
        matches = materialize_to_path(match_fn(sharded_passages, references, min_words))
        span_dfs.append(matches.filter(F.isnull("text")).drop("text"))
        if not (unresolved := matches.dropna()).count():
            break
        passages = rebucket_passages(unresolved, next_strategy, min_words)
    return reduce(DataFrame.union, span_dfs)


def remove_repeated_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, **options
) -> DataFrame:
    """Remove repeated spans from each document.

    Returns `doc_id`, the remaining `text`, `n_words`, `n_removed` and the maximal `spans` per row.

    Windows are matched against the original input, so the first occurrence is kept. Each removed
    word is dropped with its trailing whitespace; all other whitespace is preserved. Null text
    becomes empty. Duplicate rows count as one document: they are not deduplicated against each
    other, and each produces an output row.
    """
    spans = repeated_spans(docs, min_words, **options).groupBy(DOC_KEY_COLUMNS)
    spans = materialize_to_path(
        spans.agg(F.flatten(F.collect_set(F.array("start", "stop"))).alias("bounds"))
    )
    keyed_docs = docs.select(*build_document_key(), text_bytes())
    keyed_docs = keyed_docs.join(
        broadcast_if_small(spans, 4 * F.size("bounds")), DOC_KEY_COLUMNS, "left"
    )
    cleaned = flat_map_rows(
        keyed_docs.select(decode_doc_id(F.col("doc_no")), "text", "bounds"),
        _remove_spans,
        "doc_id long, text binary, n_words long, n_removed long, "
        "spans array<struct<start: int, stop: int>>",
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _build_shards(
    passages: DataFrame, shard_words: int, max_bucket_words: float
) -> tuple[DataFrame, DataFrame, int]:
    """Return the sharded passages, each shard's `reference`, and a bound on total automata bytes.

    `is_crowded` flags passages in an oversized bucket (`home`), for which only the earliest
    passages are indexed.
    """
    grouped = passages.groupBy("home", "n_words", "text")
    first_occurrences = materialize_to_path(
        grouped.agg(F.min(F.struct(*_POSITION_COLUMNS)).alias("place"))
    )
    buckets = first_occurrences.groupBy("home").agg(
        (F.sum("n_words") > max_bucket_words).alias("is_crowded")
    )
    hot_buckets = broadcast_if_small(materialize_to_path(buckets.filter("is_crowded")))
    earliest = top_n_per_group(
        first_occurrences.join(hot_buckets, "home"),
        ["home"],
        ["place"],
        _NUM_REPRESENTATIVES,
    )
    indexed = first_occurrences.join(hot_buckets, "home", "left_anti").union(
        earliest.select(first_occurrences.columns)
    )

    n_words, n_bytes = (
        indexed.agg(F.sum("n_words"), F.sum(F.length("text"))).fillna(0).first()
    )
    n_shards = max(ceil(n_words / shard_words), parallelism(passages.sparkSession))
    shard = F.pmod(F.xxhash64("home"), F.lit(n_shards)).alias("shard")
    reference = F.sort_array(F.collect_list(F.struct("place", "text"))).alias(
        "reference"
    )
    flagged = passages.join(hot_buckets, "home", "left")
    return (
        flagged.select(shard, *_POSITION_COLUMNS, "text", "is_crowded", "n_words"),
        materialize_to_path(indexed.groupBy(shard).agg(reference)),
        n_bytes + n_words * _AUTOMATON_BYTES_PER_WORD,
    )


def _build_automaton(reference: list[dict]) -> SuffixAutomaton:
    return SuffixAutomaton(
        (tuple(entry["place"].values()), entry["text"].split()) for entry in reference
    )


def _find_repeated_spans(
    automaton: SuffixAutomaton, passage: tuple, min_words: int
) -> Iterator[tuple]:
    """Yield a passage's repeated spans, plus its unresolved spans if its bucket is oversized."""
    doc_no, text_hash, offset, text, in_hot_bucket, _ = passage
    words = text.split()
    match_lengths = np.fromiter(
        automaton.matching_statistics((doc_no, text_hash, offset), words), int
    )
    is_repeat = match_lengths[min_words - 1 :] >= min_words
    for start, stop in zip(*find_run_bounds(is_repeat)):
        if is_repeat[start] or in_hot_bucket:
            stop += min_words - 1
            unresolved_text = None if is_repeat[start] else b" ".join(words[start:stop])
            yield doc_no, text_hash, offset + start, offset + stop, unresolved_text


def _stream_past_broadcast(
    passages: DataFrame, references: DataFrame, min_words: int
) -> DataFrame:
    """Match passages against broadcast automata, deserializing one shard at a time per task."""
    automata = flat_map_rows(
        references.repartition(parallelism(references.sparkSession)),
        lambda shard, reference: [(shard, _build_automaton(reference).to_bytes())],
        "shard long, automaton binary",
    )
    serialized = dict(batch_to_rows(automata.toArrow()))
    broadcast_automata = passages.sparkSession.sparkContext.broadcast(serialized)
    cache = {}

    def match_passage(shard, *passage):
        if shard not in cache:
            cache.clear()
            cache[shard] = SuffixAutomaton.from_bytes(broadcast_automata.value[shard])
        return _find_repeated_spans(cache[shard], passage, min_words)

    return flat_map_rows(
        passages.sortWithinPartitions("shard"), match_passage, _MATCH_SCHEMA
    )


def _match_against_shards(
    passages: DataFrame, references: DataFrame, min_words: int
) -> DataFrame:
    schema = arrow_schema(_MATCH_SCHEMA)

    def match_slice(passage_table: pa.Table, reference_table: pa.Table) -> pa.Table:
        automaton = _build_automaton(reference_table["reference"][0].as_py())
        rows = batch_to_rows(passage_table.drop_columns(["shard", "slice"]))
        matches = (
            span
            for row in rows
            for span in _find_repeated_spans(automaton, row, min_words)
        )
        return pa.table(rows_to_batch(matches, schema))

    row_weight = F.col("n_words") / _STREAMED_WORDS_PER_TASK
    return map_slices_by_shard(
        passages, references, row_weight, match_slice, _MATCH_SCHEMA
    )


def _remove_spans(
    doc_id: int | None, text: bytes, bounds: list[int] | None
) -> Iterator[tuple]:
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    spans: list[tuple[int, int]] = []
    for start, stop in sorted(zip(bounds[::2], bounds[1::2])) if bounds else ():
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(stop, spans[-1][1])
        else:
            spans.append((start, stop))
    offsets = [0, *(word_starts[bound] for span in spans for bound in span), len(text)]
    cleaned_text = b"".join(
        text[begin:end] for begin, end in zip(offsets[::2], offsets[1::2])
    )
    yield doc_id, cleaned_text, len(word_starts) - 1, sum(
        stop - start for start, stop in spans
    ), spans
