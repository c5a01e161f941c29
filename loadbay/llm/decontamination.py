"""Benchmark contamination detection using only built-in Spark expressions.

1. Compute the SimHash of sliding word windows over each document, with a stride of four words.
   Windows are a few words shorter than their benchmark item, and the item is indexed at each
   resulting offset, so every exact copy contains an indexed window.
2. Split fingerprints into four blocks. Two fingerprints within Hamming distance r have a block
   that differs in at most r // 4 bits (Norouzi et al., CVPR 2012). The index lists all such
   variants of each item block, so an equi-join finds every window within the radius.
3. Verify each candidate by the weighted fraction of the item's word shingles in its passage.

Text is lowercased and split on whitespace, punctuation and symbols, so matching ignores case,
layout and punctuation.
"""

from functools import reduce
from itertools import combinations
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import (
    DOC_KEY_COLUMNS,
    broadcast_if_small,
    build_document_key,
    decode_doc_id,
    materialize_to_path,
    settled,
    text_or_empty,
    exclude_documents,
)
from loadbay.operators.joins import join_dimension

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
HAMMING_RADIUS = 7
MAX_INDEX_ROWS = 2_000_000

# A fingerprint has 63 bits. Per-bit counts are packed into nine longs of seven 9-bit counters each.
_NUM_LANES = 9
_LANE_LOW_BITS_MASK = sum(1 << bit for bit in range(0, 63, _NUM_LANES))
_EVERY_THIRD_BIT_MASK = sum(1 << bit for bit in range(0, 63, 3))
_BLOCKS, _BLOCK_BITS = 4, 16
_STRIDE = 4
_MAX_WINDOW_WORDS = 192
# Delimiters are all non-alphanumeric Latin-1 characters plus the Unicode punctuation and symbol
# blocks. The Latin-1 characters are listed individually so that matching them is a table lookup.
_LATIN1_NON_ALNUM = "".join(
    f"\\x{code:02X}" for code in range(256) if not chr(code).isalnum()
)
_WORD_DELIMITER_PATTERN = rf"[{_LATIN1_NON_ALNUM}\u2000-\u303F]+"


@settled
def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    radius: int = HAMMING_RADIUS,
    max_index_rows: int = MAX_INDEX_ROWS,
) -> DataFrame:
    """Return `DOC_KEY_COLUMNS`, `item_id`, `similarity` and `first_word` per document-item match.

    `benchmark` must have `item_id` and `text`. A shingle's weight is its count in the item divided
    by the number of distinct items containing it, which down-weights shared wording. Exact copies
    are always found; edited copies are found if a window's fingerprint stays within `radius`.
    Empty items and items with fewer than `shingle_words` words have no shingles and never match.

    Document texts are not shuffled. The index is broadcast in batches of about `max_index_rows`
    rows, and the corpus is scanned once per batch.
    """
    items = _deduplicate_benchmark_items(benchmark, shingle_words)
    min_item_words = items.agg(F.min(F.size("words"))).first()[0] or 2 * _STRIDE
    stride = min(_STRIDE, (min_item_words + 1) // 2)
    index = materialize_to_path(_build_benchmark_index(items, stride, radius))
    rows_by_size = dict(index.groupBy("cells").count().collect()) or {1: 1}

    n_batches = ceil(sum(rows_by_size.values()) / max_index_rows)
    windows = _fingerprint_windows(docs, stride, sorted(rows_by_size))
    batch_id = F.pmod(F.xxhash64("item", "offset"), F.lit(n_batches))
    candidates = (
        _find_candidates(windows, index.filter(batch_id == i), radius)
        for i in range(n_batches)
    )
    # Many windows and blocks match the same passage, so deduplicate candidates before scoring.
    scored = _score_candidates(
        materialize_to_path(reduce(DataFrame.union, candidates).distinct()),
        items,
        shingle_words,
    )

    best_match = F.max(
        F.struct("similarity", (-F.col("first_word")).alias("earliness"))
    )
    matches = scored.filter(F.col("similarity") >= min_similarity).groupBy(
        *DOC_KEY_COLUMNS, "item"
    )
    item_ids = (
        benchmark.select("item_id", _tokenize())
        .distinct()
        .join(items, "words")
        .drop("words")
    )
    return join_dimension(
        matches.agg(best_match.alias("best")), item_ids, "item", "inner"
    ).select(
        *DOC_KEY_COLUMNS,
        "item_id",
        "best.similarity",
        (-F.col("best.earliness")).alias("first_word"),
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return `doc_id`, `contaminated`, the sorted matching `item_ids` and the highest `similarity`
    for each input row. Clean rows, including null and empty texts, have a similarity of 0.
    """
    matches = benchmark_matches(docs, benchmark, **options).groupBy(DOC_KEY_COLUMNS)
    matches = matches.agg(
        F.collect_set("item_id").alias("items"), F.max("similarity").alias("best")
    )
    return (
        docs.select(build_document_key())
        .join(
            broadcast_if_small(materialize_to_path(matches), 8 * F.size("items")),
            DOC_KEY_COLUMNS,
            "left",
        )
        .select(
            decode_doc_id(F.col("doc_no")).alias("doc_id"),
            F.isnotnull("best").alias("contaminated"),
            F.sort_array(F.coalesce("items", F.array())).alias("item_ids"),
            F.coalesce("best", F.lit(0.0)).alias("similarity"),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop rows that contain a benchmark item and return the rest unchanged."""
    return exclude_documents(docs, benchmark_matches(docs, benchmark, **options))


def _tokenize() -> Column:
    return F.array_remove(
        F.split(F.lower(text_or_empty()), _WORD_DELIMITER_PATTERN), ""
    ).alias("words")


def _deduplicate_benchmark_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Assign an id to each distinct token sequence so duplicate items are searched for once."""
    tokenized = (
        benchmark.select(_tokenize())
        .filter(F.size("words") >= shingle_words)
        .distinct()
    )
    return materialize_to_path(
        tokenized.withColumn("item", F.monotonically_increasing_id())
    )


def _index_range(count: Column) -> Column:
    """Return the indices 0 to `count` - 1, or an empty array if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array()
    )


def _zero_bit_counts() -> Column:
    return F.array_repeat(F.lit(0).cast("long"), _NUM_LANES)


def _extract_bits(value: Column, shift: int, mask: int) -> Column:
    return F.lit(mask).bitwiseAND(F.shiftright(value, shift) if shift else value)


def _count_hash_bits(hashes: list[Column]) -> Column:
    """Count set bits per position for up to seven hashes, as three longs of 3-bit counters."""
    return F.array(
        *(
            reduce(
                lambda acc, votes: votes + acc,
                (_extract_bits(h, k, _EVERY_THIRD_BIT_MASK) for h in hashes),
            )
            for k in range(3)
        )
    )


def _add_bit_counts(votes: Column, tally: Column) -> Column:
    """Widen the counters in `tally` and add them to `votes`. Lane k counts bits k, k + 9, etc."""
    widened = (
        _extract_bits(tally[lane % 3], lane - lane % 3, 7 * _LANE_LOW_BITS_MASK)
        for lane in range(_NUM_LANES)
    )
    return F.array(*(votes[lane] + increment for lane, increment in enumerate(widened)))


def _compute_majority_bits(lanes: list[Column], n_words: Column) -> Column:
    """Compute the SimHash by biasing each counter so only a strict majority sets its top bit."""
    bias = (2 ** (_NUM_LANES - 1) - 1 - F.shiftright(n_words, 1)) * _LANE_LOW_BITS_MASK
    bits = (
        F.shiftleft(
            F.shiftright(votes + bias, _NUM_LANES - 1).bitwiseAND(_LANE_LOW_BITS_MASK),
            lane,
        )
        for lane, votes in enumerate(lanes)
    )
    return reduce(Column.bitwiseOR, bits)


def _build_block_key(fingerprint: Column) -> Column:
    """Pack the window size (`cells`), `block` index and that block's bits into one join key."""
    bits = F.call_function("shiftright", fingerprint, F.col("block") * _BLOCK_BITS)
    table_id = (F.col("cells") * _BLOCKS + F.col("block")).cast("long")
    return F.shiftleft(table_id, _BLOCK_BITS).bitwiseOR(
        bits.bitwiseAND(2**_BLOCK_BITS - 1)
    )


def _build_benchmark_index(items: DataFrame, stride: int, radius: int) -> DataFrame:
    """Index each item window under every `key` within the per-block radius of one of its blocks.

    Window sizes are measured in `cells` of `stride` words and rounded down to three significant
    bits to limit the number of sizes computed per document. Long items are tiled with windows.
    """
    n_words = F.size("words")
    max_cells = F.floor(
        F.least(n_words - stride + 1, F.lit(_MAX_WINDOW_WORDS)) / stride
    )
    step = F.pow(2, F.greatest(F.length(F.bin(max_cells)) - 3, F.lit(0)))
    window_size = F.col("cells") * stride
    windows = items.withColumn("cells", (F.floor(max_cells / step) * step).cast("int"))
    windows = windows.withColumn(
        "offset", F.explode(_index_range(n_words - window_size + 1))
    )
    windows = windows.filter(
        (F.col("offset") < window_size) | (F.col("offset") % window_size < stride)
    )

    words = F.slice("words", F.col("offset") + 1, window_size)
    bit_counts = F.transform(words, lambda word: _count_hash_bits([F.xxhash64(word)]))
    votes = F.aggregate(bit_counts, _zero_bit_counts(), _add_bit_counts)
    fingerprint = _compute_majority_bits(
        [F.col("votes")[lane] for lane in range(_NUM_LANES)], window_size
    )
    flip_masks = [
        sum(1 << bit for bit in bits)
        for distance in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), distance)
    ]
    key = _build_block_key(F.col("item_fingerprint")).bitwiseXOR(F.col("flip"))
    return (
        windows.withColumn("votes", votes)
        .withColumns({"item_fingerprint": fingerprint, "item_words": n_words})
        .withColumn("block", F.explode(F.lit(list(range(_BLOCKS)))))
        .withColumn("flip", F.explode(F.lit(flip_masks)))
        .select(
            key.alias("key"),
            "cells",
            "item",
            "item_words",
            "offset",
            "item_fingerprint",
        )
    )


def _fingerprint_windows(
    docs: DataFrame, stride: int, window_sizes: list[int]
) -> DataFrame:
    """Return the `start`, `cells` and `fingerprint` of each window, with its document's `words`.

    Bit counts are accumulated once, as prefix sums over segments the size of the largest window.
    A window covers part or all of its own segment and may extend into the next one.
    """
    words = F.col("words")
    n_cells = F.floor(F.size("words") / stride).cast("int")
    segment_size = window_sizes[-1]

    def hash_cell_words(cell: Column) -> Column:
        return F.array(*(F.xxhash64(words[cell * stride + i]) for i in range(stride)))

    def count_cell_bits(hashes: Column) -> Column:
        return _count_hash_bits([hashes[i] for i in range(stride)])

    def prepend_prefix_sum(acc: Column, tally: Column) -> Column:
        return F.array_prepend(acc, _add_bit_counts(acc[0], tally))

    def compute_prefix_sums(start_cell: Column) -> Column:
        cells = F.sequence(start_cell, F.least(start_cell + segment_size, n_cells) - 1)
        bit_counts = F.transform(F.transform(cells, hash_cell_words), count_cell_bits)
        return F.reverse(
            F.aggregate(bit_counts, F.array(_zero_bit_counts()), prepend_prefix_sum)
        )

    segment_starts = F.transform(
        _index_range(F.ceil(n_cells / segment_size)), lambda i: i * segment_size
    )
    prefix_sums = F.col("totals")
    cell = F.col("cell")
    cells = F.col("cells")
    overflow_cells = F.greatest(cell + cells - segment_size, F.lit(0))
    end_segment = F.get(
        "stretches", F.col("stretch") + F.least(overflow_cells, F.lit(1))
    )
    votes = [
        F.get("after", k) - F.get("before", k) + F.get("beyond", k)
        for k in range(_NUM_LANES)
    ]
    # Outer explodes and a non-nullable fingerprint prevent Spark from inferring filters that
    # would evaluate the exploded arrays and the fingerprint a second time.
    return (
        docs.select(*build_document_key(), _tokenize())
        .withColumn("stretches", F.transform(segment_starts, compute_prefix_sums))
        .select("*", F.posexplode_outer("stretches").alias("stretch", "totals"))
        .select("*", F.posexplode_outer(prefix_sums).alias("cell", "before"))
        .filter(cell < segment_size)
        .withColumn("start", (F.col("stretch") * segment_size + cell) * stride)
        .withColumn("cells", F.explode(F.lit(window_sizes)))
        .filter(F.col("start") + cells * stride <= F.size(words))
        .withColumn("after", F.get(prefix_sums, cell + cells - overflow_cells))
        .withColumn("beyond", F.get(end_segment, overflow_cells))
        .withColumn(
            "fingerprint",
            F.coalesce(_compute_majority_bits(votes, cells * stride), F.lit(0)),
        )
        .select(*DOC_KEY_COLUMNS, "words", "cells", "start", "fingerprint")
    )


def _find_candidates(windows: DataFrame, index: DataFrame, radius: int) -> DataFrame:
    """Return the candidate `passage` for each index match, with a margin for inserted words."""
    blocks = windows.withColumn("block", F.explode(F.lit(list(range(_BLOCKS)))))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    join_condition = (_build_block_key(F.col("fingerprint")) == F.col("key")) & (
        distance <= radius
    )
    first_word = F.greatest(F.col("start") - F.col("offset"), F.lit(0))
    margin = 1 + F.floor(F.col("item_words") / 10).cast("int")
    passage_start = F.greatest(first_word - margin, F.lit(0))
    passage = _join_and_pad_words(
        F.slice("words", passage_start + 1, F.col("item_words") + 2 * margin)
    )
    return blocks.join(F.broadcast(index.drop("cells")), join_condition).select(
        *DOC_KEY_COLUMNS,
        "item",
        first_word.alias("first_word"),
        passage.alias("passage"),
    )


def _join_and_pad_words(*words: Column) -> Column:
    """Join words with spaces and pad both ends so that only whole words can match."""
    return F.concat_ws(" ", F.lit(""), *words, F.lit(""))


def _score_candidates(
    candidates: DataFrame, items: DataFrame, shingle_words: int
) -> DataFrame:
    """Add `similarity`: the fraction of the item's total shingle weight found in the passage."""
    shingles = F.transform(
        _index_range(F.size("words") - shingle_words + 1),
        lambda start: _join_and_pad_words(
            *(F.col("words")[start + i] for i in range(shingle_words))
        ),
    )
    counts = (
        items.select("item", F.explode(shingles).alias("text"))
        .groupBy("item", "text")
        .count()
    )
    item_frequencies = counts.groupBy("text").agg(F.count("*").alias("holders"))
    weight = (F.col("count") / F.col("holders")).alias("weight")
    weighted = (
        join_dimension(counts, item_frequencies, "text", "inner")
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("text", weight)).alias("shingles"),
            F.sum(weight).alias("total"),
            F.sum(F.octet_length("text") + 40).alias("bytes"),
        )
    )

    def add_matched_weight(acc: Column, shingle: Column) -> Column:
        is_match = F.col("passage").contains(shingle["text"])
        return F.when(is_match, acc + shingle["weight"]).otherwise(acc)

    similarity = F.aggregate("shingles", F.lit(0.0), add_matched_weight) / F.col(
        "total"
    )
    joined = candidates.join(
        broadcast_if_small(materialize_to_path(weighted), F.col("bytes")), "item"
    )
    return joined.withColumn("similarity", F.round(similarity, 9))
