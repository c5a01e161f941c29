"""Exact deduplication using composable polynomial fingerprints, verified byte for byte.

A text's fingerprint is its length and the sum of byte[i] * base^i modulo a prime, for two bases
and primes. Since f(ab) = f(a) + base^len(a) * f(b), separate tasks can hash the chunks of a large
text and shift each hash by its byte offset, and an aggregation can sum the results.
Fingerprints only identify candidate duplicates, which are verified by comparing their chunks.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    broadcast_if_small,
    build_document_key,
    decode_doc_id,
    select_kept_documents,
    expand_decisions_to_rows,
    materialize_to_path,
    settled,
    collapse_whitespace,
    text_or_empty,
)
from loadbay.llm.tasks import flat_map_rows
from loadbay.operators.joins import join_dimension

CHUNK_BYTES = 1 << 15
# A base and a prime below 2^31 for each polynomial.
POLYNOMIALS = ((1_103_515_245, 2_147_483_647), (1_664_525_017, 2_147_483_629))

_COPIES_PER_SLICE = 256


def find_exact_duplicate_groups(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Return `doc_id`, `DOC_KEY_COLUMNS`, `keep_id`, `group_size` and `kept` for each input row.

    Texts are compared after collapsing each run of ASCII whitespace to one space. Null and empty
    texts are equal. `group_size` counts rows. Exactly one row per group is kept: the one with the
    lowest id, reported as `keep_id`. `chunk_bytes` and `polynomials` affect only performance.
    """
    decisions = expand_decisions_to_rows(
        _resolve_duplicates(docs, chunk_bytes, polynomials)
    )
    return decisions.select("doc_id", *DOC_KEY_COLUMNS, "keep_id", "group_size", "kept")


def drop_exact_duplicates(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Deduplicate by text, keeping the row with the lowest id in each group unchanged."""
    return select_kept_documents(
        docs, _resolve_duplicates(docs, chunk_bytes, POLYNOMIALS)
    )


def compute_polynomial_fingerprints(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[tuple[int, int]] = POLYNOMIALS,
) -> DataFrame:
    """Fingerprint each document's whitespace-normalized text.

    The result has `DOC_KEY_COLUMNS`, `n_rows`, `length` and `residues`.
    """
    if not 0 < chunk_bytes <= 1 << 24:
        raise ValueError(
            "a chunk must have from 1 to 2^24 bytes, so that its sum fits 64 bits"
        )
    powers = np.array(
        [
            _compute_modular_powers(base, prime, chunk_bytes)
            for base, prime in polynomials
        ]
    )

    def hash_chunk(doc_no, text_hash, offset, chunk):
        sums = (powers[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)).tolist()
        terms = [
            total * pow(base, offset, prime) % prime
            for total, (base, prime) in zip(sums, polynomials)
        ]
        return [(doc_no, text_hash, offset, len(chunk), terms)]

    texts = _texts(docs)
    is_long = F.octet_length("text") > chunk_bytes
    short_text_chunks = _split_into_chunks(texts.filter(~is_long), chunk_bytes)
    long_text_chunks = _split_into_chunks(
        texts.filter(is_long), chunk_bytes
    ).repartition(*DOC_KEY_COLUMNS, "offset")
    schema = f"{DOC_KEY_SCHEMA}, offset int, length long, terms array<long>"
    hashes = flat_map_rows(
        short_text_chunks.union(long_text_chunks), hash_chunk, schema
    )

    residues = [
        F.sum(F.col("terms")[i]) % prime for i, (_, prime) in enumerate(polynomials)
    ]
    distinct_hashes = hashes.groupBy(hashes.columns).agg(F.count("*").alias("n_rows"))
    return distinct_hashes.groupBy(DOC_KEY_COLUMNS).agg(
        F.max("n_rows").alias("n_rows"),
        F.sum("length").alias("length"),
        F.array(*residues).alias("residues"),
    )


def _compute_modular_powers(base: int, prime: int, count: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers[:count]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*build_document_key(), text_or_empty().alias("text"))


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split normalized `text` into `offset` and binary `chunk` rows. Empty text has one chunk."""
    normalized = texts.withColumn(
        "text", collapse_whitespace(F.col("text")).cast("binary")
    )
    offsets = F.sequence(
        F.lit(0), F.greatest(F.length("text") - 1, F.lit(0)), F.lit(chunk_bytes)
    )
    chunk = F.substring("text", F.col("offset") + 1, chunk_bytes)
    return (
        normalized.withColumn("offset", F.explode(offsets))
        .withColumn("chunk", chunk)
        .drop("text")
    )


@settled
def _resolve_duplicates(
    docs: DataFrame, chunk_bytes: int, polynomials: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compare documents with the first in their fingerprint group, then repeat for collisions."""
    fingerprint = F.concat_ws(":", "length", F.col("residues").cast("array<string>"))
    pending = compute_polynomial_fingerprints(docs, chunk_bytes, polynomials)
    pending = materialize_to_path(
        pending.select(*DOC_KEY_COLUMNS, "n_rows", fingerprint.alias("fingerprint"))
    )
    resolved = []
    while True:
        groups = pending.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first"),
            F.count("*").alias("candidates"),
        )
        candidates = materialize_to_path(
            join_dimension(pending, groups, "fingerprint", "inner")
        )
        collisions = materialize_to_path(
            _find_hash_collisions(docs, candidates, chunk_bytes)
        )
        if collisions.isEmpty():
            break
        resolved.append(candidates.join(collisions, DOC_KEY_COLUMNS, "left_anti"))
        pending = candidates.join(collisions, DOC_KEY_COLUMNS, "left_semi").select(
            pending.columns
        )

    members = reduce(DataFrame.unionByName, resolved, candidates).select(
        *DOC_KEY_COLUMNS,
        "n_rows",
        F.col("first.doc_no").alias("first_no"),
        F.col("first.text_hash").alias("first_hash"),
        (F.struct(*DOC_KEY_COLUMNS) == F.col("first")).alias("kept"),
    )
    group_keys = ["first_no", "first_hash"]
    group_sizes = members.groupBy(group_keys).agg(F.sum("n_rows").alias("group_size"))
    return join_dimension(members, group_sizes, group_keys, "inner").withColumn(
        "keep_id", decode_doc_id(F.col("first_no"))
    )


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return the keys of documents that differ from their group's `first` document in any chunk.

    Chunks are streamed through a sort-merge join, so two full texts are never compared in memory.
    Large groups are salted into slices, with the first document's chunks replicated to each slice.
    """
    n_slices = F.ceil(F.col("candidates") / _COPIES_PER_SLICE).alias("slices")
    members = candidates.filter("candidates > 1").select(
        *DOC_KEY_COLUMNS, "first", n_slices
    )
    members = _texts(docs).join(broadcast_if_small(members, 32), DOC_KEY_COLUMNS)
    chunks = materialize_to_path(_split_into_chunks(members, chunk_bytes))
    is_first = F.struct(*DOC_KEY_COLUMNS) == F.col("first")
    reference_chunks = (
        chunks.filter(is_first)
        .dropDuplicates(["first", "offset"])
        .select(
            "first",
            "offset",
            F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"),
            F.col("chunk").alias("original"),
        )
    )
    candidate_chunks = chunks.filter(~is_first).withColumn(
        "slice", F.pmod(F.xxhash64(*DOC_KEY_COLUMNS), "slices")
    )
    chunk_pairs = candidate_chunks.join(
        reference_chunks.hint("merge"), ["first", "offset", "slice"]
    )
    return chunk_pairs.filter(F.col("chunk") != F.col("original")).select(
        DOC_KEY_COLUMNS
    )
