"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadbay.llm.components import find_component_roots
from loadbay.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    build_document_key,
    decode_doc_id,
    select_kept_documents,
    expand_decisions_to_rows,
    materialize_to_path,
    settled,
    text_bytes,
)
from loadbay.llm.pigeonhole import find_hamming_edges
from loadbay.llm.tasks import flat_map_rows
from loadbay.operators.joins import join_dimension

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, with A to Z lower-cased. A text with fewer than
    `shingle_words` words is treated as one shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    hashes = np.fromiter(digests, "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `kept` for each row.

    Fingerprints are connected when their Hamming distance is at most `max_distance`, and no such
    pair is missed. `component_id` is the lowest id in the connected component, or null if all its
    ids are null. `kept` marks the row retained from each component. Null and blank texts have
    fingerprint zero and are matched like any other.
    """
    decisions = expand_decisions_to_rows(
        _resolve_duplicates(docs, shingle_words, max_distance)
    )
    return decisions.select("doc_id", "fingerprint", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row with the lowest id from each near-duplicate group, unchanged."""
    return select_kept_documents(
        docs, _resolve_duplicates(docs, shingle_words, max_distance)
    )


@settled
def _resolve_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Group near-duplicate documents and flag the one to keep in each group.

    Texts are read once and never shuffled. Fingerprints are deduplicated before the Hamming search.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprints = flat_map_rows(
        docs.select(*build_document_key(), text_bytes()),
        lambda doc_no, text_hash, text: [
            (doc_no, text_hash, simhash(text, shingle_words))
        ],
        f"{DOC_KEY_SCHEMA}, fingerprint long",
    )
    fingerprints = materialize_to_path(fingerprints)
    distinct_fingerprints = materialize_to_path(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS)).alias("first")
        )
    )
    roots = find_component_roots(
        find_hamming_edges(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")

    components = distinct_fingerprints.join(roots, "fingerprint", "left")
    components = components.withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = components.groupBy("root").agg(F.min("first").alias("first"))
    groups = join_dimension(components.drop("first"), representatives, "root", "inner")
    documents = fingerprints.groupBy(*DOC_KEY_COLUMNS, "fingerprint").agg(
        F.count("*").alias("n_rows")
    )
    return join_dimension(documents, groups, "fingerprint", "inner").withColumns(
        {
            "component_id": decode_doc_id(F.col("first.doc_no")),
            "kept": F.struct(*DOC_KEY_COLUMNS) == F.col("first"),
        }
    )
