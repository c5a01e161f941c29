"""Queries that run the corpus operators on a data directory. Each takes (spark, data_dir).

The directory contains `documents` (doc_id, text, ...), `labels` (doc_id, quality, toxic) for a
subset of them, and `benchmark` (item_id, text). Classifier training excludes the holdout set.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.boosting import TreeEnsemble
from loadbay.llm.corpus import (
    DOC_KEY_COLUMNS,
    build_document_key,
    read_table,
    collapse_whitespace,
    text_or_empty,
)
from loadbay.llm.decontamination import build_contamination_report
from loadbay.llm.exact_dedup import find_exact_duplicate_groups
from loadbay.llm.labels import held_out
from loadbay.llm.licenses import scan_licenses
from loadbay.llm.line_dedup import dedup_lines
from loadbay.llm.near_dedup import find_near_duplicate_groups
from loadbay.llm.quality import MIN_SCORE, score_quality, train_quality_model
from loadbay.llm.sharding import shard_by_bytes
from loadbay.llm.substring_dedup import remove_repeated_spans
from loadbay.llm.tokenization import load_default_model, encode_documents
from loadbay.llm.toxicity import score_toxicity, train_toxicity_model

SHARDS = 40


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 (clean) to 3 (severe)."""
    docs = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(docs, _read_training_labels(spark, data_dir))
    return score_toxicity(docs, model).withColumn("held_out", held_out())


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they round-trip to the original text."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), load_default_model()
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return build_contamination_report(
        read_table(spark, data_dir, "documents"), benchmark
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licences and rights notices detected in each document."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"),
        F.array_max("base.word").alias("last_word"),
        format_labels(F.col("base.label")).alias("base_labels"),
        format_labels(F.concat("base.label", "detections.label")).alias("labels"),
        "score",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's dropped line count and remaining text digest."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    docs = read_table(spark, data_dir, "documents")
    digest = F.sha2(collapse_whitespace(text_or_empty()), 256).alias("text_sha256")
    digests = docs.select(*build_document_key(), digest).distinct()
    return (
        find_exact_duplicate_groups(docs)
        .join(digests, DOC_KEY_COLUMNS)
        .drop(*DOC_KEY_COLUMNS)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets `MIN_SCORE`."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"),
        train_default_quality_model(spark, data_dir),
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans and return each document's removed word count and remaining text digest."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    digest = F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256).alias(
        "kept_sha256"
    )
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across `SHARDS` shards of nearly equal byte size."""
    docs = read_table(spark, data_dir, "documents")
    docs_with_checksum = docs.withColumn("text_crc32", F.crc32(text_or_empty()))
    return shard_by_bytes(docs_with_checksum, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


QUERIES = (
    toxicity_severity,
    sentencepiece_tokens,
    simhash_components,
    benchmark_contamination,
    license_labels,
    deduplicated_lines,
    exact_duplicates,
    quality_scores,
    deduplicated_substrings,
    balanced_shards,
)


def train_default_quality_model(spark: SparkSession, data_dir: str) -> TreeEnsemble:
    """Train the quality classifier on the labelled training documents in `data_dir`."""
    docs = read_table(spark, data_dir, "documents")
    return train_quality_model(docs, _read_training_labels(spark, data_dir))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())
