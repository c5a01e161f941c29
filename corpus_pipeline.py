"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory containing the labels
and the benchmark. All stages except the last preserve the input columns. See `loadbay.llm.corpus`
for the handling of nulls, duplicate rows, extra columns and empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.cli import run_job
from loadbay.llm.corpus import read_table, materialize_to_path
from loadbay.llm.decontamination import decontaminate
from loadbay.llm.line_dedup import dedup_lines
from loadbay.llm.near_dedup import drop_near_duplicates
from loadbay.llm.quality import filter_by_quality
from loadbay.llm.queries import train_default_quality_model
from loadbay.llm.tokenization import load_default_model, encode_documents


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in `sf_dir`."""
    return filter_by_quality(docs, train_default_quality_model(spark, sf_dir))


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each common line in only one document, preserving all rows and updating `n_chars`."""
    deduped_df = dedup_lines(docs, report=False)
    if "n_chars" not in docs.columns:
        return deduped_df
    text_length = F.length("text").try_cast(docs.schema["n_chars"].dataType)
    return deduped_df.withColumn("n_chars", F.coalesce(text_length, "n_chars"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row in each near-duplicate cluster. Blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the benchmark in `sf_dir`."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as `doc_id` and `token_ids`, verifying that the tokens decode to its text."""
    return encode_documents(docs, load_default_model())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_common_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_path(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_job({"pipeline": run})
