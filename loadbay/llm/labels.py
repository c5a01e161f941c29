"""Sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadbay.llm.corpus import materialize_to_path, text_bytes

MAX_TRAINING_ROWS = 50_000


def held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for up to `max_rows` labelled ids, sampled by id hash.

    Rows with a null id or label are dropped. If an id has multiple labels, the maximum is used.
    """
    valid_labels = (
        labels.select(
            F.col("doc_id").cast("long"), F.col(label_col).cast("int").alias("label")
        )
        .dropna()
        .withColumn("draw", F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53)
    )
    sample_fraction = 2 * max_rows / max(valid_labels.count(), 1)
    candidates = valid_labels.filter(F.col("draw") < sample_fraction).groupBy(
        "draw", "doc_id"
    )
    sample = (
        candidates.agg(F.max("label").alias("label"))
        .orderBy("draw", "doc_id")
        .limit(max_rows)
    )
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    return texts.join(F.broadcast(materialize_to_path(sample)), "doc_id").select(
        "doc_id", "label", "text"
    )


def deduplicate_by_doc_id(examples: DataFrame) -> DataFrame:
    """Keep the row that sorts first for each `doc_id`, so duplicates cannot inflate the sample."""
    deduplicated = examples.groupBy("doc_id").agg(
        F.min(F.struct(*examples.columns)).alias("example")
    )
    return deduplicated.select("example.*")
